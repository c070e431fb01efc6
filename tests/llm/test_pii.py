"""Test that base PII spans match their definitions and labelers detect additional spans. All PII is synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    create_documents_with_ids,
    with_conflicting_columns,
)
from tests.support import rows
from tillhouse.llm import queries
from tillhouse.llm.pii import (
    estimate_reliabilities,
    find_personal_data,
    fit_span_classifier,
    redact_personal_data,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


PII_DEFINITIONS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
EXPECTED_REDACTIONS = {
    "Write to a.b@example.com or call +1 (202) 555-0143.": "Write to [EMAIL] or call [PHONE].",
    "\ufeff\U0001f9ea 10.0.0.1\ufeff é 4111 1111 1111 1111": "\ufeff\U0001f9ea [IP]\ufeff é [CARD]",
    "+1 (202) 555-0143 10.20.30.40": "[LOCAL_PHONE] [IP]",
    "1.2.3.4@example.com!": "[EMAIL]!",
    "ask Mary Quillfeather or Dr. Ozu Brandywine": "ask [NAME] or Dr. [NAME]",
    "SSN 123-45-6789, of 12 Elm Street": "SSN [NATIONAL_ID], of [ADDRESS]",
    "pay GB82 WEST 1234 5698 7654 32 from account no. 55512345": "pay [IBAN] from account no. [ACCOUNT]",
    'token = "0a1b2c3d4e5f6a7b8c9d0e1f"': 'token = "[SECRET]"',
}
PII_FREE_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "order 55512345, commit 0a1b2c3d4e5f6a7b8c9d0e1f, release 1.2.3.400",
    "the George Washington University and GB00 WEST 1234 5698 7654 32",
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_span_classifier(
        create_documents(spark, [*EXPECTED_REDACTIONS, *PII_FREE_TEXTS])
    )


def reference_summary(text: str) -> tuple:
    spans = sorted(
        (match.start(), type_index, pii_type, match.end())
        for type_index, (pii_type, (pattern, is_valid)) in enumerate(
            PII_DEFINITIONS.items()
        )
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )
    serialized_spans = ",".join(
        f"{pii_type}:{start}:{end}" for start, _, pii_type, end in spans
    )
    counts = [
        sum(span[2] == pii_type for span in spans) for pii_type in PII_DEFINITIONS
    ]
    return *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_base_spans_match_reference_implementation(spark, tmp_path):
    rng = random.Random(3)
    fragments = [
        *"@.._+- ()0159aé\n\U0001f9ea",
        "a@b.c",
        "1.2.3.4",
        "255",
        "256",
        "000",
        "4111111111111111",
        "+1 202 555",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=40)) for _ in range(1500)),
    ]
    create_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.personal_data(spark, str(tmp_path))
    assert not re.search(
        "Python|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert sorted(rows(result_df.drop("spans"))) == [
        (doc_id, *reference_summary(text or "")) for doc_id, text in enumerate(texts)
    ]


def test_redaction_changes_only_personal_data(spark, classifier):
    expected = [
        *EXPECTED_REDACTIONS.items(),
        *((text, text) for text in PII_FREE_TEXTS),
    ] * 2
    docs = with_conflicting_columns(
        create_documents_with_ids(spark, [(None, text) for text, _ in expected]),
        "spans",
    )
    redacted_df = redact_personal_data(docs, classifier)
    assert redacted_df.columns == docs.columns
    assert [row[1] for row in rows(redacted_df)] == [text for _, text in expected]


def test_handles_long_repetitive_texts_and_many_spans(spark, classifier):
    texts = [
        "7" * 300_000,
        "1 " * 100_000,
        "a" * 300_000 + " @",
        "x@y" + ".z" * 100_000,
        "a@b.co " * 20_000,
    ]
    result_df = find_personal_data(create_documents(spark, texts), classifier)
    assert rows(
        result_df.selectExpr("size(spans)", "try_element_at(spans, -1).end")
    ) == [
        *[(0, None)] * 3,
        (1, 200_003),
        (20_000, 139_999),
    ]


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.8, 0.6, 0.9])
    true_labels = rng.choice([-1, 1], (30_000, 1))
    votes = true_labels * np.where(rng.random((30_000, 4)) < true_reliabilities, 1, -1)
    votes *= rng.random(votes.shape) < 0.7
    reliabilities, _ = estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert reliabilities == pytest.approx(true_reliabilities, abs=0.02)


def test_empty_table(spark):
    empty_df = create_documents(spark, [])
    assert rows(find_personal_data(empty_df, fit_span_classifier(empty_df))) == []
