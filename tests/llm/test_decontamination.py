"""Test detection of benchmark leaks, verbatim or with consistent slot substitutions. All questions are synthetic."""

from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    create_documents_with_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df, rows
from tillhouse.llm import queries
from tillhouse.llm.decontamination import drop_contaminated, find_contamination

QUESTION_TEMPLATE = "{} walks {} {} to the old mill and meets {} at the gate. How far is {} from home after {} more steps?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", 12, "miles", "Ann", "Tom", 40)
PLAIN_TEXT = generate_text(1, 40)


@pytest.fixture(scope="module")
def benchmark(spark):
    records = [
        (7, ORIGINAL_QUESTION),
        (8, ORIGINAL_QUESTION),
        (2, PLAIN_TEXT),
        (3, None),
        (4, ""),
        (5, "one"),
        (None, generate_text(2, 9)),
    ]
    return with_conflicting_columns(
        create_df(spark, "item_id long, text string", records), "item"
    )


def test_detects_verbatim_and_reparameterised_matches(spark, benchmark):
    words = PLAIN_TEXT.split()
    cases = {
        ORIGINAL_QUESTION: (7, 0),
        ORIGINAL_QUESTION.upper().replace(" ", " \n"): (7, 0),
        QUESTION_TEMPLATE.format("Priya", "3.5", "km", "Jules", "Priya", "ninety"): (
            7,
            6,
        ),
        QUESTION_TEMPLATE.format("Priya", 3, "km", "Jules", "Jules", 9): None,
        QUESTION_TEMPLATE.format("Priya", 3, "km", "Priya", "Priya", 9): None,
        " ".join(words[5:18]): (2, 0),
        " ".join(words[5:17]): None,
        " ".join([*words[:9], "inserted", *words[9:18]]): (2, 0),
        generate_text(2, 9): (None, 0),
    }
    texts = [
        f"{generate_text(10, 50)} xx {text} xx {generate_text(11, 50)}"
        for text in cases
    ]
    result_df = find_contamination(create_documents(spark, texts), benchmark).orderBy(
        "doc_id"
    )
    matches = [
        (row.item_id, row.changed_slots) if row.contaminated else None
        for row in result_df.collect()
    ]
    assert matches == list(cases.values())


def test_drops_only_contaminated_rows(spark, benchmark):
    clean_records = [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "no id")]
    contaminated_records = [
        (4, PLAIN_TEXT),
        (4, PLAIN_TEXT),
        (None, ORIGINAL_QUESTION),
        (99, f"{generate_text(3, 400_000)} {ORIGINAL_QUESTION}"),
    ]
    docs = with_conflicting_columns(
        create_documents_with_ids(spark, clean_records + contaminated_records),
        "row",
        "item_id",
        "digest_low",
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == Counter(clean_records)


def test_empty_tables(spark, benchmark):
    assert rows(find_contamination(create_documents(spark, []), benchmark)) == []
    assert rows(
        find_contamination(create_documents(spark, [PLAIN_TEXT]), benchmark.limit(0))
    ) == [(0, False, 0, 0, 0, None)]


def test_job_flags_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        text.upper()
        for _, text in rows(queries.read_table(spark, sample_dir, "benchmark"))
    ]
    records = rows(
        queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = {
        doc_id for doc_id, text in records if any(map(text.upper().__contains__, items))
    }
    contaminated_df = queries.benchmark_contamination(spark, sample_dir).filter(
        "contaminated"
    )
    assert expected and {row.doc_id for row in contaminated_df.collect()} == expected
