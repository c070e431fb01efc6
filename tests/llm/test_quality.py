"""Test that the attention model learns passage importance from document-level labels alone."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    create_documents_with_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, rows
from tillhouse.llm import queries
from tillhouse.llm.attention import GatedAttention
from tillhouse.llm.passages import extract_passage_features
from tillhouse.llm.quality import score_quality, train_quality_model

LABELS_SCHEMA = "doc_id long, quality int"


def generate_noisy_text(seed: int, num_passages: int, noisy_index: int | None) -> str:
    """Generate 48-word passages, uppercasing and adding exclamation marks to the one at ``noisy_index``, if any."""
    passages = [generate_text(seed * 100 + i, 48) for i in range(num_passages)]
    return " ".join(
        passage.upper().replace(" ", "!! ") if i == noisy_index else passage
        for i, passage in enumerate(passages)
    )


@pytest.fixture(scope="module")
def model(spark):
    records = [
        (
            doc_id,
            generate_noisy_text(
                doc_id, 3 + doc_id % 7, None if doc_id % 2 else doc_id % 3
            ),
        )
        for doc_id in range(120)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(120)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (500, 1),
    ]
    docs = with_conflicting_columns(
        create_documents_with_ids(spark, [*records, records[0], (None, "no id")]),
        "label",
        "draw",
    )
    return train_quality_model(
        docs,
        with_conflicting_columns(create_df(spark, LABELS_SCHEMA, labels), "text"),
        max_passages=600,
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = GatedAttention(
        *(
            rng.normal(size=param.shape) / 2
            for param in GatedAttention.untrained(5, rng)
        )
    )
    instances = rng.normal(size=(9, 5))
    bounds = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])

    def compute_loss(epsilon: float, direction: list[np.ndarray]) -> float:
        perturbed = GatedAttention(
            *(
                param + epsilon * delta
                for param, delta in zip(network, direction, strict=True)
            )
        )
        return -np.log(
            np.abs(1 - labels - perturbed.forward(instances, bounds).scores)
        ).mean()

    for param_index, gradient in enumerate(network.gradient(instances, bounds, labels)):
        direction = [
            rng.normal(size=param.shape) * (i == param_index)
            for i, param in enumerate(network)
        ]
        finite_difference = (
            compute_loss(1e-6, direction) - compute_loss(-1e-6, direction)
        ) / 2e-6
        assert (gradient * direction[param_index]).sum() == pytest.approx(
            finite_difference, rel=1e-4
        )


def test_noisy_final_passage_dominates_score(model):
    texts = pa.array(
        [generate_noisy_text(900, 12, 11), generate_noisy_text(900, 12, None)]
    )
    result = model.network.forward(
        *extract_passage_features(texts, model.passage_words)
    )
    assert result.attention[11] > 0.5
    assert result.scores[0] < 0.3 < 0.7 < result.scores[1]


def test_batch_scores_match_individual_scores_on_edge_cases_and_duplicates(
    spark, model
):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:5], generate_text(1, 400_000)]
    scores = [
        row.score
        for row in score_quality(
            with_conflicting_columns(create_documents(spark, texts)), model
        ).collect()
    ]
    assert scores == pytest.approx(
        [model.score(pa.array([text or ""]))[0].as_py() for text in texts]
    )
    assert all(0 <= score <= 1 for score in scores)


def test_empty_tables(spark, model):
    untrained_model = train_quality_model(
        create_documents(spark, ["text"]), create_df(spark, LABELS_SCHEMA, [])
    )
    assert rows(score_quality(create_documents(spark, ["text"]), untrained_model)) == [
        (0, "text", 0.5)
    ]
    assert rows(score_quality(create_documents(spark, []), model)) == []


def test_held_out_accuracy(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    held_out_df = (
        queries.quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    accuracy_df = held_out_df.groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    )
    accuracy_by_label = dict(rows(accuracy_df))
    assert accuracy_by_label[1] > 0.95 and accuracy_by_label[0] > 0.6
