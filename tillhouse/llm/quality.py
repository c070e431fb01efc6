"""A document quality classifier that uses attention pooling over all passages of a document."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.attention import GatedAttention, fit_attention
from tillhouse.llm.passages import NUM_FEATURES, extract_passage_features
from tillhouse.llm.tasks import map_texts, make_text_udf, sanitize_text
from tillhouse.sources.scratch import ScratchDirectory


class QualityModel(NamedTuple):
    network: GatedAttention
    passage_words: int

    def score(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.network.forward(
                *extract_passage_features(texts, self.passage_words)
            ).scores
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_passages: int = 150_000,
    passage_words: int = 48,
    steps: int = 1000,
) -> QualityModel:
    """Train on the full text of documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    The network is fitted on a sample, selected by id hash, of at most ``max_documents`` documents and
    ``max_passages`` passages in total. Null labels and ids are ignored. For duplicate ids, labels are
    averaged and the lexicographically greatest text is used. With no training data, the model scores
    every text 0.5.
    """
    valid_labels_df = labels.filter(F.col("quality").isNotNull()).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    mean_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.avg(F.col("quality").cast("double")).alias("label")
    )
    sample_df = (
        mean_labels_df.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_documents)
    )
    texts_df = docs.select("doc_id", sanitize_text()).join(
        F.broadcast(sample_df), "doc_id"
    )
    texts_df = texts_df.groupBy("draw", "label").agg(F.max("text").alias("text"))

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            features, offsets = extract_passage_features(batch["text"], passage_words)
            serialized_bags = [
                bag.tobytes()
                for bag in np.split(features.astype(np.float16), offsets[1:-1])
            ]
            yield [batch["draw"], batch["label"], np.diff(offsets), serialized_bags]

    bags = map_texts(
        texts_df, featurize, "draw long, label double, passages long, features binary"
    )
    with ScratchDirectory(docs.sparkSession) as scratch:
        bags = scratch.materialize(bags)
        bags = (
            _limit_to_passage_budget(
                bags.filter(F.col("passages") <= max_passages), max_passages
            )
            .toArrow()
            .sort_by("draw")
        )
    instances = np.frombuffer(
        b"".join(bags["features"].to_pylist()), np.float16
    ).reshape(-1, NUM_FEATURES)
    network = fit_attention(
        instances,
        lengths_to_offsets(bags["passages"].to_numpy()),
        bags["label"].to_numpy(),
        steps,
    )
    return QualityModel(network, passage_words)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, computed solely from ``text`` using all its passages.

    A null or empty text is scored as one empty passage. All rows are kept, identical texts get identical
    scores, and an existing ``score`` column is overwritten. No shuffle is required.
    """
    return docs.withColumn(
        "score", make_text_udf(docs.sparkSession, lambda: model.score, "double")("text")
    )


def _limit_to_passage_budget(bags_df: DataFrame, max_passages: int) -> DataFrame:
    bag_sizes = bags_df.select("draw", "passages").toArrow().sort_by("draw")
    over_budget_keys = bag_sizes["draw"].to_numpy()[
        np.cumsum(bag_sizes["passages"].to_numpy()) > max_passages
    ]
    return (
        bags_df.filter(F.col("draw") < int(over_budget_keys[0]))
        if len(over_budget_keys)
        else bags_df
    )
