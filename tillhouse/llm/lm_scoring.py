"""Score texts with a sharded language model that does not have to fit on a single machine.

Frequent words and bigrams are scored map-side from a broadcast table, which avoids hot keys. The remaining
keys are sent, once per block of texts, to the shard that owns them, and only per-text sums are returned.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import row_indices, run_offsets
from tillhouse.llm.messages import (
    MESSAGE_SCHEMA,
    Message,
    by_shard,
    filter_by_kind,
    group_messages_by_kind,
    messages_to_columns,
    unpack_arrays,
)
from tillhouse.llm.pitman_yor import BLOCK_BYTES, LanguageModel
from tillhouse.llm.tasks import (
    repartition_and_sort,
    map_batches,
    map_texts,
    iter_text_slices,
    sanitize_text,
)
from tillhouse.llm.word_pairs import Tokens, hash_pair_keys

# Additive smoothing constant for the unigram baseline.
_SMOOTHING = 0.1
_SUMS_SCHEMA = (
    "doc_id long, n_tokens long, weight double, base_weight double, n_known double"
)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each ``text``.

    ``score`` is the model's log10 probability of the whole text, including the end-of-text token.
    ``base_score`` is the same under a unigram model with add-0.1 smoothing. A null or empty text is scored
    as a single end-of-text token. Each input row produces one output row, including duplicates and rows
    with a null id. Other input columns are ignored.
    """
    num_shards = model.shards
    common_rows = filter_by_kind(model.weights, "common").select("body").collect()
    common_bc = docs.sparkSession.sparkContext.broadcast(
        _ModelShard.joined([unpack_arrays(bytes(row[0])) for row in common_rows])
    )

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        common_keys = pd.Index(common_bc.value.keys)
        for batch_idx, batch in enumerate(batches):
            block_id = (TaskContext.get().partitionId() << 32) | batch_idx
            yield messages_to_columns(
                _build_lookup_requests(
                    batch, block_id, common_bc.value, common_keys, num_shards
                )
            )

    # Sort so that a retried task builds the same blocks as the attempt whose requests were already answered.
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text()
    ).sortWithinPartitions("doc_id", "text")
    messages = map_texts(texts, emit_requests, MESSAGE_SCHEMA, BLOCK_BYTES).unionByName(
        filter_by_kind(model.weights, "weights")
    )
    messages = repartition_and_sort(
        messages.withColumn("asks", F.col("kind") != "weights"), ["shard"], "asks"
    )
    sums = (
        map_batches(messages, _answer, MESSAGE_SCHEMA)
        .groupBy("shard")
        .applyInArrow(_sum_partial_scores, _SUMS_SCHEMA)
    )

    unknown_base_weight = math.log10(
        _SMOOTHING / (model.tokens + _SMOOTHING * (model.distinct_tokens + 1))
    )
    score = F.col("n_tokens") * model.unknown_weight + F.col("weight")
    return sums.select(
        "doc_id",
        "n_tokens",
        F.col("n_known").cast("long"),
        (F.col("n_tokens") * unknown_base_weight + F.col("base_weight")).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
    )


class _ModelShard(NamedTuple):
    """A subset of the model's keys, with their weights and counts. Only words have counts; bigram counts are 0."""

    keys: np.ndarray = np.empty(0, np.uint64)
    weights: np.ndarray = np.empty(0, np.float32)
    counts: np.ndarray = np.empty(0, np.int64)

    @classmethod
    def joined(cls, parts: list[list[np.ndarray]]) -> Self:
        return cls(*map(np.concatenate, zip(*parts, strict=True)))

    def sums(
        self, key_indices: np.ndarray, text_indices: np.ndarray, min_length: int
    ) -> np.ndarray:
        """Sum the model weight, baseline weight and known-word count per text for the keys at ``key_indices``."""
        counts = self.counts[key_indices]
        metrics = (
            self.weights[key_indices],
            np.log10(1 + counts / _SMOOTHING),
            counts > 0,
        )
        return np.array(
            [np.bincount(text_indices, metric, min_length) for metric in metrics],
            np.float64,
        )


def _build_lookup_requests(
    batch: pa.RecordBatch,
    block_id: int,
    common_model: _ModelShard,
    common_keys: pd.Index,
    num_shards: int,
) -> Iterator[Message]:
    """Yield the block's ids and map-side sums, then one request per shard with the keys and the texts they occur in."""
    tokens = Tokens.of(batch["text"])
    words = tokens.words[tokens.codes]
    text_indices = row_indices(tokens.bounds).astype(np.int32)
    sums, rare_keys, rare_text_indices = 0, [], []
    for keys in (words, hash_pair_keys(np.roll(words, 1), words)):
        key_indices = common_keys.get_indexer(keys)
        found = key_indices >= 0
        sums += common_model.sums(key_indices[found], text_indices[found], len(batch))
        rare_keys.append(keys[~found])
        rare_text_indices.append(text_indices[~found])
    doc_ids = batch["doc_id"]
    metadata = [
        doc_ids.fill_null(0).to_numpy().view(np.uint64),
        doc_ids.is_null().cast("uint8").to_numpy(),
        tokens.bounds,
    ]
    yield Message("block", hash((block_id,)) % num_shards, block_id, [*metadata, *sums])

    keys = np.concatenate(rare_keys)
    order = np.argsort(keys)
    keys = keys[order]
    postings = np.concatenate(rare_text_indices)[order]
    offsets = run_offsets(keys)
    keys = keys[offsets[:-1]]
    key_counts = np.diff(offsets)
    for shard, span in by_shard(keys, num_shards):
        yield Message(
            "question",
            shard,
            block_id,
            [
                keys[span],
                key_counts[span],
                postings[offsets[span.start] : offsets[span.stop]],
            ],
        )


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Load each shard's weights, which are sorted first, then stream its lookup requests against them."""
    current_shard, model_shard = None, _ModelShard()
    for batch in batches:
        for span in iter_text_slices(batch["body"]):
            responses = []
            for row in batch[span].to_pylist():
                arrays = unpack_arrays(row["body"])
                if row["kind"] == "weights":
                    current_shard = row["shard"]
                    model_shard = _ModelShard(*arrays)
                elif row["kind"] == "block":
                    responses.append(Message("block", row["sender"], arrays=arrays))
                elif row["shard"] == current_shard:
                    responses.append(
                        Message(
                            "answer",
                            row["sender"],
                            current_shard,
                            _lookup_weights(model_shard, *arrays),
                        )
                    )
            yield messages_to_columns(responses)


def _lookup_weights(
    model_shard: _ModelShard,
    keys: np.ndarray,
    key_counts: np.ndarray,
    postings: np.ndarray,
) -> list[np.ndarray]:
    key_indices = np.minimum(
        np.searchsorted(model_shard.keys, keys), len(model_shard.keys) - 1
    )
    found = np.repeat(model_shard.keys[key_indices] == keys, key_counts)
    sums = model_shard.sums(
        np.repeat(key_indices, key_counts)[found], postings[found], 0
    )
    nonzero_indices = np.flatnonzero(sums.any(axis=0))
    return [nonzero_indices, *sums[:, nonzero_indices]]


def _sum_partial_scores(rows: pa.Table) -> pa.Table:
    messages = group_messages_by_kind(rows)
    doc_ids, is_null, offsets, *sums = messages["block"][0].arrays
    sums = np.array(sums)
    for text_indices, *partial_sums in (
        response.arrays for response in messages["answer"]
    ):
        sums[:, text_indices] += partial_sums
    columns = [
        pa.array(doc_ids.view(np.int64), mask=is_null > 0),
        np.diff(offsets),
        *sums,
    ]
    return pa.table(
        columns, names=[field.split()[0] for field in _SUMS_SCHEMA.split(",")]
    )
