"""Detect benchmark items in documents, either verbatim or with substituted numbers, names and units.

Both sides are canonicalised to templates and hash-joined on their sliding windows. Windows that match
at the same offset form an alignment, which counts only if its slot substitutions are consistent.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import to_list_array
from tillhouse.llm.bit_filter import BloomFilter
from tillhouse.llm.tasks import (
    DIGEST_COLUMNS,
    map_texts,
    text_digest_columns,
    sanitize_text,
)
from tillhouse.llm.templates import LITERAL, NAME, Templates
from tillhouse.operators.keys import broadcast_if_small
from tillhouse.sources.scratch import ScratchDirectory, materialize


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap settings for contamination detection.

    A document matches an item if its windows cover at least ``min_words`` of the item's words, or at
    least a ``min_share`` fraction of them. Items shorter than ``window`` never match, since their overlap
    is indistinguishable from chance. A Bloom filter of ``filter_bytes`` prunes most document windows
    before the join. An undersized filter prunes fewer windows but does not affect the result.
    """

    window: int = 8
    min_words: int = 13
    min_share: float = 0.7
    filter_bytes: int = 8 << 20


DEFAULT_OVERLAP_CONFIG = OverlapConfig()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = DEFAULT_OVERLAP_CONFIG,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the matched item count ``n_items`` and the best match for each row.

    The best match covers the most words, with ties broken by lowest ``item_id``. It provides
    ``matched_words`` and ``changed_slots``, which is positive for a re-parameterised question. Matching
    ignores case and punctuation. Null and empty texts are never flagged, and an empty benchmark flags
    nothing. Duplicate rows are preserved, benchmark items are deduplicated by text, and other columns
    are ignored.
    """
    contaminated_texts = _find_contaminated_texts(docs, benchmark, config)
    joined = docs.select("doc_id", *text_digest_columns()).join(
        contaminated_texts, DIGEST_COLUMNS, "left"
    )
    count_columns = [
        F.coalesce(name, F.lit(0)).alias(name)
        for name in ("n_items", "matched_words", "changed_slots")
    ]
    return joined.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        *count_columns,
        "item_id",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = DEFAULT_OVERLAP_CONFIG,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, preserving all input columns."""
    contaminated_digests = _find_contaminated_texts(docs, benchmark, config).select(
        DIGEST_COLUMNS
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), *text_digest_columns())
    return keyed_docs.join(
        broadcast_if_small(contaminated_digests, contaminated_digests.count()),
        DIGEST_COLUMNS,
        "left_anti",
    ).select("row.*")


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    spark = docs.sparkSession
    items = benchmark.groupBy(sanitize_text()).agg(
        F.min(F.col("item_id").cast("long")).alias("item_id")
    )
    items = items.select("item_id", F.xxhash64("text").alias("item"), "text")
    with ScratchDirectory(spark) as scratch:
        item_windows = scratch.materialize(_extract_windows(items, config.window))
        bloom_filter = spark.sparkContext.broadcast(
            BloomFilter.build(item_windows, config.filter_bytes)
        )
        doc_windows = _extract_windows(
            docs.select(*text_digest_columns(), sanitize_text()),
            config.window,
            bloom_filter,
        )
        matches = _aggregate_item_matches(
            _find_consistent_alignments(doc_windows, item_windows), config
        )
        best_match = F.min(
            F.struct(
                -F.col("matched_words"), "item_id", "matched_words", "changed_slots"
            )
        )
        contaminated_texts = matches.groupBy(DIGEST_COLUMNS).agg(
            F.count("*").alias("n_items"), best_match.alias("best")
        )
        return materialize(
            contaminated_texts.select(
                *DIGEST_COLUMNS,
                "n_items",
                "best.item_id",
                "best.matched_words",
                "best.changed_slots",
            )
        )


def _extract_windows(
    texts: DataFrame, width: int, bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Explode each text into sliding windows, passing the other columns through.

    A templated window is kept only if at least half of its words are literals.
    """
    passthrough_columns = [name for name in texts.columns if name != "text"]

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            values, kinds, offsets = templates = Templates.of(batch["text"])
            for is_templated, starts, keys in templates.windows(width):
                window_indices = (
                    bloom_filter.value.passing(keys)
                    if bloom_filter
                    else np.arange(len(keys))
                )
                token_indices = starts[window_indices, None] + np.arange(width)
                if is_templated:
                    has_enough_literals = (
                        2 * (kinds[token_indices] == LITERAL).sum(axis=1) >= width
                    )
                    window_indices = window_indices[has_enough_literals]
                    token_indices = token_indices[has_enough_literals]
                rows = np.searchsorted(offsets, starts[window_indices], "right") - 1
                list_offsets = np.arange(len(window_indices) + 1) * width
                yield [
                    *batch.select(passthrough_columns).take(rows).columns,
                    keys[window_indices].view(np.int64),
                    np.full(len(window_indices), is_templated),
                    starts[window_indices] - offsets[rows],
                    np.diff(offsets)[rows],
                    to_list_array(
                        values[token_indices].ravel().view(np.int64), list_offsets
                    ),
                    to_list_array(kinds[token_indices].ravel(), list_offsets),
                ]

    schema = "key long, templated boolean, start int, words int, values array<long>, kinds array<tinyint>"
    return map_texts(
        texts,
        generate_windows,
        ", ".join([*(f"{name} long" for name in passthrough_columns), schema]),
    )


def _find_consistent_alignments(
    doc_windows: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Return the item ``tokens`` each text covers at each offset, paired with the text's corresponding values.

    An alignment is consistent if each slot value in the item always maps to the same replacement and no
    two names map to the same replacement. Each alignment has at most one entry per word of the item.
    """
    candidate_windows = doc_windows.select(
        *DIGEST_COLUMNS,
        "key",
        F.col("start").alias("doc_start"),
        F.col("values").alias("found"),
    )
    tokens = F.transform(
        F.arrays_zip("kinds", "values", "found"),
        lambda token, index: F.struct(
            (F.col("start") + index).alias("place"),
            token["kinds"].alias("kind"),
            token["values"].alias("original"),
            token["found"].alias("found"),
        ),
    )
    offset = (F.col("doc_start") - F.col("start")).alias("offset")
    alignments = (
        candidate_windows.distinct()
        .join(item_windows, "key")
        .groupBy(*DIGEST_COLUMNS, "item", "item_id", "words", "templated", offset)
        .agg(F.array_distinct(F.flatten(F.collect_list(tokens))).alias("tokens"))
    )
    slot_tokens = F.filter("tokens", lambda token: token["kind"] != LITERAL)
    name_tokens = F.filter("tokens", lambda token: token["kind"] == NAME)
    return alignments.filter(
        _has_functional_dependency(slot_tokens, "original", "found")
        & _has_functional_dependency(name_tokens, "found", "original")
    )


def _has_functional_dependency(
    tokens: Column, source_field: str, target_field: str
) -> Column:
    """Check whether tokens with the same ``source_field`` value also have the same ``target_field`` value."""
    pairs = F.transform(
        tokens, lambda token: F.array(token[source_field], token[target_field])
    )
    return F.size(F.array_distinct(pairs)) == F.size(
        F.array_distinct(tokens[source_field])
    )


def _aggregate_item_matches(alignments: DataFrame, config: OverlapConfig) -> DataFrame:
    """Aggregate alignments per text and item, so that inserted or deleted words don't prevent a match."""

    def count_distinct_positions(tokens: Column) -> Column:
        return F.size(
            F.array_distinct(F.flatten(F.collect_set(F.array_sort(tokens["place"]))))
        )

    changed_tokens = F.filter(
        "tokens", lambda token: token["original"] != token["found"]
    )
    matches = alignments.groupBy(*DIGEST_COLUMNS, "item", "item_id", "words").agg(
        count_distinct_positions(F.col("tokens")).alias("matched_words"),
        count_distinct_positions(changed_tokens).alias("changed_slots"),
    )
    threshold = F.least(F.lit(config.min_words), config.min_share * F.col("words"))
    return matches.filter(F.col("matched_words") >= threshold)
