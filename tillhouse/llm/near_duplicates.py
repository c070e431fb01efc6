"""Near-duplicate detection using LSH over BagMinHash signatures, verified by exact multiset overlap.

Two texts share an edge if their bags of word shingles have a weighted Jaccard similarity at or above the
threshold. A class is a connected component of that graph. No step materializes all pairs in a component:

1. Exact duplicates are collapsed into one node.
2. Each node is compared with one pivot in each of its LSH buckets, which connects almost all of a
   large group of near duplicates at linear cost.
3. Buckets that still contain several components are split into tiles of bounded size. Each tile compares
   the nodes that are not yet connected and returns only edges that merge components. Texts that land in
   an oversized bucket only because they share a passage are pruned beforehand.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    concat_ranges,
    row_sums,
    to_list_array,
)
from tillhouse.llm.bag_minhash import (
    rehash_by_occurrence,
    hash_shingles,
    compute_signatures,
)
from tillhouse.llm.tasks import (
    DIGEST_COLUMNS,
    repartition_and_sort,
    iter_key_groups,
    map_batches,
    map_texts,
    releasing_shuffles,
    text_digest_columns,
    sanitize_text,
)
from tillhouse.llm.words import to_utf8_bytes
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.keys import broadcast_if_small, prefilter_by_batch_keys
from tillhouse.sources.scratch import ScratchDirectory, materialize

_TILE_KEYS = ["bucket", "probe_block", "target_block"]
_TILE_SCHEMA = (
    "bucket long, probe_block long, target_block long, band int, node long, group_id long, "
    "is_probe boolean, is_target boolean"
)
_TILE_COLUMNS = [field.split()[0] for field in _TILE_SCHEMA.split(",")]
_SLOT_BYTES = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate is about 1 in 10,000 for a pair at the threshold, and under
    1 in a million at similarity 0.85. A task holds about twice ``block_bytes`` of text at a time.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_slots: int = 5
    block_bytes: int = 4 << 20

    @property
    def slots(self) -> int:
        return self.bands * self.band_slots

    @property
    def plausible_agreement(self) -> float:
        """Minimum matching slots for an exact comparison: four standard deviations below the mean at the threshold."""
        return self.slots * self.threshold - 4 * math.sqrt(
            self.slots * self.threshold * (1 - self.threshold)
        )


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def find_near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the lowest id in the class) and ``class_size`` for every row.

    Words are split on whitespace and lowercased. A text shorter than a shingle matches only texts
    with the same words, so null, empty and blank texts form one class. Duplicate rows each produce an
    output row and count towards the size. A null ``doc_id`` stays null, and ``class_id`` is null only if
    the class has no non-null id. Other input columns are ignored.
    """
    with ScratchDirectory(docs.sparkSession) as scratch, releasing_shuffles(
        docs.sparkSession
    ):
        signatures = scratch.materialize(_compute_signatures(docs, config))
        classes = scratch.materialize(
            _cluster_distinct_texts(docs, signatures, config, scratch)
        )
        assignments = signatures.join(classes, DIGEST_COLUMNS, "left").select(
            "doc_id",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            F.coalesce("class_size", F.lit(1)).alias("class_size"),
        )
        return materialize(assignments)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep the row with the lowest id in each class from ``find_near_duplicate_classes``, with all its columns."""
    with ScratchDirectory(docs.sparkSession) as scratch, releasing_shuffles(
        docs.sparkSession
    ):
        signatures = scratch.materialize(_compute_signatures(docs, config))
        classes = materialize(
            _cluster_distinct_texts(docs, signatures, config, scratch)
        )
    row_count = classes.count()
    canonical_keys = classes.filter("leads").select(
        *DIGEST_COLUMNS, *_null_safe_id_columns("class_id")
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        *text_digest_columns(),
        *_null_safe_id_columns("doc_id"),
    )
    unique_docs = keyed_docs.join(
        broadcast_if_small(classes.select(DIGEST_COLUMNS), row_count),
        DIGEST_COLUMNS,
        "left_anti",
    )
    canonical_docs = keyed_docs.join(
        broadcast_if_small(canonical_keys, row_count),
        canonical_keys.columns,
        "left_semi",
    ).dropDuplicates(DIGEST_COLUMNS)
    return unique_docs.unionByName(canonical_docs).select("row.*")


def _null_safe_id_columns(id_column: str) -> list[Column]:
    value = F.col(id_column).cast("long")
    return [
        F.coalesce(value, F.lit(0)).alias("id_value"),
        value.isNull().cast("int").alias("id_is_null"),
    ]


def _compute_signatures(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            signatures = compute_signatures(
                *hash_shingles(batch["text"], config.shingle_words), config.slots
            )
            yield [
                *batch.columns[:-1],
                [signature.tobytes() for signature in signatures],
            ]

    size_bytes = (F.octet_length(sanitize_text()) + config.slots * _SLOT_BYTES).alias(
        "size"
    )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        *text_digest_columns(),
        size_bytes,
        sanitize_text(),
    )
    return map_texts(
        texts,
        minhash_batches,
        "doc_id long, digest_high long, digest_low long, size long, signature binary",
    )


def _cluster_distinct_texts(
    docs: DataFrame,
    signatures: DataFrame,
    config: SimilarityConfig,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return the class of each distinct text in a multi-row class. ``leads`` flags the class's canonical text."""
    distinct_texts = signatures.groupBy(*DIGEST_COLUMNS, "size", "signature").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    nodes = scratch.materialize(
        distinct_texts.withColumn("node", F.monotonically_increasing_id())
    )
    members = scratch.materialize(_get_bucket_members(nodes, config))

    def find_edges(tiles: DataFrame) -> DataFrame:
        return _verify_candidate_edges(tiles, docs, nodes, config, scratch)

    components = connected_components(
        find_edges(_build_pivot_tiles(members, config, scratch)), "node"
    )
    extra_edges = scratch.materialize(
        find_edges(_build_remaining_tiles(members, components, nodes, config, scratch))
    )
    if not extra_edges.isEmpty():
        components = connected_components(
            components.toDF("high", "low").unionByName(extra_edges), "node"
        )

    labelled_nodes = _with_group_ids(nodes.drop("signature"), components)
    canonical_node = F.min(
        F.struct(F.col("doc_id").isNull(), "doc_id", *DIGEST_COLUMNS, "node")
    )
    classes = labelled_nodes.groupBy("group_id").agg(
        canonical_node.alias("leader"), F.sum("copies").alias("class_size")
    )
    return join_lookup(
        labelled_nodes, classes.filter(F.col("class_size") > 1), ["group_id"]
    ).select(
        *DIGEST_COLUMNS,
        F.col("leader.doc_id").alias("class_id"),
        "class_size",
        (F.col("leader.node") == F.col("node")).alias("leads"),
    )


def _with_group_ids(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "group_id", F.coalesce("group_id", "node")
    )


def _get_bucket_members(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the members of each LSH bucket with more than one node, with the bucket's lowest node as ``pivot``."""
    band_hashes = _hash_signature_parts(config.bands, config.band_slots)
    node_buckets = nodes.select(
        "node", "size", F.posexplode(band_hashes).alias("band", "bucket")
    )
    bucket_stats = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("members")
    )
    return join_lookup(
        node_buckets, bucket_stats.filter(F.col("members") > 1), ["bucket"]
    )


def _hash_signature_parts(num_parts: int, slots_per_part: int) -> Column:
    """Split the signature into equal parts and hash each part together with its offset."""
    part_bytes = slots_per_part * _SLOT_BYTES
    starts = F.sequence(F.lit(1), F.lit(num_parts * part_bytes), F.lit(part_bytes))
    return F.transform(
        starts,
        lambda start: F.xxhash64(
            start, F.col("signature").substr(start, F.lit(part_bytes))
        ),
    )


def _blocks(size_bytes: Column, config: SimilarityConfig) -> Column:
    return F.ceil(size_bytes / config.block_bytes)


def _assign_block(num_blocks_column: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(num_blocks_column))


def _explode_blocks(num_blocks_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_blocks_column) - 1))


def _build_pivot_tiles(
    members: DataFrame, config: SimilarityConfig, scratch: ScratchDirectory
) -> DataFrame:
    """Build tiles that each compare a pivot with one block of the nodes that share a bucket with it."""
    pivot_pairs = members.filter(F.col("node") != F.col("pivot")).select(
        "pivot", "node", "size"
    )
    pivot_pairs = scratch.materialize(pivot_pairs.distinct())
    pivots = pivot_pairs.groupBy("pivot").agg(
        _blocks(F.sum("size"), config).alias("blocks")
    )

    def to_tile_rows(
        df: DataFrame, block: Column, node_column: str, is_probe: bool
    ) -> DataFrame:
        columns = (
            "pivot",
            F.lit(0).cast("long"),
            block,
            F.lit(0),
            node_column,
            node_column,
            F.lit(is_probe),
            F.lit(not is_probe),
        )
        return df.select(*columns).toDF(*_TILE_COLUMNS)

    targets = to_tile_rows(
        join_lookup(pivot_pairs, pivots, ["pivot"]),
        _assign_block("blocks"),
        "node",
        is_probe=False,
    )
    return targets.unionByName(
        to_tile_rows(pivots, _explode_blocks("blocks"), "pivot", is_probe=True)
    )


def _build_remaining_tiles(
    members: DataFrame,
    components: DataFrame,
    nodes: DataFrame,
    config: SimilarityConfig,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Build tiles that compare the nodes outside a bucket's largest component (by bytes) with all of its nodes.

    Every unconnected pair in a bucket has at least one node outside that component. Pivots are skipped
    because they have already been compared with every node in their bucket.
    """
    non_pivots = members.filter(
        (F.col("members") > 2) & (F.col("node") != F.col("pivot"))
    )
    non_pivots = scratch.materialize(_with_group_ids(non_pivots, components))
    mixed_buckets = scratch.materialize(_find_multi_group_buckets(non_pivots, config))
    if not (
        oversized_buckets := mixed_buckets.filter(F.col("probe_blocks") > 1).select(
            "bucket"
        )
    ).isEmpty():
        non_pivots = scratch.materialize(
            _prune_unmatchable_nodes(non_pivots, oversized_buckets, nodes, config)
        )
        mixed_buckets = _find_multi_group_buckets(non_pivots, config)
    candidates = join_lookup(non_pivots, mixed_buckets, ["bucket"])

    def to_tile_rows(
        df: DataFrame, probe_block: Column, target_block: Column, is_target: bool
    ) -> DataFrame:
        tiled = df.withColumn("probe_block", probe_block).withColumn(
            "target_block", target_block
        )
        is_probe = (F.col("group_id") != F.col("heaviest")) & (
            F.col("probe_block") == _assign_block("probe_blocks")
        )
        return tiled.withColumns({"is_probe": is_probe, "is_target": F.lit(is_target)})

    targets = to_tile_rows(
        candidates,
        _explode_blocks("probe_blocks"),
        _assign_block("target_blocks"),
        is_target=True,
    )
    probe_nodes = candidates.filter(F.col("group_id") != F.col("heaviest"))
    probe_replicas = to_tile_rows(
        probe_nodes,
        _assign_block("probe_blocks"),
        _explode_blocks("target_blocks"),
        is_target=False,
    )
    probe_replicas = probe_replicas.filter(
        F.col("target_block") != _assign_block("target_blocks")
    )
    return targets.unionByName(probe_replicas).select(_TILE_COLUMNS)


def _find_multi_group_buckets(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return buckets with several components, with the largest (``heaviest``) and the probe and target block counts."""
    component_sizes = members.groupBy("bucket", "group_id").agg(
        F.sum("size").alias("size")
    )
    largest_component = F.max(F.struct("size", "group_id")).alias("top")
    buckets = component_sizes.groupBy("bucket").agg(
        F.sum("size").alias("all"), largest_component
    )
    return buckets.filter(F.col("all") > F.col("top.size")).select(
        "bucket",
        F.col("top.group_id").alias("heaviest"),
        _blocks(F.col("all") - F.col("top.size"), config).alias("probe_blocks"),
        _blocks(F.col("all"), config).alias("target_blocks"),
    )


def _prune_unmatchable_nodes(
    members: DataFrame,
    oversized_buckets: DataFrame,
    nodes: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Drop nodes from oversized buckets if they share too few slots with all other components in them combined.

    Such a node cannot share enough slots with any single component, so this linear step loses no candidate pair.
    """
    oversized_members = join_lookup(members, oversized_buckets, ["bucket"], "left_semi")
    signatures = (
        oversized_members.select("node", "group_id").distinct().join(nodes, "node")
    )
    slots = signatures.select(
        "node",
        "group_id",
        F.explode(_hash_signature_parts(config.slots, 1)).alias("value"),
    )
    shared_slots = (
        slots.groupBy("value")
        .agg((F.min("group_id") < F.max("group_id")).alias("is_shared"))
        .filter("is_shared")
    )
    match_counts = (
        join_lookup(slots, shared_slots, ["value"], "left_semi").groupBy("node").count()
    )
    matchable_members = oversized_members.join(
        match_counts.filter(F.col("count") >= config.plausible_agreement),
        "node",
        "left_semi",
    )
    return join_lookup(members, oversized_buckets, ["bucket"], "left_anti").unionByName(
        matchable_members
    )


def _verify_candidate_edges(
    tiles: DataFrame,
    docs: DataFrame,
    nodes: DataFrame,
    config: SimilarityConfig,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return verified edges from a ``high`` to a ``low`` component. Only texts with a signature match are fetched."""

    def filter_by_signature(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for tile in iter_key_groups(batches, _TILE_KEYS):
            is_candidate = np.zeros(len(tile), bool)
            for probe, matches in _find_candidate_matches(
                tile, tile["group_id"].to_numpy(), config
            ):
                is_candidate[probe] = is_candidate[matches] = True
            if is_candidate.any():
                yield tile.select(_TILE_COLUMNS).filter(is_candidate).columns

    def with_shingle_bags(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, offsets = hash_shingles(batch["text"], config.shingle_words)
        return batch.drop_columns("text").append_column(
            "bag", to_list_array(rehash_by_occurrence(shingles, offsets), offsets)
        )

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for tile in iter_key_groups(map(with_shingle_bags, batches), _TILE_KEYS):
            yield _find_spanning_edges(tile, config)

    tiles_with_signatures = repartition_and_sort(
        tiles.join(nodes.select("node", "signature"), "node"), _TILE_KEYS
    )
    candidates = scratch.materialize(
        map_batches(tiles_with_signatures, filter_by_signature, _TILE_SCHEMA)
    )
    candidate_nodes = nodes.select("node", "signature", *DIGEST_COLUMNS).join(
        candidates, "node", "left_semi"
    )
    candidate_nodes = scratch.materialize(candidate_nodes)
    texts = docs.select(*text_digest_columns(), sanitize_text())
    texts = prefilter_by_batch_keys(
        texts, candidate_nodes.select(DIGEST_COLUMNS), candidate_nodes.count()
    )
    texts = texts.distinct().join(candidate_nodes, DIGEST_COLUMNS).drop(*DIGEST_COLUMNS)
    return map_texts(
        repartition_and_sort(candidates.join(texts, "node"), _TILE_KEYS),
        verify_tiles,
        "high long, low long",
    )


def _find_candidate_matches(
    tile: pa.RecordBatch, group_ids: np.ndarray, config: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe with the targets in other components whose signatures match in enough slots.

    A pair that also collides in an earlier band is left to that band's bucket. The caller may update
    ``group_ids`` during iteration.
    """
    signatures = (
        to_utf8_bytes(tile["signature"])[0]
        .view(np.uint32)
        .reshape(len(tile), config.slots)
    )
    is_target = tile["is_target"].to_numpy(zero_copy_only=False)
    band = tile["band"][0].as_py()
    for probe in np.flatnonzero(tile["is_probe"].to_numpy(zero_copy_only=False)):
        targets = np.flatnonzero(is_target & (group_ids != group_ids[probe]))
        slot_matches = signatures[targets] == signatures[probe]
        is_similar = (
            slot_matches.sum(axis=1, dtype=np.int16) >= config.plausible_agreement
        )
        if is_similar.any():
            matches_by_band = slot_matches[is_similar].reshape(
                -1, config.bands, config.band_slots
            )
            candidates = targets[is_similar][
                ~matches_by_band[:, :band].all(axis=2).any(axis=1)
            ]
            if len(candidates):
                yield probe, candidates


def _find_spanning_edges(
    tile: pa.RecordBatch, config: SimilarityConfig
) -> list[list[int]]:
    """Check candidate pairs by exact Jaccard similarity, and return one edge for each merge of two components."""
    shingles, offsets = from_list_array(tile["bag"])
    codes, unique_shingles = pd.factorize(shingles)
    sizes = np.diff(offsets)
    in_probe = np.zeros(len(unique_shingles), bool)
    group_ids = tile["group_id"].to_numpy().copy()
    high_ids = []
    low_ids = []
    for probe, candidates in _find_candidate_matches(tile, group_ids, config):
        probe_codes = codes[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_codes] = True
        overlap = row_sums(
            in_probe[codes[concat_ranges(offsets[candidates], sizes[candidates])]],
            lengths_to_offsets(sizes[candidates]),
        )
        in_probe[probe_codes] = False
        matches = candidates[
            overlap / (sizes[candidates] + sizes[probe] - overlap) >= config.threshold
        ]
        if len(matches):
            min_id, *merged_ids = np.unique(
                group_ids[np.append(matches, probe)]
            ).tolist()
            group_ids[np.isin(group_ids, merged_ids)] = min_id
            high_ids += merged_ids
            low_ids += [min_id] * len(merged_ids)
    return [high_ids, low_ids]
