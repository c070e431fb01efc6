"""Approximate nearest neighbour search by inner product, using a k-means tree with calibrated recall.

The tree is fitted on a sample and broadcast. All vectors are partitioned by leaf into shards of bounded
size. Each query traverses the tree in best-bin-first order and is routed only to the shards of the leaves
it visits. The number of leaf visits is increased until a sample of the queries reaches the target recall.
"""

from collections.abc import Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    concat_ranges,
    run_offsets,
    to_list_array,
)
from tillhouse.llm.kmeans_tree import KMeansTree
from tillhouse.llm.tasks import repartition_and_sort, map_batches
from tillhouse.sources.scratch import ScratchDirectory, materialize

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_QUERIES_PER_BLOCK = 128
_MIN_SAMPLE_ROWS_PER_LEAF = 8
_LEAF_VISIT_GROWTH_FACTOR = 1.2


class VectorIndex(NamedTuple):
    """Indexed vectors with their ``leaf`` and ``shard``. ``leaf_bounds`` holds the offsets of each leaf's slot range."""

    rows: DataFrame
    tree: Broadcast
    leaf_bounds: np.ndarray
    shard_rows: int


class Calibration(NamedTuple):
    """The number of leaves to visit per query, and the resulting recall measured against brute force."""

    leaf_visits: int
    recall: float


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, target_recall: float = 0.95
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and the exact ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ties are broken by the smaller
    id, and a query never matches its own id. A row is skipped if its id is null, or if its vector is null,
    all zeros, not of the most common dimension or has a null or non-finite component. Duplicate vector rows
    are returned once per occurrence, while queries are deduplicated by id. An empty input returns no rows.
    """
    index = build_index(vectors)
    if index is None:
        return vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    queries = _usable(queries).filter(
        F.size("embedding") == index.tree.value.centres.shape[1]
    )
    queries = materialize(
        queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )
    return search_index(
        index,
        queries,
        k,
        calibrate_leaf_visits(index, queries, k, target_recall).leaf_visits,
    ).drop("leaf")


def build_index(
    vectors: DataFrame,
    sample_rows: int = 32_768,
    leaf_rows: int = 48,
    branching_factor: int = 16,
    shard_rows: int = 8192,
) -> VectorIndex | None:
    """Index all valid vectors, or return None if there are none.

    The tree is fitted on at most ``sample_rows`` vectors, sampled by hash, which also bounds its size.
    A leaf larger than ``shard_rows``, such as one holding a heavily duplicated vector, is split across shards.
    """
    vectors = _usable(vectors)
    dim_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    if (
        most_common_dim := dim_counts.orderBy(F.desc("count"), "length").first()
    ) is None:
        return None
    vectors = vectors.filter(F.size("embedding") == most_common_dim["length"])
    hash_bucket = F.pmod(
        F.xxhash64("vec_id", "embedding"), F.lit(most_common_dim["count"])
    )
    sample = (
        vectors.filter(hash_bucket < sample_rows)
        .limit(sample_rows)
        .toArrow()
        .sort_by("vec_id")
    )
    sample = _to_matrix(
        (sample if len(sample) else vectors.limit(1).toArrow())[
            "embedding"
        ].combine_chunks()
    )
    sample_leaf_rows = max(
        leaf_rows * len(sample) / most_common_dim["count"], _MIN_SAMPLE_ROWS_PER_LEAF
    )
    tree = vectors.sparkSession.sparkContext.broadcast(
        KMeansTree.fit(sample, sample_leaf_rows, branching_factor)
    )

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [*batch.columns, tree.value.leaves_of(_to_matrix(batch["embedding"]))]

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            leaves = batch["leaf"].to_numpy()
            slots = (
                leaf_offsets[leaves]
                + batch["draw"].to_numpy() % np.diff(leaf_offsets)[leaves]
            )
            yield [*batch.columns[:-1], slots // shard_rows]

    schema = "vec_id long, embedding array<double>, leaf long"
    with ScratchDirectory(vectors.sparkSession) as scratch:
        with_leaves = map_batches(vectors, assign_leaves, schema).withColumn(
            "draw", F.xxhash64(F.monotonically_increasing_id())
        )
        with_leaves = scratch.materialize(with_leaves)
        leaf_counts = with_leaves.groupBy("leaf").count().toArrow()
        leaf_sizes = np.zeros(len(tree.value.centres), np.int64)
        leaf_sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
        leaf_offsets = lengths_to_offsets(leaf_sizes)
        indexed_vectors = materialize(
            map_batches(with_leaves, assign_shards, f"{schema}, shard long")
        )
    return VectorIndex(indexed_vectors, tree, leaf_offsets, shard_rows)


def calibrate_leaf_visits(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float,
    sample_queries: int = 256,
) -> Calibration:
    """Increase leaf visits until the mean recall, minus one standard error, reaches ``target_recall``.

    Recall is measured on at most ``sample_queries`` queries. Their ground truth comes from one brute-force
    pass over the whole index.
    """
    sample = queries.orderBy(F.xxhash64("vec_id")).limit(sample_queries).toArrow()
    if not len(sample):
        return Calibration(1, 1.0)
    query_ids = sample["vec_id"].to_numpy()
    query_vectors = _to_matrix(sample["embedding"].combine_chunks())

    def brute_force_search(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield _Shard.of([batch]).best(query_ids, query_vectors, k)

    ground_truth = _top_k_per_query(
        map_batches(index.rows, brute_force_search, _Shard.FOUND), k
    ).toArrow()
    truth_query_ids = ground_truth["query_id"].to_numpy()
    truth_leaves = ground_truth["leaf"].to_numpy()
    required_visits = []
    for query_id, vector in zip(query_ids, query_vectors, strict=True):
        leaf_ranks = {
            leaf: rank
            for rank, leaf in enumerate(index.tree.value.best_bins(vector), 1)
        }
        required_visits.append(
            np.array(
                [leaf_ranks[leaf] for leaf in truth_leaves[truth_query_ids == query_id]]
                or [1]
            )
        )
    leaf_visits = 1
    while True:
        recalls = np.array(
            [(required <= leaf_visits).mean() for required in required_visits]
        )
        if recalls.mean() - recalls.std() / np.sqrt(len(recalls)) >= min(
            target_recall, 1
        ):
            return Calibration(leaf_visits, float(recalls.mean()))
        leaf_visits = int(np.ceil(leaf_visits * _LEAF_VISIT_GROWTH_FACTOR))


def search_index(
    index: VectorIndex, queries: DataFrame, k: int, leaf_visits: int
) -> DataFrame:
    """Search ``leaf_visits`` leaves per query, or more if needed to cover ``k`` rows besides the query itself."""
    tree = index.tree
    leaf_offsets = index.leaf_bounds
    shard_rows = index.shard_rows

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        leaf_sizes = np.diff(leaf_offsets)
        for batch in batches:
            for row_idx, vector in enumerate(_to_matrix(batch["embedding"])):
                ranked_leaves = tree.value.best_bins(vector)
                leaves = list(islice(ranked_leaves, leaf_visits))
                while (
                    leaf_sizes[leaves].sum() <= k
                    and (leaf := next(ranked_leaves, None)) is not None
                ):
                    leaves.append(leaf)
                leaves = np.sort(leaves)
                leaves = leaves[leaf_sizes[leaves] > 0]
                first_shard = leaf_offsets[leaves] // shard_rows
                last_shard = (leaf_offsets[leaves + 1] - 1) // shard_rows
                shard_ids = concat_ranges(first_shard, last_shard - first_shard + 1)
                offsets = run_offsets(shard_ids)
                query_columns = batch.take(np.full(len(offsets) - 1, row_idx)).columns
                yield [
                    *query_columns,
                    shard_ids[offsets[:-1]],
                    to_list_array(
                        np.repeat(leaves, last_shard - first_shard + 1), offsets
                    ),
                ]

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Buffer each shard's vectors, which are sorted first, then stream any number of queries against them."""
        vector_batches = []
        current_shard_id = None
        shard = None
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            is_query = batch["is_query"].to_numpy(zero_copy_only=False)
            for start, stop in pairwise(run_offsets(shard_ids, is_query)):
                if shard_ids[start] != current_shard_id:
                    vector_batches = []
                    current_shard_id = shard_ids[start]
                    shard = None
                if not is_query[start]:
                    vector_batches.append(batch[start:stop])
                elif vector_batches:
                    shard = shard or _Shard.of(vector_batches)
                    for block_start in range(start, stop, _QUERIES_PER_BLOCK):
                        block = batch[
                            block_start : min(block_start + _QUERIES_PER_BLOCK, stop)
                        ]
                        yield shard.best(
                            block["vec_id"].to_numpy(),
                            _to_matrix(block["embedding"]),
                            k,
                            block["leaves"],
                        )

    schema = "vec_id long, embedding array<double>, shard long, leaves array<int>"
    # Tree traversal is expensive per input byte, so set the partition count explicitly to stop AQE from coalescing.
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    queries = queries.select("vec_id", "embedding").repartition(
        num_partitions, "vec_id"
    )
    probes = map_batches(queries, route_queries, schema).withColumn(
        "is_query", F.lit(True)
    )
    combined = index.rows.withColumn("is_query", F.lit(False)).unionByName(
        probes, allowMissingColumns=True
    )
    return _top_k_per_query(
        map_batches(
            repartition_and_sort(combined, ["shard"], "is_query"),
            search_shards,
            _Shard.FOUND,
        ),
        k,
    )


class _Shard(NamedTuple):
    """Indexed vectors in memory, sorted by leaf."""

    ids: np.ndarray
    leaves: np.ndarray
    vectors: np.ndarray

    FOUND = "query_id long, vec_id long, score double, leaf long"

    @classmethod
    def of(cls, batches: list[pa.RecordBatch]) -> "_Shard":
        rows = pa.concat_batches(batches).sort_by("leaf")
        return cls(
            rows["vec_id"].to_numpy(),
            rows["leaf"].to_numpy(),
            _to_matrix(rows["embedding"]),
        )

    def best(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        leaves: pa.Array | None = None,
    ) -> list:
        """Return the ``FOUND`` columns for each query's top ``k`` vectors in its ``leaves`` (all leaves by default)."""
        approx_scores = (
            queries @ self.vectors.T
            if leaves is None
            else self._scores_in_leaves(queries, leaves)
        )
        approx_scores[query_ids[:, None] == self.ids] = -np.inf
        kth_score = np.partition(approx_scores, -min(k, len(self.ids)), axis=1)[
            :, -min(k, len(self.ids))
        ]
        # Matrix product rounding varies by position, so keep near ties and rescore candidates in a fixed summation order.
        tolerance = (
            1e-12
            * np.linalg.norm(queries, axis=1)
            * np.linalg.norm(self.vectors, axis=1).max()
        )
        query_idx, vector_idx = np.nonzero(
            (approx_scores >= (kth_score - tolerance)[:, None])
            & (approx_scores > -np.inf)
        )
        scores = np.zeros(len(vector_idx))
        for query_column, vector_column in zip(queries.T, self.vectors.T, strict=True):
            scores += query_column[query_idx] * vector_column[vector_idx]
        order = np.lexsort((self.ids[vector_idx], -scores, query_idx))
        order = order[concat_ranges(0, np.diff(run_offsets(query_idx))) < k]
        return [
            query_ids[query_idx[order]],
            self.ids[vector_idx[order]],
            scores[order],
            self.leaves[vector_idx[order]],
        ]

    def _scores_in_leaves(self, queries: np.ndarray, leaves: pa.Array) -> np.ndarray:
        leaf_ids, offsets = from_list_array(leaves)
        order = np.argsort(leaf_ids)
        leaf_ids = leaf_ids[order]
        query_idx = np.searchsorted(offsets, order, "right") - 1
        scores = np.full((len(queries), len(self.ids)), -np.inf)
        for start, stop in pairwise(run_offsets(leaf_ids)):
            leaf_slice = slice(
                *np.searchsorted(self.leaves, [leaf_ids[start], leaf_ids[start] + 1])
            )
            scores[query_idx[start:stop], leaf_slice] = (
                queries[query_idx[start:stop]] @ self.vectors[leaf_slice].T
            )
        return scores


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "leaf"
    ).filter(F.col("rank") <= k)


def _usable(df: DataFrame) -> DataFrame:
    df = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    return df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
