"""Test tree-based nearest neighbour search against brute force for recall, exact scores and tie-breaking."""

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, rows
from tillhouse.llm import queries
from tillhouse.llm.neighbours import (
    build_index,
    calibrate_leaf_visits,
    find_nearest_neighbours,
    search_index,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(records: list[tuple], query_ids: list[int], k: int) -> list[tuple]:
    ids = np.array([vec_id for vec_id, _ in records])
    vectors = np.array([vector for _, vector in records], float)
    neighbours = []
    for query_id in query_ids:
        scores = np.cumsum(vectors * dict(records)[query_id], axis=1)[:, -1]
        top_indices = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        neighbours += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_indices, 1)
        ]
    return neighbours


def compute_recall(actual: list[tuple], expected: list[tuple]) -> float:
    assert len(actual) == len(expected)
    return len(
        {(row[0], *row[2:4]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def test_clustered_vectors_need_few_leaf_visits_and_exhaustive_search_is_exact(spark):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(40, 16))[rng.integers(40, size=3000)]
        + rng.normal(size=(3000, 16)) / 4
    )
    vectors *= rng.uniform(0.5, 2, (3000, 1))
    vectors[::3] = vectors[0]
    records = list(enumerate(vectors.tolist()))
    vectors_df = create_df(spark, VECTORS_SCHEMA, records)
    query_df = vectors_df.filter("vec_id % 10 = 0")
    expected = brute_force_knn(records, list(range(0, 3000, 10)), 10)
    index = build_index(vectors_df, sample_rows=1500, leaf_rows=16, shard_rows=300)
    num_leaves = np.count_nonzero(np.diff(index.leaf_bounds))
    assert max(size for _, size in rows(index.rows.groupBy("shard").count())) < 400

    leaf_visits = calibrate_leaf_visits(
        index, query_df, 10, 0.95, sample_queries=100
    ).leaf_visits
    assert leaf_visits < num_leaves / 4
    assert (
        compute_recall(rows(search_index(index, query_df, 10, leaf_visits)), expected)
        >= 0.9
    )
    assert (
        sorted(rows(search_index(index, query_df, 10, 10 * num_leaves).drop("leaf")))
        == expected
    )


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_records = [
        (0, [1.0, 2.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (-4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = with_conflicting_columns(
        create_df(
            spark,
            VECTORS_SCHEMA,
            [*valid_records, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])],
        ),
        "leaf",
    )
    assert sorted(
        rows(find_nearest_neighbours(vectors_df, vectors_df, 20))
    ) == brute_force_knn(valid_records, [-4, 0, 2, 3], 20)


@pytest.mark.parametrize("records", [[], [(1, [1.0])], [(0, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, records):
    vectors_df = create_df(spark, VECTORS_SCHEMA, records)
    assert (
        rows(find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id = 0"), 5))
        == []
    )


def test_job_recall(spark, sample_dir):
    records = rows(
        queries.read_table(spark, sample_dir, "embeddings").select(
            "vec_id", "embedding"
        )
    )
    expected = brute_force_knn(
        records, [vec_id for vec_id, _ in records if vec_id % 20 == 0], 20
    )
    assert (
        compute_recall(rows(queries.embedding_neighbours(spark, sample_dir)), expected)
        >= 0.9
    )
