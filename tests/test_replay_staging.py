"""Test that replay splits a stored feed into ordered chunks, avoiding a shuffle where possible."""

import pytest

from tests.support import rows
from tillhouse.schemas import BIGINT, Table
from tillhouse.streaming import replay

POSITIONS_TABLE = Table("positions", {"feed_pos": BIGINT})


@pytest.mark.parametrize(
    ("position", "max_files", "is_sorted"),
    [
        ("id", 1000, False),
        ("xxhash64(id)", 1000, False),
        ("xxhash64(id)", 2, True),
        ("least(id, 300)", 1000, True),
    ],
    ids=["in order", "out of order", "too many files", "one frequent position"],
)
def test_sorts_rows_only_when_chunking_requires_a_shuffle(
    spark, tmp_path, monkeypatch, position, max_files, is_sorted
):
    sort_calls = []
    original_sort = replay.in_sorted_ranges
    monkeypatch.setattr(
        replay,
        "in_sorted_ranges",
        lambda *args: sort_calls.append(args) or original_sort(*args),
    )
    num_partitions = max(spark.sparkContext.defaultParallelism, 4)
    feed_df = spark.range(3000, numPartitions=num_partitions).selectExpr(
        f"{position} AS feed_pos"
    )
    chunk_ids = replay.Replay(
        feed_df, POSITIONS_TABLE, str(tmp_path), "feed_pos", max_files
    ).deliveries()
    chunk_dfs = [
        spark.read.parquet(str(tmp_path / "inbox" / f"1-{chunk_id}"))
        for chunk_id in chunk_ids
    ]
    assert bool(sort_calls) == is_sorted
    assert [row for chunk_df in chunk_dfs for row in sorted(rows(chunk_df))] == sorted(
        rows(feed_df)
    )
    assert all(
        0 < chunk_df.count() <= 1500 and len(chunk_df.inputFiles()) <= max_files
        for chunk_df in chunk_dfs
    )
