"""Tests for maintenance jobs: reruns on the same target and the files they write."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.support import to_multiset, rows, settings, to_tuples
from tillhouse.jobs import upkeep
from tillhouse.schemas import FACTS, STAR_TABLES
from tillhouse.sources.store import TableStore


def test_each_export_writes_a_complete_new_version(spark, dirty, dirty_dir, tmp_path):
    for version in ("v1", "v2"):
        upkeep.write_warehouse(spark, dirty_dir, str(tmp_path))
        assert (tmp_path / version / "_SUCCESS").exists()
        for table in STAR_TABLES:
            assert Counter(
                to_tuples(pq.read_table(tmp_path / version / f"{table.name}.parquet"))
            ) == Counter(dirty[table])


def test_reset_leaves_no_rows_on_disk(spark, dirty_dir, tmp_path):
    upkeep.create_star_schema(spark, dirty_dir, str(tmp_path))
    assert [
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
    ] == [0] * len(STAR_TABLES)


def test_compaction_enables_data_skipping_by_year(spark, sample_dir, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        upkeep.compact_warehouse(spark, sample_dir, str(tmp_path))
    column_index = FACTS.columns.index("order_date")
    files = (tmp_path / FACTS.name).rglob("*.parquet")
    date_stats = [
        pq.read_metadata(path).row_group(0).column(column_index).statistics
        for path in files
    ]
    assert (
        0
        < sum(stats.min.year <= 2017 <= stats.max.year for stats in date_stats)
        < len(date_stats) / 2
    )


def test_dimension_repair_is_idempotent(spark, dirty_dir):
    store = TableStore(spark)
    first_run_df = upkeep.repair_missing_dimensions(spark, dirty_dir, store.location)
    assert not first_run_df.filter("repaired").isEmpty()
    assert to_multiset(
        upkeep.repair_missing_dimensions(spark, dirty_dir, store.location)
    ) == to_multiset(first_run_df.filter("NOT repaired"))
