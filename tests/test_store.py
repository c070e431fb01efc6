"""Test table store commits and table maintenance."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, rows
from tillhouse.jobs import master_data, reporting
from tillhouse.plans import reports
from tillhouse.plans.master import build_change_log, build_product_list
from tillhouse.schemas import FACTS, STAR_TABLES
from tillhouse.sources.datasets import read_master, read_master_changes
from tillhouse.sources.scratch import (
    ScratchDirectory,
    new_scratch_path,
    get_checkpoint_dir,
)
from tillhouse.sources.store import TableStore
from tillhouse.warehouse import products, publishing
from tillhouse.warehouse.inspection import get_row_counts
from tillhouse.warehouse.maintenance import (
    compact_tables,
    create_star,
    compact_recent_parts,
    get_or_create_working_copy,
)
from tillhouse.warehouse.tables import insert_new_keys, get_star_tables


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


@pytest.fixture
def warehouse(spark, store, dirty_dir):
    return get_or_create_working_copy(spark, dirty_dir, store.location)


def append_more_facts(warehouse):
    with warehouse.transaction() as transaction:
        facts_df = transaction.read(FACTS.name)
        transaction.append(
            FACTS.name,
            facts_df.withColumn(
                "order_id", F.col("order_id") + 10**transaction.version * 1000
            ),
        )


def get_table_row_counts(store) -> dict:
    return dict(rows(get_row_counts(get_star_tables(store.snapshot()))))


def test_writes_become_visible_atomically_on_commit(spark, store):
    with store.transaction() as transaction:
        transaction.append("a", spark.range(2))
        transaction.append("b", transaction.read("a"))
        assert not TableStore(spark, store.location).snapshot().tables
    assert TableStore(spark, store.location).read("b").count() == 2


def test_failed_transaction_leaves_only_orphan_files(spark, store):
    with store.transaction() as transaction:
        transaction.append("a", spark.range(2))
    with pytest.raises(
        ValueError, match="holds struct<id:bigint>"
    ), store.transaction() as transaction:
        transaction.append("a", spark.range(3))
        transaction.append("a", spark.range(3).toDF("other"))
    assert store.read("a").count() == 2
    assert store.unlisted_parts() == transaction.parts("a")[1:]


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, store):
    with store.transaction() as transaction:
        transaction.replace("a", spark.range(2))
    original_df = store.read("a")
    with store.transaction() as transaction:
        transaction.replace("a", spark.range(5))
    assert (
        original_df.count(),
        store.read("a").count(),
        store.snapshot(1).read("a").count(),
    ) == (2, 5, 2)


def test_copied_store_reads_its_own_files(spark, tmp_path):
    with TableStore(spark, str(tmp_path / "original")).transaction() as transaction:
        transaction.append("a", spark.range(2))
    shutil.copytree(tmp_path / "original", tmp_path / "backup")
    backup_df = TableStore(spark, str(tmp_path / "backup")).read("a")
    assert backup_df.count() == 2 and all(
        "/backup/" in path for path in backup_df.inputFiles()
    )


def test_concurrent_writer_cannot_overwrite_a_commit(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as stale_transaction:
        stale_transaction.marks["writer"] = 1
        with TableStore(spark, store.location).transaction() as concurrent_transaction:
            concurrent_transaction.marks["writer"] = 2
    assert store.snapshot().marks == {"writer": 2}


def test_snapshot_defaults_to_latest_version(spark, store):
    for version in range(1, 20):
        with store.transaction() as transaction:
            transaction.marks["count"] = version
        assert TableStore(spark, store.location).snapshot().marks == {"count": version}


def test_insert_new_keys_is_idempotent_for_any_key_type(spark, store):
    incoming_df = spark.sql(
        "VALUES ('a', 2), ('a', 1), ('b', 3), (NULL, 4) AS t (code, position)"
    )
    with store.transaction() as transaction:
        insert_new_keys(
            transaction,
            "codes",
            incoming_df.filter("position = 2"),
            "code",
            ["position"],
        )
        inserted_rows = [
            rows(
                insert_new_keys(transaction, "codes", incoming_df, "code", ["position"])
            )
            for _ in range(2)
        ]
    assert inserted_rows == [[("b", 3)], []]
    assert sorted(rows(store.read("codes"))) == [("a", 2), ("b", 3)]


def test_create_star_preserves_rows_unless_reset(warehouse, dirty, dirty_dir):
    create_star(warehouse)
    assert get_table_row_counts(warehouse) == {
        table.name: len(dirty[table]) for table in STAR_TABLES
    }
    original_checkpoint = warehouse.checkpoint_location("load")
    create_star(warehouse, reset=True)
    assert get_table_row_counts(warehouse) == {table.name: 0 for table in STAR_TABLES}
    assert warehouse.checkpoint_location("load") != original_checkpoint
    assert len(list(Path(dirty_dir).iterdir())) == len(dirty)


def test_compaction_merges_parts_and_preserves_rows(warehouse):
    append_more_facts(warehouse)
    rows_before = to_multiset(warehouse.read(FACTS.name))
    compact_tables(warehouse)
    assert len(warehouse.snapshot().parts(FACTS.name)) == 1
    assert to_multiset(warehouse.read(FACTS.name)) == rows_before


def test_small_appends_are_compacted_without_rewriting_base_part(spark, store):
    with store.transaction() as transaction:
        transaction.replace("a", spark.range(10, 100_000))
    (base_part,) = transaction.parts("a")
    for i in range(10):
        with store.transaction() as transaction:
            transaction.append("a", spark.range(i, i + 1))
            compact_recent_parts(transaction, max_parts=4)
        assert len(transaction.parts("a")) <= 4
    assert transaction.parts("a")[0] == base_part
    assert to_multiset(store.read("a")) == to_multiset(spark.range(100_000))


def test_store_analysis_counts_each_load_once(warehouse):
    def refresh_and_assert_totals():
        totals_df = publishing.update_store_analysis(warehouse)
        assert to_multiset(totals_df) == to_multiset(
            reports.store_product_sales(warehouse.read(FACTS.name))
        )

    refresh_and_assert_totals()
    append_more_facts(warehouse)
    refresh_and_assert_totals()
    version = warehouse.snapshot().version
    refresh_and_assert_totals()
    assert warehouse.snapshot().version == version
    append_more_facts(warehouse)
    compact_tables(warehouse)
    refresh_and_assert_totals()


def test_merge_handles_out_of_order_and_duplicate_changes(spark, store, dirty_dir):
    change_log_df = build_change_log(read_master_changes(spark, dirty_dir))
    products.init_product_table(
        store, build_product_list(read_master(spark, dirty_dir))
    )
    for batch_filter in ("change_id > 50", "change_id < 90"):
        products.merge_changes(store, change_log_df.filter(batch_filter))
    expected_df = master_data.merge_master_changes(spark, dirty_dir)
    assert to_multiset(
        products.read_current_products(store).select(expected_df.columns)
    ) == to_multiset(expected_df)


def test_republishing_replaces_reports_and_views(spark, warehouse):
    first_run = to_multiset(
        reporting.publish_reports(spark, warehouse.location, warehouse.location)
    )
    second_run = to_multiset(
        reporting.publish_reports(spark, warehouse.location, warehouse.location, n=2)
    )
    assert {report for report, _, _ in first_run - second_run} == {
        "top_customers",
        "top_weekend_products",
    }
    assert warehouse.read("top_customers").count() == 2
    assert to_multiset(spark.table("storeanalysis_mv")) == to_multiset(
        warehouse.read("storeanalysis_table")
    )
    assert to_multiset(spark.table("supplier_performance_mv")) == to_multiset(
        warehouse.read("supplier_monthly_performance")
    )
    assert to_multiset(spark.table("customer_store_sales_mv")) == to_multiset(
        warehouse.read("customer_store_monthly_sales")
    )


def test_scratch_dir_is_created_under_checkpoint_dir_and_cleanup_preserves_siblings(
    spark,
):
    sibling_dir = Path(new_scratch_path(spark, "neighbour"))
    sibling_dir.mkdir()
    with ScratchDirectory(spark) as scratch:
        scratch.materialize(spark.range(1))
        scratch_dir = Path(scratch.uri.removeprefix("file:"))
        assert scratch_dir.exists() and scratch_dir.parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert sibling_dir.exists() and not scratch_dir.exists()


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_local_session_creates_checkpoint_dir_when_unset():
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    local_session = SimpleNamespace(conf={}, sparkContext=spark_context)
    assert Path(get_checkpoint_dir(local_session)).is_dir()
    assert get_checkpoint_dir(local_session) == checkpoint_dirs[1]
