"""Test loading multiple warehouses from a single pass over the feed."""

import pytest

from tests.dirty_data import (
    EDGE_CASE_FEED_ROWS,
    EDGE_CASE_MASTER_ROWS,
    generate_dirty_tables,
)
from tests.row_by_row import RowByRowWarehouse
from tests.support import create_df, scans, count_staged_line_scans
from tillhouse.jobs import upkeep
from tillhouse.plans.master import build_product_list
from tillhouse.schemas import FEED, MASTER_DATA
from tillhouse.sources.scratch import ScratchDirectory
from tillhouse.sources.store import TableStore
from tillhouse.warehouse import loads
from tillhouse.warehouse.maintenance import (
    create_empty_warehouse,
    get_or_create_working_copy,
)


def test_each_warehouse_matches_an_independent_load(spark, dirty):
    master_rows_by_store = {
        TableStore(spark): dirty[MASTER_DATA],
        TableStore(spark): generate_dirty_tables(seed=3)[MASTER_DATA][::2],
    }
    products_by_store = {
        store: build_product_list(create_df(spark, MASTER_DATA, master_rows))
        for store, master_rows in master_rows_by_store.items()
    }
    loads.load_into_stores(products_by_store, create_df(spark, FEED, dirty[FEED]))
    for store, master_rows in master_rows_by_store.items():
        RowByRowWarehouse().load(dirty[FEED], master_rows).assert_stored_in(store)


def test_warehouse_diff_materializes_lines_once(spark, dirty_dir, monkeypatch):
    column_lists = []
    original_materialize = ScratchDirectory.materialize

    def spy_materialize(scratch, df, **options):
        column_lists.append(df.columns)
        return original_materialize(scratch, df, **options)

    monkeypatch.setattr(ScratchDirectory, "materialize", spy_materialize)
    upkeep.diff_rebuilt_warehouse(spark, dirty_dir)
    assert sum("order_date_raw" in columns for columns in column_lists) == 1


def test_warehouse_diff_scans_staged_lines_six_times_per_load(spark, dirty_dir):
    with scans(spark) as scanned_tables:
        upkeep.diff_rebuilt_warehouse(spark, dirty_dir)
    # Three scans find dimension keys, invalid rows and first orders; three more write customers, facts and rejects.
    assert count_staged_line_scans(scanned_tables) == 2 * 6


@pytest.mark.parametrize("feed", [EDGE_CASE_FEED_ROWS, []], ids=["odd rows", "no rows"])
@pytest.mark.parametrize("into_empty", [True, False])
def test_empty_and_populated_warehouses_handle_nulls_duplicates_and_invalid_rows(
    spark, dirty, dirty_dir, feed, into_empty
):
    empty_store = create_empty_warehouse(spark, None)
    other_store, existing_tables = (
        (TableStore(spark), None)
        if into_empty
        else (get_or_create_working_copy(spark, dirty_dir, None), dirty)
    )
    master_rows_by_store = {
        empty_store: EDGE_CASE_MASTER_ROWS,
        other_store: EDGE_CASE_MASTER_ROWS[1:],
    }
    products_by_store = {
        store: build_product_list(create_df(spark, MASTER_DATA, master_rows))
        for store, master_rows in master_rows_by_store.items()
    }
    loads.load_into_stores(
        products_by_store, create_df(spark, FEED, feed), into_empty=into_empty
    )
    RowByRowWarehouse().load(feed, master_rows_by_store[empty_store]).assert_stored_in(
        empty_store
    )
    RowByRowWarehouse(existing_tables).load(
        feed, master_rows_by_store[other_store]
    ).assert_stored_in(other_store)
