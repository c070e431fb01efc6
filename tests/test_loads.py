"""Tests that batch loads produce the same tables as the row-by-row reference implementation."""

from collections import Counter

import pytest

from tests.dirty_data import generate_dirty_tables
from tests.row_by_row import RowByRowWarehouse
from tests.support import to_multiset, create_df, rows
from tillhouse.operators import keys
from tillhouse.plans.cleaning import assign_feed_positions, filter_order_range
from tillhouse.plans.master import conform_master, build_product_list
from tillhouse.schemas import FACTS, FEED, MASTER_DATA, ORDER_LINES
from tillhouse.sources.datasets import read_feed, read_master
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.loads import (
    MASTER_DATA_REJECT_REASONS,
    load_in_pages,
    load_transactions,
    retry_rejects,
)
from tillhouse.warehouse.maintenance import get_or_create_working_copy
from tillhouse.warehouse.products import assign_supplier_ids


@pytest.fixture
def store(spark):
    return TableStore(spark)


@pytest.fixture
def products(spark, dirty_dir):
    return build_product_list(read_master(spark, dirty_dir))


@pytest.mark.parametrize("seed", [1, 2])
def test_initial_load(spark, store, seed):
    tables = generate_dirty_tables(seed)
    feed, master = tables[FEED], tables[MASTER_DATA]
    products_df = build_product_list(create_df(spark, MASTER_DATA, master))
    load_transactions(store, create_df(spark, FEED, feed).repartition(5), products_df)
    RowByRowWarehouse().load(feed, master).assert_stored_in(store)


def test_paged_load_ingests_new_rows_incrementally(
    spark, store, dirty, dirty_dir, products
):
    feed_df = read_feed(spark, dirty_dir)
    load_in_pages(store, feed_df.filter("feed_pos < 700"), products, page_length=2000)
    assert store.snapshot().version == 2, "one page below position 0 and one above"
    load_in_pages(store, feed_df, products, page_length=2000)
    load_in_pages(store, feed_df, products, page_length=2000)
    assert store.snapshot().version == 3
    RowByRowWarehouse().load(dirty[FEED], dirty[MASTER_DATA]).assert_stored_in(store)


def test_retry_keeps_only_rejects_that_are_still_invalid(
    spark, store, dirty, dirty_dir, products
):
    corrected_master = [
        (str(product_id), "Cable", "2.50$", 1, "Acme", 1, "Depot")
        for product_id in range(44)
    ]
    load_transactions(store, read_feed(spark, dirty_dir), products)
    outcomes_df = retry_rejects(
        store, build_product_list(create_df(spark, MASTER_DATA, corrected_master))
    )

    expected = RowByRowWarehouse().load(dirty[FEED], dirty[MASTER_DATA])
    retried_rows = [
        (row[0], None, *row[1:-1])
        for row in expected.rejects
        if row[-1] in MASTER_DATA_REJECT_REASONS
    ]
    expected.rejects = [
        row for row in expected.rejects if row[-1] not in MASTER_DATA_REJECT_REASONS
    ]
    expected.load(retried_rows, corrected_master).assert_stored_in(store)
    assert (
        0
        < outcomes_df.filter("outcome = 'loaded'").count()
        < outcomes_df.count()
        == len(retried_rows)
    )


def test_supplier_surrogate_keys_are_stable_across_runs(spark, store, dirty_dir):
    master_df = read_master(spark, dirty_dir)
    new_supplier_df = create_df(
        spark, MASTER_DATA, [("1", "Cable", "1$", 1, "Newcomer", 1, "Depot")]
    )
    get_or_create_working_copy(spark, dirty_dir, store.location)
    with store.transaction() as transaction:
        mapping = to_multiset(
            assign_supplier_ids(transaction, conform_master(master_df))
        )
        updated_mapping_df = assign_supplier_ids(
            transaction, conform_master(master_df.union(new_supplier_df))
        )
    assert to_multiset(updated_mapping_df) == mapping + Counter(
        [(1, "Newcomer", max(row[-1] for row in mapping) + 1)]
    )


def test_feed_positions_are_assigned_by_order_id(spark):
    lines = [
        (order_id, None, None, None, None, None, 1)
        for order_id in ("10", "9", "n/a", "9", "002")
    ]
    numbered_df = assign_feed_positions(create_df(spark, ORDER_LINES, lines)).select(
        "feed_pos", "order_id"
    )
    assert dict(rows(numbered_df)) == {1: "n/a", 2: "002", 3: "9", 4: "9", 5: "10"}


def test_adjacent_order_ranges_have_no_gaps_or_overlaps(spark, dirty_dir):
    feed_df = read_feed(spark, dirty_dir)
    rows_per_range = [
        to_multiset(filter_order_range(feed_df, start, start + 100))
        for start in range(-100, 400, 100)
    ]
    assert sum(rows_per_range, Counter()) == to_multiset(
        filter_order_range(feed_df, -100, 400)
    )
