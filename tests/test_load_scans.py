"""Tests that a load rescans its staged order lines only when no smaller table has the required data."""

import pytest

from tests.dirty_data import EDGE_CASE_FEED_ROWS, EDGE_CASE_MASTER_ROWS
from tests.support import scans, count_staged_line_scans, write_tables
from tillhouse.jobs.inputs import read_lines, read_products
from tillhouse.plans.loading import LoadPlan, validate_without_enrichment
from tillhouse.schemas import DIMENSIONS, FEED, MASTER_DATA, STAR_TABLES
from tillhouse.sources.scratch import ScratchDirectory
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.loads import plan_load


@pytest.fixture
def odd_dir(tmp_path) -> str:
    return write_tables(
        tmp_path, {FEED: EDGE_CASE_FEED_ROWS, MASTER_DATA: EDGE_CASE_MASTER_ROWS}
    )


def build_load_plan(
    store: TableStore, data_dir: str, scratch: ScratchDirectory
) -> LoadPlan:
    products_df = read_products(store.spark, data_dir)
    lines_df, ordered_products_df = validate_without_enrichment(
        read_lines(store.spark, data_dir), lambda _: products_df, scratch
    )
    return plan_load(store.snapshot(), lines_df, scratch, products=ordered_products_df)


def test_all_dimensions_are_built_in_single_scan(spark, odd_dir):
    with ScratchDirectory(spark) as scratch:
        plan = build_load_plan(TableStore(spark), odd_dir, scratch)
        with scans(spark) as scanned_tables:
            assert [
                plan.new_entries(dimension).count() for dimension in DIMENSIONS
            ] == [3, 2, 3, 3, 4]
    assert count_staged_line_scans(scanned_tables) == 1


def test_missing_dimension_keys_are_detected_in_single_scan(spark, odd_dir):
    with ScratchDirectory(spark) as scratch:
        plan = build_load_plan(TableStore(spark), odd_dir, scratch)
        with scans(spark) as scanned_tables:
            accepted_df = plan.admitted_lines
        assert sorted(line.feed_pos for line in accepted_df.collect()) == [3, 3, 4, 6]
    assert count_staged_line_scans(scanned_tables) == 1
