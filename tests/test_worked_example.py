"""End-to-end tests from raw feed to standard reports, using 17 synthetic transactions and hand-computed results."""

from collections import Counter

import pytest

from tests.support import to_multiset, create_df, rows
from tillhouse.plans import reports
from tillhouse.plans.master import build_product_list
from tillhouse.schemas import (
    CUSTOMER_DIM,
    FACTS,
    MASTER_DATA,
    REJECTS,
    SUPPLIER_DIM,
    TRANSACTIONS,
)
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.loads import load_transactions
from tillhouse.warehouse.publishing import create_table_views
from tillhouse.warehouse.tables import get_star_tables

MASTER_ROWS = [
    ("1", "Drone", "499.99$", 10, "DJI", 1, "Tech Haven"),
    ("2", "Cable", "19.99$", 11, "Acme", 1, "Tech Haven"),
    ("3", "Gimbal", "100$", 12, "DJI", 2, "Gadget Hub"),
    ("4", "Cable", "5.50$", 11, "Bolt", 2, "Gadget Hub"),
    ("4", "Cable", "6.00$", 11, "Bolt", 3, "Outlet"),
    ("5", "Mouse", "$9.99", 13, "Cogs", 2, "Gadget Hub"),
    ("6", "Tripod", "30.00$", 13, "Cogs", 2, "Gadget Hub"),
]
# Order ID, order date, product ID, customer ID, customer name, quantity, and expected sales amount or reject reason.
ORDER_LINES = [
    ("1", "04/20/19 08:46", "1", "100", "Ada", 2, 999),
    ("2", "4/22/19 09:00", "2", "101", "Ben", 100, 1998),
    ("3", "07/07/19", "3", "100", "Ada L", 1, 100),
    ("4", "04/18/20 10:00", "1", "101", "Ben", 1, 499),
    ("5", "12/29/19 10:00", "4", "102", "Ben", 3, 16),
    ("5", "12/29/19 10:00", "6", "103", "Cy", 1, "duplicate_order"),
    ("1", "04/20/19 08:46", "1", "100", "Ada", 2, "duplicate_order"),
    ("6", "02/30/19 10:00", "2", "104", "Di", 1, "bad_date"),
    ("7", "04/19/2019 10:00", "2", "104", "Di", 1, "bad_date"),
    ("8", "2019-04-19", "2", "104", "Di", 1, "bad_date"),
    ("9", "04/19/99 10:00", "2", "105", "Ed", 1, "missing_dimension"),
    ("9", "10/01/19 10:00", "3", "101", "Ben", 1, 100),
    ("10", "01/15/19 10:00", "99", "100", "Ada", 1, "unmatched_product"),
    ("11", "01/15/19 10:00", "5", "100", "Ada", 1, "bad_price"),
    ("x12", "01/15/19 10:00", "2", "100", "Ada", 1, "bad_id"),
    ("13", "01/15/19 10:00", "2", "100", "Ada", None, 0),
    ("14", "02/29/20 10:00", "6", "100", "Ada", 1, 30),
]


@pytest.fixture(scope="module")
def store(spark):
    feed_rows = [
        (position, *line[:5], "Female", line[5])
        for position, line in enumerate(ORDER_LINES)
    ]
    store = TableStore(spark)
    load_transactions(
        store,
        create_df(spark, TRANSACTIONS, feed_rows),
        build_product_list(create_df(spark, MASTER_DATA, MASTER_ROWS)),
    )
    return store


@pytest.fixture(scope="module")
def star(store):
    return get_star_tables(store.snapshot())


def test_each_line_is_loaded_or_rejected(store):
    expected_sales = [
        (int(line[0]), line[-1]) for line in ORDER_LINES if isinstance(line[-1], int)
    ]
    expected_rejects = [
        (position, line[-1])
        for position, line in enumerate(ORDER_LINES)
        if isinstance(line[-1], str)
    ]
    assert to_multiset(
        store.read(FACTS.name).select("order_id", "sales_amount")
    ) == Counter(expected_sales)
    assert to_multiset(
        store.read(REJECTS.name).select("feed_pos", "reject_reason")
    ) == Counter(expected_rejects)


def test_dimensions_keep_first_seen_name_and_include_usable_rejects(star):
    customers = dict(rows(star[CUSTOMER_DIM].drop("gender")))
    assert customers == {100: "Ada", 101: "Ben", 102: "Ben", 103: "Cy", 105: "Ed"}
    assert dict(rows(star[SUPPLIER_DIM])) == {
        10: "DJI",
        11: "Acme",
        12: "DJI",
        13: "Cogs",
    }


def test_supplier_drilldown_groups_by_name_across_years(star):
    assert rows(reports.supplier_sales_drilldown(star)) == [
        ("Acme", 1, 1, 0),
        ("Acme", 2, 4, 1998),
        ("Acme", 4, 12, 16),
        ("Cogs", 1, 2, 30),
        ("DJI", 2, 4, 1498),
        ("DJI", 3, 7, 100),
        ("DJI", 4, 10, 100),
    ]


def test_rollup_sorts_subtotals_after_monthly_rows(star):
    assert rows(reports.product_month_rollup(star, "DJI", 2019)) == [
        ("Drone", 4, 0, 999),
        ("Drone", None, 1, 999),
        ("Gimbal", 7, 0, 100),
        ("Gimbal", 10, 0, 100),
        ("Gimbal", None, 1, 200),
        (None, None, 3, 1199),
    ]


def test_weekend_ranking(star):
    assert rows(reports.top_weekend_products(star, 3)) == [
        ("Drone", 1498),
        ("Gimbal", 100),
        ("Tripod", 30),
    ]


def test_pivot_zero_fills_products_sold_only_in_other_years(star):
    assert rows(reports.product_quarterly_pivot(star, 2019)) == [
        ("Cable", 0, 1998, 0, 16, 2014),
        ("Drone", 0, 999, 0, 0, 999),
        ("Gimbal", 0, 0, 100, 100, 200),
        ("Tripod", 0, 0, 0, 0, 0),
    ]


def test_detects_supplier_name_with_multiple_ids(star):
    assert rows(reports.supplier_name_anomalies(star[SUPPLIER_DIM])) == [("DJI", 2)]


def test_store_totals_and_slice(star):
    expected_totals = [(1, 1, 1498), (1, 2, 1998), (2, 3, 200), (2, 4, 16), (2, 6, 30)]
    assert sorted(rows(reports.store_product_sales(star[FACTS]))) == expected_totals
    assert rows(reports.store_monthly_slice(star, "Tech Haven")) == [
        (1, 4, 1498),
        (2, 1, 0),
        (2, 4, 1998),
    ]


def test_supplier_monthly_performance_groups_by_year_and_month(star):
    monthly_df = reports.supplier_monthly_performance(star).filter("supplier_id = 10")
    assert sorted(rows(monthly_df)) == [(10, 4, 499), (10, 4, 999)]


def test_top_customers_distinguishes_customers_with_same_name(star):
    expected = [(101, "Ben", 2, 2098), (100, "Ada", 3, 1099), (102, "Ben", 1, 16)]
    assert rows(reports.top_customers(star, 2019, 5)) == expected


def test_customer_monthly_sales_are_sorted_by_columns_not_in_output(star):
    assert rows(reports.customer_store_monthly_sales(star).drop("store_name")) == [
        (1, "Ada", 1, 0),
        (1, "Ada", 4, 999),
        (1, "Ben", 4, 1998),
        (1, "Ben", 4, 499),
        (2, "Ada", 2, 30),
        (2, "Ada", 7, 100),
        (2, "Ben", 10, 100),
        (2, "Ben", 12, 16),
    ]


def test_sql_can_use_camel_case_names(spark, star):
    create_table_views(star, camel_case=True)
    query = """
        SELECT Year, SUM(Sales), COUNT(DISTINCT ProductID)
        FROM Transactions_Fact JOIN TIME_DIM ON OrderDate = Date_ GROUP BY Year ORDER BY Year"""
    assert rows(spark.sql(query)) == [(2019, 3213, 4), (2020, 529, 2)]
