"""Tests that sketch-based estimates stay within their documented error bounds."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.row_by_row import to_id
from tests.support import rows, run_duckdb_sql, to_tuples
from tillhouse.jobs import analytics, audits, streams


@pytest.fixture(params=["dirty_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_customers(spark, data_dir):
    query = """
        SELECT store_id, y, m, grouping(store_id, y, m), count(*), count(DISTINCT customer_id)
        FROM (SELECT *, year(order_date) AS y, month(order_date) AS m FROM transactions_fact)
        GROUP BY ROLLUP (store_id, y, m)"""
    exact = {row[:-1]: row[-1] for row in to_tuples(run_duckdb_sql(data_dir, query))}
    estimated = {
        row[:-1]: row[-1]
        for row in rows(analytics.approx_store_customers(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_order_value_quantiles(spark, data_dir):
    query = "SELECT store_id, year(order_date), list(sales_amount) FROM transactions_fact GROUP BY ALL"
    groups = {
        (store_id, year): amounts
        for store_id, year, amounts in to_tuples(run_duckdb_sql(data_dir, query))
    }
    for store_id, year, count, *estimates in rows(
        analytics.approx_order_value_quantiles(spark, data_dir)
    ):
        amounts = groups.pop((store_id, year))
        assert count == len(amounts) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts)
                <= (quantile + 0.005) * count + 1
            )
            assert (
                sum(amount <= estimate for amount in amounts)
                >= (quantile - 0.005) * count - 1
            )
    assert not groups


def test_column_profile(spark, data_dir):
    profile = rows(audits.profile_source_columns(spark, data_dir))
    assert len({row[:2] for row in profile}) == 16
    for (
        table,
        column,
        row_count,
        null_count,
        empty_count,
        max_length,
        distinct_count,
    ) in profile:
        values = pq.read_table(f"{data_dir}/{table}.parquet")[column].to_pylist()
        strings = [value for value in values if isinstance(value, str)]
        assert (row_count, null_count) == (len(values), values.count(None))
        assert (empty_count, max_length) == (
            (strings.count(""), max(map(len, strings))) if strings else (None, None)
        )
        assert distinct_count == pytest.approx(
            len(set(values) - {None}), rel=0.05, abs=2
        )


@pytest.mark.parametrize(
    "min_share", [0.005, 0.09], ids=["roomy sketch", "more products than counters"]
)
def test_hot_products(spark, sample_dir, min_share):
    raw_product_ids = pq.read_table(f"{sample_dir}/raw_transactions.parquet")[
        "product_id"
    ].to_pylist()
    exact = Counter(key for key in map(to_id, raw_product_ids) if key is not None)
    threshold = min_share * exact.total()
    hot_products = rows(
        streams.stream_hot_products(spark, sample_dir, min_share=min_share)
    )
    assert (
        {product for product, _, _ in hot_products}
        >= {key for key, count in exact.items() if count >= threshold}
        != set()
    )
    for product, estimate, total_rows in hot_products:
        assert total_rows == exact.total()
        assert exact[product] >= 0.8 * threshold
        assert estimate == pytest.approx(exact[product], abs=0.2 * threshold)
