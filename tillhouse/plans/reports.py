"""Standard reports on the star schema.

Facts are pre-aggregated by key before joining to dimensions that can grow large. The join then
shuffles totals instead of facts, and hot products or customers cause no skew. Names are matched
exactly, and facts with no matching row in a dimension that a report uses are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import in_year, order_date_parts
from tillhouse.schemas import (
    CUSTOMER_DIM,
    FACTS,
    PRODUCT_DIM,
    STORE_DIM,
    SUPPLIER_DIM,
    TIME_DIM,
    Dimension,
    StarSchema,
)

# Default report parameters.
DEFAULT_YEAR = 2019
DEFAULT_SUPPLIER = "DJI"
DEFAULT_STORE = "Tech Haven"
DEFAULT_TOP_N = 5

_SATURDAY = 5


def star_join(star: StarSchema, dimensions: Sequence[Dimension]) -> DataFrame:
    """Inner join the fact table to the given dimensions and append their attributes."""
    joined, columns = star[FACTS], FACTS.columns
    for dimension in dimensions:
        dimension_df = star[dimension].withColumnRenamed(
            dimension.key, dimension.fact_column
        )
        joined = joined.join(dimension_df, dimension.fact_column)
        columns += dimension.columns[1:]
    return joined.select(columns)


def supplier_sales_drilldown(star: StarSchema) -> DataFrame:
    """Aggregate sales by supplier name, quarter and month across all years."""
    return (
        star_join(star, [TIME_DIM])
        .groupBy(
            "supplier_id",
            F.col("cal_quarter").alias("quarter"),
            F.col("cal_month").alias("month"),
        )
        .agg(_total_sales("sales_amount"))
        .join(star[SUPPLIER_DIM], "supplier_id")
        .groupBy("supplier_name", "quarter", "month")
        .agg(_total_sales("total_sales"))
        .orderBy("supplier_name", "quarter", "month")
    )


def product_month_rollup(star: StarSchema, supplier_name: str, year: int) -> DataFrame:
    """Roll up one supplier's sales in a year by product name and month (level 0), name (1) and grand total (3)."""
    suppliers = star[SUPPLIER_DIM].filter(F.col("supplier_name") == supplier_name)
    return (
        star_join(star, [TIME_DIM])
        .filter(in_year("order_date", year))
        .join(suppliers, "supplier_id", "left_semi")
        .groupBy("product_id", F.col("cal_month").alias("month"))
        .agg(_total_sales("sales_amount"))
        .join(star[PRODUCT_DIM], "product_id")
        .rollup("product_name", "month")
        .agg(
            F.grouping_id().cast("int").alias("grouping_level"),
            _total_sales("total_sales"),
        )
        .orderBy(
            F.col("grouping_level") == 3,
            F.asc_nulls_last("product_name"),
            F.asc_nulls_last("month"),
        )
    )


def top_weekend_products(star: StarSchema, n: int) -> DataFrame:
    """Return the top ``n`` product names by Saturday and Sunday revenue, breaking ties by ascending name."""
    return (
        star_join(star, [TIME_DIM])
        .filter(F.weekday("order_date") >= _SATURDAY)
        .groupBy("product_id")
        .agg(_total_sales("sales_amount"))
        .join(star[PRODUCT_DIM], "product_id")
        .groupBy("product_name")
        .agg(_total_sales("total_sales"))
        .orderBy(F.desc("total_sales"), "product_name")
        .limit(n)
    )


def product_quarterly_pivot(star: StarSchema, year: int) -> DataFrame:
    """Pivot a year's sales per product name by quarter. Products sold only in other years get zeros."""
    in_report_year = in_year("order_date", year)
    period_filters = {
        f"q{quarter}_sales": in_report_year & (F.col("cal_quarter") == quarter)
        for quarter in range(1, 5)
    }
    period_filters["total_yearly_sales"] = in_report_year
    sums = [
        F.sum(F.when(condition, F.col("sales_amount")).otherwise(0)).alias(name)
        for name, condition in period_filters.items()
    ]
    return (
        star_join(star, [TIME_DIM])
        .groupBy("product_id")
        .agg(*sums)
        .join(star[PRODUCT_DIM], "product_id")
        .groupBy("product_name")
        .agg(*[F.sum(name).alias(name) for name in period_filters])
        .orderBy("product_name")
    )


def supplier_name_anomalies(suppliers: DataFrame) -> DataFrame:
    """Find supplier names that map to more than one id. Ids are unique, so a row count is sufficient."""
    ids_per_name = suppliers.groupBy("supplier_name").agg(
        F.count("*").alias("number_of_unique_ids")
    )
    return ids_per_name.filter(F.col("number_of_unique_ids") > 1)


def store_product_sales(facts: DataFrame) -> DataFrame:
    """Aggregate sales by store and product across all years."""
    grouped = facts.groupBy("store_id", F.col("product_id").alias("prod_id"))
    return grouped.agg(F.sum("sales_amount").alias("store_total"))


def store_monthly_slice(star: StarSchema, store: str) -> DataFrame:
    """Aggregate sales by product and month across all years, for all stores with the given name."""
    return (
        star_join(star, [STORE_DIM, TIME_DIM])
        .filter(F.col("store_name") == store)
        .groupBy(
            F.col("product_id").alias("prod_id"), F.col("cal_month").alias("month")
        )
        .agg(_total_sales("sales_amount"))
        .orderBy("prod_id", "month")
    )


def supplier_monthly_performance(star: StarSchema) -> DataFrame:
    """Aggregate sales by supplier and calendar month. The year is a grouping key but is not in the output."""
    grouped = star_join(star, [TIME_DIM]).groupBy(
        "supplier_id", *order_date_parts("year", "month")
    )
    return grouped.agg(_total_sales("sales_amount")).drop("year")


def top_customers(star: StarSchema, year: int, n: int) -> DataFrame:
    """Return the top ``n`` customers by sales in a year, with the number of distinct products each bought."""
    orders = star_join(star, [TIME_DIM]).filter(in_year("order_date", year))
    totals = (
        orders.groupBy("customer_id")
        .agg(_total_sales("sales_amount"))
        .join(star[CUSTOMER_DIM], "customer_id")
    )
    return _add_product_counts(leading_customers(totals, n), orders).transform(
        leading_customers, n
    )


def leading_customers(totals: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` rows by ``total_sales``, breaking ties by the lowest ``customer_id``."""
    return totals.orderBy(F.desc("total_sales"), "customer_id").limit(n)


def _add_product_counts(top_customer_totals: DataFrame, orders: DataFrame) -> DataFrame:
    """Count distinct products for the top customers only, to avoid shuffling all orders."""
    return (
        orders.select("customer_id", "product_id")
        .join(top_customer_totals, "customer_id")
        .groupBy("customer_id", "customer_name", "total_sales")
        .agg(F.count_distinct("product_id").alias("unique_products_purchased"))
        .select(
            "customer_id", "customer_name", "unique_products_purchased", "total_sales"
        )
    )


def customer_store_monthly_sales(star: StarSchema) -> DataFrame:
    """Aggregate sales by store, customer and calendar month. Customer id and year are sort keys but not in the output."""
    return (
        star[FACTS]
        .groupBy("store_id", "customer_id", *order_date_parts("month", "year"))
        .agg(_total_sales("sales_amount"))
        .join(star[CUSTOMER_DIM], "customer_id")
        .join(star[STORE_DIM], "store_id")
        .orderBy("store_id", "customer_id", "month", "year")
        .select("store_id", "store_name", "customer_name", "month", "total_sales")
    )


def _total_sales(column: str) -> Column:
    return F.sum(column).alias("total_sales")
