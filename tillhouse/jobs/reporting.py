"""Jobs that build the standard reports, views and snapshot table from an existing warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import reports
from tillhouse.plans.reports import (
    DEFAULT_TOP_N,
    DEFAULT_STORE,
    DEFAULT_SUPPLIER,
    DEFAULT_YEAR,
)
from tillhouse.schemas import (
    CUSTOMER_DIM,
    DIMENSIONS,
    FACTS,
    PRODUCT_DIM,
    STORE_DIM,
    SUPPLIER_DIM,
    TIME_DIM,
    Dimension,
)
from tillhouse.sources.store import TableStore
from tillhouse.warehouse import publishing
from tillhouse.warehouse.tables import read_star_schema, read_table


def star_join(
    spark: SparkSession, data_dir: str, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Join the fact table to the given dimensions and return a denormalized table."""
    return reports.star_join(read_star_schema(spark, data_dir, *dimensions), dimensions)


def supplier_sales_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by supplier name, quarter and month."""
    return reports.supplier_sales_drilldown(
        read_star_schema(spark, data_dir, SUPPLIER_DIM, TIME_DIM)
    )


def product_month_rollup(
    spark: SparkSession,
    data_dir: str,
    supplier: str = DEFAULT_SUPPLIER,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Roll up sales for the given supplier and year by product and month, with subtotals and a grand total."""
    tables = read_star_schema(spark, data_dir, PRODUCT_DIM, SUPPLIER_DIM, TIME_DIM)
    return reports.product_month_rollup(tables, supplier, year)


def top_weekend_products(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top ``n`` products by weekend revenue."""
    return reports.top_weekend_products(
        read_star_schema(spark, data_dir, PRODUCT_DIM, TIME_DIM), n
    )


def product_quarterly_pivot(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Pivot each product's sales for the given year into quarterly columns, with a yearly total."""
    return reports.product_quarterly_pivot(
        read_star_schema(spark, data_dir, PRODUCT_DIM, TIME_DIM), year
    )


def supplier_name_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supplier names that are stored under more than one id."""
    return reports.supplier_name_anomalies(read_table(spark, data_dir, SUPPLIER_DIM))


def store_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return the ``storeanalysis_mv`` view of sales per store and product."""
    totals_df = reports.store_product_sales(read_table(spark, data_dir, FACTS))
    return publishing.create_and_read_view(totals_df, publishing.STORE_ANALYSIS_VIEW)


def materialize_store_analysis(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild ``storeanalysis_table`` (sales per store and product) and return it sorted by product."""
    with TableStore(spark, target).transaction() as transaction:
        return publishing.rebuild_store_analysis(
            transaction, read_table(spark, data_dir, FACTS)
        ).orderBy("prod_id")


def store_monthly_slice(
    spark: SparkSession, data_dir: str, store: str = DEFAULT_STORE
) -> DataFrame:
    """Aggregate the given store's sales by product and month."""
    return reports.store_monthly_slice(
        read_star_schema(spark, data_dir, STORE_DIM, TIME_DIM), store
    )


def supplier_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return the ``supplier_performance_mv`` view of sales per supplier and calendar month."""
    monthly_df = reports.supplier_monthly_performance(
        read_star_schema(spark, data_dir, TIME_DIM)
    )
    return publishing.create_and_read_view(
        monthly_df, publishing.SUPPLIER_PERFORMANCE_VIEW
    )


def top_customers(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top ``n`` customers by sales in the given year, with their distinct product counts."""
    return reports.top_customers(
        read_star_schema(spark, data_dir, CUSTOMER_DIM, TIME_DIM), year, n
    )


def customer_store_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return the ``customer_store_sales_mv`` view of monthly sales per store and customer."""
    monthly_df = reports.customer_store_monthly_sales(
        read_star_schema(spark, data_dir, STORE_DIM, CUSTOMER_DIM)
    )
    return publishing.create_and_read_view(
        monthly_df, publishing.CUSTOMER_STORE_SALES_VIEW
    )


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    year: int = DEFAULT_YEAR,
    supplier: str = DEFAULT_SUPPLIER,
    store: str = DEFAULT_STORE,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Save all standard reports together and return each report's row count and control total."""
    tables = read_star_schema(spark, data_dir, *DIMENSIONS)
    saved_reports = publishing.save_reports(
        tables, TableStore(spark, target), year, supplier, store, n
    )
    return publishing.compute_control_totals(saved_reports)
