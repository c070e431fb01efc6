"""Standalone staging jobs that run before a load: extraction, type casting, pricing and enrichment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.parsing import CENTURY_PIVOT, parse_id
from tillhouse.jobs.inputs import read_lines, read_products
from tillhouse.plans.cleaning import (
    MIN_YEAR,
    conform,
    enrich_with_products,
    has_plausible_date,
    filter_order_range,
    get_unmatched_lines,
)
from tillhouse.plans.master import conform_master
from tillhouse.schemas import FACTS, MAX_BIGINT, MASTER_DATA, TRANSACTIONS
from tillhouse.sources.datasets import read_feed, read_master, table_source
from tillhouse.sources.files import FileSource, export_transactions
from tillhouse.sources.lookups import Source, fetch_products
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.warehouse.tables import read_table

PRODUCT_COLUMNS = (
    "product_id",
    "product_name",
    "price_raw",
    "price",
    "supplier_id",
    "supplier_name",
    "store_id",
    "store_name",
)
LINE_COLUMNS = (
    "feed_pos",
    "order_id",
    "order_date",
    "product_id",
    "customer_id",
    "quantity",
)
ENRICHED_COLUMNS = (
    *LINE_COLUMNS,
    "product_name",
    "price",
    "supplier_id",
    "supplier_name",
    "store_id",
    "store_name",
)


def scan_transactions(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Export the feed to files with a header row and read them back, preserving every value."""
    file_source = FileSource(location or new_scratch_path(spark, "export"), file_format)
    export_transactions(read_feed(spark, data_dir), file_source)
    return file_source.read(spark, TRANSACTIONS)


def scan_master_data(
    spark: SparkSession, data_dir: str, master: Source | None = None
) -> DataFrame:
    """Return raw master rows for the products in the feed. The ID filter is pushed down to database sources."""
    return fetch_products(
        master or table_source(data_dir, MASTER_DATA),
        MASTER_DATA,
        read_lines(spark, data_dir),
    )


def extract_increment(
    spark: SparkSession,
    data_dir: str,
    after_id: int | None = None,
    up_to_id: int | None = None,
) -> DataFrame:
    """Return the transactions in the next order ID range for an incremental load.

    By default, the range starts after the highest stored order ID and spans 100,000,000 IDs.
    """
    if after_id is None:
        after_id = (
            read_table(spark, data_dir, FACTS).agg(F.max("order_id")).first()[0] or 0
        )
    if up_to_id is None:
        up_to_id = min(after_id + 100_000_000, MAX_BIGINT)
    increment_df = filter_order_range(read_feed(spark, data_dir), after_id, up_to_id)
    return increment_df.withColumn("order_id", parse_id("order_id")).select(
        TRANSACTIONS.columns
    )


def conform_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions with IDs parsed as numbers (null if invalid) and missing quantities set to 0."""
    return read_lines(spark, data_dir).select(
        "feed_pos",
        "order_id",
        "order_date_raw",
        "product_id",
        "customer_id",
        "customer_name",
        "gender",
        "quantity",
    )


def clean_order_dates(
    spark: SparkSession, data_dir: str, century_pivot: int = CENTURY_PIVOT
) -> DataFrame:
    """Return each transaction's raw date string and parsed date (null if invalid)."""
    return conform(read_feed(spark, data_dir), century_pivot).select(
        "feed_pos", "order_date_raw", "order_date"
    )


def filter_year_anomalies(
    spark: SparkSession, data_dir: str, min_year: int = MIN_YEAR
) -> DataFrame:
    """Return the transactions whose order date is valid for the time dimension."""
    valid_df = read_lines(spark, data_dir).filter(has_plausible_date(min_year))
    return valid_df.select(
        "feed_pos", "order_id", "order_date", F.year("order_date").alias("order_year")
    )


def clean_master_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all master rows with the product ID and price parsed as numbers (null if invalid)."""
    return conform_master(read_master(spark, data_dir)).select(*PRODUCT_COLUMNS)


def lookup_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated master data used by loads, with one row per product."""
    return read_products(spark, data_dir).select(*PRODUCT_COLUMNS)


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join transactions to the master data to add product name, price, supplier and store."""
    return _read_enriched_lines(spark, data_dir).select(*ENRICHED_COLUMNS)


def compute_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each priced order line with its sales amount in whole dollars."""
    priced_df = _read_enriched_lines(spark, data_dir).filter(F.isnotnull("price"))
    return priced_df.select(
        "feed_pos", "product_id", "quantity", "price", "sales_amount"
    )


def unmatched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions with no matching product in the master data."""
    unmatched_df = get_unmatched_lines(
        read_lines(spark, data_dir), conform_master(read_master(spark, data_dir))
    )
    return unmatched_df.select(
        "feed_pos", "order_id", "product_id_raw", "product_id", "quantity"
    )


def _read_enriched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_with_products(
        read_lines(spark, data_dir), read_products(spark, data_dir)
    )
