"""Data quality and referential integrity checks for the source data and the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs.inputs import read_lines, read_products
from tillhouse.operators.totals import union_with_label
from tillhouse.parallel import run_concurrently
from tillhouse.plans import integrity, quality
from tillhouse.plans.master import conform_master
from tillhouse.schemas import CUSTOMER_DIM, DIMENSIONS, FEED, MASTER_DATA, PRODUCT_DIM
from tillhouse.sources.datasets import read_feed, read_master
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.tables import read_star_schema, read_table

ADMITTED_FACTS = "admitted_facts"
ORPHAN_FACTS = "orphan_facts"


def enforce_foreign_keys(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate all five foreign keys, write valid and orphan facts separately, and return each fact's status."""
    checked_df = integrity.with_missing_keys(
        read_star_schema(spark, data_dir, *DIMENSIONS)
    )
    has_all_keys = F.col("missing") == ""
    with TableStore(spark, target).transaction() as transaction:
        valid_df, orphan_df = run_concurrently(
            spark,
            [
                lambda: transaction.replace(
                    ADMITTED_FACTS, checked_df.filter(has_all_keys).drop("missing")
                ),
                lambda: transaction.replace(
                    ORPHAN_FACTS, checked_df.filter(~has_all_keys)
                ),
            ],
        )
    results_df = valid_df.withColumn("missing", F.lit("")).unionByName(orphan_df)
    return results_df.select("order_id", has_all_keys.alias("admitted"), "missing")


def audit_warehouse_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per dimension, the orphan facts and revenue omitted from reports and the unreferenced rows."""
    return integrity.summarize_orphans(read_star_schema(spark, data_dir, *DIMENSIONS))


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed and master data column: missing values, maximum length and approximate distinct count."""
    sources = {
        FEED.name: read_feed(spark, data_dir),
        MASTER_DATA.name: read_master(spark, data_dir),
    }
    return union_with_label(
        {name: quality.profile_columns(df) for name, df in sources.items()},
        "table_name",
    )


def master_data_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with conflicting prices, suppliers or stores in the master data, and count affected feed rows."""
    master_df = conform_master(read_master(spark, data_dir))
    return quality.find_master_conflicts(master_df, read_lines(spark, data_dir))


def customer_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with conflicting names or genders, which the dimension hides by keeping the first record."""
    lines_df = read_lines(spark, data_dir)
    return quality.find_customer_conflicts(
        lines_df, read_table(spark, data_dir, CUSTOMER_DIM)
    )


def stale_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product dimension rows that no longer match the master data. Loads never update existing rows."""
    products_df = read_products(spark, data_dir)
    return quality.find_stale_products(
        read_table(spark, data_dir, PRODUCT_DIM), products_df
    )


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay from order date to arrival, which indicates when a period's reports are complete."""
    return quality.summarize_arrival_delays(read_lines(spark, data_dir))
