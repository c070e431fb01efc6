"""Readers that prepare the source datasets in a data directory as job inputs."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.cleaning import conform
from tillhouse.plans.master import build_change_log, build_product_list
from tillhouse.sources.datasets import read_feed, read_master, read_master_changes
from tillhouse.warehouse.loads import validate_transactions


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed and parse its ids, dates and quantities into typed columns."""
    return conform(read_feed(spark, data_dir))


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the master data with typed columns, deduplicated to one row per product."""
    return build_product_list(read_master(spark, data_dir))


def read_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product change log with typed columns."""
    return build_change_log(read_master_changes(spark, data_dir))


def read_validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, parse and enrich the feed for loading, setting ``reject_reason`` on invalid rows."""
    return validate_transactions(
        read_feed(spark, data_dir), read_products(spark, data_dir)
    )
