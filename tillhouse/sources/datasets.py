"""Readers for a data directory with one Parquet file or directory per table, named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import FEED, MASTER_CHANGES, MASTER_DATA, ORDER_LINES, Table
from tillhouse.sources.files import FileSource
from tillhouse.sources.lookups import Source


def table_location(data_dir: str, table: Table) -> str:
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def table_source(data_dir: str, table: Table) -> FileSource:
    return FileSource(table_location(data_dir, table))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw order feed."""
    return _read_source(spark, data_dir, FEED)


def read_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw product master data, with each product's price, supplier and store."""
    return _read_source(spark, data_dir, MASTER_DATA)


def read_master_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw change log of the product master data."""
    return _read_source(spark, data_dir, MASTER_CHANGES)


def read_order_lines(
    spark: SparkSession, source: Source, order_id_column: str = "order_id"
) -> DataFrame:
    """Read the seven order line columns from a source without feed positions, renaming ``order_id_column`` to ``order_id``."""
    types = {
        order_id_column if name == "order_id" else name: data_type
        for name, data_type in ORDER_LINES.types.items()
    }
    return source.read(spark, Table(ORDER_LINES.name, types)).toDF(*ORDER_LINES.columns)


def _read_source(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return table_source(data_dir, table).read(spark, table)
