"""Helpers for building test tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import Table


def create_arrow_table(schema: StructType, records) -> pa.Table:
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def create_df(spark: SparkSession, table_or_ddl: Table | str, records) -> DataFrame:
    """Create a DataFrame from tuples, using the schema of a table definition or a DDL string."""
    schema = (
        StructType.fromDDL(table_or_ddl)
        if isinstance(table_or_ddl, str)
        else table_or_ddl.schema
    )
    return spark.createDataFrame(create_arrow_table(schema, records), schema)


def write_tables(data_dir: Path, tables: dict[Table, list[tuple]]) -> str:
    """Write each table as a Parquet file in ``data_dir`` and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    for table, records in tables.items():
        pq.write_table(
            create_arrow_table(table.schema, records),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return to_tuples(df.toArrow())


def to_multiset(df: DataFrame) -> Counter:
    """Collect a DataFrame as a multiset of rows, ignoring order but keeping duplicates."""
    return Counter(rows(df))


def run_duckdb_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(query))


@contextmanager
def scans(spark: SparkSession):
    """Yield a list that records the column names of each table scanned by a count, collect or write."""
    scanned_tables = []
    df_class = type(spark.range(0))

    def with_scan_tracking(action):
        def wrapper(df: DataFrame):
            leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
            scanned_tables.extend(
                [
                    list(leaves.apply(index).schema().fieldNames())
                    for index in range(leaves.size())
                ]
            )
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "count", with_scan_tracking(df_class.count))
        patch.setattr(df_class, "collect", with_scan_tracking(df_class.collect))
        patch.setattr(
            df_class, "write", property(with_scan_tracking(df_class.write.fget))
        )
        yield scanned_tables


def count_staged_line_scans(scanned_tables: list[list[str]]) -> int:
    """Count the scans recorded by ``scans`` that read a load's staged order lines."""
    return sum("order_date_raw" in columns for columns in scanned_tables)


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]):
    """Override Spark session configuration for the duration of a ``with`` block."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
