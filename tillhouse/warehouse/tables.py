"""Helpers for reading the star schema and for appending to and compacting tables in a table store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.keys import get_rows_to_insert
from tillhouse.operators.ranking import in_sorted_ranges
from tillhouse.operators.totals import merge_totals
from tillhouse.schemas import FACTS, STAR_TABLES, StarSchema, Table
from tillhouse.sources.datasets import table_location
from tillhouse.sources.filesystem import HadoopDirectory
from tillhouse.sources.store import Snapshot, TableStore, Transaction

# A totals table is compacted when an append would take it above this many parts.
MAX_INCREMENTS = 8


def open_snapshot(spark: SparkSession, location: str) -> Snapshot:
    """Open a warehouse snapshot from a table store's latest version or a data directory's six tables."""
    store = TableStore(spark, location)
    snapshot = store.snapshot()
    if FACTS.name not in snapshot.tables:
        for table in STAR_TABLES:
            snapshot.link(
                table.name, table.schema, [table_location(store.location, table)]
            )
    return snapshot


def get_star_tables(
    snapshot: Snapshot, tables: Sequence[Table] = STAR_TABLES
) -> StarSchema:
    """Read the warehouse tables from a snapshot, returning empty DataFrames for missing tables."""
    return {
        table: snapshot.read(table.name, if_missing=table.schema) for table in tables
    }


def read_star_schema(
    spark: SparkSession, location: str, *dimensions: Table
) -> StarSchema:
    """Read the fact table and the given dimensions from a single snapshot of the warehouse at ``location``."""
    return get_star_tables(open_snapshot(spark, location), (FACTS, *dimensions))


def read_table(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read one table from the warehouse at ``location``."""
    return open_snapshot(spark, location).read(table.name)


def insert_new_keys(
    transaction: Transaction,
    table: str,
    incoming_df: DataFrame,
    key: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Append the first incoming row for each key not already in the table, and return the inserted rows.

    If the table exists, rows are projected to its schema, so ``order_by`` may reference extra columns.
    """
    existing_df = transaction.read(table, if_missing=incoming_df.schema)
    new_rows = get_rows_to_insert(existing_df, incoming_df, key, order_by).select(
        existing_df.columns
    )
    return transaction.append(table, new_rows.sortWithinPartitions(key))


def union_with_existing(snapshot: Snapshot, table: str, df: DataFrame) -> DataFrame:
    """Union ``df`` with the table's rows if the table exists. Both must have the same schema."""
    return snapshot.read(table).unionByName(df) if table in snapshot.tables else df


def add_to_totals(
    transaction: Transaction, table: str, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum the increments by key, append them to a totals table and return them. Read the table with ``read_totals``."""
    if len(transaction.parts(table)) >= MAX_INCREMENTS:
        merge_newest_parts(transaction, table, summed_by=keys)
    return transaction.append(
        table, merge_totals([increments], keys).sortWithinPartitions(*keys)
    )


def read_totals(snapshot: Snapshot, table: str, keys: Sequence[str]) -> DataFrame:
    """Read a table maintained by ``add_to_totals``, aggregated to one row per key."""
    return merge_totals([snapshot.read(table)], keys)


def merge_newest_parts(
    transaction: Transaction, table: str, summed_by: Sequence[str] = ()
) -> None:
    """Compact a table's newest parts into one, sorted by the first column or summed by the given keys.

    An older part is included only if it is no larger than the newer parts combined. This limits write
    amplification: most of the table is untouched, and a row is rewritten about once each time its part doubles.
    """
    retained_parts = list(transaction.parts(table))
    part_sizes = {
        part: HadoopDirectory(transaction.spark, part).size() for part in retained_parts
    }
    parts_to_merge = [retained_parts.pop(), retained_parts.pop()]
    while retained_parts and part_sizes[retained_parts[-1]] <= sum(
        part_sizes[part] for part in parts_to_merge
    ):
        parts_to_merge.append(retained_parts.pop())
    df = transaction.read_parts(table, parts_to_merge)
    transaction.link(table, df.schema, retained_parts)
    if summed_by:
        transaction.append(table, merge_totals([df], summed_by).orderBy(*summed_by))
    else:
        transaction.append(table, in_sorted_ranges(df, df.columns[:1]))
