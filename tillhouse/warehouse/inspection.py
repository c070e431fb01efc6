"""Schema descriptions, row counts and control totals for warehouse tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.totals import union_with_label, sum_by_label
from tillhouse.plans.dimensions import numeric_key
from tillhouse.schemas import DIMENSIONS, FACTS, MAX_LENGTHS, StarSchema, Table

_FOREIGN_KEYS = {dimension.fact_column: dimension.name for dimension in DIMENSIONS}


def get_row_counts(star: StarSchema) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    unit_counts = {
        table.name: df.select(F.lit(1).alias("row_count")) for table, df in star.items()
    }
    return sum_by_label(
        union_with_label(unit_counts, "table_name"), "table_name", list(unit_counts)
    )


def compare_row_counts(before: StarSchema, after: StarSchema) -> DataFrame:
    """Return each table's row count in two snapshots, and the difference."""
    before_df = get_row_counts(before).withColumnRenamed("row_count", "rows_before")
    after_df = get_row_counts(after).withColumnRenamed("row_count", "rows_after")
    rows_added = (F.col("rows_after") - F.col("rows_before")).alias("rows_added")
    return before_df.join(after_df, "table_name").select(
        "table_name", "rows_before", rows_added, "rows_after"
    )


def compute_table_checksums(star: StarSchema) -> DataFrame:
    """Return each table's row count and distinct key count, plus total sales for the fact table."""
    keyed_dfs = {
        table.name: df.select(
            numeric_key(table, table.key).alias("key"),
            (F.col("sales_amount") if table is FACTS else F.lit(0)).alias("sales"),
        )
        for table, df in star.items()
    }
    key_stats_df = (
        union_with_label(keyed_dfs, "table_name")
        .groupBy("table_name", "key")
        .agg(
            F.count("*").alias("row_count"),
            F.lit(1).alias("key_count"),
            F.sum("sales").alias("total_sales"),
        )
    )
    totals_df = sum_by_label(key_stats_df.drop("key"), "table_name", list(keyed_dfs))
    return totals_df.withColumn(
        "total_sales", F.when(F.col("table_name") == FACTS.name, F.col("total_sales"))
    )


def describe_star_schema(star: StarSchema) -> DataFrame:
    """Return one row per warehouse column, with its type, primary and foreign key roles, and table row count."""
    column_metadata = [
        F.when(F.col("table_name") == table.name, _describe_columns(table, df))
        for table, df in star.items()
    ]
    return get_row_counts(star).select(
        "table_name", F.inline(F.coalesce(*column_metadata)), "row_count"
    )


def _describe_columns(table: Table, df: DataFrame) -> Column:
    columns = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(data_type).alias("data_type"),
            F.lit(name == table.key).alias("is_key"),
            F.lit(_FOREIGN_KEYS.get(name) if table is FACTS else None)
            .cast("string")
            .alias("refers_to"),
            F.lit(MAX_LENGTHS.get(name)).cast("int").alias("max_length"),
        )
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return F.array(*columns)
