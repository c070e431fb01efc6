"""Master data lookups by product id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse_id
from tillhouse.operators.joins import join_lookup
from tillhouse.schemas import Table
from tillhouse.sources.files import FileSource
from tillhouse.sources.jdbc import DatabaseSource

Source = FileSource | DatabaseSource

# Maximum number of ids to push down to a database. Above this, a full table scan is cheaper.
MAX_PUSHDOWN_IDS = 200_000


def fetch_products(source: Source, table: Table, lines: DataFrame) -> DataFrame:
    """Return all raw source rows whose parsed product id matches a ``product_id`` in the conformed lines."""
    spark = lines.sparkSession
    product_ids_df = (
        lines.select(F.col("product_id").alias("_number")).dropna().distinct()
    )
    if (
        isinstance(source, DatabaseSource)
        and len(id_rows := product_ids_df.take(MAX_PUSHDOWN_IDS + 1))
        <= MAX_PUSHDOWN_IDS
    ):
        source_df = source.read_ids(
            spark, table, "product_id", sorted(row[0] for row in id_rows)
        )
    else:
        source_df = source.read(spark, table)
    keyed_df = source_df.withColumn("_number", parse_id("product_id"))
    return join_lookup(keyed_df, product_ids_df, ["_number"], "left_semi").drop(
        "_number"
    )
