"""Register the warehouse under persistent names in the Spark catalog, for other sessions and SQL clients."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.totals import union_with_label, sum_by_label
from tillhouse.schemas import DIMENSIONS, FACTS, STAR_TABLES
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.publishing import (
    CUSTOMER_STORE_SALES_VIEW,
    STORE_ANALYSIS_TABLE,
    STORE_ANALYSIS_VIEW,
    SUPPLIER_PERFORMANCE_VIEW,
    rebuild_store_analysis,
)

# Spark SQL definitions of the report views. The catalog stores views as SQL text, so these cannot be DataFrames.
REPORT_VIEWS = {
    STORE_ANALYSIS_VIEW: """
        SELECT store_id, product_id AS prod_id, sum(sales_amount) AS store_total
        FROM {schema}.transactions_fact GROUP BY store_id, product_id""",
    SUPPLIER_PERFORMANCE_VIEW: """
        SELECT supplier_id, month(order_date) AS month, sum(sales_amount) AS total_sales
        FROM {schema}.transactions_fact JOIN {schema}.time_dim ON order_date = date_key
        GROUP BY supplier_id, year(order_date), month(order_date)""",
    CUSTOMER_STORE_SALES_VIEW: """
        SELECT store_id, store_name, customer_name, month, total_sales
        FROM (
            SELECT store_id, customer_id, month(order_date) AS month, year(order_date) AS year,
                   sum(sales_amount) AS total_sales
            FROM {schema}.transactions_fact GROUP BY ALL)
        JOIN {schema}.customer_dim USING (customer_id) JOIN {schema}.store_dim USING (store_id)
        ORDER BY store_id, customer_id, month, year""",
}
_STORED_TABLE_NAMES = [*(table.name for table in STAR_TABLES), STORE_ANALYSIS_TABLE]


def publish_catalog(store: TableStore, schema: str) -> None:
    """Create or replace the six tables, the three report views and a refreshed snapshot table in a schema.

    Every later commit to the store is visible under those names. The snapshot table changes only when it is
    rebuilt.
    """
    if not re.fullmatch(r"\w+", schema, re.ASCII):
        raise ValueError(
            f"a schema name has only letters, digits and underscores, unlike {schema!r}"
        )
    store.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    with store.transaction() as transaction:
        rebuild_store_analysis(transaction, transaction.read(FACTS.name))
        for table_name in _STORED_TABLE_NAMES:
            transaction.show_as(table_name, schema)
    store.refresh_views(store.snapshot())
    for view_name, query in REPORT_VIEWS.items():
        store.spark.sql(
            f"CREATE OR REPLACE VIEW {schema}.{view_name} AS {query.format(schema=schema)}"
        )


def get_catalog_stats(spark: SparkSession, schema: str) -> DataFrame:
    """Return ``rows`` and ``sales`` for each published object, read via the catalog. Dimensions have null sales."""
    dimension_names = [dimension.name for dimension in DIMENSIONS]
    stats_by_name = {}
    for name in (*_STORED_TABLE_NAMES, *REPORT_VIEWS):
        df = spark.table(f"{schema}.{name}")
        sales = F.lit(0) if name in dimension_names else F.col(df.columns[-1])
        # Spark eliminates a view's ORDER BY directly below an aggregate, but not below a union.
        stats_by_name[name] = df.agg(
            F.count("*").alias("rows"), F.sum(sales.cast("bigint")).alias("sales")
        )
    totals_df = sum_by_label(
        union_with_label(stats_by_name, "object_name"),
        "object_name",
        list(stats_by_name),
    )
    return totals_df.withColumn(
        "sales", F.when(~F.col("object_name").isin(dimension_names), F.col("sales"))
    )
