"""DuckDB SQL equivalents of the warehouse maintenance jobs."""

from tillhouse.jobs.loading_sql import (
    FIRST_LOAD_CTE,
    INCREMENTAL_LOAD_CTE,
    build_checksums_sql,
    load,
    build_product_join_sql,
)
from tillhouse.jobs.master_data_sql import CHANGES_CTE
from tillhouse.jobs.staging_sql import LINES_CTE, PRODUCTS_CTE
from tillhouse.schemas import DIMENSIONS, FACTS, STAR_TABLES, Table

_COLUMN_METADATA_SQL = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, column_name, row_number() OVER () AS ordinal, column_type
        FROM (DESCRIBE {table.name})"""
    for table in STAR_TABLES
)
CREATE_STAR_SCHEMA = f"""
SELECT table_name, column_name, ordinal::INTEGER AS ordinal,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END
           AS data_type,
       ordinal = 1 AS is_key,
       CASE WHEN column_name = 'order_date' THEN 'time_dim'
            WHEN ordinal > 1 AND ends_with(column_name, '_id') THEN replace(column_name, '_id', '_dim') END
           AS refers_to,
       CASE WHEN ends_with(column_name, '_name') THEN 255 WHEN column_name = 'gender' THEN 10 END
           AS max_length,
       0::BIGINT AS row_count
FROM ({_COLUMN_METADATA_SQL})"""

STORED_CHECKSUMS = build_checksums_sql("")


def _build_catalog_stats_sql(prefix: str) -> str:
    """Build a query for each catalog object's row count and total sales, using the tables prefixed with ``prefix``."""
    fact_table = f"{prefix}transactions_fact"
    year_month_exprs = "year(order_date), month(order_date)"
    sales_sources = {
        "transactions_fact": f"{fact_table} GROUP BY order_id",
        "storeanalysis_table": "transactions_fact GROUP BY store_id, product_id",
        "storeanalysis_mv": f"{fact_table} GROUP BY store_id, product_id",
        "supplier_performance_mv": f"""{fact_table} JOIN {prefix}time_dim ON order_date = date_key
            GROUP BY supplier_id, {year_month_exprs}""",
        "customer_store_sales_mv": f"""{fact_table} JOIN {prefix}customer_dim USING (customer_id)
            JOIN {prefix}store_dim USING (store_id) GROUP BY store_id, customer_id, {year_month_exprs}""",
    }
    dimension_queries = [
        f"SELECT '{table.name}', count(*), NULL::BIGINT FROM {prefix}{table.name}"
        for table in DIMENSIONS
    ]
    sales_queries = [
        f"SELECT '{name}', count(*), coalesce(sum(s), 0)::BIGINT FROM (SELECT sum(sales_amount) AS s FROM {source_sql})"
        for name, source_sql in sales_sources.items()
    ]
    return " UNION ALL ".join(dimension_queries + sales_queries)


PUBLISH_WAREHOUSE_CATALOG = f"""
WITH {INCREMENTAL_LOAD_CTE}
SELECT object_name, rows_before, rows_after, sales_before, sales_after
FROM ({_build_catalog_stats_sql("")}) b(object_name, rows_before, sales_before)
JOIN ({_build_catalog_stats_sql("loaded_")}) a(object_name, rows_after, sales_after) USING (object_name)"""

_MISSING_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS dimension_name, {table.fact_column}::VARCHAR AS missing_key, count(*) AS fact_count
        FROM transactions_fact WHERE {table.fact_column} NOT IN (SELECT {table.key} FROM {table.name}) GROUP BY ALL"""
    for table in DIMENSIONS
)
REPAIR_MISSING_DIMENSIONS = f"""
WITH {LINES_CTE}, {PRODUCTS_CTE},
candidates(dimension_name, missing_key, turn, added_name, added_gender, added_price) AS (
    SELECT 'product_dim', product_id::VARCHAR, 0, product_name, NULL, cents FROM products WHERE cents IS NOT NULL
    UNION ALL SELECT 'supplier_dim', supplier_id::VARCHAR, product_id, supplier_name, NULL, NULL FROM products
    UNION ALL SELECT 'store_dim', store_id::VARCHAR, product_id, store_name, NULL, NULL FROM products
    UNION ALL SELECT 'customer_dim', customer_id::VARCHAR, feed_pos, customer_name, gender, NULL FROM lines
    UNION ALL SELECT 'time_dim', order_date::VARCHAR, 0, NULL, NULL, NULL
    FROM transactions_fact WHERE year(order_date) >= 2000),
firsts AS (
    SELECT * FROM candidates WHERE coalesce(length(added_name), 0) <= 255 AND coalesce(length(added_gender), 0) <= 10
    QUALIFY row_number() OVER (PARTITION BY dimension_name, missing_key ORDER BY turn) = 1)
SELECT dimension_name, missing_key, fact_count, turn IS NOT NULL AS repaired, added_name, added_gender, added_price
FROM ({_MISSING_KEYS_SQL}) LEFT JOIN firsts USING (dimension_name, missing_key)"""


def _build_table_diff_sql(table: Table) -> str:
    changed_columns_sql = ", ".join(
        f"if(o.{name} IS DISTINCT FROM n.{name}, '{name}', NULL)"
        for name in table.columns[1:]
    )
    sales_delta_sql = (
        "coalesce(n.sales_amount, 0)::BIGINT - coalesce(o.sales_amount, 0)"
        if table is FACTS
        else "NULL::BIGINT"
    )
    return f"""
    SELECT '{table.name}' AS table_name, coalesce(o.{table.key}, n.{table.key})::VARCHAR AS row_key,
           CASE WHEN o.{table.key} IS NULL THEN 'added' WHEN n.{table.key} IS NULL THEN 'removed' ELSE 'changed' END
               AS difference,
           if(difference = 'changed', concat_ws(',', {changed_columns_sql}), '') AS changed_columns, {sales_delta_sql} AS sales_delta
    FROM loaded_{table.name} o FULL JOIN rebuilt_{table.name} n ON o.{table.key} = n.{table.key}
    WHERE difference <> 'changed' OR changed_columns <> ''"""


DIFF_REBUILT_WAREHOUSE = f"""
WITH {FIRST_LOAD_CTE}, {CHANGES_CTE}, {load(build_product_join_sql(products="changed_products"), "empty_", "rebuilt_")}
{" UNION ALL ".join(map(_build_table_diff_sql, STAR_TABLES))}"""
