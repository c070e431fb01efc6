"""DuckDB SQL equivalents of the batch load jobs."""

from tillhouse.jobs.master_data_sql import CHANGES_CTE, SUPPLIER_PAIRS_CTE
from tillhouse.jobs.staging_sql import LINES_CTE, PRODUCTS_CTE, SALES_AMOUNT_EXPR
from tillhouse.schemas import FACTS, STAR_TABLES

FACT_COLUMNS = ", ".join(FACTS.columns)

EMPTY_TABLES_CTE = ", ".join(
    f"empty_{table.name} AS (FROM {table.name} LIMIT 0)" for table in STAR_TABLES
)


def build_product_join_sql(lines: str = "lines", products: str = "products") -> str:
    """Build a query that left joins order lines to products and flags matches with ``is_listed``."""
    return f"""
    SELECT l.*, p.* EXCLUDE (product_id), p.product_id IS NOT NULL AS is_listed
    FROM {lines} l LEFT JOIN {products} p ON l.product_id = p.product_id"""


def load(enriched_lines_sql: str, before: str, after: str) -> str:
    """Build the CTEs for a single load.

    The CTEs read the six star schema tables prefixed with ``before`` and define their post-load versions,
    prefixed with ``after``. They also define ``<after>lines``, which holds every line with its load outcome.
    """

    def build_key_exists_sql(table: str, key: str, column: str, constraint: str) -> str:
        key_seen_expr = f"bool_or(reason IS NULL AND {constraint}) OVER (PARTITION BY {column} ORDER BY feed_pos)"
        return f"({key_seen_expr} OR {column} IN (SELECT {key} FROM {before}{table}))"

    def build_dimension_cte(
        table: str, key: str, column: str, constraint: str, attributes: str
    ) -> str:
        return f"""{after}{table} AS (
            FROM {before}{table}
            UNION ALL
            SELECT {column}, {attributes} FROM {after}screened
            WHERE reason IS NULL AND {constraint} AND {column} NOT IN (SELECT {key} FROM {before}{table})
            QUALIFY row_number() OVER (PARTITION BY {column} ORDER BY feed_pos) = 1)"""

    date_parts = ", ".join(
        f"{part}(order_date)::INTEGER" for part in ("day", "month", "quarter", "year")
    )
    return f"""
{after}screened AS (
    SELECT *, {SALES_AMOUNT_EXPR} AS sales_amount,
           CASE WHEN NOT is_listed THEN 'unmatched_product'
                WHEN order_date IS NULL THEN 'bad_date'
                WHEN price IS NULL THEN 'bad_price'
                WHEN order_id IS NULL OR customer_id IS NULL THEN 'bad_id'
                WHEN sales_amount IS NULL THEN 'bad_sales' END AS reason,
           coalesce(length(product_name), 0) <= 255 AS product_fits,
           coalesce(length(supplier_name), 0) <= 255 AS supplier_fits,
           coalesce(length(customer_name), 0) <= 255 AND coalesce(length(gender), 0) <= 10 AS customer_fits,
           coalesce(length(store_name), 0) <= 255 AS store_fits,
           year(order_date) >= 2000 AS date_fits
    FROM ({enriched_lines_sql})),
{after}checked AS (
    SELECT *, reason IS NULL
           AND {build_key_exists_sql("product_dim", "product_id", "product_id", "product_fits")}
           AND {build_key_exists_sql("supplier_dim", "supplier_id", "supplier_id", "supplier_fits")}
           AND {build_key_exists_sql("customer_dim", "customer_id", "customer_id", "customer_fits")}
           AND {build_key_exists_sql("store_dim", "store_id", "store_id", "store_fits")}
           AND {build_key_exists_sql("time_dim", "date_key", "order_date", "date_fits")} AS is_admitted
    FROM {after}screened),
{after}lines AS (
    SELECT *,
           CASE WHEN reason IS NOT NULL THEN reason
                WHEN NOT is_admitted THEN 'missing_dimension'
                WHEN order_id IN (SELECT order_id FROM {before}transactions_fact)
                  OR row_number() OVER (PARTITION BY order_id, is_admitted ORDER BY feed_pos) > 1
                THEN 'duplicate_order'
                ELSE 'loaded' END AS outcome
    FROM {after}checked),
{build_dimension_cte("product_dim", "product_id", "product_id", "product_fits", "product_name, cents")},
{build_dimension_cte("supplier_dim", "supplier_id", "supplier_id", "supplier_fits", "supplier_name")},
{build_dimension_cte("customer_dim", "customer_id", "customer_id", "customer_fits", "customer_name, gender")},
{build_dimension_cte("store_dim", "store_id", "store_id", "store_fits", "store_name")},
{build_dimension_cte("time_dim", "date_key", "order_date", "date_fits", date_parts)},
{after}transactions_fact AS (
    FROM {before}transactions_fact
    UNION ALL
    SELECT {FACT_COLUMNS} FROM {after}lines WHERE outcome = 'loaded')"""


def build_checksums_sql(prefix: str) -> str:
    """Build a query for the row counts, distinct key counts and total sales of the six tables with ``prefix``."""
    return " UNION ALL ".join(
        f"""SELECT '{table.name}' AS table_name, count(*) AS row_count, count(DISTINCT {table.key}) AS key_count,
                   {"coalesce(sum(sales_amount), 0)" if table is FACTS else "NULL"}::BIGINT AS total_sales
            FROM {prefix}{table.name}"""
        for table in STAR_TABLES
    )


FIRST_LOAD_CTE = f"{LINES_CTE}, {PRODUCTS_CTE}, {EMPTY_TABLES_CTE}, {load(build_product_join_sql(), 'empty_', 'loaded_')}"
INCREMENTAL_LOAD_CTE = (
    f"{LINES_CTE}, {PRODUCTS_CTE}, {load(build_product_join_sql(), '', 'loaded_')}"
)

LOADED_FACTS = f"WITH {FIRST_LOAD_CTE} SELECT * FROM loaded_transactions_fact"

RAW_TO_SUPPLIER_REPORT = f"""
WITH {FIRST_LOAD_CTE}
SELECT supplier_name, quarter(order_date)::INTEGER AS quarter, month(order_date)::INTEGER AS month,
       sum(sales_amount)::BIGINT AS total_sales
FROM loaded_transactions_fact JOIN loaded_supplier_dim USING (supplier_id)
GROUP BY ALL ORDER BY supplier_name NULLS FIRST, quarter, month"""

REJECTED_ROWS = f"""
WITH {FIRST_LOAD_CTE}
SELECT feed_pos, order_id_raw AS order_id, order_date_raw AS order_date, product_id_raw AS product_id,
       customer_id_raw AS customer_id, customer_name, gender, quantity_ordered, outcome AS reject_reason
FROM loaded_lines WHERE outcome <> 'loaded'"""

INSERT_IF_ABSENT = f"""
WITH {INCREMENTAL_LOAD_CTE}
SELECT *, customer_id NOT IN (SELECT customer_id FROM customer_dim) AS is_new FROM loaded_customer_dim"""

INCREMENTAL_LOAD_WAREHOUSE = f"""
WITH {INCREMENTAL_LOAD_CTE}
SELECT *, order_id NOT IN (SELECT order_id FROM transactions_fact) AS is_new FROM loaded_transactions_fact"""

_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT {run} AS run, '{table.name}' AS table_name,
               (SELECT count(*) FROM {before}{table.name}) AS rows_before,
               (SELECT count(*) FROM {after}{table.name}) AS rows_after"""
    for run, before, after in ((1, "", "loaded_"), (2, "loaded_", "reloaded_"))
    for table in STAR_TABLES
)
RELOAD_FROM_START = f"""
WITH {INCREMENTAL_LOAD_CTE}, {load(build_product_join_sql(), "loaded_", "reloaded_")}
SELECT run, table_name, rows_before, rows_after - rows_before AS rows_added, rows_after
FROM ({_ROW_COUNTS_SQL})"""

LOAD_WITH_REKEYED_SUPPLIERS = f"""
WITH {LINES_CTE}, {PRODUCTS_CTE}, {SUPPLIER_PAIRS_CTE},
rekeyed AS (
    SELECT p.* REPLACE (coalesce(f.new_supplier_id, p.supplier_id) AS supplier_id)
    FROM products p LEFT JOIN fresh_ids f
        ON p.supplier_id = f.supplier_id AND p.supplier_name IS NOT DISTINCT FROM f.supplier_name),
{load(build_product_join_sql(products="rekeyed"), "", "loaded_")}
SELECT d.supplier_id, d.supplier_name, f.supplier_id AS old_supplier_id,
       count(l.order_id) AS new_orders, coalesce(sum(l.sales_amount), 0)::BIGINT AS new_sales
FROM loaded_supplier_dim d
LEFT JOIN fresh_ids f ON f.new_supplier_id = d.supplier_id
LEFT JOIN loaded_lines l ON l.supplier_id = d.supplier_id AND l.outcome = 'loaded'
GROUP BY ALL"""

REPROCESS_REJECTS = f"""
WITH {FIRST_LOAD_CTE}, {CHANGES_CTE},
quarantined AS (
    SELECT feed_pos, order_id, order_date, product_id, customer_id, customer_name, gender, quantity,
           outcome AS first_reason
    FROM loaded_lines WHERE outcome IN ('unmatched_product', 'bad_price')),
{load(build_product_join_sql("quarantined", "changed_products"), "loaded_", "retried_")}
SELECT feed_pos, order_id, first_reason, outcome, if(outcome = 'loaded', sales_amount, NULL) AS sales_amount
FROM retried_lines"""

REFRESH_STORE_ANALYSIS = f"""
SELECT store_id, product_id AS prod_id, sum(sales_amount)::DECIMAL(21, 2) AS store_total,
       count(*) FILTER (is_new) AS new_orders,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END
           AS row_status
FROM ({INCREMENTAL_LOAD_WAREHOUSE}) GROUP BY store_id, product_id"""

LOAD_BY_ORDER_ID_RANGES = f"""
WITH {LINES_CTE}, {PRODUCTS_CTE}, {EMPTY_TABLES_CTE},
renumbered AS (
    SELECT * REPLACE (row_number() OVER (
        ORDER BY order_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST, customer_id NULLS FIRST,
                 quantity, customer_name NULLS FIRST, gender NULLS FIRST) AS feed_pos)
    FROM lines),
{load(build_product_join_sql("renumbered"), "empty_", "loaded_")}
SELECT order_id, order_date, product_id, l.customer_id, outcome,
       if(outcome = 'loaded', sales_amount, NULL) AS sales_amount, c.customer_name, s.supplier_name
FROM loaded_lines l
LEFT JOIN loaded_customer_dim c ON c.customer_id = if(outcome = 'loaded', l.customer_id, NULL)
LEFT JOIN loaded_supplier_dim s ON s.supplier_id = if(outcome = 'loaded', l.supplier_id, NULL)"""
