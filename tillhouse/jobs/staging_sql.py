"""DuckDB SQL equivalents of the staging jobs, plus CTEs shared with other jobs."""


def build_parse_id_sql(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '[+-]?[0-9]+') THEN try_cast({column} AS BIGINT) END"


def build_conformed_master_sql(table_name: str) -> str:
    """Build a query that parses master_data or master_changes into typed columns."""
    return rf"""
    SELECT * EXCLUDE (digits), CASE WHEN cents IS NOT NULL THEN try_cast(digits AS DOUBLE) END AS price
    FROM (
        SELECT m.* EXCLUDE (product_price) REPLACE (
                   {build_parse_id_sql("m.product_id")} AS product_id,
                   coalesce(m.supplier_id, 0) AS supplier_id,
                   coalesce(m.store_id, 0) AS store_id),
               product_price AS price_raw,
               regexp_extract(product_price, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *\$', 1) AS digits,
               try_cast(digits AS DECIMAL(10, 2)) AS cents
        FROM {table_name} m)"""


LINES_CTE = rf"""
lines AS (
    SELECT feed_pos, recorded_at, customer_name, gender, quantity_ordered,
           r.order_id AS order_id_raw, r.order_date AS order_date_raw,
           r.product_id AS product_id_raw, r.customer_id AS customer_id_raw,
           {build_parse_id_sql("r.order_id")} AS order_id,
           {build_parse_id_sql("r.product_id")} AS product_id,
           {build_parse_id_sql("r.customer_id")} AS customer_id,
           coalesce(quantity_ordered, 0) AS quantity,
           try_cast((yy + if(yy < 50, 2000, 1900)) || '-' || parts.m || '-' || parts.d AS DATE) AS order_date
    FROM (
        SELECT *, regexp_extract(order_date, '^(\d\d?)/(\d\d?)/(\d\d?)(?: |$)', ['m', 'd', 'y']) AS parts,
               try_cast(parts['y'] AS INTEGER) AS yy
        FROM raw_transactions) r)"""

PRODUCTS_CTE = f"""
master AS ({build_conformed_master_sql("master_data")}),
products AS (
    SELECT * FROM master WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY supplier_id, store_id, price_raw NULLS FIRST, product_name NULLS FIRST,
                 supplier_name NULLS FIRST, store_name NULLS FIRST) = 1)"""

SALES_AMOUNT_EXPR = "try_cast(trunc(quantity * price) AS INTEGER)"
PRODUCT_COLUMNS = "product_id, product_name, price_raw, price, supplier_id, supplier_name, store_id, store_name"

SCAN_TRANSACTIONS = "SELECT * EXCLUDE (recorded_at) FROM raw_transactions"

SCAN_MASTER_DATA = f"""
WITH {LINES_CTE}
SELECT * FROM master_data m WHERE {build_parse_id_sql("m.product_id")} IN (SELECT product_id FROM lines)"""

EXTRACT_INCREMENT = f"""
WITH {LINES_CTE}, loaded AS (SELECT coalesce(max(order_id), 0)::HUGEINT AS after_id FROM transactions_fact)
SELECT feed_pos, order_id, order_date_raw AS order_date, product_id_raw AS product_id,
       customer_id_raw AS customer_id, customer_name, gender, quantity_ordered
FROM lines, loaded
WHERE order_id > after_id AND order_id <= after_id + 100000000"""

CONFORM_TRANSACTIONS = f"""
WITH {LINES_CTE}
SELECT feed_pos, order_id, order_date_raw, product_id, customer_id, customer_name, gender, quantity
FROM lines"""

CLEAN_ORDER_DATES = (
    f"WITH {LINES_CTE} SELECT feed_pos, order_date_raw, order_date FROM lines"
)

FILTER_YEAR_ANOMALIES = f"""
WITH {LINES_CTE}
SELECT feed_pos, order_id, order_date, year(order_date)::INTEGER AS order_year
FROM lines WHERE order_date >= DATE '2000-01-01'"""

CLEAN_MASTER_PRICES = f"WITH {PRODUCTS_CTE} SELECT {PRODUCT_COLUMNS} FROM master"

LOOKUP_MASTER = f"WITH {PRODUCTS_CTE} SELECT {PRODUCT_COLUMNS} FROM products"

ENRICH_TRANSACTIONS = f"""
WITH {LINES_CTE}, {PRODUCTS_CTE}
SELECT feed_pos, order_id, order_date, product_id, customer_id, quantity,
       product_name, price, supplier_id, supplier_name, store_id, store_name
FROM lines JOIN products USING (product_id)"""

COMPUTE_SALES = f"""
WITH {LINES_CTE}, {PRODUCTS_CTE}
SELECT feed_pos, product_id, quantity, price, {SALES_AMOUNT_EXPR} AS sales_amount
FROM lines JOIN products USING (product_id) WHERE price IS NOT NULL"""

UNMATCHED_TRANSACTIONS = f"""
WITH {LINES_CTE}, {PRODUCTS_CTE}
SELECT feed_pos, order_id, product_id_raw, product_id, quantity
FROM lines ANTI JOIN products USING (product_id)"""
