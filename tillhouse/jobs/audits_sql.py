"""DuckDB SQL equivalents of the audit jobs."""

from tillhouse.jobs.staging_sql import LINES_CTE, PRODUCTS_CTE
from tillhouse.schemas import DIMENSIONS

ENFORCE_FOREIGN_KEYS = """
SELECT order_id, missing = '' AS admitted, missing
FROM (
    SELECT order_id, concat_ws(',',
        if(order_date IN (SELECT date_key FROM time_dim), NULL, 'date'),
        if(product_id IN (SELECT product_id FROM product_dim), NULL, 'product'),
        if(customer_id IN (SELECT customer_id FROM customer_dim), NULL, 'customer'),
        if(supplier_id IN (SELECT supplier_id FROM supplier_dim), NULL, 'supplier'),
        if(store_id IN (SELECT store_id FROM store_dim), NULL, 'store')) AS missing
    FROM transactions_fact)"""

AUDIT_WAREHOUSE_REFERENCES = " UNION ALL ".join(
    f"""
SELECT '{dim.name}' AS dimension_name, (SELECT count(*) FROM {dim.name}) AS dimension_rows,
       (SELECT count(*) FROM {dim.name}
        WHERE {dim.key} NOT IN (SELECT {dim.fact_column} FROM transactions_fact)) AS unused_rows,
       count(*) AS orphan_facts, count(DISTINCT {dim.fact_column}) AS orphan_keys,
       coalesce(sum(sales_amount), 0)::BIGINT AS orphan_sales
FROM transactions_fact WHERE {dim.fact_column} NOT IN (SELECT {dim.key} FROM {dim.name})"""
    for dim in DIMENSIONS
)

MASTER_DATA_CONFLICTS = f"""
WITH {LINES_CTE}, {PRODUCTS_CTE}
SELECT product_id, count(*) AS master_rows, count(DISTINCT price) AS price_count,
       count(DISTINCT supplier_id) AS supplier_count, count(DISTINCT store_id) AS store_count,
       min(price) AS min_price, max(price) AS max_price,
       (SELECT count(*) FROM lines l WHERE l.product_id = m.product_id) AS feed_rows
FROM master m WHERE product_id IS NOT NULL
GROUP BY product_id HAVING greatest(price_count, supplier_count, store_count) > 1"""

CUSTOMER_ATTRIBUTE_CONFLICTS = f"""
WITH {LINES_CTE}
SELECT customer_id, count(DISTINCT nullif(customer_name, '')) AS name_count,
       count(DISTINCT nullif(gender, '')) AS gender_count, bool_or(feed_pos IS NULL) AS is_stored,
       arg_max(customer_name, feed_pos) FILTER (customer_name <> '') AS latest_name
FROM (FROM lines UNION ALL BY NAME FROM customer_dim)
WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING name_count > 1 OR gender_count > 1"""

STALE_PRODUCT_ROWS = f"""
WITH {PRODUCTS_CTE}
SELECT d.product_id,
       CASE WHEN p.product_id IS NULL THEN 'not_in_master'
            WHEN p.price IS NULL THEN 'bad_master_price'
            WHEN p.cents <> d.product_price THEN 'price_changed'
            WHEN p.product_name IS DISTINCT FROM d.product_name THEN 'name_changed' END AS finding,
       d.product_price AS stored_price, p.cents AS master_price
FROM product_dim d LEFT JOIN products p ON d.product_id = p.product_id
WHERE finding IS NOT NULL"""

ARRIVAL_LATENESS = f"""
WITH {LINES_CTE},
delays AS (
    SELECT DISTINCT feed_pos, recorded_at, recorded_at::DATE - order_date AS delay
    FROM lines WHERE year(order_date) >= 2000)
SELECT date_trunc('month', recorded_at)::DATE AS recorded_month,
       CASE WHEN delay < 0 THEN 'future' WHEN delay = 0 THEN 'same_day' WHEN delay <= 7 THEN 'week'
            WHEN delay <= 31 THEN 'month' ELSE 'older' END AS delay_band,
       count(*) AS row_count, max(delay)::INTEGER AS max_delay_days
FROM delays GROUP BY ALL"""
