"""DuckDB SQL queries that compute the final result of each streaming job over the full feed."""

from tillhouse.jobs.loading_sql import (
    EMPTY_TABLES_CTE,
    FIRST_LOAD_CTE,
    build_checksums_sql,
    load,
)
from tillhouse.jobs.master_data_sql import CHANGES_CTE
from tillhouse.jobs.reporting_sql import build_star_join_sql
from tillhouse.jobs.staging_sql import LINES_CTE, PRODUCTS_CTE, SALES_AMOUNT_EXPR

STREAM_TRANSACTIONS = """
SELECT recorded_at::DATE AS recorded_date, count(*) AS row_count, count(DISTINCT feed_pos) AS distinct_rows,
       min(feed_pos) AS first_pos, max(feed_pos) AS last_pos
FROM raw_transactions GROUP BY ALL"""

STREAM_DEDUP_ORDERS = f"""
WITH {LINES_CTE}
SELECT order_id, feed_pos, order_date, product_id, customer_id, quantity
FROM lines WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed_pos) = 1"""

STREAM_LOAD_WAREHOUSE = f"WITH {FIRST_LOAD_CTE} {build_star_join_sql('loaded_')}"

_AS_OF_PRODUCT_JOIN_SQL = """
    SELECT l.*, v.* EXCLUDE (product_id), coalesce(NOT v.is_removed, false) AS is_listed
    FROM lines l ASOF LEFT JOIN (SELECT *, coalesce(changed_at, '-infinity') AS since FROM versions) v
        ON l.product_id = v.product_id AND l.recorded_at >= v.since"""

STREAM_LOAD_LIVE_MASTER = f"""
WITH {LINES_CTE}, {PRODUCTS_CTE}, {CHANGES_CTE}, {EMPTY_TABLES_CTE}, {load(_AS_OF_PRODUCT_JOIN_SQL, "empty_", "loaded_")}
SELECT f.*, product_price FROM loaded_transactions_fact f JOIN loaded_product_dim USING (product_id)"""

STREAM_LOAD_RESTART = f"""
WITH {FIRST_LOAD_CTE}
{build_checksums_sql("loaded_")}
UNION ALL
SELECT 'rejected_rows', count(*), count(DISTINCT feed_pos), NULL FROM loaded_lines WHERE outcome <> 'loaded'"""

STREAM_STORE_ANALYSIS = f"""
WITH {FIRST_LOAD_CTE}
SELECT store_id, product_id AS prod_id, count(*) AS order_count, sum(sales_amount)::BIGINT AS store_total
FROM loaded_transactions_fact GROUP BY ALL"""

STREAM_TOP_CUSTOMERS = f"""
WITH {FIRST_LOAD_CTE}
SELECT customer_id, customer_name, count(DISTINCT product_id) AS unique_products_purchased,
       sum(sales_amount)::BIGINT AS total_sales
FROM loaded_transactions_fact JOIN loaded_customer_dim USING (customer_id) WHERE year(order_date) = 2020
GROUP BY ALL ORDER BY total_sales DESC, customer_id LIMIT 5"""

STREAM_WAIT_FOR_MASTER = f"""
WITH {LINES_CTE}, {PRODUCTS_CTE}, {CHANGES_CTE},
listings AS (FROM changes WHERE NOT is_removed),
waiting AS (
    SELECT DISTINCT feed_pos, product_id, recorded_at
    FROM lines l ANTI JOIN products USING (product_id)
    WHERE product_id IS NOT NULL
      AND NOT EXISTS (FROM listings c WHERE c.product_id = l.product_id AND c.changed_at <= l.recorded_at))
SELECT feed_pos, w.product_id, change_id, price,
       (epoch_us(changed_at) - epoch_us(recorded_at)) // 1000000 AS wait_seconds
FROM waiting w LEFT JOIN listings c
    ON c.product_id = w.product_id AND c.changed_at <= w.recorded_at + INTERVAL 14 DAY
QUALIFY row_number() OVER (PARTITION BY feed_pos ORDER BY changed_at, change_id DESC) = 1"""

STREAM_HOURLY_STORE_SALES = f"""
WITH {LINES_CTE}, {PRODUCTS_CTE}
SELECT store_id, date_trunc('hour', recorded_at) AS hour_start, count(*) AS line_count,
       sum(quantity)::BIGINT AS units, sum({SALES_AMOUNT_EXPR})::BIGINT AS line_sales
FROM (SELECT DISTINCT * FROM lines) JOIN products USING (product_id)
WHERE {SALES_AMOUNT_EXPR} IS NOT NULL GROUP BY ALL"""

STREAM_REJECT_MONITOR = f"""
WITH {FIRST_LOAD_CTE}
SELECT recorded_at::DATE AS recorded_date, count(*) AS row_count,
       count(*) FILTER (reason = 'unmatched_product') AS unmatched_product,
       count(*) FILTER (reason = 'bad_date') AS bad_date, count(*) FILTER (reason = 'bad_price') AS bad_price,
       count(*) FILTER (reason = 'bad_id') AS bad_id, count(*) FILTER (reason = 'bad_sales') AS bad_sales,
       count(reason) / count(*) AS unusable_share
FROM loaded_screened GROUP BY ALL"""
