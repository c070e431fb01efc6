"""DuckDB SQL equivalents of the dry-run jobs."""

from tillhouse.jobs.loading_sql import (
    FIRST_LOAD_CTE,
    INCREMENTAL_LOAD_CTE,
    INCREMENTAL_LOAD_WAREHOUSE,
)

BUILD_PRODUCT_DIM = f"WITH {FIRST_LOAD_CTE} SELECT * FROM loaded_product_dim"
BUILD_SUPPLIER_DIM = f"WITH {FIRST_LOAD_CTE} SELECT * FROM loaded_supplier_dim"
BUILD_CUSTOMER_DIM = f"WITH {FIRST_LOAD_CTE} SELECT * FROM loaded_customer_dim"
BUILD_STORE_DIM = f"WITH {FIRST_LOAD_CTE} SELECT * FROM loaded_store_dim"
BUILD_TIME_DIM = f"WITH {FIRST_LOAD_CTE} SELECT * FROM loaded_time_dim"

LOAD_RECONCILIATION = f"""
WITH {INCREMENTAL_LOAD_CTE},
outcomes (outcome, is_priced) AS (
    VALUES ('loaded', true), ('unmatched_product', false), ('bad_date', false), ('bad_price', false),
           ('bad_id', false), ('bad_sales', false), ('missing_dimension', true), ('duplicate_order', true))
SELECT outcome, count(feed_pos) AS row_count,
       if(is_priced, coalesce(sum(sales_amount), 0), NULL)::BIGINT AS total_sales
FROM outcomes LEFT JOIN loaded_lines USING (outcome) GROUP BY outcome, is_priced"""

RESTATE_LATE_MONTHS = f"""
SELECT supplier_id, year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month,
       sum(if(is_new, 0, sales_amount))::BIGINT AS sales_before, count(*) FILTER (is_new) AS late_orders,
       sum(if(is_new, sales_amount, 0))::BIGINT AS late_sales, sum(sales_amount)::BIGINT AS sales_after
FROM ({INCREMENTAL_LOAD_WAREHOUSE})
WHERE order_date <= (SELECT max(order_date) FROM transactions_fact)
GROUP BY ALL HAVING bool_or(is_new)"""

DROPPED_ORDER_LINES = f"""
WITH {FIRST_LOAD_CTE},
dropped AS (
    SELECT l.order_id, f.sales_amount AS loaded_sales, l.sales_amount
    FROM loaded_lines l JOIN loaded_transactions_fact f ON l.order_id = f.order_id
    WHERE l.outcome = 'duplicate_order' AND l.product_id <> f.product_id
    QUALIFY row_number() OVER (PARTITION BY l.order_id, l.product_id ORDER BY feed_pos) = 1)
SELECT order_id, loaded_sales, count(*) AS dropped_lines, sum(sales_amount)::BIGINT AS dropped_sales
FROM dropped GROUP BY ALL"""

TRUNCATION_LOSS = f"""
WITH {FIRST_LOAD_CTE}
SELECT store_id, year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month,
       count(*) AS order_count, sum(sales_amount)::BIGINT AS total_sales,
       sum(quantity * product_price)::DECIMAL(21, 2) AS exact_sales,
       sum(quantity * product_price - sales_amount)::DECIMAL(21, 2) AS lost_sales
FROM loaded_lines JOIN loaded_product_dim USING (product_id)
WHERE outcome = 'loaded' GROUP BY ALL"""
