"""DuckDB SQL equivalents of the exact (non-approximate) analytics jobs."""

from tillhouse.jobs.staging_sql import LINES_CTE

_ORDERS_CTE = """
dated AS (
    SELECT *, year(order_date)::INTEGER AS year, quarter(order_date)::INTEGER AS quarter,
           month(order_date)::INTEGER AS month, date_trunc('month', order_date)::DATE AS month_start
    FROM transactions_fact)"""

_DAILY_SALES_CTE = """
days AS (SELECT store_id, order_date, sum(sales_amount)::BIGINT AS day_sales FROM transactions_fact GROUP BY ALL)"""

STORE_TIME_ROLLUP = f"""
WITH {_ORDERS_CTE}
SELECT store_id, year, quarter, month, grouping(store_id, year, quarter, month)::INTEGER AS grouping_level,
       count(*) AS order_count, sum(sales_amount)::BIGINT AS total_sales
FROM dated GROUP BY ROLLUP (store_id, year, quarter, month) HAVING count(*) > 0"""

SALES_CUBE = f"""
WITH {_ORDERS_CTE}
SELECT store_id, supplier_id, gender, year,
       grouping(store_id, supplier_id, gender, year)::INTEGER AS grouping_level,
       count(*) AS order_count, sum(sales_amount)::BIGINT AS total_sales
FROM dated JOIN customer_dim USING (customer_id)
GROUP BY CUBE (store_id, supplier_id, gender, year) HAVING count(*) > 0"""

SUPPLIER_SALES_GROWTH = f"""
WITH {_ORDERS_CTE},
months AS (SELECT supplier_id, year, month, month_start, sum(sales_amount)::BIGINT AS sales FROM dated GROUP BY ALL)
SELECT m.supplier_id, m.year, m.month, m.sales AS total_sales,
       coalesce(pm.sales, 0) AS prev_month_sales, coalesce(py.sales, 0) AS prev_year_sales,
       if(py.sales > 0, (m.sales - py.sales) / py.sales, NULL) AS yearly_growth
FROM months m
LEFT JOIN months pm ON pm.supplier_id = m.supplier_id AND pm.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months py ON py.supplier_id = m.supplier_id AND py.month_start = m.month_start - INTERVAL 1 YEAR"""

TOP_PRODUCTS_PER_STORE = f"""
WITH {_ORDERS_CTE},
totals AS (
    SELECT store_id, year, quarter, product_id, sum(sales_amount)::BIGINT AS total_sales
    FROM dated GROUP BY ALL)
SELECT store_id, year, quarter,
       (row_number() OVER (PARTITION BY store_id, year, quarter ORDER BY total_sales DESC, product_id))::INTEGER
           AS sales_rank,
       product_id, product_name, total_sales
FROM totals LEFT JOIN product_dim USING (product_id) QUALIFY sales_rank <= 5"""

STORE_ROLLING_SALES = f"""
WITH {_DAILY_SALES_CTE}
SELECT d.store_id, d.order_date, d.day_sales,
       sum(if(d.order_date - e.order_date < 7, e.day_sales, 0))::BIGINT AS sales_7d,
       sum(if(d.order_date - e.order_date < 28, e.day_sales, 0))::BIGINT AS sales_28d,
       sum(if(year(d.order_date) = year(e.order_date), e.day_sales, 0))::BIGINT AS sales_ytd
FROM days d JOIN days e ON e.store_id = d.store_id AND d.order_date - e.order_date BETWEEN 0 AND 365
GROUP BY ALL"""

DAILY_SALES_ANOMALIES = f"""
WITH {_DAILY_SALES_CTE},
centred AS (
    SELECT *, median(day_sales) OVER (PARTITION BY store_id, year(order_date)) AS median_sales FROM days)
SELECT *, median(abs(day_sales - median_sales)) OVER (PARTITION BY store_id, year(order_date))
           AS median_deviation
FROM centred QUALIFY median_deviation > 0 AND abs(day_sales - median_sales) > 5 * median_deviation"""

PRODUCT_ABC_CLASSES = """
WITH totals AS (
    SELECT product_id, sum(sales_amount)::BIGINT AS total_sales
    FROM transactions_fact WHERE year(order_date) = 2019 GROUP BY ALL HAVING total_sales > 0),
ranked AS (
    SELECT *, row_number() OVER best AS sales_rank, sum(total_sales) OVER best AS so_far,
           sum(total_sales) OVER () AS overall
    FROM totals WINDOW best AS (ORDER BY total_sales DESC, product_id))
SELECT product_id, total_sales, sales_rank, so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - total_sales) * 100 < overall * 80 THEN 'A'
            WHEN (so_far - total_sales) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""

CUSTOMER_COHORT_RETENTION = f"""
WITH {_ORDERS_CTE},
cohorts AS (SELECT customer_id, min(month_start) AS cohort_month FROM dated GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, sum(sales_amount)::BIGINT AS total_sales
FROM dated JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY ALL"""

COPURCHASES_CTE = f"""
{LINES_CTE},
items AS (SELECT DISTINCT order_id, product_id FROM lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
copurchases AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {COPURCHASES_CTE}, demand AS (SELECT product_id, count(*) AS n FROM items GROUP BY ALL)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM items) / (a.n::DOUBLE * b.n) AS lift
FROM copurchases JOIN demand a ON a.product_id = product_a JOIN demand b ON b.product_id = product_b
WHERE orders_together >= 2"""
