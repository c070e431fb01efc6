"""DuckDB SQL equivalents of the standard reports."""


def build_star_join_sql(prefix: str) -> str:
    """Build a query that joins the six star schema tables whose names start with ``prefix``."""
    return f"""
SELECT * EXCLUDE (date_key)
FROM {prefix}transactions_fact
JOIN {prefix}product_dim USING (product_id)
JOIN {prefix}supplier_dim USING (supplier_id)
JOIN {prefix}customer_dim USING (customer_id)
JOIN {prefix}store_dim USING (store_id)
JOIN {prefix}time_dim ON order_date = date_key"""


_DATED_FACTS_CTE = (
    "dated AS (FROM transactions_fact JOIN time_dim ON order_date = date_key)"
)

STAR_JOIN = build_star_join_sql("")

SUPPLIER_SALES_DRILLDOWN = f"""
WITH {_DATED_FACTS_CTE}
SELECT supplier_name, cal_quarter AS quarter, cal_month AS month, sum(sales_amount)::BIGINT AS total_sales
FROM dated JOIN supplier_dim USING (supplier_id)
GROUP BY ALL ORDER BY supplier_name NULLS FIRST, quarter, month"""

PRODUCT_MONTH_ROLLUP = f"""
WITH {_DATED_FACTS_CTE}
SELECT product_name, cal_month AS month, grouping(product_name, cal_month)::INTEGER AS grouping_level,
       sum(sales_amount)::BIGINT AS total_sales
FROM dated JOIN supplier_dim USING (supplier_id) JOIN product_dim USING (product_id)
WHERE supplier_name = 'DJI' AND cal_year = 2019
GROUP BY ROLLUP (product_name, cal_month) HAVING count(*) > 0
ORDER BY grouping_level = 3, product_name NULLS LAST, month NULLS LAST"""

TOP_WEEKEND_PRODUCTS = f"""
WITH {_DATED_FACTS_CTE}
SELECT product_name, sum(sales_amount)::BIGINT AS total_sales
FROM dated JOIN product_dim USING (product_id) WHERE isodow(order_date) >= 6
GROUP BY ALL ORDER BY total_sales DESC, product_name NULLS FIRST LIMIT 5"""

_QUARTERLY_SALES_COLUMNS = ", ".join(
    f"sum(if(cal_year = 2019 AND cal_quarter = {quarter}, sales_amount, 0))::BIGINT AS q{quarter}_sales"
    for quarter in range(1, 5)
)
PRODUCT_QUARTERLY_PIVOT = f"""
WITH {_DATED_FACTS_CTE}
SELECT product_name, {_QUARTERLY_SALES_COLUMNS}, q1_sales + q2_sales + q3_sales + q4_sales AS total_yearly_sales
FROM dated JOIN product_dim USING (product_id)
GROUP BY product_name ORDER BY product_name NULLS FIRST"""

SUPPLIER_NAME_ANOMALIES = """
SELECT supplier_name, count(DISTINCT supplier_id) AS number_of_unique_ids
FROM supplier_dim GROUP BY ALL HAVING number_of_unique_ids > 1"""

STORE_PRODUCT_SALES = """
SELECT store_id, product_id AS prod_id, sum(sales_amount)::BIGINT AS store_total
FROM transactions_fact GROUP BY ALL"""

MATERIALIZE_STORE_ANALYSIS = f"""
SELECT store_id, prod_id, store_total::DECIMAL(21, 2) AS store_total
FROM ({STORE_PRODUCT_SALES}) ORDER BY prod_id"""

STORE_MONTHLY_SLICE = f"""
WITH {_DATED_FACTS_CTE}
SELECT product_id AS prod_id, cal_month AS month, sum(sales_amount)::BIGINT AS total_sales
FROM dated JOIN store_dim USING (store_id) WHERE store_name = 'Tech Haven'
GROUP BY ALL ORDER BY prod_id, month"""

SUPPLIER_MONTHLY_PERFORMANCE = f"""
WITH {_DATED_FACTS_CTE}
SELECT supplier_id, cal_month AS month, sum(sales_amount)::BIGINT AS total_sales
FROM dated GROUP BY supplier_id, cal_year, cal_month"""

TOP_CUSTOMERS = f"""
WITH {_DATED_FACTS_CTE}
SELECT customer_id, customer_name, count(DISTINCT product_id) AS unique_products_purchased,
       sum(sales_amount)::BIGINT AS total_sales
FROM dated JOIN customer_dim USING (customer_id) WHERE cal_year = 2019
GROUP BY ALL ORDER BY total_sales DESC, customer_id LIMIT 5"""

CUSTOMER_STORE_MONTHLY_SALES = """
SELECT store_id, store_name, customer_name, month(order_date)::INTEGER AS month,
       sum(sales_amount)::BIGINT AS total_sales
FROM transactions_fact JOIN store_dim USING (store_id) JOIN customer_dim USING (customer_id)
GROUP BY store_id, store_name, customer_id, customer_name, year(order_date), month
ORDER BY store_id, customer_id, month, year(order_date)"""

_CONTROL_COLUMNS = {
    "supplier_sales_drilldown": (SUPPLIER_SALES_DRILLDOWN, "total_sales"),
    "product_month_rollup": (PRODUCT_MONTH_ROLLUP, "total_sales"),
    "top_weekend_products": (TOP_WEEKEND_PRODUCTS, "total_sales"),
    "product_quarterly_pivot": (PRODUCT_QUARTERLY_PIVOT, "total_yearly_sales"),
    "supplier_name_anomalies": (SUPPLIER_NAME_ANOMALIES, "number_of_unique_ids"),
    "store_product_sales": (STORE_PRODUCT_SALES, "store_total"),
    "materialize_store_analysis": (MATERIALIZE_STORE_ANALYSIS, "store_total"),
    "store_monthly_slice": (STORE_MONTHLY_SLICE, "total_sales"),
    "supplier_monthly_performance": (SUPPLIER_MONTHLY_PERFORMANCE, "total_sales"),
    "top_customers": (TOP_CUSTOMERS, "total_sales"),
    "customer_store_monthly_sales": (CUSTOMER_STORE_MONTHLY_SALES, "total_sales"),
}
PUBLISH_REPORTS = " UNION ALL ".join(
    f"""SELECT '{report}' AS report, count(*) AS row_count, coalesce(sum({column}), 0)::BIGINT AS control_total
        FROM ({query})"""
    for report, (query, column) in _CONTROL_COLUMNS.items()
)
