"""Sales analytics jobs: rollups, rankings, time series and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.inputs import read_lines
from tillhouse.plans import baskets, trends
from tillhouse.plans.reports import DEFAULT_TOP_N, DEFAULT_YEAR
from tillhouse.schemas import CUSTOMER_DIM, FACTS, PRODUCT_DIM
from tillhouse.warehouse.tables import read_star_schema, read_table


def store_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales from month to quarter, year, store and grand total."""
    return trends.store_time_rollup(read_table(spark, data_dir, FACTS))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales for every combination of store, supplier, customer gender and year."""
    star = read_star_schema(spark, data_dir, CUSTOMER_DIM)
    return trends.sales_cube(star[FACTS], star[CUSTOMER_DIM])


def supplier_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each supplier's monthly sales month over month and year over year."""
    return trends.supplier_sales_growth(read_table(spark, data_dir, FACTS))


def top_products_per_store(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the best-selling products per store and quarter."""
    star = read_star_schema(spark, data_dir, PRODUCT_DIM)
    return trends.top_products_per_store(star[FACTS], star[PRODUCT_DIM], n)


def store_rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's daily sales with rolling 7-day, 28-day and year-to-date totals."""
    return trends.store_rolling_sales(read_table(spark, data_dir, FACTS))


def daily_sales_anomalies(
    spark: SparkSession, data_dir: str, factor: float = 5.0
) -> DataFrame:
    """Detect high and low outliers in each store's daily sales, such as those caused by a mistyped quantity."""
    return trends.daily_sales_anomalies(read_table(spark, data_dir, FACTS), factor)


def product_abc_classes(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Rank products by annual sales and classify them as A, B or C by cumulative revenue share."""
    return trends.product_abc_classes(read_table(spark, data_dir, FACTS), year)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and sales in subsequent months for each monthly cohort of new customers."""
    return trends.customer_cohort_retention(read_table(spark, data_dir, FACTS))


def approx_store_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer counts per store by month, by year and overall."""
    return trends.approx_store_customers(read_table(spark, data_dir, FACTS))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per store and year."""
    return trends.approx_order_value_quantiles(read_table(spark, data_dir, FACTS))


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 2
) -> DataFrame:
    """Find product pairs that co-occur in orders, using the feed because the fact table keeps one line per order."""
    return baskets.find_frequent_pairs(read_lines(spark, data_dir), min_orders)


def copurchase_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph of multi-product orders."""
    return baskets.compute_copurchase_rank(read_lines(spark, data_dir))
