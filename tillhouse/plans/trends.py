"""Rollups, rankings and time series over the fact table.

Facts are first aggregated to the finest grain of each report. Window functions then run over days or
months, so partition size is bounded by the date range regardless of store or supplier volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import in_year, month_index, order_date_parts
from tillhouse.operators.ranking import with_running_totals

# Cumulative revenue threshold of each class, in percent. The remainder is class C.
ABC_LIMITS = {"A": 80, "B": 95}

# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14
# Quantiles have a relative rank error of at most 1 / 1000.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def store_time_rollup(facts: DataFrame) -> DataFrame:
    """Roll up orders and sales by store and month, with quarter, year and store subtotals and a grand total."""
    monthly_totals = facts.groupBy(
        "store_id", *order_date_parts("year", "quarter", "month")
    ).agg(*_order_aggregates())
    return monthly_totals.rollup("store_id", "year", "quarter", "month").agg(
        *_subtotal_aggregates()
    )


def sales_cube(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate orders and sales for all 16 grouping sets of store, supplier, customer gender and year."""
    base_totals = (
        facts.join(customers, "customer_id")
        .groupBy("store_id", "supplier_id", "gender", *order_date_parts("year"))
        .agg(*_order_aggregates())
    )
    return base_totals.cube("store_id", "supplier_id", "gender", "year").agg(
        *_subtotal_aggregates()
    )


def supplier_sales_growth(facts: DataFrame) -> DataFrame:
    """Compare each supplier's monthly sales with the previous month and the same month of the previous year."""
    month_window = Window.partitionBy("supplier_id").orderBy(
        F.col("year") * 12 + F.col("month")
    )

    def lag_sales(months: int) -> Column:
        return F.zeroifnull(
            F.sum("total_sales").over(month_window.rangeBetween(-months, -months))
        )

    prev_year_sales = F.col("prev_year_sales")
    return (
        facts.groupBy("supplier_id", *order_date_parts("year", "month"))
        .agg(F.sum("sales_amount").alias("total_sales"))
        .withColumns(
            {"prev_month_sales": lag_sales(1), "prev_year_sales": lag_sales(12)}
        )
        .withColumn(
            "yearly_growth",
            F.when(
                prev_year_sales > 0,
                (F.col("total_sales") - prev_year_sales) / prev_year_sales,
            ),
        )
    )


def top_products_per_store(facts: DataFrame, products: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` products by sales for each store and quarter, breaking ties by the lowest id.

    Spark also applies the rank limit before the shuffle, so each task emits at most ``n`` rows per group.
    """
    rank_window = Window.partitionBy("store_id", "year", "quarter").orderBy(
        F.desc("total_sales"), "product_id"
    )
    return (
        facts.groupBy("store_id", *order_date_parts("year", "quarter"), "product_id")
        .agg(F.sum("sales_amount").alias("total_sales"))
        .withColumn("sales_rank", F.row_number().over(rank_window))
        .filter(F.col("sales_rank") <= n)
        .join(products, "product_id", "left")
        .select(
            "store_id",
            "year",
            "quarter",
            "sales_rank",
            "product_id",
            "product_name",
            "total_sales",
        )
    )


def store_rolling_sales(facts: DataFrame) -> DataFrame:
    """Return each store's daily sales with year-to-date totals and rolling totals over 7 and 28 calendar days."""
    day_window = Window.partitionBy("store_id").orderBy(F.unix_date("order_date"))
    ytd_window = Window.partitionBy("store_id", F.year("order_date")).orderBy(
        "order_date"
    )
    return _daily_sales(facts).withColumns(
        {
            "sales_7d": F.sum("day_sales").over(day_window.rangeBetween(-6, 0)),
            "sales_28d": F.sum("day_sales").over(day_window.rangeBetween(-27, 0)),
            "sales_ytd": F.sum("day_sales").over(ytd_window),
        }
    )


def daily_sales_anomalies(facts: DataFrame, threshold: float) -> DataFrame:
    """Find days with sales more than ``threshold`` median absolute deviations from the store's median for the year."""
    store_year_window = Window.partitionBy("store_id", "year")
    deviation = F.abs(F.col("day_sales") - F.col("median_sales"))
    return (
        _daily_sales(facts)
        .select("*", *order_date_parts("year"))
        .withColumn("median_sales", F.median("day_sales").over(store_year_window))
        .withColumn("median_deviation", F.median(deviation).over(store_year_window))
        .filter(
            (F.col("median_deviation") > 0)
            & (deviation > threshold * F.col("median_deviation"))
        )
        .drop("year")
    )


def product_abc_classes(facts: DataFrame, year: int) -> DataFrame:
    """Rank products with positive sales in a year and assign ABC classes by the revenue share of higher-ranked ones."""
    totals = (
        facts.filter(in_year("order_date", year))
        .groupBy("product_id")
        .agg(F.sum("sales_amount").alias("total_sales"))
        .filter(F.col("total_sales") > 0)
    )
    ranked, grand_totals = with_running_totals(
        totals,
        [F.desc("total_sales"), "product_id"],
        {"sales_rank": F.lit(1), "revenue": F.col("total_sales")},
    )
    total_revenue = F.lit(grand_totals["revenue"]).cast("decimal(20,0)")
    preceding_revenue = (F.col("revenue") - F.col("total_sales")).cast("decimal(20,0)")
    classes = [
        F.when(preceding_revenue * 100 < total_revenue * limit, name)
        for name, limit in ABC_LIMITS.items()
    ]
    return ranked.select(
        "product_id",
        "total_sales",
        "sales_rank",
        (F.col("revenue") / total_revenue.cast("double")).alias("cumulative_share"),
        F.coalesce(*classes, F.lit("C")).alias("abc_class"),
    )


def customer_cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly active customers and sales for each cohort, defined by the month of first purchase."""
    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    # Every customer is active in their first month, so the maximum equals the cohort size.
    cohort_size = (
        F.max("active_customers")
        .over(Window.partitionBy("cohort_month"))
        .alias("cohort_size")
    )
    return (
        facts.groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("sales_amount").alias("total_sales"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since)
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("total_sales").alias("total_sales"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size,
            "active_customers",
            "total_sales",
        )
    )


def approx_store_customers(facts: DataFrame) -> DataFrame:
    """Estimate distinct customers per store and month. Higher rollup levels merge the monthly HLL sketches."""
    return (
        facts.groupBy("store_id", *order_date_parts("year", "month"))
        .agg(
            F.count("*").alias("order_count"),
            F.hll_sketch_agg("customer_id", HLL_PRECISION).alias("customers"),
        )
        .rollup("store_id", "year", "month")
        .agg(
            _grouping_level(),
            F.sum("order_count").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )


def approx_order_value_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate order value quantiles per store and year using mergeable sketches."""
    estimates = F.percentile_approx(
        "sales_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        facts.groupBy("store_id", *order_date_parts("year"))
        .agg(F.count("*").alias("order_count"), estimates.alias("quantiles"))
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def _daily_sales(facts: DataFrame) -> DataFrame:
    return facts.groupBy("store_id", "order_date").agg(
        F.sum("sales_amount").alias("day_sales")
    )


def _order_aggregates() -> list[Column]:
    return [
        F.count("*").alias("order_count"),
        F.sum("sales_amount").alias("total_sales"),
    ]


def _subtotal_aggregates() -> list[Column]:
    return [
        _grouping_level(),
        *[F.sum(name).alias(name) for name in ("order_count", "total_sales")],
    ]


def _grouping_level() -> Column:
    return F.grouping_id().cast("int").alias("grouping_level")
