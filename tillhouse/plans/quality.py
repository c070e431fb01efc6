"""Data quality reports on the sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.cleaning import has_plausible_date
from tillhouse.plans.trends import HLL_PRECISION

# Inclusive upper bound of each delay band, in days. Longer delays are labeled "older".
DELAY_BANDS = {"future": -1, "same_day": 0, "week": 7, "month": 31}


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, empty string count, max length and approximate distinct count in one scan."""
    profiles = F.array(
        *[_profile_column(name, is_text=dtype == "string") for name, dtype in df.dtypes]
    )
    return df.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def find_master_conflicts(master: DataFrame, lines: DataFrame) -> DataFrame:
    """Find products with conflicting conformed master rows, and count the order lines that reference them."""
    count_columns = {
        "price_count": "price",
        "supplier_count": "supplier_id",
        "store_count": "store_id",
    }
    conflicts = (
        master.filter(F.isnotnull("product_id"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("master_rows"),
            *[
                F.count_distinct(column).alias(name)
                for name, column in count_columns.items()
            ],
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .filter(F.greatest(*count_columns) > 1)
    )
    line_counts = lines.groupBy("product_id").agg(F.count("*").alias("feed_rows"))
    return conflicts.join(line_counts, "product_id", "left").fillna({"feed_rows": 0})


def find_customer_conflicts(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Find customers with more than one name or gender across conformed order lines and the stored dimension."""
    customer_records = (
        lines.filter(F.isnotnull("customer_id"))
        .select(*customers.columns, "feed_pos")
        .unionByName(customers, allowMissingColumns=True)
    )
    attribute_values = (
        customer_records.unpivot(
            ["customer_id", "feed_pos"],
            ["customer_name", "gender"],
            "attribute",
            "value",
        )
        .groupBy(
            "customer_id",
            (F.col("attribute") == "customer_name").alias("is_name"),
            "value",
        )
        .agg(
            F.max("feed_pos").alias("last_seen"),
            F.max(F.isnull("feed_pos")).alias("is_stored"),
        )
    )
    is_non_empty = F.col("value") != ""
    is_name = is_non_empty & F.col("is_name")
    return (
        attribute_values.groupBy("customer_id")
        .agg(
            F.count_if(is_name).alias("name_count"),
            F.count_if(is_non_empty & ~F.col("is_name")).alias("gender_count"),
            F.max("is_stored").alias("is_stored"),
            F.max_by("value", F.when(is_name, F.col("last_seen"))).alias("latest_name"),
        )
        .filter(F.greatest("name_count", "gender_count") > 1)
    )


def find_stale_products(stored_products: DataFrame, products: DataFrame) -> DataFrame:
    """Find stored products that differ from the product list, and report the first failed check for each."""
    master_products = products.select(
        "product_id",
        F.col("product_name").alias("master_name"),
        F.col("product_price").alias("master_price"),
        F.lit(True).alias("is_listed"),
    )
    finding = (
        F.when(F.isnull("is_listed"), "not_in_master")
        .when(F.isnull("master_price"), "bad_master_price")
        .when(F.col("product_price") != F.col("master_price"), "price_changed")
        .when(~F.equal_null("product_name", "master_name"), "name_changed")
    )
    return (
        stored_products.join(master_products, "product_id", "left")
        .select(
            "product_id",
            finding.alias("finding"),
            F.col("product_price").alias("stored_price"),
            "master_price",
        )
        .filter(F.isnotnull("finding"))
    )


def summarize_arrival_delays(lines: DataFrame) -> DataFrame:
    """Count distinct conformed feed rows by arrival month and delay band, measured from the order date."""
    delay = F.datediff("recorded_date", "order_date")
    bands = [F.when(delay <= max_days, name) for name, max_days in DELAY_BANDS.items()]
    return (
        lines.select(
            "feed_pos",
            F.col("recorded_at").cast("date").alias("recorded_date"),
            "order_date",
        )
        .filter(has_plausible_date())
        .distinct()
        .groupBy(
            F.trunc("recorded_date", "month").alias("recorded_month"),
            F.coalesce(*bands, F.lit("older")).alias("delay_band"),
        )
        .agg(F.count("*").alias("row_count"), F.max(delay).alias("max_delay_days"))
    )


def _profile_column(name: str, is_text: bool) -> Column:
    # Hash the values first, because the HLL sketch supports only a few types and ignores empty strings.
    sketch = F.hll_sketch_agg(
        F.when(F.isnotnull(name), F.xxhash64(name)), HLL_PRECISION
    )
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(F.isnull(name)).alias("null_count"),
        (F.count_if(F.col(name) == "") if is_text else F.lit(None))
        .cast("bigint")
        .alias("empty_count"),
        (F.max(F.length(name)) if is_text else F.lit(None))
        .cast("int")
        .alias("max_length"),
        F.hll_sketch_estimate(sketch).alias("approx_distinct"),
    )
