"""Row count and revenue reconciliation for a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import order_date_parts
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.totals import sum_by_label
from tillhouse.plans.cleaning import REQUIRED_COLUMNS_BY_REASON
from tillhouse.plans.loading import LOADED, REJECT_REASONS, LoadPlan
from tillhouse.schemas import MONEY_TOTAL


def reconcile_lines(plan: LoadPlan) -> DataFrame:
    """Return the line count per outcome, with total sales for outcomes whose lines could be priced."""
    metrics = plan.outcomes().select(
        "outcome",
        F.lit(1).alias("row_count"),
        F.col("sales_amount").alias("total_sales"),
    )
    totals = sum_by_label(metrics, "outcome", [LOADED, *REJECT_REASONS])
    is_priced = ~F.col("outcome").isin(*REQUIRED_COLUMNS_BY_REASON)
    return totals.withColumn("total_sales", F.when(is_priced, F.col("total_sales")))


def summarize_dropped_lines(plan: LoadPlan) -> DataFrame:
    """Return the count and sales of the products dropped from each loaded order, counting each product once."""
    order_products = plan.admitted_lines.groupBy("order_id", "product_id").agg(
        F.min_by("sales_amount", "feed_pos").alias("sales_amount")
    )
    loaded_orders = plan.loaded_lines.select(
        "order_id",
        F.col("product_id").alias("loaded_product"),
        F.col("sales_amount").alias("loaded_sales"),
    )
    return (
        join_lookup(order_products, loaded_orders, ["order_id"])
        .filter(F.col("product_id") != F.col("loaded_product"))
        .groupBy("order_id", "loaded_sales")
        .agg(
            F.count("*").alias("dropped_lines"),
            F.sum("sales_amount").alias("dropped_sales"),
        )
    )


def compute_truncation_loss(loaded_lines: DataFrame) -> DataFrame:
    """Compare whole-dollar sales with the exact ``quantity`` times ``product_price``, per store and month."""
    return (
        loaded_lines.groupBy("store_id", *order_date_parts("year", "month"))
        .agg(
            F.count("*").alias("order_count"),
            F.sum("sales_amount").alias("total_sales"),
            F.sum(F.col("quantity") * F.col("product_price"))
            .cast(MONEY_TOTAL)
            .alias("exact_sales"),
        )
        .withColumn(
            "lost_sales",
            (F.col("exact_sales") - F.col("total_sales")).cast(MONEY_TOTAL),
        )
    )


def find_restated_months(stored_facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Return the supplier months restated by late-arriving facts, dated on or before the latest stored fact."""
    max_stored_date = stored_facts.agg(F.max("order_date")).scalar()
    late_totals = (
        new_facts.filter(F.col("order_date") <= max_stored_date)
        .groupBy("supplier_id", *order_date_parts("year", "month"))
        .agg(
            F.count("*").alias("late_orders"), F.sum("sales_amount").alias("late_sales")
        )
    )
    stored_totals = stored_facts.groupBy(
        "supplier_id", *order_date_parts("year", "month")
    ).agg(F.sum("sales_amount").alias("sales_before"))
    sales_after = (F.col("sales_before") + F.col("late_sales")).alias("sales_after")
    return (
        late_totals.join(stored_totals, ["supplier_id", "year", "month"], "left")
        .fillna({"sales_before": 0})
        .select(
            "supplier_id",
            "year",
            "month",
            "sales_before",
            "late_orders",
            "late_sales",
            sales_after,
        )
    )


def compute_snapshot_changes(
    before: DataFrame, after: DataFrame, new_facts: DataFrame
) -> DataFrame:
    """Return the store and product totals ``after`` a refresh, each marked as inserted, updated or unchanged."""
    join_keys = ["store_id", "prod_id"]
    new_order_counts = new_facts.groupBy(
        "store_id", F.col("product_id").alias("prod_id")
    ).agg(F.count("*").alias("new_orders"))
    status = (
        F.when(F.isnull("was_stored"), "inserted")
        .when(F.isnull("new_orders"), "unchanged")
        .otherwise("updated")
    )
    return (
        after.join(new_order_counts, join_keys, "left")
        .join(
            before.select(*join_keys, F.lit(True).alias("was_stored")),
            join_keys,
            "left",
        )
        .select(
            *join_keys,
            "store_total",
            F.zeroifnull("new_orders").alias("new_orders"),
            status.alias("row_status")
        )
    )
