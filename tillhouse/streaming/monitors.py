"""Streaming monitors over the incoming feed, independent of the warehouse."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.cleaning import (
    REQUIRED_COLUMNS_BY_REASON,
    conform,
    enrich_with_products,
)
from tillhouse.sources.scratch import ScratchDirectory
from tillhouse.sources.store import Snapshot, TableStore, Transaction
from tillhouse.streaming.dedup import deduplicate_within_watermark
from tillhouse.streaming.loads import LineValidator
from tillhouse.streaming.sinks import start_transactional_sink
from tillhouse.warehouse.tables import add_to_totals, read_totals

HOURLY_SALES = "hourly_store_sales"
REJECT_COUNTS = "reject_counts"
HOT_PRODUCTS = "hot_products"

# Number of products the sketch tracks per possible hot product. This keeps its error well under
# a tenth of the threshold.
_COUNTERS_PER_HOT_PRODUCT = 50


def start_hourly_sales(
    feed: DataFrame,
    products: DataFrame,
    store: TableStore,
    watermark_delay: str = "1 hour",
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain line count, units and sales totals per store and hourly window of ``recorded_at``.

    Duplicate rows count once, and rows may arrive out of order by up to ``watermark_delay``. Each
    micro-batch is added to the stored totals, so the current hour is visible before its window closes.
    """

    def update_totals(transaction: Transaction, batch_df: DataFrame) -> None:
        hour_start = F.window("recorded_at", "1 hour").start.alias("hour_start")
        # Stateful queries run without adaptive execution, so pre-aggregate to keep hot products from skewing the join.
        line_counts = batch_df.groupBy(hour_start, "product_id", "quantity").agg(
            F.count("*").alias("line_count")
        )
        with ScratchDirectory(store.spark) as scratch:
            priced_df = enrich_with_products(
                scratch.materialize(line_counts), products
            ).filter(F.isnotnull("sales_amount"))
            increments = priced_df.select(
                "store_id",
                "hour_start",
                "line_count",
                (F.col("line_count") * F.col("quantity")).alias("units"),
                (F.col("line_count") * F.col("sales_amount")).alias("line_sales"),
            )
            add_to_totals(
                transaction, HOURLY_SALES, increments, ["store_id", "hour_start"]
            )

    lines = conform(feed).select("feed_pos", "recorded_at", "product_id", "quantity")
    return start_transactional_sink(
        deduplicate_within_watermark(lines, "feed_pos", watermark_delay),
        store,
        HOURLY_SALES,
        update_totals,
        trigger_interval,
    )


def read_hourly_sales(snapshot: Snapshot) -> DataFrame:
    """Read the totals maintained by ``start_hourly_sales``."""
    return read_totals(snapshot, HOURLY_SALES, ["store_id", "hour_start"])


def start_reject_counts(
    feed: DataFrame,
    store: TableStore,
    screener: LineValidator,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the total row count and the count for each reject reason, per arrival date."""

    def update_counts(transaction: Transaction, batch_df: DataFrame) -> None:
        increments = screener(conform(batch_df)).select(
            F.col("recorded_at").cast("date").alias("recorded_date"),
            F.lit(1).cast("bigint").alias("row_count"),
            *[
                F.col("reject_reason").eqNullSafe(reason).cast("bigint").alias(reason)
                for reason in REQUIRED_COLUMNS_BY_REASON
            ],
        )
        add_to_totals(transaction, REJECT_COUNTS, increments, ["recorded_date"])

    # Spark can't prune columns across foreachBatch, so drop the wide string columns first.
    return start_transactional_sink(
        feed.drop("customer_name", "gender"),
        store,
        REJECT_COUNTS,
        update_counts,
        trigger_interval,
    )


def read_reject_counts(snapshot: Snapshot) -> DataFrame:
    """Read the counts maintained by ``start_reject_counts`` and add each day's reject rate."""
    daily_counts = read_totals(snapshot, REJECT_COUNTS, ["recorded_date"])
    return daily_counts.withColumn(
        "unusable_share",
        sum(map(F.col, REQUIRED_COLUMNS_BY_REASON)) / F.col("row_count"),
    )


def start_hot_products(
    feed: DataFrame,
    store: TableStore,
    min_share: float,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """After each micro-batch, publish the products that account for at least ``min_share`` of all rows so far.

    The only state is a fixed-size frequent-items sketch, into which each task's sketch is merged.
    It never underestimates, so no hot product is missed.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError(f"min_share must be from 0.0001 to 1, not {min_share}")
    max_hot_products = math.ceil(1 / min_share)
    top_products = F.expr(
        f"approx_top_k(product_id, {2 * max_hot_products}, {_COUNTERS_PER_HOT_PRODUCT * max_hot_products})"
    )
    valid_df = conform(feed).filter(F.isnotnull("product_id"))
    summary_df = valid_df.agg(
        top_products.alias("leaders"), F.count("*").alias("total_rows")
    )

    def publish_hot_products(transaction: Transaction, batch_df: DataFrame) -> None:
        estimates = batch_df.select(
            F.inline("leaders").alias("product_id", "approx_rows"), "total_rows"
        )
        transaction.replace(
            HOT_PRODUCTS,
            estimates.filter(F.col("approx_rows") / F.col("total_rows") >= min_share),
        )

    return start_transactional_sink(
        summary_df,
        store,
        HOT_PRODUCTS,
        publish_hot_products,
        trigger_interval,
        mode="complete",
    )
