"""Streaming jobs that replay a stored feed in micro-batches.

``max_files_per_chunk`` limits the micro-batch size. When rerun with the same ``target``, a job resumes
from its checkpoint and processes any rows added to the feed since. For a live feed, start the same
queries from ``tillhouse.streaming`` with a trigger interval.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.jobs.inputs import read_products
from tillhouse.jobs.staging import ENRICHED_COLUMNS, LINE_COLUMNS
from tillhouse.plans import reports
from tillhouse.plans.cleaning import conform, enrich_with_products
from tillhouse.schemas import (
    DIMENSIONS,
    FEED,
    MASTER_CHANGES,
    PRODUCT_DIM,
    REJECTS,
    STAR_TABLES,
)
from tillhouse.sources.datasets import read_feed, read_master, read_master_changes
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import TableStore
from tillhouse.streaming import (
    dedup,
    freshness,
    loads,
    monitors,
    recovery,
    summaries,
    waiting,
)
from tillhouse.streaming.inbox import MAX_FILES_PER_BATCH
from tillhouse.streaming.replay import Replay, run_replays
from tillhouse.streaming.sinks import start_parquet_sink
from tillhouse.warehouse.inspection import compute_table_checksums
from tillhouse.warehouse.loads import LineLoader, load_lines
from tillhouse.warehouse.tables import read_star_schema, get_star_tables


def stream_transactions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files_per_chunk: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Ingest raw rows into the landing table exactly once, and return a daily summary of the table."""
    store = TableStore(spark, target)
    replay = _create_replay(store, "landing", data_dir, None, max_files_per_chunk)
    landing_df = _run_append_stream(store, replay, lambda feed_df: feed_df, "landing")
    return landing_df.groupBy(
        F.col("recorded_at").cast("date").alias("recorded_date")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("feed_pos").alias("distinct_rows"),
        F.min("feed_pos").alias("first_pos"),
        F.max("feed_pos").alias("last_pos"),
    )


def stream_enrich(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files_per_chunk: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Enrich transactions with product, price, supplier and store using a stream-static inner join."""
    store = TableStore(spark, target)
    replay = _create_replay(store, "enriched", data_dir, None, max_files_per_chunk)
    products_df = materialize(read_products(spark, data_dir))
    return _run_append_stream(
        store,
        replay,
        lambda feed_df: enrich_with_products(conform(feed_df), products_df)[
            ENRICHED_COLUMNS
        ],
        "enriched",
    )


def stream_dedup_orders(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files_per_chunk: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate by order ID, keeping the first line regardless of how late a duplicate arrives."""
    store = TableStore(spark, target)
    replay = _create_replay(
        store, dedup.FIRST_ORDERS, data_dir, "feed_pos", max_files_per_chunk
    )
    non_key_columns = [name for name in LINE_COLUMNS if name != "order_id"]
    _run_stream(
        spark,
        replay,
        lambda feed_df: dedup.start_order_deduplication(
            conform(feed_df).select("order_id", *non_key_columns), store
        ),
    )
    return store.read(dedup.FIRST_ORDERS)


def stream_dedup_within_horizon(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files_per_chunk: int = MAX_FILES_PER_BATCH,
    horizon: str = "24 hours",
) -> DataFrame:
    """Deduplicate orders within a watermark to bound state, and count how often each order is emitted.

    Rows that arrive in a later run more than ``horizon`` late are dropped with a warning.
    """
    store = TableStore(spark, target)

    def deduplicate_orders(feed_df: DataFrame) -> DataFrame:
        orders_df = (
            conform(feed_df)
            .select(*LINE_COLUMNS, "recorded_at")
            .filter(F.isnotnull("order_id"))
        )
        return dedup.deduplicate_within_watermark(orders_df, "order_id", horizon)

    replay = _create_replay(
        store, "recent_orders", data_dir, "recorded_at", max_files_per_chunk
    )
    emitted_df = _run_append_stream(store, replay, deduplicate_orders, "recent_orders")
    return emitted_df.groupBy("order_id").agg(F.count("*").alias("times_emitted"))


def stream_load_warehouse(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files_per_chunk: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Load the feed in micro-batches, and return the fact table joined to all dimensions."""
    store = _load_in_chunks(
        spark,
        data_dir,
        target,
        max_files_per_chunk,
        _current_master_validator(spark, data_dir),
    )
    return reports.star_join(
        read_star_schema(spark, store.location, *DIMENSIONS), DIMENSIONS
    )


def stream_load_live_master(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files_per_chunk: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Load the feed with a point-in-time lookup of price, supplier and store as of each order's arrival.

    Returns the facts with the first price loaded for each product.
    """
    validator = loads.make_point_in_time_validator(
        partial(read_master, spark, data_dir),
        partial(read_master_changes, spark, data_dir),
    )
    store = _load_in_chunks(spark, data_dir, target, max_files_per_chunk, validator)
    return reports.star_join(
        read_star_schema(spark, store.location, PRODUCT_DIM), [PRODUCT_DIM]
    ).drop("product_name")


def stream_load_restart(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files_per_chunk: int = MAX_FILES_PER_BATCH,
    stop_in_chunk: int = 1,
) -> DataFrame:
    """Abort the streaming load mid-batch, restart it, and return table row counts and checksums.

    Raises ``ValueError`` if batch ``stop_in_chunk`` is never reached, unless the feed has too few rows to fill it.
    """
    store = TableStore(spark, target)
    validator = _current_master_validator(spark, data_dir)
    try:
        with recovery.planned_stop(stop_in_chunk) as failing_loader:
            _load_in_chunks(
                spark,
                data_dir,
                store.location,
                max_files_per_chunk,
                validator,
                load=failing_loader,
            )
    except recovery.NeverStopped:
        if read_feed(spark, data_dir).count() > stop_in_chunk:
            raise
    recovered_store = _load_in_chunks(
        spark, data_dir, store.location, max_files_per_chunk, validator
    )
    return compute_table_checksums(
        get_star_tables(recovered_store.snapshot(), (*STAR_TABLES, REJECTS))
    )


def stream_load_freshness(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files_per_chunk: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Run the streaming load and report throughput, latency and backlog per micro-batch."""
    store = TableStore(spark, target)
    replay = _create_replay(
        store, loads.LOAD_STREAM, data_dir, "feed_pos", max_files_per_chunk
    )
    load_batch = loads.make_batch_loader(_current_master_validator(spark, data_dir))
    run_replays(
        [replay],
        lambda: freshness.start_load_with_metrics(
            replay, store, load_batch
        ).awaitTermination(),
    )
    return store.read(freshness.LOAD_METRICS).orderBy("chunk_id")


def stream_store_analysis(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files_per_chunk: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update order counts and sales by store and product during the streaming load."""
    validator = _current_master_validator(spark, data_dir)
    store = _load_in_chunks(
        spark,
        data_dir,
        target,
        max_files_per_chunk,
        validator,
        [summaries.update_store_totals],
    )
    return summaries.store_totals(store.snapshot())


def stream_top_customers(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files_per_chunk: int = MAX_FILES_PER_BATCH,
    year: int = 2020,
    n: int = reports.DEFAULT_TOP_N,
) -> DataFrame:
    """Maintain the top ``n`` customers by sales for ``year`` during the streaming load."""
    updater = partial(summaries.update_top_customers, year=year, n=n)
    store = _load_in_chunks(
        spark,
        data_dir,
        target,
        max_files_per_chunk,
        _current_master_validator(spark, data_dir),
        [updater],
    )
    return reports.leading_customers(store.read(summaries.TOP_CUSTOMERS), n)


def stream_wait_for_master(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files_per_chunk: int = MAX_FILES_PER_BATCH,
    wait_days: int = 14,
) -> DataFrame:
    """Buffer orders for unknown products, and return each with the master data change that resolved it, if any."""
    store = TableStore(spark, target)
    max_wait = timedelta(days=wait_days)
    feed_replay = _create_replay(
        store, waiting.PENDING_LINES, data_dir, "recorded_at", max_files_per_chunk
    )
    change_log_df = read_master_changes(spark, data_dir)
    changes_location = store.stream_location("changes")
    changes_replay = Replay(
        change_log_df,
        MASTER_CHANGES,
        changes_location,
        "changed_at",
        max_files_per_chunk,
    )
    known_product_ids = waiting.build_known_product_ids(read_master(spark, data_dir))

    def run_query() -> None:
        waiting.start_pending_buffer(
            feed_replay.stream(spark),
            changes_replay.stream(spark),
            known_product_ids,
            store,
            max_wait,
        ).awaitTermination()

    run_replays([feed_replay, changes_replay], run_query)
    waiting.flush_pending_buffer(store, max_wait)
    return store.read(waiting.RESOLVED_LINES)


def stream_hourly_store_sales(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files_per_chunk: int = MAX_FILES_PER_BATCH,
    lateness: str = "1 hour",
) -> DataFrame:
    """Aggregate order line counts, units and sales per store in hourly windows.

    Rows that arrive in a later run and are delayed by more than ``lateness`` are dropped with a warning.
    """
    store = TableStore(spark, target)
    replay = _create_replay(
        store, monitors.HOURLY_SALES, data_dir, "recorded_at", max_files_per_chunk
    )
    products_df = materialize(read_products(spark, data_dir))

    def run_query() -> None:
        query = monitors.start_hourly_sales(
            replay.stream(spark), products_df, store, lateness
        )
        dedup.await_and_report_late_rows(query, store)

    run_replays([replay], run_query)
    return monitors.read_hourly_sales(store.snapshot())


def stream_reject_monitor(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files_per_chunk: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Track the feed's daily reject rate and reject counts by reason."""
    store = TableStore(spark, target)
    replay = _create_replay(
        store, monitors.REJECT_COUNTS, data_dir, None, max_files_per_chunk
    )
    validator = _current_master_validator(spark, data_dir)
    _run_stream(
        spark,
        replay,
        lambda feed_df: monitors.start_reject_counts(feed_df, store, validator),
    )
    return monitors.read_reject_counts(store.snapshot())


def stream_hot_products(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_files_per_chunk: int = MAX_FILES_PER_BATCH,
    min_share: float = 0.005,
) -> DataFrame:
    """Detect heavy-hitter products in the feed, with memory usage independent of product cardinality."""
    store = TableStore(spark, target)
    replay = _create_replay(
        store, monitors.HOT_PRODUCTS, data_dir, None, max_files_per_chunk
    )
    _run_stream(
        spark,
        replay,
        lambda feed_df: monitors.start_hot_products(feed_df, store, min_share),
    )
    return store.read(monitors.HOT_PRODUCTS)


def _create_replay(
    store: TableStore,
    stream_name: str,
    data_dir: str,
    order_by: str | None,
    max_files_per_chunk: int,
) -> Replay:
    """Create the feed replay for a stream. Like the stream's checkpoint, it starts over after a store reset."""
    location = store.stream_location(f"{stream_name}-feed")
    return Replay(
        read_feed(store.spark, data_dir), FEED, location, order_by, max_files_per_chunk
    )


def _run_stream(
    spark: SparkSession, replay: Replay, start: Callable[[DataFrame], StreamingQuery]
) -> None:
    run_replays([replay], lambda: start(replay.stream(spark)).awaitTermination())


def _current_master_validator(
    spark: SparkSession, data_dir: str
) -> loads.LineValidator:
    return loads.make_current_master_validator(partial(read_master, spark, data_dir))


def _load_in_chunks(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    max_files_per_chunk: int,
    screener: loads.LineValidator,
    updates: Sequence[loads.SummaryUpdater] = (),
    load: LineLoader = load_lines,
) -> TableStore:
    store = TableStore(spark, target)
    replay = _create_replay(
        store, loads.LOAD_STREAM, data_dir, "feed_pos", max_files_per_chunk
    )
    _run_stream(
        spark,
        replay,
        lambda feed_df: loads.start_load(feed_df, store, screener, updates, load=load),
    )
    return store


def _run_append_stream(
    store: TableStore,
    replay: Replay,
    transform: Callable[[DataFrame], DataFrame],
    table: str,
) -> DataFrame:
    spark = store.spark
    location = f"{store.location}/{table}"

    def run_query() -> None:
        dedup.await_and_report_late_rows(
            start_parquet_sink(transform(replay.stream(spark)), location), store
        )

    run_replays([replay], run_query)
    return spark.read.schema(transform(replay.stream(spark)).schema).parquet(location)
