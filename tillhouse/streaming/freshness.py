"""Streaming load that records backlog, throughput and latency metrics."""

import time

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.store import TableStore
from tillhouse.streaming.inbox import Inbox
from tillhouse.streaming.loads import LOAD_STREAM
from tillhouse.streaming.replay import Replay
from tillhouse.streaming.sinks import (
    BatchWriter,
    make_idempotent_handler,
    start_foreach_batch,
)

LOAD_METRICS = "load_metrics"


def start_load_with_metrics(
    source: Inbox | Replay,
    store: TableStore,
    batch_writer: BatchWriter,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Load the source and append a row to ``load_metrics`` after each micro-batch commits.

    A row's latency is the time from the arrival of its file to the commit of its micro-batch. The
    backlog is the files still waiting to be loaded at that point.
    """
    feed = source.stream(store.spark).withColumn("arrived", source.arrival_time())
    load_batch = make_idempotent_handler(store, LOAD_STREAM, batch_writer)

    def load_and_record_metrics(batch_df: DataFrame, batch_id: int) -> None:
        started_at = time.time()
        load_batch(batch_df, batch_id)
        committed_at = time.time()
        arrival_stats = batch_df.agg(
            F.count("*").alias("rows"),
            F.min("arrived").alias("oldest"),
            F.avg(committed_at - F.col("arrived")).alias("mean_delay"),
            F.max("arrived").alias("newest"),
        )
        metrics = _build_metrics_row(
            batch_df.sparkSession,
            source,
            batch_id,
            started_at,
            committed_at,
            arrival_stats.first(),
        )
        write_metrics = make_idempotent_handler(
            store,
            LOAD_METRICS,
            lambda transaction, df: transaction.append(LOAD_METRICS, df),
        )
        write_metrics(metrics, batch_id)

    return start_foreach_batch(
        feed, store, LOAD_STREAM, load_and_record_metrics, trigger_interval
    )


def _build_metrics_row(
    spark: SparkSession,
    source: Inbox | Replay,
    batch_id: int,
    started_at: float,
    committed_at: float,
    arrival_stats: Row,
) -> DataFrame:
    """Build the metrics row for one micro-batch. ``started_at`` and ``committed_at`` are in epoch seconds."""
    return source.backlog(spark, arrival_stats["newest"]).agg(
        F.lit(batch_id).cast("bigint").alias("chunk_id"),
        F.timestamp_seconds(F.lit(committed_at)).alias("visible_at"),
        F.lit(arrival_stats["rows"]).cast("bigint").alias("row_count"),
        F.lit(committed_at - started_at).alias("load_seconds"),
        F.lit(arrival_stats["rows"] / (committed_at - started_at)).alias(
            "rows_per_second"
        ),
        F.round(F.lit(arrival_stats["mean_delay"]).cast("double"), 6).alias(
            "mean_delay_seconds"
        ),
        F.round(committed_at - F.lit(arrival_stats["oldest"]), 6).alias(
            "max_delay_seconds"
        ),
        F.count("*").alias("backlog_files"),
        F.zeroifnull(F.sum("length")).alias("backlog_bytes"),
    )
