"""Streaming sinks that write each micro-batch exactly once.

Every ``start_`` function in this package takes a trigger ``interval``. With one, such as ``"30 seconds"``,
the query runs until it is stopped. Without one it processes the available data and then terminates.
"""

import signal
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.sources.store import TableStore, Transaction
from tillhouse.warehouse.maintenance import compact_recent_parts

BatchHandler = Callable[[DataFrame, int], None]
BatchWriter = Callable[[Transaction, DataFrame], object]

_STOP_SIGNALS = (signal.SIGINT, signal.SIGTERM)


def make_idempotent_handler(
    store: TableStore, name: str, write_batch: BatchWriter
) -> BatchHandler:
    """Return a ``foreachBatch`` handler that runs ``write_batch`` in a transaction, skipping committed batches.

    Spark reruns a micro-batch if it stopped before checkpointing it. The batch id is committed with
    the rows, keyed by the query id from the stream's checkpoint, so the rerun is detected.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_key = f"{name}/{store.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        with store.transaction() as transaction:
            if batch_id > transaction.marks.get(last_batch_key, -1):
                write_batch(transaction, batch_df)
                compact_recent_parts(transaction)
                transaction.marks[last_batch_key] = batch_id
            else:
                # Upstream stateful operators commit their state only when the batch is consumed.
                batch_df.write.format("noop").mode("append").save()

    return handle_batch


def start_foreach_batch(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    handler: BatchHandler,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handler`` and checkpoints in the store under ``name``."""
    writer = _build_stream_writer(stream_df, store.checkpoint_location(name), interval)
    return writer.outputMode(mode).foreachBatch(handler).start()


def start_transactional_sink(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    write_batch: BatchWriter,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that commits each micro-batch to the store using ``write_batch``."""
    return start_foreach_batch(
        stream_df,
        store,
        name,
        make_idempotent_handler(store, name, write_batch),
        interval,
        mode,
    )


def start_parquet_sink(
    stream_df: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet table using Spark's file sink, which maintains its own commit log."""
    return (
        _build_stream_writer(stream_df, f"{location}/_checkpoint", interval)
        .format("parquet")
        .start(location)
    )


def run_until_signal(query: StreamingQuery) -> None:
    """Wait for a query to terminate.

    SIGINT or SIGTERM stops it gracefully after the current micro-batch. A second signal stops it immediately.
    """
    progress_at_signal, received_signals = None, []
    previous_handlers = {
        signum: signal.signal(signum, lambda signum, _: received_signals.append(signum))
        for signum in _STOP_SIGNALS
    }
    try:
        while not query.awaitTermination(timeout=0.05 if received_signals else 1):
            progress = query.lastProgress.timestamp if query.lastProgress else None
            if not received_signals:
                progress_at_signal = progress
            elif (
                len(received_signals) > 1
                or progress != progress_at_signal
                or not query.status["isTriggerActive"]
            ):
                query.stop()
                return
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _build_stream_writer(
    stream_df: DataFrame, checkpoint_location: str, interval: str | None
) -> DataStreamWriter:
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_location)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
