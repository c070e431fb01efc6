"""Streaming deduplication of the order feed."""

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import to_event_time
from tillhouse.sources.scratch import ScratchDirectory
from tillhouse.sources.store import TableStore, Transaction
from tillhouse.streaming.sinks import start_transactional_sink
from tillhouse.warehouse.tables import insert_new_keys

FIRST_ORDERS = "first_orders"

_LATE_ROWS = "late_rows"
_NUM_SALT_BUCKETS = 64


def start_order_deduplication(
    lines: DataFrame, store: TableStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each order's conformed line with the lowest ``feed_pos`` when the order first arrives.

    The output table doubles as the deduplication state. Unlike a state store, it can grow without
    bound, and it lets each micro-batch pick the earliest line rather than an arbitrary one.
    """

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        with ScratchDirectory(store.spark) as scratch:
            insert_new_keys(
                transaction,
                FIRST_ORDERS,
                scratch.materialize(batch_df),
                "order_id",
                ["feed_pos"],
            )

    return start_transactional_sink(
        lines, store, FIRST_ORDERS, write_batch, trigger_interval
    )


def deduplicate_within_watermark(
    feed: DataFrame, key: str, watermark_delay: str
) -> DataFrame:
    """Drop rows whose key was emitted within ``watermark_delay`` of ``recorded_at``, and evict older keys.

    Rows may arrive out of ``recorded_at`` order by up to the delay. Streaming deduplication has no
    partial aggregation step, so a first pass on a salted key reduces skew from heavily duplicated keys.
    """
    salt = F.floor(F.rand(seed=0) * _NUM_SALT_BUCKETS)
    return (
        feed.withColumns({"_event_time": to_event_time("recorded_at"), "_salt": salt})
        .withWatermark("_event_time", watermark_delay)
        .dropDuplicatesWithinWatermark([key, "_salt"])
        .dropDuplicatesWithinWatermark([key])
        .drop("_event_time", "_salt")
    )


def await_and_report_late_rows(query: StreamingQuery, store: TableStore) -> None:
    """Wait for a query to terminate. Warn about rows its watermark drops and count them for ``get_late_row_count``."""
    last_reported_batch_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(timeout=1)
        batches = [
            batch
            for batch in query.recentProgress
            if batch.batchId > last_reported_batch_id and batch.numInputRows
        ]
        last_reported_batch_id = max(
            (batch.batchId for batch in batches), default=last_reported_batch_id
        )
        if late_row_count := sum(
            state.numRowsDroppedByWatermark
            for batch in batches
            for state in batch.stateOperators
        ):
            with _open_late_row_store(store).transaction() as transaction:
                transaction.marks[_LATE_ROWS] = (
                    transaction.marks.get(_LATE_ROWS, 0) + late_row_count
                )
            warnings.warn(
                f"{late_row_count} rows came later than the stream waits for and were left out",
                stacklevel=2,
            )


def get_late_row_count(store: TableStore) -> int:
    """Return the total number of rows dropped by the watermarks of the store's streams."""
    return _open_late_row_store(store).snapshot().marks.get(_LATE_ROWS, 0)


def _open_late_row_store(store: TableStore) -> TableStore:
    """Open a separate store for the count, because the running stream must be the main store's only writer."""
    return TableStore(store.spark, f"{store.location}/_{_LATE_ROWS}")
