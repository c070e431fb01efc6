"""Buffer order lines for late-arriving products until the product is listed.

A line is buffered if its product is not in the master data and was never listed before the line arrived.
Only a product's first listing matters, so each micro-batch of the change log keeps one row per unknown
product. A stream-stream join would instead match each pending line with every later change.

The two streams advance independently. A line is resolved only once the change stream's watermark has passed
its listing time or its deadline, so the result doesn't depend on which stream is ahead.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import epoch_micros
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.keys import deduplicate_by_key, prune_stored_rows
from tillhouse.parallel import run_concurrently
from tillhouse.plans.cleaning import conform
from tillhouse.plans.master import conform_master
from tillhouse.sources.scratch import ScratchDirectory, materialize
from tillhouse.sources.store import TableStore, Transaction
from tillhouse.streaming.sinks import start_transactional_sink
from tillhouse.warehouse.tables import insert_new_keys, union_with_existing

FIRST_LISTINGS = "first_listings"
PENDING_LINES = "waiting_lines"
RESOLVED_LINES = "settled_lines"

# Key in ``marks`` for the latest changed_at seen. Like all timestamps in this module, it is in microseconds.
_CHANGES_WATERMARK_KEY = "changes_seen_to"
_MIN_TIMESTAMP = -(2**63)
_MAX_TIMESTAMP = 2**63 - 1


def build_known_product_ids(master_df: DataFrame) -> DataFrame:
    """Materialize the distinct product ids of the raw master data as a sorted lookup table."""
    known_ids_df = (
        conform_master(master_df)
        .select("product_id", F.lit(True).alias("is_known"))
        .distinct()
    )
    return materialize(known_ids_df.sortWithinPartitions("product_id"))


def start_pending_buffer(
    feed_df: DataFrame,
    changes_df: DataFrame,
    known_ids_df: DataFrame,
    store: TableStore,
    max_wait: timedelta,
    interval: str | None = None,
) -> StreamingQuery:
    """Buffer lines of unknown products for up to ``max_wait``, and append them to ``settled_lines`` once resolved.

    ``changes_df`` must arrive in ``changed_at`` order. A released line has its listing's ``change_id``
    and ``price``, and its ``wait_seconds``. These columns are null for an expired line.
    """
    line_events_df = conform(feed_df).select(
        "product_id", epoch_micros("recorded_at").alias("recorded_at"), "feed_pos"
    )
    change_events_df = conform_master(changes_df).select(
        "product_id",
        epoch_micros("changed_at").alias("changed_at"),
        "change_id",
        "is_removed",
        "price",
    )
    is_unknown = F.isnotnull("product_id") & F.isnull("is_known")

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        with ScratchDirectory(store.spark) as scratch:
            flagged_df = join_lookup(
                batch_df,
                prune_stored_rows(known_ids_df, batch_df, "product_id"),
                ["product_id"],
                "left",
            )
            events_df = scratch.materialize(
                flagged_df.filter(is_unknown | F.isnotnull("change_id"))
            )
            previous_watermark = F.lit(
                transaction.marks.get(_CHANGES_WATERMARK_KEY, _MIN_TIMESTAMP)
            )
            watermark = events_df.agg(
                F.greatest(F.max("changed_at"), previous_watermark)
            ).first()[0]
            transaction.marks[_CHANGES_WATERMARK_KEY] = watermark
            _insert_first_listings(
                transaction, events_df.filter(is_unknown & ~F.col("is_removed"))
            )
            new_lines_df = events_df.filter(F.isnotnull("feed_pos")).select(
                "feed_pos", "product_id", "recorded_at"
            )
            _resolve_pending_lines(
                transaction,
                union_with_existing(transaction, PENDING_LINES, new_lines_df),
                max_wait,
                watermark,
            )

    return start_transactional_sink(
        line_events_df.unionByName(change_events_df, allowMissingColumns=True),
        store,
        PENDING_LINES,
        process_batch,
        interval,
    )


def flush_pending_buffer(store: TableStore, max_wait: timedelta) -> None:
    """Resolve all remaining pending lines. Call this after both streams have ended."""
    with store.transaction() as transaction:
        _resolve_pending_lines(
            transaction, transaction.read(PENDING_LINES), max_wait, _MAX_TIMESTAMP
        )


def _insert_first_listings(transaction: Transaction, listings_df: DataFrame) -> None:
    # Bitwise NOT reverses the id order, so the highest change_id sorts first among equal timestamps.
    tiebreak = F.bitwise_not("change_id").alias("tiebreak")
    new_listings_df = listings_df.select(
        "product_id", "changed_at", tiebreak, "change_id", "price"
    )
    transaction.append(FIRST_LISTINGS, _get_earliest_listings(new_listings_df))


def _get_earliest_listings(listings_df: DataFrame) -> DataFrame:
    return deduplicate_by_key(listings_df, ["product_id"], ["changed_at", "tiebreak"])


def _resolve_pending_lines(
    transaction: Transaction,
    buffered_df: DataFrame,
    max_wait: timedelta,
    watermark: int,
) -> None:
    listed_at = F.col("changed_at")
    recorded_at = F.col("recorded_at")
    deadline = recorded_at + max_wait // timedelta(microseconds=1)
    listings_df = _get_earliest_listings(
        prune_stored_rows(transaction.read(FIRST_LISTINGS), buffered_df, "product_id")
    )
    pending_df = join_lookup(buffered_df, listings_df, ["product_id"], "left").filter(
        listed_at.isNull() | (listed_at > recorded_at)
    )
    is_resolved = F.least(listed_at, deadline) < watermark
    release_columns = {
        "change_id": F.col("change_id"),
        "price": F.col("price"),
        "wait_seconds": F.floor((listed_at - recorded_at) / 1_000_000),
    }
    resolved_df = pending_df.filter(is_resolved).select(
        "feed_pos",
        "product_id",
        *[
            F.when(listed_at <= deadline, value).alias(name)
            for name, value in release_columns.items()
        ],
    )
    run_concurrently(
        transaction.spark,
        [
            lambda: insert_new_keys(
                transaction, RESOLVED_LINES, resolved_df, "feed_pos", ["change_id"]
            ),
            lambda: transaction.replace(
                PENDING_LINES,
                pending_df.filter(~is_resolved).select(buffered_df.columns).distinct(),
            ),
        ],
    )
