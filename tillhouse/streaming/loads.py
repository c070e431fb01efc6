"""Near-real-time warehouse load, with one commit per micro-batch.

The keys already in the warehouse are the only state. There is no watermark, so late rows are always
loaded and order ids are deduplicated across the full history.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.keys import prune_stored_rows
from tillhouse.plans.cleaning import DEFAULT_DATE_RULES, DateRules, conform
from tillhouse.plans.master import (
    build_change_log,
    prefilter_master_for_chunk,
    build_product_list,
    validate_point_in_time,
)
from tillhouse.schemas import MASTER_DATA
from tillhouse.sources.files import get_files_fingerprint
from tillhouse.sources.jdbc import DatabaseSource
from tillhouse.sources.lookups import Source, fetch_products
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import TableStore, Transaction
from tillhouse.streaming.sinks import BatchWriter, start_transactional_sink
from tillhouse.warehouse.loads import (
    LineLoader,
    ProductValidator,
    LineValidator,
    load_lines,
    validate_and_load,
)

LOAD_STREAM = "load"

# Updates summary tables from a micro-batch's new facts, in the same commit.
SummaryUpdater = Callable[[Transaction, DataFrame], None]


def make_current_master_validator(
    read_master: Callable[[], DataFrame],
) -> LineValidator:
    """Build a validator that reads the master data for each micro-batch, so updates apply to later orders."""
    return ProductValidator(_make_product_lookup(read_master))


def make_master_source_validator(
    spark: SparkSession, master_source: Source
) -> LineValidator:
    """Like ``make_current_master_validator``, but query a database for only each micro-batch's products."""
    if isinstance(master_source, DatabaseSource):
        return ProductValidator(
            lambda lines: build_product_list(
                fetch_products(master_source, MASTER_DATA, lines)
            )
        )
    return make_current_master_validator(lambda: master_source.read(spark, MASTER_DATA))


def make_point_in_time_validator(
    read_master: Callable[[], DataFrame], read_changes: Callable[[], DataFrame]
) -> LineValidator:
    """Build a validator that uses each line's product as of ``recorded_at``. Rereads the change log per micro-batch."""
    lookup_products = _make_product_lookup(read_master)

    def validate_batch(lines: DataFrame) -> DataFrame:
        return validate_point_in_time(
            lines,
            lookup_products(lines),
            build_change_log(prefilter_master_for_chunk(read_changes(), lines)),
        )

    return validate_batch


def make_batch_loader(
    screener: LineValidator,
    summaries: Sequence[SummaryUpdater] = (),
    rules: DateRules = DEFAULT_DATE_RULES,
    load: LineLoader = load_lines,
) -> BatchWriter:
    """Build a writer that loads one micro-batch of raw transactions and then updates the ``summaries``."""

    def load_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        new_facts = validate_and_load(
            transaction,
            conform(batch_df, rules.century_pivot),
            screener,
            rules.min_year,
            load,
        )
        for update_summary in summaries:
            update_summary(transaction, new_facts)

    return load_batch


def start_load(
    feed: DataFrame,
    store: TableStore,
    screener: LineValidator,
    summaries: Sequence[SummaryUpdater] = (),
    rules: DateRules = DEFAULT_DATE_RULES,
    load: LineLoader = load_lines,
    interval: str | None = None,
) -> StreamingQuery:
    """Load a stream of raw transactions into the warehouse, resuming from the last checkpoint."""
    return start_transactional_sink(
        feed,
        store,
        LOAD_STREAM,
        make_batch_loader(screener, summaries, rules, load),
        interval,
    )


def _make_product_lookup(
    read_master: Callable[[], DataFrame],
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that prunes the current product list to the rows a micro-batch may need.

    File-based master data is cached as a sorted product list, rebuilt only when the files change.
    """
    cached_products, cached_fingerprint = None, None

    def lookup_products(lines: DataFrame) -> DataFrame:
        nonlocal cached_products, cached_fingerprint
        master = read_master()
        if (fingerprint := get_files_fingerprint(master)) is None:
            return build_product_list(prefilter_master_for_chunk(master, lines))
        if fingerprint != cached_fingerprint:
            cached_products, cached_fingerprint = (
                materialize(
                    build_product_list(master).sortWithinPartitions("product_id")
                ),
                fingerprint,
            )
        return prune_stored_rows(cached_products, lines, "product_id")

    return lookup_products
