"""Incrementally load a source that has no row sequence numbers, in ascending order id ranges."""

import math
from collections.abc import Callable, Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse_id
from tillhouse.operators.keys import get_key_range
from tillhouse.plans.cleaning import (
    DEFAULT_DATE_RULES,
    DateRules,
    conform,
    with_feed_positions,
    nullify_redundant_raw_ids,
)
from tillhouse.sources.scratch import ZSTD_V2_OPTIONS, ScratchDirectory
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.loads import LineLoader, load_lines, validate_and_load

_LOADED_TO = "loaded_to_order_id"
_ROWS_TAKEN = "unnumbered_rows_taken"
_DEFAULT_NUM_RANGES = 4
_QUANTILE_ERROR = 0.001


def load_in_order_ranges(
    store: TableStore,
    order_lines_df: DataFrame,
    screener: Callable[[DataFrame], DataFrame],
    rows_per_range: int | None = None,
    max_ranges: int | None = None,
    rules: DateRules = DEFAULT_DATE_RULES,
    load: LineLoader = load_lines,
) -> None:
    """Load the raw lines above the last loaded order id, one range of complete orders per commit.

    A range has about ``rows_per_range`` lines, by default a quarter of the total. Lines without a valid order
    id sort first, so the first range quarantines them. The last id is committed with each range, so the next
    run resumes one that was interrupted or reached ``max_ranges``. Ids are strings, so a numeric filter cannot
    be pushed down to the source. Each run therefore reads it once and takes its ranges from a sorted copy.
    """
    if rows_per_range is not None and rows_per_range < 1:
        raise ValueError(f"range_rows must be at least 1, not {rows_per_range}")
    marks = store.snapshot().marks
    offset = marks.get(_ROWS_TAKEN, 0)
    if offset:
        order_id = parse_id("order_id")
        order_lines_df = order_lines_df.filter(
            order_id > marks[_LOADED_TO]
            if _LOADED_TO in marks
            else order_id.isNotNull()
        )

    with ScratchDirectory(store.spark) as scratch:
        pending_df = scratch.materialize(
            nullify_redundant_raw_ids(conform(order_lines_df, rules.century_pivot)),
            **ZSTD_V2_OPTIONS,
        )
        last_pos = offset + pending_df.count()
        rows_per_range = rows_per_range or math.ceil(last_pos / _DEFAULT_NUM_RANGES)
        rows_per_sort = last_pos if max_ranges is None else max_ranges * rows_per_range
        for range_df, end_pos, end_id in islice(
            _iter_order_ranges(
                pending_df, offset, last_pos, rows_per_range, rows_per_sort, scratch
            ),
            max_ranges,
        ):
            with store.transaction() as transaction:
                validate_and_load(transaction, range_df, screener, rules.min_year, load)
                transaction.marks[_ROWS_TAKEN] = end_pos
                if end_id is not None:
                    transaction.marks[_LOADED_TO] = end_id


def _iter_order_ranges(
    pending_df: DataFrame,
    offset: int,
    last_pos: int,
    rows_per_range: int,
    rows_per_sort: int,
    scratch: ScratchDirectory,
) -> Iterator[tuple[DataFrame, int, int | None]]:
    """Yield each range's lines, last position and last order id. Positions continue from ``offset`` to ``last_pos``.

    About ``rows_per_sort`` lines are sorted at a time, so a run that ends early doesn't sort rows it won't load.
    """
    feed_pos = F.col("feed_pos")
    order_id = F.col("order_id")
    last_sorted_pos = offset
    end_id = None
    while offset < last_pos:
        target_end_pos = min(offset + rows_per_range, last_pos)
        if last_sorted_pos < target_end_pos:
            remaining_df = (
                pending_df if end_id is None else pending_df.filter(order_id > end_id)
            )
            lowest_orders_df = (
                remaining_df
                if offset + rows_per_sort >= last_pos
                else _take_lowest_orders(remaining_df, rows_per_sort)
            )
            numbered_df = with_feed_positions(lowest_orders_df, scratch).withColumn(
                "feed_pos", feed_pos + offset
            )
            last_sorted_pos = offset + numbered_df.count()
        lines_df = (
            numbered_df if end_id is None else numbered_df.filter(order_id > end_id)
        )
        end_id = (
            lines_df.filter(feed_pos >= target_end_pos).agg(F.min(order_id)).first()[0]
        )
        if end_id is None:
            yield lines_df, last_pos, None
            return
        offset = lines_df.filter(order_id == end_id).agg(F.max(feed_pos)).first()[0]
        yield lines_df.filter(order_id.isNull() | (order_id <= end_id)), offset, end_id


def _take_lowest_orders(lines_df: DataFrame, min_rows: int) -> DataFrame:
    """Return the lines with a null order id, plus at least ``min_rows`` lines of complete orders with the lowest ids."""
    fraction = (min_rows + 1) / max(
        get_key_range(lines_df, "order_id").rows, 1
    ) + 2 * _QUANTILE_ERROR
    if fraction >= 1:
        return lines_df
    (max_order_id,) = lines_df.approxQuantile("order_id", [fraction], _QUANTILE_ERROR)
    return lines_df.filter(
        F.isnull("order_id") | (F.col("order_id").cast("double") <= max_order_id)
    )
