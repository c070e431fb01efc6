"""Primary key semantics for tables that don't enforce key constraints."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of fixed-width keys to broadcast: about 100 MB as a hash table.
BROADCAST_KEY_LIMIT = 2_000_000

_FIXED_WIDTH_TYPES = {"tinyint", "smallint", "int", "bigint", "date"}
# A batch's key range is split into ``_RANGE_PARTS`` buckets, which are merged into at most ``_MAX_SPANS`` intervals.
_RANGE_PARTS, _MAX_SPANS = 4096, 32


class KeyRange(NamedTuple):
    """A batch's number of rows with a non-null key, and its minimum and maximum key."""

    rows: int
    lowest: object
    highest: object


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row for each key, ordered by ``order_by`` ascending with nulls first.

    The remaining columns break ties, so the result is deterministic across task retries. Rows are
    partially aggregated before the shuffle, so a hot key shuffles only one row per task.
    """
    tiebreaker_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    first_rows = df.groupBy(*keys).agg(
        F.min(F.struct(*order_by, *tiebreaker_cols)).alias("_first")
    )
    return first_rows.select(
        [name if name in keys else f"_first.{name}" for name in df.columns]
    )


def get_key_range(df: DataFrame, key: str) -> KeyRange:
    return KeyRange(*df.agg(F.count(key), F.min(key), F.max(key)).first())


def build_key_filters(
    batch: DataFrame, keys: Sequence[str]
) -> tuple[int, dict[str, Column]]:
    """Return a batch's row count and, for each key column, a range predicate covering all its values.

    Predicates on integer keys exclude the widest gaps between values. For a table sorted by that key, Parquet
    predicate pushdown then skips the files and pages within a gap, so a few outlier keys cost only a few pages.
    """
    row_count, *key_bounds = batch.agg(
        F.count("*"), *[F.struct(F.min(key), F.max(key)) for key in keys]
    ).first()
    filters = {
        key: F.col(key).between(*bounds)
        for key, bounds in zip(keys, key_bounds, strict=True)
    }
    integer_bounds = {
        key: bounds
        for key, bounds in zip(keys, key_bounds, strict=True)
        if isinstance(bounds[0], int) and bounds[0] < bounds[1]
    }
    if not integer_bounds:
        return row_count, filters
    stack_args = ", ".join(
        f"'{key}', bigint({key}), floor((double({key}) - ({min_key}D)) * {_RANGE_PARTS} / {max_key - min_key}D)"
        for key, (min_key, max_key) in integer_bounds.items()
    )
    bucketed_keys = batch.selectExpr(
        f"stack({len(integer_bounds)}, {stack_args}) AS (name, value, part)"
    ).dropna()
    bucket_bounds = sorted(
        bucketed_keys.groupBy("name", "part")
        .agg(F.min("value"), F.max("value"))
        .collect()
    )
    for key in integer_bounds:
        filters[key] = _build_range_predicate(
            key, [(low, high) for name, _, low, high in bucket_bounds if name == key]
        )
    return row_count, filters


def prune_stored_rows(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the stored rows that may match a batch. For small batches, the cost scales with the batch size."""
    row_count, filters = build_key_filters(batch, [key])
    return prefilter_by_batch_keys(
        stored.filter(filters[key]), batch.select(key), row_count
    ).select(stored.columns)


def broadcast_if_small(keys: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if the keys are fixed-width and ``max_rows`` is within the limit. Others are shuffled."""
    return F.broadcast(keys) if _can_broadcast(keys, max_rows) else keys


def prefilter_by_batch_keys(
    stored: DataFrame, batch_keys: DataFrame, batch_row_count: int
) -> DataFrame:
    """Filter out stored rows that cannot match a batch, if that is possible without a shuffle.

    ``batch_keys`` holds the key columns of at most ``batch_row_count`` rows. A small batch is applied as a
    broadcast semi join, so the much larger stored table is only scanned. For a large batch, the stored
    rows are returned unfiltered and the downstream join shuffles both sides.
    """
    if not _can_broadcast(batch_keys, batch_row_count):
        return stored
    return stored.join(F.broadcast(batch_keys), batch_keys.columns, "left_semi")


def prune_stored_keys(
    stored_in_range: DataFrame, batch: DataFrame, key: str, batch_row_count: int
) -> DataFrame:
    """Return the stored primary keys that a batch may duplicate, given rows filtered using ``build_key_filters``.

    For a large batch, only keys within the stored key range are considered. When ids increase over time
    there are few of these, so the stored keys are scanned instead of being reshuffled for every batch.
    """
    batch_keys = batch.select(key)
    if batch_row_count > BROADCAST_KEY_LIMIT:
        stored_range = get_key_range(stored_in_range, key)
        batch_keys = batch_keys.filter(
            F.col(key).between(stored_range.lowest, stored_range.highest)
        )
        batch_row_count = batch_keys.count()
    # Stored keys are unique, so the batch's row count is an upper bound on the number of matches.
    return broadcast_if_small(
        prefilter_by_batch_keys(
            stored_in_range.select(key), batch_keys, batch_row_count
        ),
        batch_row_count,
    )


def get_rows_to_insert(
    stored: DataFrame, incoming: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the first incoming row for each key not yet in the stored table. Rows with a null key are dropped."""
    keyed_rows = incoming.filter(F.col(key).isNotNull())
    row_count, filters = build_key_filters(keyed_rows, [key])
    existing_keys = prune_stored_keys(
        stored.filter(filters[key]), keyed_rows, key, row_count
    )
    return (
        deduplicate_by_key(keyed_rows, [key], order_by)
        .join(existing_keys, key, "left_anti")
        .select(incoming.columns)
    )


def _build_range_predicate(key: str, parts: list[tuple[int, int]]) -> Column:
    gaps = [(left[1], right[0]) for left, right in pairwise(parts)]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_SPANS - 1]
    bounds = [
        parts[0][0],
        *(bound for gap in sorted(widest_gaps) for bound in gap),
        parts[-1][1],
    ]
    intervals = zip(bounds[::2], bounds[1::2], strict=True)
    return F.expr(
        " OR ".join(
            f"({key} >= {low}L AND {key} <= {high}L)" for low, high in intervals
        )
    )


def _can_broadcast(keys: DataFrame, max_rows: int) -> bool:
    return max_rows <= BROADCAST_KEY_LIMIT and all(
        dtype in _FIXED_WIDTH_TYPES for _, dtype in keys.dtypes
    )
