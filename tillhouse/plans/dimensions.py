"""Derive dimension rows from validated order lines.

Keys of all five dimensions share one schema: ``dimension``, the table's index in ``DIMENSIONS``, and
``key``, a bigint. This lets a single aggregation or join handle all five.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.keys import deduplicate_by_key
from tillhouse.operators.totals import union_all
from tillhouse.plans.cleaning import MIN_YEAR, has_plausible_date
from tillhouse.schemas import (
    DIMENSIONS,
    MAX_LENGTHS,
    TIME_DIM,
    Dimension,
    StarSchema,
    Table,
)

KEY_COLUMNS = ["key", "dimension"]

_CALENDAR_FUNCTIONS = {
    "cal_day": F.dayofmonth,
    "cal_month": F.month,
    "cal_quarter": F.quarter,
    "cal_year": F.year,
}


def get_attribute_columns(dimension: Dimension) -> list[str]:
    """Return the dimension's non-key columns that are sourced from an order line."""
    return [name for name in dimension.columns[1:] if name not in _CALENDAR_FUNCTIONS]


def is_valid_entry(dimension: Dimension, min_year: int = MIN_YEAR) -> Column:
    """Check a line's dimension entry against the string length limits or, for the time dimension, ``min_year``."""
    if dimension is TIME_DIM:
        return has_plausible_date(min_year)
    length_limited_cols = [name for name in dimension.columns if name in MAX_LENGTHS]
    return reduce(
        Column.__and__,
        [
            F.isnull(name) | (F.length(name) <= MAX_LENGTHS[name])
            for name in length_limited_cols
        ],
    )


def invalid_entry_bitmask(
    min_year: int = MIN_YEAR, among: Sequence[Dimension] = DIMENSIONS
) -> Column:
    """Return a bitmask with a bit set at each ``dimension`` index for which the line's entry is invalid."""
    return sum(
        F.when(is_valid_entry(dimension, min_year), 0).otherwise(
            1 << DIMENSIONS.index(dimension)
        )
        for dimension in among
    )


def get_candidate_rows(lines: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct dimension rows found in valid lines, each with its lowest ``feed_pos``."""
    valid_lines = lines.filter(F.isnull("reject_reason") & is_valid_entry(dimension))
    grouped = valid_lines.groupBy(
        dimension_row_columns(dimension, F.col(dimension.fact_column))
    )
    return grouped.agg(F.min("feed_pos").alias("feed_pos"))


def build(lines: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a dimension table, keeping the earliest candidate row for each key."""
    return deduplicate_by_key(
        get_candidate_rows(lines, dimension), [dimension.key], ["feed_pos"]
    ).drop("feed_pos")


def get_first_entry_per_key(candidates: DataFrame) -> DataFrame:
    """Return ``is_stored`` for each dimension key and, for new keys, the first ``feed_pos`` and its ``origin``.

    A null ``feed_pos`` marks a key that is already stored. Only these numeric columns are shuffled; the
    attributes remain on the line or product identified by ``origin``. Lines with the same position are
    duplicates, so ties can be broken arbitrarily.
    """
    is_stored = F.bool_or(F.isnull("feed_pos"))
    return candidates.groupBy(*KEY_COLUMNS).agg(
        is_stored.alias("is_stored"),
        F.when(~is_stored, F.min("feed_pos")).alias("feed_pos"),
        F.when(~is_stored, F.min_by("origin", "feed_pos")).alias("origin"),
    )


def explode_foreign_keys() -> Column:
    """Explode a fact or line into one (``dimension``, ``key``) row per foreign key."""
    foreign_keys = [
        numeric_key(dimension, dimension.fact_column) for dimension in DIMENSIONS
    ]
    return F.posexplode(F.array(*foreign_keys)).alias("dimension", "key")


def get_primary_keys(star: StarSchema) -> DataFrame:
    """Return ``dimension`` and ``key`` for every row of the five dimension tables."""
    return union_all(
        star[dimension].select(
            F.lit(index).alias("dimension"),
            numeric_key(dimension, dimension.key).alias("key"),
        )
        for index, dimension in enumerate(DIMENSIONS)
    )


def is_dimension_key(dimension: Dimension) -> Column:
    return F.col("dimension") == DIMENSIONS.index(dimension)


def numeric_key(table: Table, key_col: str) -> Column:
    """Return a column of the table's keys as a bigint."""
    return F.unix_date(key_col).cast("bigint") if table is TIME_DIM else F.col(key_col)


def typed_key(dimension: Dimension) -> Column:
    """Convert the shared ``key`` column back to the dimension's own key type."""
    return (
        F.date_from_unix_date(F.col("key").cast("int"))
        if dimension is TIME_DIM
        else F.col("key")
    )


def dimension_row_columns(dimension: Dimension, key: Column) -> list[Column | str]:
    """Return the columns of a dimension row. Date attributes are derived from ``key``; others come from the line."""
    if dimension is TIME_DIM:
        return [
            key.alias(dimension.key),
            *[
                date_part_fn(key).alias(name)
                for name, date_part_fn in _CALENDAR_FUNCTIONS.items()
            ],
        ]
    return [key.alias(dimension.key), *get_attribute_columns(dimension)]
