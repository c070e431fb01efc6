"""Skew-resistant window operators over per-key time series.

A window partitioned by key alone would sort a hot key in a single task. These operators bucket time
into slices instead: one window runs within each key and slice, and a second one, over a single summary
row per slice, propagates the result across slices. A key has at most one row per timestamp, so the
slice length bounds the first window and the overall time range bounds the second.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import epoch_micros
from tillhouse.operators.joins import join_lookup

SLICE_MICROS = 10 * 60 * 1_000_000


def with_previous_value(
    events: DataFrame, key: str, time_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the key's last non-null ``value_col`` from before the row's timestamp."""
    sliced = _with_time_slice(events, time_col)
    last_in_slice = F.max_by(
        value_col, F.when(F.col(value_col).isNotNull(), F.struct(time_col))
    )
    preceding_slices = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_summaries = (
        sliced.groupBy(key, "_slice")
        .agg(last_in_slice.alias("_last"))
        .select(
            key,
            "_slice",
            F.last("_last", ignorenulls=True).over(preceding_slices).alias("_carried"),
        )
    )
    preceding_rows = (
        Window.partitionBy(key, "_slice")
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_value = F.coalesce(
        F.last(value_col, ignorenulls=True).over(preceding_rows), "_carried"
    )
    return sliced.join(slice_summaries, [key, "_slice"]).select(
        *events.columns, previous_value.alias(output_col)
    )


def with_next_time_and_ordinal(
    events: DataFrame, key: str, time_col: str, counted: str
) -> DataFrame:
    """Add ``next_time``, the timestamp of the key's next row, and ``ordinal``.

    ``ordinal`` is the running count of the key's rows where ``counted`` is true, including the current row.
    """
    sliced = _with_time_slice(events, time_col)
    across_slices = Window.partitionBy(key).orderBy("_slice")
    slice_summaries = (
        sliced.groupBy(key, "_slice")
        .agg(F.min(time_col).alias("_start"), F.count_if(counted).alias("_count"))
        .select(
            key,
            "_slice",
            F.lead("_start").over(across_slices).alias("_next_start"),
            (F.sum("_count").over(across_slices) - F.col("_count")).alias(
                "_count_before"
            ),
        )
    )
    within_slice = Window.partitionBy(key, "_slice").orderBy(time_col)
    return sliced.join(slice_summaries, [key, "_slice"]).select(
        *events.columns,
        F.coalesce(F.lead(time_col).over(within_slice), "_next_start").alias(
            "next_time"
        ),
        (F.col("_count_before") + F.count_if(counted).over(within_slice)).alias(
            "ordinal"
        ),
    )


def with_version_as_of(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    row_time: str,
    version_time: str,
    version_id: str,
) -> DataFrame:
    """Add the ``version_id`` of the key's latest version at or before the row's timestamp, or null if none.

    Ties on timestamp resolve to the highest id. This as-of join unions rows and versions into one timeline
    of distinct timestamps, so its cost scales with the sum of their sizes rather than the product.
    """
    lookup_times = df.select(key, row_time, F.lit(None).alias(version_id))
    timeline = (
        lookup_times.union(versions.select(key, version_time, version_id))
        .filter(F.col(key).isNotNull())
        .groupBy(key, row_time)
        .agg(F.max(version_id).alias(version_id))
    )
    effective_versions = with_previous_value(
        timeline, key, row_time, version_id, "_previous"
    ).select(key, row_time, F.coalesce(version_id, "_previous").alias(version_id))
    return join_lookup(
        df,
        effective_versions.filter(F.col(version_id).isNotNull()),
        [key, row_time],
        "left",
    )


def _with_time_slice(events: DataFrame, time_col: str) -> DataFrame:
    """Add the ``_slice`` time bucket. Null timestamps go to a slice that sorts before all others."""
    return events.withColumn(
        "_slice",
        F.coalesce(F.floor(epoch_micros(time_col) / SLICE_MICROS), F.lit(-(2**62))),
    )
