"""Global sorting, row numbers and running totals that avoid moving all rows to a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.scratch import ZSTD_V2_OPTIONS, ScratchDirectory, materialize


def in_sorted_ranges(
    stored: DataFrame, order_by: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Sort a file-backed DataFrame. Unlike ``orderBy``, this lets a skewed value span multiple partitions."""
    with_row_id = stored.withColumn("_origin", F.monotonically_increasing_id())
    partition_args = [] if partitions is None else [partitions]
    return (
        with_row_id.repartitionByRange(*partition_args, *order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    scratch: ScratchDirectory | None = None,
) -> tuple[DataFrame, dict[str, int]]:
    """Add a running total for each integer amount, up to and including the current row.

    Returns the DataFrame and the grand totals. The input is range-partitioned, and each partition is
    summed independently and offset by the total of the preceding partitions, so only one row per
    partition is collected. The partitions are materialized first because Spark resamples the range
    boundaries on each run. If ``scratch`` is given, they are written there and the result is only
    valid while that directory exists.
    """
    materialize_fn = scratch.materialize if scratch else materialize
    partitioned = materialize_fn(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    sum_exprs = [F.sum(amount).alias(name) for name, amount in amounts.items()]
    partition_sums = {
        row["_range"]: row
        for row in partitioned.groupBy("_range").agg(*sum_exprs).collect()
    }
    partition_ids = range(max(partition_sums, default=0) + 1)

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals, grand_totals = {}, {}
    for name, amount in amounts.items():
        subtotals = (
            partition_sums[partition_id][name] if partition_id in partition_sums else 0
            for partition_id in partition_ids
        )
        *offsets, grand_totals[name] = accumulate(subtotals, initial=0)
        running_totals[name] = F.get(F.lit(offsets), "_range") + F.sum(amount).over(
            running_window
        )
    return partitioned.withColumns(running_totals).drop("_range"), grand_totals


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    scratch: ScratchDirectory | None = None,
) -> DataFrame:
    """Add a global row number, starting at 1, in the given order.

    Rows get their ids as the sorted range partitions are materialized, so they are shuffled only once.
    If ``scratch`` is given, they are written there and the result is only valid while that directory exists.
    """
    materialize_fn = scratch.materialize if scratch else materialize
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    partitioned = materialize_fn(
        sorted_df.withColumns(position_cols), **ZSTD_V2_OPTIONS
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - min_row_id
        next_row_number += row_count
    return partitioned.withColumn(
        output_col, F.col("_place") + F.get(F.lit(offsets), "_range")
    ).drop(*position_cols)
