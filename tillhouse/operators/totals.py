"""Helpers for unions and additive aggregates."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def merge_totals(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge aggregates by summing every non-key column. The sums keep the first DataFrame's data types."""
    sum_exprs = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in dfs[0].dtypes
        if name not in keys
    ]
    return union_all(dfs).groupBy(*keys).agg(*sum_exprs)


def sum_by_label(df: DataFrame, label_col: str, labels: Sequence[str]) -> DataFrame:
    """Group by ``label_col`` and sum the other columns as bigint. Any of ``labels`` without data is zero-filled."""
    measure_cols = [name for name in df.columns if name != label_col]
    zero_rows = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias(label_col),
        *[F.lit(0).cast("bigint").alias(name) for name in measure_cols]
    )
    return merge_totals([zero_rows, df], [label_col])


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, recording the name of each row's source DataFrame in ``label_col``."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
