"""Helpers that improve cluster utilization for small jobs and under-partitioned sources."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run the actions concurrently and return their results in order.

    A single small write leaves most executors idle. The actions inherit the caller's job group, so
    stopping a stream cancels them too. Exceptions are raised only after all actions have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Rebalance a source read from only a few files or connections before expensive per-row work.

    A source with at least half as many partitions as there are cores is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.hint("rebalance") if 2 * df.rdd.getNumPartitions() < num_cores else df
