"""Joins that are robust to skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target number of output rows per key and salt value in a many-to-many join.
PAIRS_PER_SLICE = 250_000


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per key.

    Spark broadcasts the lookup if it measures it as small. Otherwise adaptive query execution (AQE) splits
    a hot key across tasks, but only when both sides come directly from a shuffle. A lookup that was just
    aggregated by the join key would skip its shuffle, leaving the hot key in a single task. Passing the
    key through ``explode`` hides that partitioning from the planner, so skew join handling still applies.

    The lookup may also have a few rows per key, with ``where`` as an extra join condition to select among them.
    """
    splittable_lookup = lookup.withColumn(keys[0], F.explode(F.array(keys[0])))
    if where is None:
        return df.join(splittable_lookup, list(keys), how)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    key_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    joined = df.join(
        splittable_lookup.withColumnsRenamed(key_aliases), [*key_conditions, where], how
    )
    return joined.select(*keys, *joined.drop(*keys, *key_aliases.values()).columns)


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys to spread their output across tasks.

    AQE detects skew from input size, which is a poor predictor of output size here. Instead, each key's left
    rows are hashed into as many salt buckets as its output needs, and its right rows are replicated to each.
    """
    key_counts = (
        left.groupBy(*keys)
        .agg(F.count("*").alias("_left"))
        .join(right.groupBy(*keys).count(), list(keys))
    )
    required_salts = F.least(
        F.ceil(F.col("_left") / PAIRS_PER_SLICE * F.col("count")), "_left"
    )
    hot_keys = key_counts.select(*keys, required_salts.alias("_slices")).filter(
        F.col("_slices") > 1
    )
    num_salts = F.coalesce("_slices", F.lit(1))
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            join_lookup(df, hot_keys, keys, "left")
            .withColumn("_slice", salt)
            .drop("_slices")
        )
        return salted.repartition(num_partitions, *keys, "_slice")

    left = salt_and_repartition(left, F.pmod(F.xxhash64(*left.columns), num_salts))
    right = salt_and_repartition(right, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return left.join(right, [*keys, "_slice"]).drop("_slice")
