"""Referential integrity checks for a file-based star schema, where foreign keys are not enforced."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.totals import sum_by_label
from tillhouse.plans.dimensions import (
    explode_foreign_keys,
    is_dimension_key,
    numeric_key,
    get_primary_keys,
)
from tillhouse.schemas import (
    CUSTOMER_DIM,
    DIMENSIONS,
    FACTS,
    PRODUCT_DIM,
    STORE_DIM,
    SUPPLIER_DIM,
    TIME_DIM,
    StarSchema,
)
from tillhouse.sources.scratch import materialize

# The order in which a fact's failed checks are listed.
CHECK_ORDER = (TIME_DIM, PRODUCT_DIM, CUSTOMER_DIM, SUPPLIER_DIM, STORE_DIM)


def compute_key_usage(star: StarSchema) -> DataFrame:
    """Return, per ``dimension`` and ``key``, whether it ``is_stored`` and the ``facts`` and ``sales`` referencing it.

    All five dimensions share one scan of the facts and one shuffle of per-key totals.
    """
    foreign_keys = star[FACTS].select(explode_foreign_keys(), "sales_amount")
    primary_keys = get_primary_keys(star).withColumn("is_stored", F.lit(True))
    return (
        foreign_keys.withColumn("is_stored", F.lit(False))
        .unionByName(primary_keys, allowMissingColumns=True)
        .groupBy("dimension", "key")
        .agg(
            F.max("is_stored").alias("is_stored"),
            F.count_if(~F.col("is_stored")).alias("facts"),
            F.sum("sales_amount").alias("sales"),
        )
    )


def with_missing_keys(star: StarSchema) -> DataFrame:
    """Return the facts with ``missing``, a comma-separated list of the dimensions that lack the fact's key.

    Facts are joined to the orphaned keys rather than to the dimensions. There are usually few enough
    orphans for Spark to broadcast them, which avoids shuffling the facts.
    """
    orphan_keys = materialize(
        compute_key_usage(star).filter(~F.col("is_stored")).select("dimension", "key")
    )
    facts = star[FACTS]
    for dimension in CHECK_ORDER:
        missing_keys = orphan_keys.filter(is_dimension_key(dimension)).select(
            "key", F.lit(dimension.label).alias(dimension.label)
        )
        facts = facts.withColumn(
            "key", numeric_key(dimension, dimension.fact_column)
        ).join(missing_keys, "key", "left")
    missing_dimensions = F.concat_ws(
        ",", *[dimension.label for dimension in CHECK_ORDER]
    )
    return facts.select(*FACTS.columns, missing_dimensions.alias("missing"))


def summarize_orphans(star: StarSchema) -> DataFrame:
    """Return each dimension's total and unreferenced row counts, and its orphaned facts, keys and sales."""
    is_stored = F.col("is_stored")
    dimension_names = [dimension.name for dimension in DIMENSIONS]
    metrics = compute_key_usage(star).select(
        F.get(F.lit(dimension_names), "dimension").alias("dimension_name"),
        is_stored.cast("int").alias("dimension_rows"),
        (F.col("facts") == 0).cast("int").alias("unused_rows"),
        F.when(~is_stored, F.col("facts")).alias("orphan_facts"),
        (~is_stored).cast("int").alias("orphan_keys"),
        F.when(~is_stored, F.col("sales")).alias("orphan_sales"),
    )
    return sum_by_label(metrics, "dimension_name", dimension_names)
