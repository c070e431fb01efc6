"""Backfill missing dimension rows for orphaned facts, and diff two warehouses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.keys import deduplicate_by_key
from tillhouse.operators.totals import union_with_label
from tillhouse.plans.dimensions import (
    is_valid_entry,
    is_dimension_key,
    dimension_row_columns,
    typed_key,
)
from tillhouse.schemas import (
    CUSTOMER_DIM,
    FACTS,
    PRICE,
    PRODUCT_DIM,
    STAR_TABLES,
    STRING,
    TIME_DIM,
    Dimension,
    StarSchema,
)


def get_missing_keys(orphans: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one dimension's missing keys and their ``fact_count`` from the orphan rows of ``compute_key_usage``."""
    dimension_orphans = orphans.filter(is_dimension_key(dimension))
    return dimension_orphans.select(
        typed_key(dimension).alias(dimension.key), F.col("facts").alias("fact_count")
    )


def recover_dimension_rows(
    missing_keys: DataFrame, dimension: Dimension, products: DataFrame, lines: DataFrame
) -> DataFrame:
    """Build a dimension row for each missing key from the first candidate that passes load validation.

    Date rows are derived from the key itself. Customer candidates are the conformed order lines in feed order,
    including rejected lines. Other candidates come from the product list in product id order, and product
    rows require a valid price.
    """
    fact_keys = missing_keys.select(F.col(dimension.key).alias(dimension.fact_column))
    if dimension is TIME_DIM:
        return fact_keys.filter(is_valid_entry(dimension)).select(
            dimension_row_columns(dimension, F.col(dimension.fact_column))
        )
    candidates, order_column = (
        (lines, "feed_pos") if dimension is CUSTOMER_DIM else (products, "product_id")
    )
    if dimension is PRODUCT_DIM:
        candidates = candidates.filter(F.isnotnull("product_price"))
    valid_candidates = candidates.filter(is_valid_entry(dimension)).select(
        *dimension.columns, F.col(order_column).alias("turn")
    )
    # Pre-aggregate to distinct attribute values so that frequent customers don't skew the join.
    variants = valid_candidates.groupBy(dimension.columns).agg(
        F.min("turn").alias("turn")
    )
    return deduplicate_by_key(
        variants.join(fact_keys, dimension.key, "left_semi"), [dimension.key], ["turn"]
    ).drop("turn")


def build_repair_report(
    missing_keys: dict[Dimension, DataFrame], added_rows: dict[Dimension, DataFrame]
) -> DataFrame:
    """Report whether each missing key was ``repaired``, along with the inserted values."""

    def build_dimension_report(dimension: Dimension) -> DataFrame:
        source_columns = {
            "added_name": f"{dimension.label}_name",
            "added_gender": "gender",
            "added_price": "product_price",
        }
        value_columns = [
            (F.col(column) if column in dimension.columns else F.lit(None))
            .cast(PRICE if name == "added_price" else STRING)
            .alias(name)
            for name, column in source_columns.items()
        ]
        joined = missing_keys[dimension].join(
            added_rows[dimension].withColumn("is_added", F.lit(True)),
            dimension.key,
            "left",
        )
        key = F.col(dimension.key).cast("string").alias("missing_key")
        return joined.select(
            key, "fact_count", F.isnotnull("is_added").alias("repaired"), *value_columns
        )

    return union_with_label(
        {
            dimension.name: build_dimension_report(dimension)
            for dimension in missing_keys
        },
        "dimension_name",
    )


def diff_against_rebuild(live: StarSchema, rebuilt: StarSchema) -> DataFrame:
    """Return the rows ``added``, ``removed`` or ``changed`` by the rebuild, with changed columns and sales delta."""

    def diff_table(table) -> DataFrame:
        def pack_values(star: StarSchema, alias: str) -> DataFrame:
            return star[table].select(
                table.key, F.struct(*table.columns[1:]).alias(alias)
            )

        old, new = F.col("old"), F.col("new")
        changed_columns = [
            F.when(~old[name].eqNullSafe(new[name]), name) for name in table.columns[1:]
        ]
        delta = F.lit(None)
        if table is FACTS:
            delta = F.zeroifnull(new["sales_amount"]).cast("bigint") - F.zeroifnull(
                old["sales_amount"]
            )
        joined = pack_values(live, "old").join(
            pack_values(rebuilt, "new"), table.key, "full"
        )
        return joined.filter(~old.eqNullSafe(new)).select(
            F.col(table.key).cast("string").alias("row_key"),
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("difference"),
            F.when(old.isNull() | new.isNull(), "")
            .otherwise(F.concat_ws(",", *changed_columns))
            .alias("changed_columns"),
            delta.cast("bigint").alias("sales_delta"),
        )

    return union_with_label(
        {table.name: diff_table(table) for table in STAR_TABLES}, "table_name"
    )
