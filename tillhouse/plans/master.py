"""Product master data: the deduplicated product list and its change history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse_id, parse_price, parse_price_in_cents
from tillhouse.operators.keys import (
    broadcast_if_small,
    deduplicate_by_key,
    prefilter_by_batch_keys,
)
from tillhouse.operators.timeline import (
    with_previous_value,
    with_next_time_and_ordinal,
    with_version_as_of,
)
from tillhouse.plans.cleaning import screen

# Deduplication keeps the master row of each product that sorts first by these columns.
PRECEDENCE_COLUMNS = (
    "supplier_id",
    "store_id",
    "price_raw",
    "product_name",
    "supplier_name",
    "store_name",
)
# Maximum number of changes per product for the range join. Products with more use the as-of join.
FEW_CHANGES = 64


def conform_master(master: DataFrame) -> DataFrame:
    """Parse the ids and prices of raw master rows or changes, without dropping any rows.

    An invalid product id or price becomes null, and a missing supplier or store id becomes 0. There are
    three price columns: ``price_raw`` (source text), ``price`` (unrounded) and ``product_price`` (rounded to cents).
    """
    return _with_parsed_prices(_with_parsed_ids(master))


def build_product_list(master: DataFrame) -> DataFrame:
    """Deduplicate the master to one conformed row per valid product id, so joins never double-count sales."""
    valid_rows = _with_parsed_ids(master).filter(F.isnotnull("product_id"))
    return _with_parsed_prices(
        deduplicate_by_key(valid_rows, ["product_id"], PRECEDENCE_COLUMNS)
    )


def build_change_log(changes: DataFrame) -> DataFrame:
    """Return the conformed changes that have a valid product id."""
    return conform_master(changes).filter(F.isnotnull("product_id"))


def prefilter_master_for_chunk(master: DataFrame, lines: DataFrame) -> DataFrame:
    """Prefilter raw master rows or changes by the product ids in a small chunk of conformed order lines.

    A large master is then only scanned for each chunk, which avoids a shuffle.
    """
    batch_keys = lines.select(F.col("product_id").alias("_number"))
    keyed_master = master.withColumn("_number", parse_id("product_id"))
    return prefilter_by_batch_keys(keyed_master, batch_keys, lines.count()).drop(
        "_number"
    )


def to_initial_versions(products: DataFrame) -> DataFrame:
    """Convert a product list to the change log schema, as initial versions that precede all changes."""
    return products.withColumns(
        {
            "change_id": F.lit(None).cast("bigint"),
            "changed_at": F.lit(None).cast("timestamp_ntz"),
            "is_removed": F.lit(False),
        }
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each product's latest version by ``changed_at``, breaking ties by the highest ``change_id``."""
    value_columns = [name for name in versions.columns if name != "product_id"]
    latest = F.max_by(F.struct(*value_columns), F.struct("changed_at", "change_id"))
    return (
        versions.groupBy("product_id")
        .agg(latest.alias("latest"))
        .select("product_id", "latest.*")
    )


def apply_change_log(products: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return the product list with all logged changes applied."""
    latest = get_latest_versions(to_initial_versions(products).unionByName(change_log))
    return latest.filter(~F.col("is_removed")).select(products.columns)


def build_price_history(products: DataFrame, change_log: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each product's price, supplier and store.

    A change that alters none of the three creates no version, and a removal only closes the current one.
    ``valid_from`` is null for a version that predates the log, and ``valid_to`` is null for a current version.
    """
    is_listed = ~F.col("is_removed")
    tracked_columns = [
        F.when(is_listed, F.col(name)).alias(name)
        for name in ("price", "supplier_id", "store_id")
    ]
    states = (
        to_initial_versions(products)
        .unionByName(change_log)
        .groupBy("product_id", "changed_at")
        .agg(
            F.max_by(
                F.struct(is_listed.alias("is_listed"), *tracked_columns),
                F.struct("change_id"),
            ).alias("state")
        )
    )
    state_changes = (
        with_previous_value(states, "product_id", "changed_at", "state", "state_before")
        .filter(~F.col("state").eqNullSafe(F.col("state_before")))
        .select("product_id", "changed_at", "state.*")
    )
    return (
        with_next_time_and_ordinal(
            state_changes, "product_id", "changed_at", counted="is_listed"
        )
        .filter("is_listed")
        .select(
            "product_id",
            F.col("ordinal").cast("int").alias("version"),
            "price",
            "supplier_id",
            "store_id",
            F.col("changed_at").alias("valid_from"),
            F.col("next_time").alias("valid_to"),
        )
    )


def validate_point_in_time(
    lines: DataFrame, products: DataFrame, change_log: DataFrame
) -> DataFrame:
    """Validate each conformed order line against the product version in effect at ``recorded_at``.

    A range join compares each line with every version of its product. To bound that fan-out, products
    with more than ``FEW_CHANGES`` changes use the more expensive as-of join instead.
    """
    hot_keys = (
        change_log.groupBy("product_id")
        .count()
        .filter(F.col("count") > FEW_CHANGES)
        .select("product_id")
    )
    if not (hot_key_count := hot_keys.count()):
        return _validate_with_range_join(lines, products, change_log)

    def filter_inputs(how: str) -> list[DataFrame]:
        return [
            df.join(broadcast_if_small(hot_keys, hot_key_count), "product_id", how)
            for df in (lines, products, change_log)
        ]

    return _validate_with_range_join(*filter_inputs("left_anti")).unionByName(
        _validate_with_asof_join(*filter_inputs("left_semi"))
    )


def _validate_with_range_join(
    lines: DataFrame, products: DataFrame, change_log: DataFrame
) -> DataFrame:
    window = Window.partitionBy("product_id").orderBy("changed_at", "change_id")
    end_columns = {
        "replaced_at": F.lead("changed_at").over(window),
        "is_last": F.isnull(F.lead("change_id").over(window)),
    }
    versions = (
        to_initial_versions(products)
        .unionByName(change_log)
        .withColumns(end_columns)
        .filter(~F.col("is_removed"))
    )
    recorded_at = F.col("recorded_at")
    has_started = F.isnull("changed_at") | (recorded_at >= F.col("changed_at"))
    in_range = has_started & (F.col("is_last") | (recorded_at < F.col("replaced_at")))
    is_effective = F.when(recorded_at.isNull(), F.isnull("change_id")).otherwise(
        in_range
    )
    return screen(lines, versions, where=is_effective).drop(
        "change_id", "changed_at", "is_removed", *end_columns
    )


def _validate_with_asof_join(
    lines: DataFrame, products: DataFrame, change_log: DataFrame
) -> DataFrame:
    versioned_lines = with_version_as_of(
        lines, change_log, "product_id", "recorded_at", "changed_at", "change_id"
    )
    versions = (
        to_initial_versions(products)
        .unionByName(change_log)
        .filter(~F.col("is_removed"))
    )
    # Initial versions have a null change id, and null join keys never match.
    version_key = {
        "is_changed": F.isnotnull("change_id"),
        "change_id": F.coalesce("change_id", F.lit(0)),
    }
    return screen(
        versioned_lines.withColumns(version_key),
        versions.withColumns(version_key).drop("changed_at", "is_removed"),
        keys=("product_id", *version_key),
    ).drop(*version_key)


def _with_parsed_ids(master: DataFrame) -> DataFrame:
    return master.withColumnRenamed("product_price", "price_raw").withColumns(
        {
            "product_id": parse_id("product_id"),
            "supplier_id": F.coalesce("supplier_id", F.lit(0)),
            "store_id": F.coalesce("store_id", F.lit(0)),
        }
    )


def _with_parsed_prices(master: DataFrame) -> DataFrame:
    return master.withColumns(
        {
            "price": parse_price("price_raw"),
            "product_price": parse_price_in_cents("price_raw"),
        }
    )
