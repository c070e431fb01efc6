"""Warehouse maintenance jobs: reset, export, compact, publish, repair and rebuild."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs.inputs import read_change_log, read_lines, read_products
from tillhouse.parallel import run_concurrently
from tillhouse.plans import repairs
from tillhouse.plans.integrity import compute_key_usage
from tillhouse.plans.master import apply_change_log
from tillhouse.schemas import DIMENSIONS, Dimension
from tillhouse.sources.datasets import read_feed
from tillhouse.sources.scratch import (
    ZSTD_V2_OPTIONS,
    ScratchDirectory,
    materialize,
    new_scratch_path,
)
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.catalog import get_catalog_stats, publish_catalog
from tillhouse.warehouse.inspection import describe_star_schema, compute_table_checksums
from tillhouse.warehouse.loads import load_into_stores, load_transactions
from tillhouse.warehouse.maintenance import (
    compact_tables,
    create_empty_warehouse,
    create_star,
    export_star_schema,
    get_or_create_working_copy,
)
from tillhouse.warehouse.tables import read_star_schema, get_star_tables


def create_star_schema(
    spark: SparkSession, data_dir: str, target: str | None = None, reset: bool = True
) -> DataFrame:
    """Reset a copy of the stored warehouse to six empty tables, and return their column metadata.

    If ``reset`` is false, existing rows are kept and only missing tables are created. Data files are
    physically copied only in that case, so a reset leaves no stale rows on disk.
    """
    store = get_or_create_working_copy(spark, data_dir, target, share_files=reset)
    create_star(store, reset)
    return describe_star_schema(get_star_tables(store.snapshot()))


def write_warehouse(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export a warehouse snapshot as plain files for external tools, and return row counts and checksums."""
    star_tables = read_star_schema(spark, data_dir, *DIMENSIONS)
    return compute_table_checksums(
        export_star_schema(
            star_tables, target or new_scratch_path(spark, "export"), file_format
        )
    )


def compact_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compact a copy of the warehouse into right-sized, sorted files, and return row counts and checksums."""
    store = get_or_create_working_copy(spark, data_dir, target)
    compact_tables(store)
    return compute_table_checksums(get_star_tables(store.snapshot()))


def publish_warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    schema: str = "retail_dw",
) -> DataFrame:
    """Publish a warehouse copy to a catalog schema, load the feed, and return before/after stats from a new session."""
    store = get_or_create_working_copy(spark, data_dir, target)
    publish_catalog(store, schema)

    def capture_stats_in_new_session(suffix: str) -> DataFrame:
        location = new_scratch_path(spark, "figures")
        get_catalog_stats(spark.newSession(), schema).write.parquet(location)
        return spark.read.parquet(location).toDF(
            "object_name", f"rows_{suffix}", f"sales_{suffix}"
        )

    before_df = capture_stats_in_new_session("before")
    load_transactions(store, read_feed(spark, data_dir), read_products(spark, data_dir))
    comparison_df = before_df.join(capture_stats_in_new_session("after"), "object_name")
    return comparison_df.select(
        "object_name", "rows_before", "rows_after", "sales_before", "sales_after"
    )


def repair_missing_dimensions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill dimension rows for orphaned facts in a copy of the warehouse, and report on each missing key."""
    with get_or_create_working_copy(
        spark, data_dir, target
    ).transaction() as transaction, ScratchDirectory(spark) as scratch:
        orphan_keys_df = materialize(
            compute_key_usage(get_star_tables(transaction)).filter(~F.col("is_stored"))
        )
        missing_keys = {
            dimension: repairs.get_missing_keys(orphan_keys_df, dimension)
            for dimension in DIMENSIONS
        }
        products_df = scratch.materialize(read_products(spark, data_dir))
        lines_df = read_lines(spark, data_dir)

        def repair_dimension(dimension: Dimension) -> DataFrame:
            recovered_df = repairs.recover_dimension_rows(
                missing_keys[dimension], dimension, products_df, lines_df
            )
            return transaction.append(dimension.name, recovered_df)

        inserted_dfs = run_concurrently(
            spark, [partial(repair_dimension, dimension) for dimension in DIMENSIONS]
        )
    return repairs.build_repair_report(
        missing_keys, dict(zip(DIMENSIONS, inserted_dfs, strict=True))
    )


def diff_rebuilt_warehouse(
    spark: SparkSession,
    data_dir: str,
    live: str | None = None,
    rebuild: str | None = None,
) -> DataFrame:
    """Rebuild a separate warehouse from the feed and current master data, and diff it against the live one.

    If ``live`` is omitted, the baseline is a load that ignores the change log. ``rebuild`` must contain no rows.
    """
    feed_df = read_feed(spark, data_dir)
    products_df = read_products(spark, data_dir)
    rebuilt_store = create_empty_warehouse(spark, rebuild)
    change_log_df = read_change_log(spark, data_dir)
    if live is None:
        baseline_store = TableStore(spark)
        live = baseline_store.location
        with ScratchDirectory(spark) as scratch:
            baseline_products_df = scratch.materialize(products_df, **ZSTD_V2_OPTIONS)
            updated_products_df = scratch.materialize(
                apply_change_log(baseline_products_df, change_log_df), **ZSTD_V2_OPTIONS
            )
            load_into_stores(
                {
                    baseline_store: baseline_products_df,
                    rebuilt_store: updated_products_df,
                },
                feed_df,
                into_empty=True,
            )
    else:
        load_transactions(
            rebuilt_store, feed_df, apply_change_log(products_df, change_log_df)
        )
    return repairs.diff_against_rebuild(
        read_star_schema(spark, live, *DIMENSIONS),
        get_star_tables(rebuilt_store.snapshot()),
    )
