"""Test physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import settings
from tillhouse.jobs import analytics, audits, dry_runs, master_data, reporting, staging
from tillhouse.operators import keys
from tillhouse.plans.cleaning import enrich_with_products

# Disable automatic broadcasts and lower the AQE thresholds so that a test-sized hot key counts as skewed.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "50",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        staging.enrich_transactions,
        reporting.star_join,
        reporting.customer_store_monthly_sales,
        master_data.product_history,
        audits.customer_attribute_conflicts,
        analytics.product_abc_classes,
        analytics.customer_cohort_retention,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_python_udf_cross_join_forced_broadcast_or_single_partition(
    spark, dirty_dir, plan_of, job
):
    with settings(spark, LARGE_DATA_CONF):
        assert not re.search(
            "Python|Cartesian|Broadcast|SinglePartition", plan_of(job(spark, dirty_dir))
        )


def test_enrichment_uses_skew_join_when_products_are_too_large_to_broadcast(
    spark, plan_of
):
    lines_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS product_id", "hash(id) AS quantity"
    )
    products_df = (
        spark.range(1000)
        .groupBy((F.col("id") % 1000).alias("product_id"))
        .agg(F.avg("id").alias("price"))
    )
    with settings(spark, LARGE_DATA_CONF):
        enriched_df = enrich_with_products(lines_df, products_df)
        assert enriched_df.toArrow().num_rows == 90_000
        assert "skew=true" in plan_of(enriched_df)


def test_product_dim_preaggregates_feed_before_first_shuffle_without_forced_skew_join(
    spark, dirty_dir, plan_of
):
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}
    ):
        plan = plan_of(dry_runs.build_product_dim(spark, dirty_dir))
    pre_shuffle_plan = plan[plan.index("raw_transactions") :].split(") Exchange")[0]
    assert re.search(
        r"Keys \[2\]: \[product_id#\d+L, quantity#\d+\]\s+Functions \[\d\]: \[partial_min",
        pre_shuffle_plan,
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, dirty_dir, plan_of):
    plan = plan_of(reporting.product_month_rollup(spark, dirty_dir))
    assert "GreaterThanOrEqual(order_date,2019-01-01)" in plan
    assert "EqualTo(supplier_name,DJI)" in plan
    assert "customer_id" not in plan


def test_rank_limit_applies_before_the_shuffle(spark, dirty_dir, plan_of):
    assert "row_number(), 5, Partial" in plan_of(
        analytics.top_products_per_store(spark, dirty_dir)
    )


def test_prefilter_broadcasts_keys_only_for_small_batches(spark, plan_of):
    existing_df = spark.range(1000)
    batch_df = spark.range(10)
    with settings(spark, LARGE_DATA_CONF):
        small_batch_plan = plan_of(
            keys.prefilter_by_batch_keys(
                existing_df, batch_df, keys.BROADCAST_KEY_LIMIT
            )
        )
        large_batch_plan = plan_of(
            keys.prefilter_by_batch_keys(
                existing_df, batch_df, keys.BROADCAST_KEY_LIMIT + 1
            )
        )
    assert (
        "BroadcastHashJoin" in small_batch_plan
        and "hashpartitioning" not in small_batch_plan
    )
    assert "Broadcast" not in large_batch_plan
