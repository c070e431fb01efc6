"""Tests that the cost of a small micro-batch stays roughly constant as the history grows."""

from datetime import datetime

from pyspark.sql import functions as F

from tests.support import create_df, rows, settings
from tillhouse.plans.cleaning import conform
from tillhouse.schemas import (
    CUSTOMER_DIM,
    FACTS,
    FEED,
    MASTER_CHANGES,
    MASTER_DATA,
    REJECTS,
)
from tillhouse.sources.store import TableStore
from tillhouse.streaming import loads, summaries
from tillhouse.streaming.replay import Replay, run_replays
from tillhouse.streaming.sinks import start_parquet_sink
from tillhouse.warehouse.tables import MAX_INCREMENTS, add_to_totals, read_totals

# Hadoop's byte counters do not include vectored reads.
NO_VECTORED_IO_CONF = {"parquet.hadoop.vectored.io.enabled": "false"}


def get_file_io_bytes(spark) -> tuple[int, int]:
    """Return the cumulative bytes read from and written to the local file system."""
    counters = (
        getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")
        .getGlobalStorageStatistics()
        .get("file")
    )
    return counters.getLong("bytesRead"), counters.getLong("bytesWritten")


def measure_chunk_io(spark, num_orders: int) -> list[int]:
    """Return the bytes read and written for 50 new and 3 late orders, given a history with one product and customer per order."""
    history_df = spark.range(0, num_orders * 1000, 1000, numPartitions=1)
    key, store = F.col("id"), TableStore(spark)
    facts_df = history_df.select(
        key, F.current_date(), key, key, key % 7, key % 7, F.lit(1)
    ).toDF(*FACTS.columns)
    with store.transaction() as transaction:
        summaries.update_store_totals(
            transaction, transaction.append(FACTS.name, facts_df)
        )
        transaction.append(
            CUSTOMER_DIM.name,
            history_df.select(key, F.lit("Ada"), F.lit("F")).toDF(
                *CUSTOMER_DIM.columns
            ),
        )

    order_ids = [
        0,
        num_orders * 300,
        num_orders * 600,
        *range(num_orders * 1000, num_orders * 1000 + 50),
    ]
    lines = [
        (n, datetime(2020, 6, 1), str(n), "06/01/20", "1", str(n), "Ada", "F", 1)
        for n in order_ids
    ]
    master_df = create_df(
        spark, MASTER_DATA, [("1", "Cable", "5$", 1, "Acme", 1, "Depot")]
    )
    load_batch = loads.make_batch_loader(
        loads.make_current_master_validator(lambda: master_df),
        [summaries.update_store_totals],
    )
    initial_bytes = get_file_io_bytes(spark)
    with settings(spark, NO_VECTORED_IO_CONF), store.transaction() as transaction:
        load_batch(transaction, create_df(spark, FEED, lines))
    io_bytes = [
        after - before
        for after, before in zip(get_file_io_bytes(spark), initial_bytes, strict=True)
    ]
    assert (
        rows(store.read(REJECTS.name).select("reject_reason"))
        == [("duplicate_order",)] * 3
    )
    return io_bytes


def test_batch_io_with_late_orders_does_not_scale_with_history_size(spark):
    for small, large in zip(
        measure_chunk_io(spark, 100_000),
        measure_chunk_io(spark, 1_000_000),
        strict=True,
    ):
        assert 0 < large < 1.5 * small


def test_restarted_stream_reuses_codegen_cache(spark, tmp_path):
    lines = [
        (n, datetime(2020, 6, 1), str(n), "06/01/20", "1", "1", "Ada", "F", 1)
        for n in range(3)
    ]
    replay = Replay(
        create_df(spark, FEED, lines), FEED, str(tmp_path / "replay"), "feed_pos"
    )
    compilation_metric = getattr(
        spark._jvm, "org.apache.spark.metrics.source.CodegenMetrics"
    ).METRIC_COMPILATION_TIME()
    compilation_counts = []

    def run_stream() -> None:
        doubled_df = replay.stream(spark).selectExpr("2 * quantity_ordered AS doubled")
        start_parquet_sink(doubled_df, str(tmp_path / "doubled")).awaitTermination()
        compilation_counts.append(compilation_metric.getCount())

    run_replays([replay], run_stream)
    assert compilation_counts == [compilation_counts[0]] * 3


def test_point_in_time_validator_reuses_product_list_for_unchanged_master(
    spark, tmp_path
):
    master_path = str(tmp_path / "master")
    create_df(
        spark, MASTER_DATA, [("1", "Cable", "5$", 1, "Acme", 1, "Depot")]
    ).write.parquet(master_path)
    validate = loads.make_point_in_time_validator(
        lambda: spark.read.parquet(master_path),
        lambda: create_df(spark, MASTER_CHANGES, []),
    )
    lines_df = conform(
        create_df(
            spark,
            FEED,
            [(1, datetime(2020, 6, 1), "1", "06/01/20", "1", "1", "Ada", "F", 2)],
        )
    )
    first_df = validate(lines_df)
    second_df = validate(lines_df)
    assert set(first_df.inputFiles()) == set(second_df.inputFiles())
    assert not set(second_df.inputFiles()) & set(
        spark.read.parquet(master_path).inputFiles()
    )
    assert rows(second_df.select("sales_amount")) == [(10,)]


def test_compacting_increments_preserves_totals(spark):
    store = TableStore(spark)
    num_batches = MAX_INCREMENTS + 2
    for batch_id in range(num_batches):
        with store.transaction() as transaction:
            add_to_totals(
                transaction,
                "totals",
                create_df(spark, "key bigint, n bigint", [(batch_id % 2, 1)]),
                ["key"],
            )
    assert len(store.snapshot().parts("totals")) < MAX_INCREMENTS
    assert dict(rows(read_totals(store.snapshot(), "totals", ["key"]))) == {
        0: num_batches / 2,
        1: num_batches / 2,
    }
