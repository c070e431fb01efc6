"""Tests for streaming queries that are stopped, restarted or given new data while running."""

import os
import signal
import threading
import time
from collections import Counter
from datetime import datetime, timedelta
from functools import partial
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.row_by_row import RowByRowWarehouse, to_id
from tests.support import create_arrow_table, to_multiset, create_df, rows
from tillhouse.jobs import streams
from tillhouse.plans.cleaning import conform
from tillhouse.plans.master import (
    build_change_log,
    prefilter_master_for_chunk,
    build_product_list,
    validate_point_in_time,
)
from tillhouse.schemas import (
    CUSTOMER_DIM,
    FACTS,
    FEED,
    MASTER_CHANGES,
    MASTER_DATA,
    PRODUCT_DIM,
    REJECTS,
)
from tillhouse.sources.datasets import read_feed, read_master, read_master_changes
from tillhouse.sources.files import FileSource
from tillhouse.sources.filesystem import HadoopDirectory
from tillhouse.sources.store import TableStore
from tillhouse.streaming import dedup, loads, recovery, sinks, summaries, waiting
from tillhouse.streaming.inbox import Inbox
from tillhouse.streaming.replay import Replay, run_replays

NOON = datetime(2020, 6, 1, 12)


class StreamInbox:
    """A test landing zone in which each delivered file becomes one micro-batch."""

    def __init__(self, folder: Path, table=FEED):
        folder.mkdir()
        self.folder = folder
        self.inbox = Inbox(FileSource(str(folder)), table, max_files_per_chunk=1)
        self.count = 0

    def deliver(self, *records, days_old: int = 0) -> None:
        self.count += 1
        temp_path = self.folder / "_draft"
        pq.write_table(create_arrow_table(self.inbox.table.schema, records), temp_path)
        os.utime(temp_path, (0, time.time() + self.count - days_old * 86_400))
        temp_path.rename(self.folder / f"{self.count}.parquet")


def make_feed_row(position, order_id, product_id=1, customer_id=1, quantity=1, at=NOON):
    return (
        position,
        at,
        str(order_id),
        "06/01/20",
        str(product_id),
        str(customer_id),
        "Ada",
        "F",
        quantity,
    )


def make_master_row(product_id, price):
    return (str(product_id), "Cable", f"{price}$", 1, "Acme", 1, "Depot")


@pytest.fixture
def store(spark):
    return TableStore(spark)


@pytest.fixture
def feed(tmp_path):
    return StreamInbox(tmp_path / "feed")


@pytest.fixture
def screener(spark):
    return loads.make_current_master_validator(
        lambda: create_df(
            spark, MASTER_DATA, [make_master_row(1, 10), make_master_row(2, 10)]
        )
    )


def collect_chunks(spark, replay) -> list[list[tuple]]:
    batches, store = [], TableStore(spark)

    def collect_batch(batch_df, _):
        batches.append(rows(batch_df))

    def run_query():
        sinks.start_foreach_batch(
            replay.stream(spark), store, "probe", collect_batch, None
        ).awaitTermination()

    run_replays([replay], run_query)
    return batches


@pytest.mark.parametrize("files", [1, 3])
def test_unordered_replay_yields_three_batches_regardless_of_file_count(
    spark, feed, dirty, tmp_path, files
):
    for start in range(files):
        feed.deliver(*dirty[FEED][start::files])
    batches = collect_chunks(
        spark, Replay(feed.inbox.source.read(spark, FEED), FEED, str(tmp_path / "copy"))
    )
    assert len(batches) == 3
    assert Counter(row for batch in batches for row in batch) == Counter(dirty[FEED])


def test_ordered_replay_delivers_all_rows_in_order_in_bounded_batches(
    spark, dirty, dirty_dir, tmp_path
):
    feed_df = read_feed(spark, dirty_dir)
    location = str(tmp_path / "inbox")
    batches = collect_chunks(
        spark, Replay(feed_df, FEED, location, "feed_pos", max_files_per_chunk=1)
    )
    assert len(batches) > 3
    assert Counter(row for batch in batches for row in batch) == Counter(dirty[FEED])
    positions = [[row[0] for row in batch] for batch in batches]
    assert all(max(earlier) <= min(later) for earlier, later in pairwise(positions))


@pytest.mark.parametrize(
    "job, landed",
    [
        (streams.stream_transactions, lambda result: result.first()[1:3]),
        (
            streams.stream_dedup_orders,
            lambda result: (result.count(), result.distinct().count()),
        ),
    ],
    ids=["unordered", "ordered"],
)
def test_job_ingests_incrementally_despite_backdated_files_and_interruptions(
    spark, store, tmp_path, monkeypatch, job, landed
):
    source = StreamInbox(tmp_path / f"{FEED.name}.parquet")

    def run_job():
        return landed(job(spark, str(tmp_path), store.location))

    def interrupt_after(cls, method_name):
        def call_then_fail(*args, original=getattr(cls, method_name)):
            original(*args)
            raise recovery.PlannedStop

        with monkeypatch.context() as patch, pytest.raises(recovery.PlannedStop):
            patch.setattr(cls, method_name, call_then_fail)
            run_job()

    source.deliver(make_feed_row(1, 1), make_feed_row(2, 2))
    interrupt_after(Replay, "_write_chunks")
    assert run_job() == (2, 2)
    for position, days_old in ((3, 0), (4, 30), (5, 0)):
        source.deliver(make_feed_row(position, position), days_old=days_old)
    interrupt_after(HadoopDirectory, "move_folder")
    assert run_job() == (5, 5)


def test_landing_zone_reads_files_regardless_of_age(spark, feed, tmp_path):
    output_path = str(tmp_path / "landing")
    for position, days_old in ((1, 0), (2, 30)):
        feed.deliver(make_feed_row(position, 1), days_old=days_old)
        sinks.start_parquet_sink(
            feed.inbox.stream(spark), output_path
        ).awaitTermination()
    assert spark.read.parquet(output_path).count() == 2


def test_uncommitted_batch_is_not_visible_and_load_resumes(
    spark, store, dirty, dirty_dir
):
    replay = Replay(
        read_feed(spark, dirty_dir), FEED, store.stream_location("feed"), "feed_pos"
    )
    master_reads = []

    def read_master_spy():
        master_reads.append(1)
        return read_master(spark, dirty_dir)

    def run_load(**options):
        reopened_store = TableStore(spark, store.location)
        validator = loads.make_current_master_validator(read_master_spy)
        start_query = partial(
            loads.start_load, store=reopened_store, screener=validator, **options
        )
        run_replays(
            [replay], lambda: start_query(replay.stream(spark)).awaitTermination()
        )

    with recovery.planned_stop(in_chunk=2) as failing_loader:
        run_load(load=failing_loader)
    uncommitted_tables = {Path(part).parent.name for part in store.unlisted_parts()}
    assert (
        CUSTOMER_DIM.name in uncommitted_tables and FACTS.name not in uncommitted_tables
    )
    assert store.snapshot().version == 2

    master_reads.clear()
    run_load()
    assert len(master_reads) == 1
    RowByRowWarehouse().load(dirty[FEED], dirty[MASTER_DATA]).assert_stored_in(store)


def test_planned_stop_raises_if_never_triggered():
    with pytest.raises(ValueError, match="never stopped"), recovery.planned_stop(
        in_chunk=1
    ):
        pass


def test_reprocessing_committed_batch_is_idempotent(spark, store, feed, screener):
    updates = [summaries.update_store_totals]
    commit_batch = sinks.make_idempotent_handler(
        store, loads.LOAD_STREAM, loads.make_batch_loader(screener, updates)
    )

    def commit_and_crash(batch_df, batch_id):
        commit_batch(batch_df, batch_id)
        raise recovery.PlannedStop

    feed.deliver(make_feed_row(1, 1), make_feed_row(2, 1))
    failing_query = sinks.start_foreach_batch(
        feed.inbox.stream(spark), store, loads.LOAD_STREAM, commit_and_crash, None
    )
    with pytest.raises(StreamingQueryException, match="PlannedStop"):
        failing_query.awaitTermination()
    loads.start_load(
        feed.inbox.stream(spark), store, screener, updates
    ).awaitTermination()
    assert rows(summaries.store_totals(store.snapshot())) == [(1, 1, 1, 10)]
    assert store.read(REJECTS.name).count() == 1


def test_running_load_commits_each_batch_and_picks_up_price_changes(spark, store, feed):
    master_rows = [make_master_row(1, 10)]
    validator = loads.make_current_master_validator(
        lambda: create_df(spark, MASTER_DATA, master_rows)
    )
    query = loads.start_load(
        feed.inbox.stream(spark), store, validator, interval="100 milliseconds"
    )
    try:
        feed.deliver(make_feed_row(1, 1))
        query.processAllAvailable()
        assert store.read(FACTS.name).count() == 1
        master_rows[0] = make_master_row(1, 25)
        feed.deliver(make_feed_row(2, 2))
        query.processAllAvailable()
    finally:
        query.stop()
    assert dict(rows(store.read(FACTS.name).select("order_id", "sales_amount"))) == {
        1: 10,
        2: 25,
    }
    assert rows(store.read(PRODUCT_DIM.name)) == [(1, "Cable", 10)]


def test_sigterm_stops_load_gracefully_after_current_batch(
    spark, store, feed, screener
):
    def signal_and_validate(lines_df):
        os.kill(os.getpid(), signal.SIGTERM)
        return screener(lines_df)

    query = loads.start_load(
        feed.inbox.stream(spark),
        store,
        signal_and_validate,
        interval="100 milliseconds",
    )
    threading.Timer(1, feed.deliver, [make_feed_row(1, 1)]).start()
    sinks.run_until_signal(query)
    assert not query.isActive
    assert (store.read(FACTS.name).count(), store.read(REJECTS.name).count()) == (1, 0)


def test_prefiltering_master_for_batch_does_not_change_result(spark, dirty_dir):
    raw_master_df = read_master(spark, dirty_dir)
    lines_df = conform(read_feed(spark, dirty_dir)).filter("feed_pos > 1750")
    validator = loads.make_point_in_time_validator(
        lambda: raw_master_df, lambda: read_master_changes(spark, dirty_dir)
    )
    change_log = build_change_log(read_master_changes(spark, dirty_dir))
    expected = to_multiset(
        validate_point_in_time(lines_df, build_product_list(raw_master_df), change_log)
    )
    assert (
        prefilter_master_for_chunk(raw_master_df, lines_df).count()
        < raw_master_df.count() / 2
    )
    assert to_multiset(validator(lines_df)) == expected


def test_product_list_is_rebuilt_when_master_files_change(spark, tmp_path):
    master = StreamInbox(tmp_path / "master", MASTER_DATA)
    validator = loads.make_master_source_validator(spark, master.inbox.source)
    lines_df = conform(create_df(spark, FEED, [make_feed_row(1, 1, product_id=2)]))
    for master_row, expected_sales in (
        (make_master_row(1, 10), None),
        (make_master_row(2, 25), 25),
    ):
        master.deliver(master_row)
        assert validator(lines_df).first().sales_amount == expected_sales


@pytest.mark.parametrize("runners_up", [0, summaries.RUNNERS_UP])
def test_product_return_can_change_top_customer(
    spark, store, feed, screener, monkeypatch, runners_up
):
    monkeypatch.setattr(summaries, "RUNNERS_UP", runners_up)

    def update_ranking(transaction, new_facts_df):
        summaries.update_top_customers(transaction, new_facts_df, year=2020, n=1)

    feed.deliver(
        make_feed_row(1, 1, customer_id=1, quantity=9),
        make_feed_row(2, 2, customer_id=2),
        make_feed_row(3, 3, 2, customer_id=2),
    )
    feed.deliver(make_feed_row(4, 4, customer_id=1, quantity=-8))
    loads.start_load(
        feed.inbox.stream(spark), store, screener, [update_ranking]
    ).awaitTermination()
    rankings = [
        rows(store.snapshot(version).read(summaries.TOP_CUSTOMERS))
        for version in (1, 2)
    ]
    assert rankings == [[(1, "Ada", 1, 90)], [(2, "Ada", 2, 20)]]


def test_parquet_sink_resumes_without_reprocessing_files(spark, feed, tmp_path):
    output_path = str(tmp_path / "landing")
    for position in (1, 2):
        feed.deliver(make_feed_row(position, 1), make_feed_row(position, 1))
        sinks.start_parquet_sink(
            feed.inbox.stream(spark), output_path
        ).awaitTermination()
    assert to_multiset(spark.read.parquet(output_path)) == {
        make_feed_row(1, 1): 2,
        make_feed_row(2, 1): 2,
    }


def test_rerunning_job_on_same_target_is_idempotent(spark, store, dirty_dir):
    first_result = to_multiset(
        streams.stream_reject_monitor(spark, dirty_dir, store.location)
    )
    assert (
        to_multiset(streams.stream_reject_monitor(spark, dirty_dir, store.location))
        == first_result
    )


def test_order_deduplication_state_persists_across_runs(spark, store, feed):
    for batch in (
        [make_feed_row(2, 7), make_feed_row(1, 7)],
        [make_feed_row(3, 7), make_feed_row(4, 8)],
    ):
        feed.deliver(*batch)
        lines_df = feed.inbox.stream(spark).select(
            F.col("order_id").cast("bigint"), "feed_pos"
        )
        dedup.start_order_deduplication(lines_df, store).awaitTermination()
    assert sorted(rows(store.read(dedup.FIRST_ORDERS))) == [(7, 1), (8, 4)]


def test_duplicates_are_dropped_until_watermark_expires_state(spark, feed, tmp_path):
    for position, (order_id, hours) in enumerate(
        [(7, 0), (7, 23), (8, 100), (8, 101), (7, 102)]
    ):
        feed.deliver(
            make_feed_row(position, order_id, at=NOON + timedelta(hours=hours))
        )
    deduplicated_df = dedup.deduplicate_within_watermark(
        feed.inbox.stream(spark), "order_id", "24 hours"
    )
    sinks.start_parquet_sink(deduplicated_df, str(tmp_path / "out")).awaitTermination()
    assert sorted(
        rows(spark.read.parquet(str(tmp_path / "out")).select("feed_pos"))
    ) == [(0,), (2,), (4,)]


def test_late_rows_are_reported(spark, store, feed, tmp_path):
    for position, hours in enumerate([100, 101, 0]):
        feed.deliver(
            make_feed_row(position, position, at=NOON + timedelta(hours=hours))
        )
    deduplicated_df = dedup.deduplicate_within_watermark(
        feed.inbox.stream(spark), "order_id", "24 hours"
    )
    with pytest.warns(UserWarning, match="1 rows came later"):
        dedup.await_and_report_late_rows(
            sinks.start_parquet_sink(deduplicated_df, str(tmp_path / "out")), store
        )
    assert dedup.get_late_row_count(store) == 1


def test_rows_with_placeholder_timestamps_are_not_dropped_as_late(
    spark, feed, tmp_path
):
    feed.deliver(
        make_feed_row(1, 1, at=datetime(1900, 1, 1)),
        make_feed_row(2, 2, at=datetime(1970, 1, 1)),
    )
    deduplicated_df = dedup.deduplicate_within_watermark(
        feed.inbox.stream(spark), "order_id", "24 hours"
    )
    sinks.start_parquet_sink(deduplicated_df, str(tmp_path / "out")).awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_every_order_is_emitted_without_duplicates_within_24_hours(
    spark, dirty, dirty_dir
):
    max_counts, last_emitted_at = Counter(), {}
    for _, recorded_at, raw_order_id, *_ in sorted(dirty[FEED], key=lambda row: row[1]):
        order_id = to_id(raw_order_id)
        if order_id is not None and recorded_at - last_emitted_at.get(
            order_id, datetime.min
        ) >= timedelta(hours=24):
            max_counts[order_id] += 1
            last_emitted_at[order_id] = recorded_at
    emitted_counts = dict(rows(streams.stream_dedup_within_horizon(spark, dirty_dir)))
    assert emitted_counts.keys() == max_counts.keys()
    assert all(
        1 <= count <= max_counts[order_id] for order_id, count in emitted_counts.items()
    )


def test_pending_lines_resolve_only_after_change_stream_advances_past_them(
    spark, store, feed, tmp_path
):
    changes = StreamInbox(tmp_path / "changes", MASTER_CHANGES)
    max_wait = timedelta(days=14)
    day = timedelta(days=1)
    known_product_ids = waiting.build_known_product_ids(
        create_df(spark, MASTER_DATA, [make_master_row(1, 10)])
    )

    def run_query():
        input_streams = feed.inbox.stream(spark), changes.inbox.stream(spark)
        waiting.start_pending_buffer(
            *input_streams, known_product_ids, store, max_wait
        ).awaitTermination()
        return sorted(rows(store.read(waiting.RESOLVED_LINES)))

    feed.deliver(
        *[make_feed_row(key, key, product_id=key) for key in (1, 2, 3, 4)],
        make_feed_row(5, 5, 5, at=NOON + 30 * day),
    )
    assert run_query() == []

    changes.deliver(
        (1, NOON, False, *make_master_row(2, 5)),
        (2, NOON + max_wait, False, *make_master_row(3, 6)),
    )
    changes.deliver(
        (3, NOON + max_wait, False, *make_master_row(3, 7)),
        (4, NOON + max_wait + day, False, *make_master_row(4, 8)),
    )
    assert run_query() == [(3, 3, 3, 7.0, 14 * 86_400), (4, 4, None, None, None)]
    assert rows(store.read(waiting.PENDING_LINES).select("feed_pos")) == [(5,)]


def test_freshness_metrics_cover_all_rows_and_show_decreasing_backlog(
    spark, store, dirty, dirty_dir
):
    batch_metrics = streams.stream_load_freshness(
        spark, dirty_dir, store.location
    ).collect()
    assert sum(batch.row_count for batch in batch_metrics) == len(dirty[FEED])
    assert [batch.backlog_files for batch in batch_metrics] == [4, 2, 0]
    assert all(
        0 < batch.load_seconds <= batch.mean_delay_seconds <= batch.max_delay_seconds
        for batch in batch_metrics
    )
    RowByRowWarehouse().load(dirty[FEED], dirty[MASTER_DATA]).assert_stored_in(store)
