"""Test that the restart simulation performs only the I/O needed by the interrupted and resumed loads."""

from collections import Counter
from pathlib import Path

import pytest

from tests.dirty_data import EDGE_CASE_FEED_ROWS, EDGE_CASE_MASTER_ROWS
from tests.row_by_row import RowByRowWarehouse
from tests.support import to_multiset, run_duckdb_sql, to_tuples, write_tables
from tillhouse.jobs import streams, streams_sql
from tillhouse.schemas import DIMENSIONS, FEED, MASTER_DATA, STAR_TABLES
from tillhouse.sources.store import TableStore


def test_reads_feed_once_per_run_and_writes_nothing_after_interruption(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path, {FEED: EDGE_CASE_FEED_ROWS, MASTER_DATA: EDGE_CASE_MASTER_ROWS}
    )
    store = TableStore(spark)
    read_calls = []
    original_read_feed = streams.read_feed
    monkeypatch.setattr(
        streams,
        "read_feed",
        lambda *args: read_calls.append(args) or original_read_feed(*args),
    )
    streams.stream_load_restart(spark, data_dir, store.location)
    RowByRowWarehouse().load(
        EDGE_CASE_FEED_ROWS, EDGE_CASE_MASTER_ROWS
    ).assert_stored_in(store)
    assert len(read_calls) == 2
    assert {Path(part).parent.name for part in store.unlisted_parts()} == {
        table.name for table in DIMENSIONS
    }

    with pytest.raises(ValueError, match="never stopped"):
        streams.stream_load_restart(spark, data_dir, store.location)


@pytest.mark.parametrize("lines", [0, 1])
def test_feed_too_short_to_interrupt_loads_normally(spark, tmp_path, lines):
    empty_star_tables = {table: [] for table in STAR_TABLES}
    data_dir = write_tables(
        tmp_path,
        {
            FEED: EDGE_CASE_FEED_ROWS[:lines],
            MASTER_DATA: EDGE_CASE_MASTER_ROWS,
            **empty_star_tables,
        },
    )
    expected = run_duckdb_sql(data_dir, streams_sql.STREAM_LOAD_RESTART)
    assert to_multiset(streams.stream_load_restart(spark, data_dir)) == Counter(
        to_tuples(expected)
    )
