"""Tests that a load minimizes shuffles of full-width order lines."""

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, rows, settings
from tillhouse.jobs.inputs import read_validated_lines
from tillhouse.operators import keys
from tillhouse.operators.ranking import with_row_number
from tillhouse.operators.row_sets import RowIdBitmap
from tillhouse.plans.cleaning import assign_feed_positions, original_columns
from tillhouse.plans.loading import STAGED_DETAIL_COLUMNS, LoadPlan
from tillhouse.schemas import ORDER_LINES
from tillhouse.sources.scratch import ScratchDirectory
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.order_ranges import load_in_order_ranges

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_facts_and_rejects_are_selected_without_shuffling_lines(
    spark, dirty_dir, capsys
):
    with settings(spark, NO_BROADCAST_CONF), ScratchDirectory(spark) as scratch:
        plan = LoadPlan(
            read_validated_lines(spark, dirty_dir),
            scratch,
            details=STAGED_DETAIL_COLUMNS,
        )
        for df in (plan.new_facts(), plan.rejects(), plan.outcomes()):
            df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


@pytest.mark.parametrize("broadcast_limit", [0, keys.BROADCAST_KEY_LIMIT])
def test_row_id_bitmap_membership_is_exact(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(keys, "BROADCAST_KEY_LIMIT", broadcast_limit)
    df = spark.range(9000, numPartitions=3).select(
        F.monotonically_increasing_id().alias("row"),
        F.expr("id < 7000 AND hash(id) % 2 = 0").alias("chosen"),
    )
    with settings(spark, NO_BROADCAST_CONF), ScratchDirectory(spark) as scratch:
        flagged_rows = rows(
            RowIdBitmap(df.filter("chosen"), "row", scratch).flag(df, "found")
        )
    assert sorted(flagged_rows) == [
        (row_id, is_member, is_member) for row_id, is_member in rows(df)
    ]


def test_row_numbers_are_assigned_without_second_shuffle(spark, capsys):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_row_number(spark.range(500), [F.desc("id")], "number")
    numbered_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert sorted(rows(numbered_df)) == [(n, 500 - n) for n in range(500)]


def test_incremental_runs_sort_only_their_ranges_and_match_single_run(spark):
    order_ids = [
        None,
        "n/a",
        "007",
        *["+3"] * 50,
        *map(str, range(60)),
        *(str(2**63 - n) for n in range(1, 9)),
    ]
    source_df = create_df(
        spark,
        ORDER_LINES,
        [(order_id, "06/01/20", "1", "1", "Ada", "F", 1) for order_id in order_ids],
    )

    def run_loads(*range_limits: int | None) -> tuple[list, list]:
        store = TableStore(spark)
        ranges = []
        sorted_row_counts = []

        def record_range(transaction, lines, min_year) -> None:
            ranges.append(sorted(rows(lines.select(original_columns()))))
            sorted_row_counts.append(spark.read.parquet(*lines.inputFiles()).count())

        for max_ranges in range_limits:
            load_in_order_ranges(
                store, source_df, lambda lines: lines, 20, max_ranges, load=record_range
            )
        return ranges, sorted_row_counts

    ranges, sorted_row_counts = run_loads(2, 1, None)
    assert max(sorted_row_counts) < len(order_ids) / 2
    assert ranges == run_loads(None)[0]
    assert [line for lines in ranges for line in lines] == sorted(
        rows(assign_feed_positions(source_df))
    )
