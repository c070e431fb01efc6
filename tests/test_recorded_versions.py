"""Test that each line joins to its point-in-time product version, regardless of how often the product changes."""

from datetime import datetime

import pytest

from tests.support import to_multiset, create_df, rows, settings
from tillhouse.jobs.inputs import read_change_log, read_lines, read_products
from tillhouse.plans import master
from tillhouse.plans.cleaning import conform
from tillhouse.schemas import FEED, MASTER_CHANGES, MASTER_DATA


@pytest.fixture
def sources(spark, dirty_dir):
    return (
        read_lines(spark, dirty_dir),
        read_products(spark, dirty_dir),
        read_change_log(spark, dirty_dir),
    )


def test_rarely_changed_products_use_a_single_join(spark, sources, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        master.validate_point_in_time(*sources).explain()
    assert capsys.readouterr().out.count("Join") == 1


def test_range_join_matches_as_of_join(sources, monkeypatch):
    range_join_df = master.validate_point_in_time(*sources)
    for change_threshold in (0, 3):
        monkeypatch.setattr(master, "FEW_CHANGES", change_threshold)
        assert to_multiset(
            master.validate_point_in_time(*sources).select(range_join_df.columns)
        ) == to_multiset(range_join_df)


@pytest.mark.parametrize("few_changes", [0, master.FEW_CHANGES])
def test_handles_ties_deletes_and_null_timestamps(spark, monkeypatch, few_changes):
    monkeypatch.setattr(master, "FEW_CHANGES", few_changes)
    timestamps = [None, *(datetime(2020, 6, day) for day in range(1, 6))]
    change_specs = [
        (1, 0, False, 2),
        (3, 2, False, 4),
        (2, 2, False, 3),
        (4, 4, True, 5),
        (5, 5, False, 6),
    ]
    change_rows = [
        (
            change_id,
            timestamps[day],
            is_deleted,
            "1",
            "Cable",
            f"{price}$",
            1,
            "Acme",
            1,
            "Depot",
        )
        for change_id, day, is_deleted, price in change_specs
    ]
    feed_rows = [
        (feed_pos, timestamp, "1", "06/01/20", "1", "1", "Ada", "F", 1)
        for feed_pos, timestamp in enumerate(timestamps)
    ]
    validated_df = master.validate_point_in_time(
        conform(create_df(spark, FEED, feed_rows)),
        master.build_product_list(
            create_df(spark, MASTER_DATA, [("1", "Cable", "1$", 1, "Acme", 1, "Depot")])
        ),
        master.build_change_log(create_df(spark, MASTER_CHANGES, change_rows)),
    )
    assert sorted(rows(validated_df.select("feed_pos", "sales_amount"))) == list(
        enumerate([1, 2, 4, 4, None, 6])
    )
