"""Test the generic DataFrame operators against expected results computed in plain Python."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, pairwise

from pyspark.sql import functions as F

from tests.support import create_df, rows
from tillhouse.operators.components import connected_components_by_keys
from tillhouse.operators.keys import deduplicate_by_key
from tillhouse.operators.ranking import in_sorted_ranges, with_running_totals
from tillhouse.operators.timeline import (
    with_previous_value,
    with_next_time_and_ordinal,
    with_version_as_of,
)

# Spaced three minutes apart so that several timestamps fall into each time bucket.
TIMESTAMPS = [
    datetime(2020, 3, 8, 1) + timedelta(minutes=3 * step) for step in range(60)
]


def test_deduplicate_by_key_sorts_nulls_first_and_preserves_whole_rows(spark):
    records = [
        (1, 2, "a"),
        (1, None, "z"),
        (2, 5, "b"),
        (2, 5, None),
        (None, 1, "c"),
        (None, 2, "a"),
    ]
    deduplicated_df = deduplicate_by_key(
        create_df(spark, "key int, position int, name string", records),
        ["key"],
        ["position"],
    )
    assert set(rows(deduplicated_df)) == {(1, None, "z"), (2, 5, None), (None, 1, "c")}


def test_range_sort_spreads_hot_key_across_partitions(spark):
    sorted_df = in_sorted_ranges(
        spark.range(9000).selectExpr("if(id % 2 = 0, 7, id) AS key"),
        ["key"],
        partitions=8,
    )
    keys, partition_ids = zip(
        *rows(sorted_df.select("key", F.spark_partition_id())), strict=True
    )
    assert list(keys) == sorted(keys)
    assert max(Counter(partition_ids).values()) < 9000 / 5


def test_running_totals_span_partitions_when_most_values_tie(spark):
    records = [(key, 5 if key % 3 else key) for key in range(500)]
    df = create_df(spark, "key int, amount bigint", records)
    ranked_df, totals = with_running_totals(
        df, [F.desc("amount"), "key"], {"so_far": F.col("amount")}
    )
    keys, amounts = zip(
        *sorted(records, key=lambda record: (-record[1], record[0])), strict=True
    )
    assert dict(rows(ranked_df.select("key", "so_far"))) == dict(
        zip(keys, accumulate(amounts), strict=True)
    )
    assert totals == {"so_far": sum(amounts)}


def test_previous_value_and_next_time_span_time_buckets(spark):
    rng = random.Random(1)
    events, expected = [], set()
    for key in range(3):
        event_times = [None, *sorted(rng.sample(TIMESTAMPS, 25))]
        previous_value, ordinal = None, 0
        for event_time, next_time in pairwise([*event_times, None]):
            value = rng.choice([None, None, rng.randrange(100)]) if event_time else key
            ordinal += value is not None
            events.append((key, event_time, value, value is not None))
            expected.add((*events[-1], previous_value, next_time, ordinal))
            previous_value = previous_value if value is None else value
    events_df = create_df(
        spark, "key int, at timestamp_ntz, value int, counted boolean", events
    )
    result_df = with_next_time_and_ordinal(
        with_previous_value(events_df, "key", "at", "value", "previous"),
        "key",
        "at",
        "counted",
    )
    assert set(rows(result_df)) == expected


def test_as_of_join_selects_latest_version_and_breaks_ties_by_highest_id(spark):
    rng = random.Random(2)
    versions = [
        (rng.randrange(3), rng.choice(TIMESTAMPS[10::4]), version_id)
        for version_id in range(40)
    ]
    lookups = [
        (rng.choice([0, 1, 2, 3, None]), rng.choice(TIMESTAMPS), lookup_id)
        for lookup_id in range(200)
    ]
    result_df = with_version_as_of(
        create_df(spark, "key int, asked_at timestamp_ntz, number int", lookups),
        create_df(spark, "key int, since timestamp_ntz, version int", versions),
        key="key",
        row_time="asked_at",
        version_time="since",
        version_id="version",
    )
    expected = [
        (
            lookup_id,
            max(
                (v[1:] for v in versions if v[0] == key and v[1] <= lookup_time),
                default=(None, None),
            )[1],
        )
        for key, lookup_time, lookup_id in lookups
    ]
    assert sorted(rows(result_df.select("number", "version"))) == expected


def test_connected_components_handle_long_chain_and_hot_key(spark):
    chain = random.Random(3).sample(range(300), 300)
    chain_rows = [
        (member, f"link {index}")
        for index, pair in enumerate(pairwise(chain))
        for member in pair
    ]
    hot_key_rows = [(member, "crowd") for member in range(1000, 3000)]
    members_df = create_df(
        spark,
        "member bigint, name string",
        [*chain_rows, *hot_key_rows, (5000, "alone")],
    )
    expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(range(1001, 3000), 1000)
    assert sorted(
        rows(connected_components_by_keys(members_df, "member", ["name"]))
    ) == list(expected.items())
