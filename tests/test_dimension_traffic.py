"""Tests that finding new dimension rows and duplicate orders avoids shuffling string columns or existing facts."""

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, rows, settings
from tillhouse.operators import keys
from tillhouse.plans.cleaning import conform, screen
from tillhouse.plans.loading import STAGED_DETAIL_COLUMNS, LoadPlan
from tillhouse.plans.master import build_product_list
from tillhouse.schemas import (
    CUSTOMER_DIM,
    MASTER_DATA,
    STAR_TABLES,
    SUPPLIER_DIM,
    TRANSACTIONS,
)
from tillhouse.sources.scratch import ScratchDirectory

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("broadcast_limit", [0, keys.BROADCAST_KEY_LIMIT])
def test_dimension_string_columns_are_materialized_once(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(keys, "BROADCAST_KEY_LIMIT", broadcast_limit)
    # Synthetic products and customers.
    master = [
        ("1", "Cable", "5$", 1, "Acme", 1, "Depot"),
        ("2", "Plug", "3$", 1, "Apex", 1, "Depot"),
    ]
    customers = [
        (5, "1", "Late"),
        (1, "1", "x" * 256),
        (3, "1", "Ada"),
        (3, "1", "Ada"),
        (4, "2", None),
        (6, "3", "Bo"),
    ]
    feed = [
        (pos, str(pos), "06/01/20", "2" if pos == 1 else "1", key, name, "F", 1)
        for pos, key, name in customers
    ]
    lines_df = screen(
        conform(create_df(spark, TRANSACTIONS, feed)),
        build_product_list(create_df(spark, MASTER_DATA, master)),
    )
    existing_tables = {
        table: create_df(
            spark, table, [(3, "Old", "M")] if table is CUSTOMER_DIM else []
        )
        for table in STAR_TABLES
    }
    has_string_columns = []

    class ScratchDirectorySpy(ScratchDirectory):
        def materialize(self, df, **options):
            has_string_columns.append("string" in dict(df.dtypes).values())
            return super().materialize(df, **options)

    with ScratchDirectorySpy(spark) as scratch:
        plan = LoadPlan(
            lines_df, scratch, existing_tables, details=STAGED_DETAIL_COLUMNS
        )
        assert sorted(rows(plan.new_entries(CUSTOMER_DIM))) == [
            (1, "Ada", "F"),
            (2, None, "F"),
        ]
        assert rows(plan.new_entries(SUPPLIER_DIM)) == [(1, "Apex")]
    assert sum(has_string_columns) == 1


@pytest.mark.parametrize(("first_new", "is_shuffled"), [(1000, False), (900, True)])
def test_large_batch_shuffles_stored_keys_only_with_many_late_keys(
    spark, monkeypatch, capsys, first_new, is_shuffled
):
    monkeypatch.setattr(keys, "BROADCAST_KEY_LIMIT", 10)
    ids = [-1, 0, 500, 500, 999, *range(first_new, 1200)]
    batch_df = create_df(spark, "id bigint", [(key,) for key in ids])
    with settings(spark, NO_BROADCAST_CONF):
        new_keys_df = batch_df.join(
            keys.prune_stored_keys(spark.range(1000), batch_df, "id", len(ids)),
            "id",
            "left_anti",
        )
        new_keys_df.explain()
        assert ("hashpartitioning" in capsys.readouterr().out) == is_shuffled
        assert sorted(rows(new_keys_df)) == [(key,) for key in (-1, *range(1000, 1200))]


def test_large_batch_matches_no_keys_in_empty_table(spark):
    assert (
        rows(
            keys.prune_stored_keys(
                spark.range(0), spark.range(5), "id", keys.BROADCAST_KEY_LIMIT + 1
            )
        )
        == []
    )
