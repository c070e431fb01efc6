"""Test that loads price order lines without shuffling them or materializing descriptive master data columns."""

import pytest

from tests.support import to_multiset, create_df, rows, settings
from tillhouse.jobs import streams
from tillhouse.jobs.inputs import read_products, read_validated_lines
from tillhouse.operators import keys
from tillhouse.operators.demand import BatchKeyLookup
from tillhouse.schemas import REJECTS, STAR_TABLES
from tillhouse.sources.datasets import read_feed
from tillhouse.sources.scratch import ScratchDirectory
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.loads import load_lines, load_transactions

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_store_analysis,
        streams.stream_load_freshness,
    ],
)
def test_lines_are_not_shuffled_by_product_or_written_with_name_columns(
    spark, dirty_dir, monkeypatch, capsys, job
):
    written_columns = set()
    original_materialize = ScratchDirectory.materialize

    def spy_materialize(scratch, df, **options):
        if "sales_amount" in df.columns:
            written_columns.update(df.columns)
            df.explain()
        return original_materialize(scratch, df, **options)

    monkeypatch.setattr(ScratchDirectory, "materialize", spy_materialize)
    with settings(spark, NO_BROADCAST_CONF):
        job(spark, dirty_dir)
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert written_columns and not written_columns & {
        "product_name",
        "supplier_name",
        "store_name",
    }


@pytest.mark.parametrize(
    ("broadcast_limit", "moved"), [(0, {1, 2, 3, 4, 9}), (4, {2, 3, 4}), (10, set())]
)
def test_lookup_shuffles_only_rows_with_least_frequent_keys(
    spark, monkeypatch, broadcast_limit, moved
):
    monkeypatch.setattr(keys, "BROADCAST_KEY_LIMIT", broadcast_limit)
    batch_df = create_df(
        spark, "id bigint", [(key,) for key in [*[1, 9, None] * 20, 2, 2, 3, 4]]
    )
    lookup_df = create_df(
        spark, "id bigint, price int", [(1, 10), (2, None), (3, 30), (5, 50)]
    )
    keys_per_join = []

    def spy_join(left_df, right_df):
        keys_per_join.append({key for (key,) in rows(left_df)})
        return left_df.join(right_df, "id", "left")

    with ScratchDirectory(spark) as scratch:
        key_lookup = BatchKeyLookup(batch_df, "id", scratch)
        assert to_multiset(
            key_lookup.look_up(key_lookup.narrow(lookup_df), spy_join)
        ) == to_multiset(batch_df.join(lookup_df, "id", "left"))
    assert set().union(*keys_per_join[1:]) == moved


def test_load_produces_same_tables_when_products_exceed_broadcast_limit(
    spark, dirty_dir, monkeypatch
):
    expected_store = TableStore(spark)
    actual_store = TableStore(spark)
    with expected_store.transaction() as transaction:
        load_lines(transaction, read_validated_lines(spark, dirty_dir))
    monkeypatch.setattr(keys, "BROADCAST_KEY_LIMIT", 10)
    with settings(spark, NO_BROADCAST_CONF):
        load_transactions(
            actual_store, read_feed(spark, dirty_dir), read_products(spark, dirty_dir)
        )
    for table in (*STAR_TABLES, REJECTS):
        assert to_multiset(actual_store.read(table.name)) == to_multiset(
            expected_store.read(table.name)
        )
