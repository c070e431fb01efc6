"""Test that the streaming top-customers summary stores purchases without a shuffle."""

from datetime import date

from tests.support import create_df, rows
from tillhouse.schemas import CUSTOMER_DIM, FACTS
from tillhouse.sources.store import TableStore, Transaction
from tillhouse.streaming.summaries import TOP_CUSTOMERS, update_top_customers


def test_appends_purchases_without_shuffle_and_counts_distinct_products(
    spark, monkeypatch, capsys
):
    store = TableStore(spark)
    original_append = Transaction.append

    def spy_append(transaction, name, df):
        if name == "customer_products_2020":
            df.explain()
        return original_append(transaction, name, df)

    monkeypatch.setattr(Transaction, "append", spy_append)
    fact_rows = [
        (order_id, date(2020, 6, 1), product_id, 1, 1, 1, 5)
        for order_id, product_id in enumerate([7, 7, 8, 7])
    ]
    with store.transaction() as transaction:
        transaction.append(
            CUSTOMER_DIM.name, create_df(spark, CUSTOMER_DIM, [(1, "Ada", "F")])
        )
        update_top_customers(transaction, create_df(spark, FACTS, fact_rows), 2020, 5)
    plan = capsys.readouterr().out
    assert "Sort" in plan and "Exchange" not in plan
    assert rows(store.read(TOP_CUSTOMERS)) == [(1, "Ada", 2, 20)]
