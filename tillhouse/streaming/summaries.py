"""Reports maintained incrementally by the streaming load. Updates read the new facts, not the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import in_year
from tillhouse.operators.keys import prune_stored_rows
from tillhouse.operators.totals import merge_totals
from tillhouse.parallel import run_concurrently
from tillhouse.plans.reports import leading_customers, _add_product_counts
from tillhouse.schemas import CUSTOMER_DIM
from tillhouse.sources.store import Snapshot, Transaction
from tillhouse.warehouse.tables import add_to_totals, read_totals

STORE_TOTALS = "store_totals"
TOP_CUSTOMERS = "top_customers_live"

# Number of extra customers tracked beyond the top N, so that product returns rarely force a full scan.
RUNNERS_UP = 1000
_STORE_KEYS = ["store_id", "prod_id"]


def store_totals(snapshot: Snapshot) -> DataFrame:
    """Return the order count and total sales per store and product."""
    return read_totals(snapshot, STORE_TOTALS, _STORE_KEYS)


def update_store_totals(transaction: Transaction, new_facts: DataFrame) -> None:
    """Add new facts to the order count and total sales per store and product."""
    increments_df = new_facts.select(
        "store_id",
        F.col("product_id").alias("prod_id"),
        F.lit(1).cast("bigint").alias("order_count"),
        F.col("sales_amount").cast("bigint").alias("store_total"),
    )
    add_to_totals(transaction, STORE_TOTALS, increments_df, _STORE_KEYS)


def update_top_customers(
    transaction: Transaction, new_facts: DataFrame, year: int, n: int
) -> None:
    """Add new facts to the year's customer totals and publish the top ``n`` customers.

    Every customer's total is stored, since a product return can drop a top customer below any other. Purchases
    are stored sorted by customer, including duplicates, and are deduplicated only for the top customers.
    """
    orders_df = new_facts.filter(in_year("order_date", year))
    sales_df = orders_df.select(
        "customer_id", F.col("sales_amount").cast("bigint").alias("total_sales")
    )
    purchases_df = orders_df.select("customer_id", "product_id").sortWithinPartitions(
        "customer_id", "product_id"
    )
    purchases_table = f"customer_products_{year}"
    candidates_df, _ = run_concurrently(
        transaction.spark,
        [
            lambda: _update_top_n_candidates(transaction, sales_df, year, n),
            lambda: transaction.append(purchases_table, purchases_df),
        ],
    )
    is_top_n = F.col("customer_id").isin(
        [row.customer_id for row in leading_customers(candidates_df, n).collect()]
    )
    top_customers_df = candidates_df.filter(is_top_n).join(
        transaction.read(CUSTOMER_DIM.name), "customer_id"
    )
    transaction.replace(
        TOP_CUSTOMERS,
        _add_product_counts(
            top_customers_df, transaction.read(purchases_table).filter(is_top_n)
        ),
    )


def _update_top_n_candidates(
    transaction: Transaction, sales_df: DataFrame, year: int, n: int
) -> DataFrame:
    """Update and return the totals of a bounded candidate set that contains the top ``n`` customers.

    The transaction's ``marks`` store a threshold that no customer outside the set exceeds. Only the
    micro-batch's customers are looked up, unless fewer than ``n`` candidates remain above the threshold.
    """
    totals_table = f"customer_totals_{year}"
    candidates_table = f"contenders_{year}"
    max_candidates = n + RUNNERS_UP
    increments_df = add_to_totals(transaction, totals_table, sales_df, ["customer_id"])
    history_df = prune_stored_rows(
        transaction.read(totals_table), increments_df, "customer_id"
    ).join(increments_df, "customer_id", "left_semi")
    unchanged_df = transaction.read(candidates_table, if_missing=sales_df.schema).join(
        increments_df, "customer_id", "left_anti"
    )
    candidates_df = unchanged_df.unionByName(
        merge_totals([history_df], ["customer_id"])
    )
    if candidates_table in transaction.marks:
        candidates_df = candidates_df.filter(
            F.col("total_sales") > transaction.marks[candidates_table]
        )

    def write_candidates(totals_df: DataFrame) -> int:
        written_df = transaction.replace(
            candidates_table, leading_customers(totals_df, max_candidates)
        )
        count, min_sales = written_df.agg(F.count("*"), F.min("total_sales")).first()
        if count == max_candidates:
            transaction.marks[candidates_table] = min_sales
        return count

    if (
        write_candidates(candidates_df) < n
        and transaction.marks.pop(candidates_table, None) is not None
    ):
        write_candidates(read_totals(transaction, totals_table, ["customer_id"]))
    return transaction.read(candidates_table)
