"""Publish temp views, saved reports and the materialized table of sales per store and product."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.totals import merge_totals, union_with_label, sum_by_label
from tillhouse.parallel import run_concurrently
from tillhouse.plans import reports
from tillhouse.schemas import FACTS, MONEY_TOTAL, SUPPLIER_DIM, StarSchema
from tillhouse.sources.store import TableStore, Transaction

STORE_ANALYSIS_VIEW = "storeanalysis_mv"
SUPPLIER_PERFORMANCE_VIEW = "supplier_performance_mv"
CUSTOMER_STORE_SALES_VIEW = "customer_store_sales_mv"
STORE_ANALYSIS_TABLE = "storeanalysis_table"

# Camel-case column names that can't be derived from their snake-case equivalents.
CAMEL_CASE_OVERRIDES = {"date_key": "Date_", "sales_amount": "Sales"}


def create_and_read_view(df: DataFrame, view_name: str) -> DataFrame:
    """Create or replace a temp view in the DataFrame's session and read it back."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.table(view_name)


def create_table_views(star: StarSchema, camel_case: bool = False) -> None:
    """Register each warehouse table as a temp view, optionally with camel-case columns such as ``ProductID``."""
    for table, df in star.items():
        column_names = [
            _to_camel_case(name) if camel_case else name for name in df.columns
        ]
        df.toDF(*column_names).createOrReplaceTempView(table.name)


def create_report_views(star: StarSchema) -> dict[str, DataFrame]:
    """Create or replace the three report views and return them keyed by report name."""
    store_totals = reports.store_product_sales(star[FACTS])
    supplier_monthly_performance = reports.supplier_monthly_performance(star)
    customer_monthly_sales = reports.customer_store_monthly_sales(star)
    return {
        "store_product_sales": create_and_read_view(store_totals, STORE_ANALYSIS_VIEW),
        "supplier_monthly_performance": create_and_read_view(
            supplier_monthly_performance, SUPPLIER_PERFORMANCE_VIEW
        ),
        "customer_store_monthly_sales": create_and_read_view(
            customer_monthly_sales, CUSTOMER_STORE_SALES_VIEW
        ),
    }


def rebuild_store_analysis(transaction: Transaction, facts: DataFrame) -> DataFrame:
    """Rebuild the store analysis table from the given facts, register it as a temp view and read it back."""
    transaction.marks.pop(STORE_ANALYSIS_TABLE, None)
    return create_and_read_view(
        transaction.replace(STORE_ANALYSIS_TABLE, _build_store_analysis(facts)),
        STORE_ANALYSIS_TABLE,
    )


def update_store_analysis(store: TableStore) -> DataFrame:
    """Incrementally refresh the store analysis table from the same warehouse's facts and read it back.

    A high-water mark records the last processed version, and only facts loaded after it are read. The
    mark is committed atomically with the totals, so the refresh is idempotent. If there is no mark, or
    the fact table has been rewritten, the table is rebuilt in full.
    """
    with store.transaction() as transaction:
        last_processed_version = transaction.marks.get(STORE_ANALYSIS_TABLE)
        new_parts = (
            transaction.parts_since(store.snapshot(last_processed_version), FACTS.name)
            if last_processed_version
            else None
        )
        if new_parts == []:
            return transaction.read(STORE_ANALYSIS_TABLE)
        if new_parts is None:
            totals = _build_store_analysis(transaction.read(FACTS.name))
        else:
            increments = _build_store_analysis(
                transaction.read_parts(FACTS.name, new_parts)
            )
            totals = merge_totals(
                [transaction.read(STORE_ANALYSIS_TABLE), increments],
                ["store_id", "prod_id"],
            )
        transaction.marks[STORE_ANALYSIS_TABLE] = transaction.version
        return transaction.replace(STORE_ANALYSIS_TABLE, totals)


def save_reports(
    star: StarSchema, target: TableStore, year: int, supplier: str, store: str, n: int
) -> dict[str, DataFrame]:
    """Replace the three report views, then save the ten reports and the store analysis table in one commit.

    Returns the results, read back from storage and keyed by report name.
    """
    results = {
        "supplier_sales_drilldown": reports.supplier_sales_drilldown(star),
        "product_month_rollup": reports.product_month_rollup(star, supplier, year),
        "top_weekend_products": reports.top_weekend_products(star, n),
        "product_quarterly_pivot": reports.product_quarterly_pivot(star, year),
        "supplier_name_anomalies": reports.supplier_name_anomalies(star[SUPPLIER_DIM]),
        "store_monthly_slice": reports.store_monthly_slice(star, store),
        "top_customers": reports.top_customers(star, year, n),
        **create_report_views(star),
    }
    with target.transaction() as transaction:
        write_tasks = {
            name: partial(transaction.replace, name, df) for name, df in results.items()
        }
        write_tasks["materialize_store_analysis"] = partial(
            rebuild_store_analysis, transaction, star[FACTS]
        )
        return dict(
            zip(
                write_tasks,
                run_concurrently(target.spark, write_tasks.values()),
                strict=True,
            )
        )


def compute_control_totals(results: dict[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` and ``control_total`` (the sum of the last column) for each ``report``."""
    metrics_by_report = {
        name: df.select(
            F.lit(1).alias("row_count"),
            F.col(df.columns[-1]).cast("bigint").alias("control_total"),
        )
        for name, df in results.items()
    }
    return sum_by_label(
        union_with_label(metrics_by_report, "report"), "report", list(results)
    )


def _build_store_analysis(facts: DataFrame) -> DataFrame:
    return reports.store_product_sales(facts).withColumn(
        "store_total", F.col("store_total").cast(MONEY_TOTAL)
    )


def _to_camel_case(column: str) -> str:
    words = column.removeprefix("cal_").split("_")
    return CAMEL_CASE_OVERRIDES.get(
        column, "".join("ID" if word == "id" else word.title() for word in words)
    )
