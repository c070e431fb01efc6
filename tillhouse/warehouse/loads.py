"""Load validated order lines into a warehouse."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.parallel import Result, run_concurrently, ensure_parallelism
from tillhouse.plans.cleaning import (
    DEFAULT_DATE_RULES,
    MIN_YEAR,
    DateRules,
    conform,
    screen,
    validate_against_product_lists,
    nullify_redundant_raw_ids,
)
from tillhouse.plans.loading import (
    LOADED,
    STAGED_DETAIL_COLUMNS,
    LoadPlan,
    numeric_product_columns,
    validate_without_enrichment,
)
from tillhouse.schemas import (
    DIMENSIONS,
    FACTS,
    MAX_BIGINT,
    REJECTS,
    STAR_TABLES,
    TRANSACTIONS,
    Dimension,
)
from tillhouse.sources.scratch import ZSTD_V2_OPTIONS, ScratchDirectory
from tillhouse.sources.store import Snapshot, TableStore, Transaction
from tillhouse.warehouse.tables import get_star_tables

RETRY_OUTCOMES = "retry_outcomes"

# Reject reasons that can be fixed by correcting the master data.
MASTER_DATA_REJECT_REASONS = ("unmatched_product", "bad_price")

_LAST_FEED_POS_KEY = "loaded_to_feed_pos"

# Loads validated lines in a transaction, given the earliest valid year, and returns the new facts.
# Lines from ``validate_without_enrichment`` are passed with the keyword argument ``products``.
LineLoader = Callable[..., DataFrame | None]
# Takes conformed lines and returns validated lines.
LineValidator = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ProductValidator:
    """A validator that uses one product list per batch, so a load can validate lines without enriching them.

    ``products_of`` returns that list for any DataFrame containing the batch's ``product_id`` values.
    """

    products_of: Callable[[DataFrame], DataFrame]

    def __call__(self, lines: DataFrame) -> DataFrame:
        return screen(lines, self.products_of(lines))


def load_lines(
    transaction: Transaction,
    lines: DataFrame,
    min_year: int = MIN_YEAR,
    append: Callable[[str, DataFrame], DataFrame] | None = None,
    is_written: bool = False,
    products: DataFrame | None = None,
    into_empty: bool = False,
) -> DataFrame:
    """Append the new dimension rows, facts and rejects from validated lines, and return the new facts."""
    with ScratchDirectory(transaction.spark) as scratch:
        plan = plan_load(
            transaction,
            lines,
            scratch,
            min_year,
            is_written=is_written,
            products=products,
            into_empty=into_empty,
        )
        return write_load(transaction.spark, plan, append or transaction.append)


def validate_and_load(
    transaction: Transaction,
    lines: DataFrame,
    screener: LineValidator,
    min_year: int,
    load: LineLoader,
) -> DataFrame | None:
    """Validate conformed lines, without enrichment if ``screener`` supports it, and return the result of ``load``."""
    if not isinstance(screener, ProductValidator):
        return load(transaction, screener(lines), min_year)
    with ScratchDirectory(transaction.spark) as scratch:
        validated_df, products = validate_without_enrichment(
            lines, screener.products_of, scratch
        )
        return load(transaction, validated_df, min_year, products=products)


def load_batch(
    transaction: Transaction,
    transactions_df: DataFrame,
    products: DataFrame,
    rules: DateRules = DEFAULT_DATE_RULES,
    load: LineLoader = load_lines,
) -> DataFrame | None:
    """Load raw transactions like ``load_transactions``, but as part of the caller's commit."""
    with ScratchDirectory(transaction.spark) as scratch:
        lines = conform(ensure_parallelism(transactions_df), rules.century_pivot)
        if not transactions_df.inputFiles():
            # Unlike a list of files, a database table may change between two reads.
            lines = scratch.materialize(
                nullify_redundant_raw_ids(lines), **ZSTD_V2_OPTIONS
            )
        return validate_and_load(
            transaction,
            lines,
            ProductValidator(lambda _: products),
            rules.min_year,
            load,
        )


def load_transactions(
    store: TableStore,
    transactions_df: DataFrame,
    products: DataFrame,
    rules: DateRules = DEFAULT_DATE_RULES,
    load: LineLoader = load_lines,
) -> DataFrame | None:
    """Load raw transactions against a product list in one commit, and return the result of ``load``."""
    with store.transaction() as transaction:
        return load_batch(transaction, transactions_df, products, rules, load)


def load_into_stores(
    products: Mapping[TableStore, DataFrame],
    transactions_df: DataFrame,
    rules: DateRules = DEFAULT_DATE_RULES,
    into_empty: bool = False,
) -> None:
    """Load raw transactions into each store with its own product list, parsing and shuffling the lines only once.

    Product string columns are not shuffled with the lines, and are looked up only for new dimension rows. Each
    list is therefore read several times, and should be a materialized table that doesn't change during the load.
    See ``plan_load`` for ``into_empty``.
    """
    spark = transactions_df.sparkSession

    def load_store(store: TableStore, lines: DataFrame) -> None:
        with store.transaction() as transaction:
            load_lines(
                transaction,
                lines,
                rules.min_year,
                is_written=True,
                products=products[store],
                into_empty=into_empty,
            )

    with ScratchDirectory(spark) as scratch:
        conformed_df = conform(
            ensure_parallelism(transactions_df.select(TRANSACTIONS.columns)),
            rules.century_pivot,
        )
        numeric_product_dfs = [
            products_df.select("product_id", *numeric_product_columns())
            for products_df in products.values()
        ]
        validated_dfs = validate_against_product_lists(
            conformed_df, numeric_product_dfs, scratch
        )
        run_concurrently(
            spark,
            [
                partial(load_store, store, lines)
                for store, lines in zip(products, validated_dfs, strict=True)
            ],
        )


def load_in_pages(
    store: TableStore,
    transactions_df: DataFrame,
    products: DataFrame,
    page_length: int,
    rules: DateRules = DEFAULT_DATE_RULES,
    load: LineLoader = load_lines,
) -> None:
    """Load the transactions after the last loaded ``feed_pos``, ``page_length`` positions per commit.

    When run on a schedule, this incrementally loads a growing table or database. It also lets a long backfill
    resume after its last committed page. Pages are key ranges pushed down to the source, so they never overlap
    and need no sort or offset.
    """
    if page_length < 1:
        raise ValueError(f"page_length must be at least 1, not {page_length}")
    feed_pos = F.col("feed_pos")

    def get_pending_rows(snapshot: Snapshot) -> DataFrame:
        last_loaded_pos = snapshot.marks.get(_LAST_FEED_POS_KEY)
        return (
            transactions_df
            if last_loaded_pos is None
            else transactions_df.filter(feed_pos > last_loaded_pos)
        )

    while (
        page_start := get_pending_rows(store.snapshot()).agg(F.min(feed_pos)).first()[0]
    ) is not None:
        with store.transaction() as transaction:
            page_limit = min(
                (page_start // page_length + 1) * page_length - 1, MAX_BIGINT
            )
            page_df = get_pending_rows(transaction).filter(feed_pos <= page_limit)
            page_end = page_df.agg(F.max(feed_pos)).first()[0]
            load_batch(
                transaction, page_df.filter(feed_pos <= page_end), products, rules, load
            )
            transaction.marks[_LAST_FEED_POS_KEY] = page_end


def validate_transactions(
    transactions_df: DataFrame,
    products: DataFrame,
    rules: DateRules = DEFAULT_DATE_RULES,
) -> DataFrame:
    """Conform raw transactions and validate them against a product list, returning lines ready to load."""
    return screen(
        conform(ensure_parallelism(transactions_df), rules.century_pivot), products
    )


def plan_load(
    snapshot: Snapshot,
    lines: DataFrame,
    scratch: ScratchDirectory,
    min_year: int = MIN_YEAR,
    details: Sequence[str] = (),
    is_written: bool = False,
    products: DataFrame | None = None,
    into_empty: bool = False,
) -> LoadPlan:
    """Build the plan for loading validated lines into a warehouse snapshot, for use with ``write_load``.

    ``into_empty`` means the caller has verified that the tables are empty, so existing keys are not looked up.
    """
    is_first_load = into_empty or not any(
        table.name in snapshot.tables for table in STAR_TABLES
    )
    existing_tables = None if is_first_load else get_star_tables(snapshot)
    details = [*STAGED_DETAIL_COLUMNS, *details]
    return LoadPlan(
        lines,
        scratch,
        existing_tables,
        min_year,
        details,
        is_written=is_written,
        products=products,
    )


def write_load(
    spark: SparkSession, plan: LoadPlan, append: Callable[[str, DataFrame], Result]
) -> Result:
    """Write the five dimensions, then the facts and rejects, using ``append(table_name, df)``.

    The facts are computed while the dimensions are written. Each file is sorted by its key, so that
    later loads can skip most of its data. Returns the result of ``append`` for the facts.
    """

    def append_dimension(dimension: Dimension) -> None:
        append(
            dimension.name,
            plan.new_entries(dimension).sortWithinPartitions(dimension.key),
        )

    facts_df, *_ = run_concurrently(
        spark, [plan.new_facts, *[partial(append_dimension, dim) for dim in DIMENSIONS]]
    )
    facts_result, _ = run_concurrently(
        spark,
        [
            lambda: append(FACTS.name, facts_df.sortWithinPartitions(FACTS.key)),
            lambda: append(REJECTS.name, plan.rejects()),
        ],
    )
    return facts_result


def retry_rejects(
    store: TableStore,
    products: DataFrame,
    reasons: Sequence[str] = MASTER_DATA_REJECT_REASONS,
    rules: DateRules = DEFAULT_DATE_RULES,
) -> DataFrame:
    """Reprocess the rows quarantined for any of ``reasons`` against a corrected product list.

    Rows that now load are removed from quarantine, and the rest remain with their new reject reason. Returns
    the ``retry_outcomes`` table, which records the outcome of each retried row.
    """
    with store.transaction() as transaction, ScratchDirectory(store.spark) as scratch:
        quarantine_df = transaction.read(REJECTS.name, if_missing=REJECTS.schema)
        should_retry = F.col("reject_reason").isin(*reasons)
        retry_df = quarantine_df.filter(should_retry).withColumnRenamed(
            "reject_reason", "first_reason"
        )
        lines, batch_products_df = validate_without_enrichment(
            conform(retry_df, rules.century_pivot), lambda _: products, scratch
        )
        plan = plan_load(
            transaction,
            lines,
            scratch,
            rules.min_year,
            details=["first_reason"],
            products=batch_products_df,
        )
        transaction.replace(REJECTS.name, quarantine_df.filter(~should_retry))
        write_load(store.spark, plan, transaction.append)
        loaded_sales = F.when(F.col("outcome") == LOADED, F.col("sales_amount")).alias(
            "sales_amount"
        )
        outcomes_df = plan.outcomes().select(
            "feed_pos", "order_id", "first_reason", "outcome", loaded_sales
        )
        return transaction.replace(RETRY_OUTCOMES, outcomes_df)
