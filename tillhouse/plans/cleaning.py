"""Parse, price and validate raw transactions to produce order lines."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import (
    CENTURY_PIVOT,
    parse_id,
    parse_order_date,
    whole_dollar_sales,
)
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import with_row_number
from tillhouse.schemas import TRANSACTIONS
from tillhouse.sources.scratch import ZSTD_V2_OPTIONS, ScratchDirectory

MIN_YEAR = 2000

# Maps each parsed column of a conformed line to the column that holds its raw string.
RAW_COLUMN_NAMES = {
    name: f"{name}_raw"
    for name in ("order_id", "order_date", "product_id", "customer_id")
}
_ID_COLUMNS = ("order_id", "product_id", "customer_id")

# Sort order for conformed lines whose source provides no feed position.
LINE_SORT_COLUMNS = (
    "order_id",
    "product_id",
    "order_date",
    "customer_id",
    "quantity",
    "customer_name",
    "gender",
)

# Maps each reject reason to the columns that must be non-null. The first matching reason takes precedence.
REQUIRED_COLUMNS_BY_REASON = {
    "unmatched_product": ("is_listed",),
    "bad_date": ("order_date",),
    "bad_price": ("price",),
    "bad_id": ("order_id", "customer_id"),
    "bad_sales": ("sales_amount",),
}


@dataclass(frozen=True)
class DateRules:
    """Rules for parsing order dates and validating them for the time dimension.

    Two-digit years below ``century_pivot`` are in the 2000s. Dates before ``min_year`` are treated
    as data entry errors.
    """

    century_pivot: int = CENTURY_PIVOT
    min_year: int = MIN_YEAR

    def __post_init__(self):
        if not 0 <= self.century_pivot <= 100:
            raise ValueError(
                f"century_pivot must be from 0 to 100, not {self.century_pivot}"
            )
        if self.min_year >= 2000 + self.century_pivot:
            raise ValueError(f"min_year {self.min_year} would refuse every date")


DEFAULT_DATE_RULES = DateRules()


def conform(transactions: DataFrame, century_pivot: int = CENTURY_PIVOT) -> DataFrame:
    """Parse the three ids and the date (null if invalid) and add ``quantity``, defaulting nulls to 0.

    The raw strings are kept under ``RAW_COLUMN_NAMES``, and all other columns pass through.
    """
    return transactions.withColumnsRenamed(RAW_COLUMN_NAMES).withColumns(
        {
            "order_id": parse_id("order_id_raw"),
            "order_date": parse_order_date("order_date_raw", century_pivot),
            "product_id": parse_id("product_id_raw"),
            "customer_id": parse_id("customer_id_raw"),
            "quantity": F.coalesce("quantity_ordered", F.lit(0)),
        }
    )


def nullify_redundant_raw_ids(lines: DataFrame) -> DataFrame:
    """Set each raw id to null where it equals the parsed id cast to string. ``original_columns`` restores it."""
    return lines.withColumns(
        {
            RAW_COLUMN_NAMES[name]: F.nullif(
                RAW_COLUMN_NAMES[name], F.col(name).cast("string")
            )
            for name in _ID_COLUMNS
            if RAW_COLUMN_NAMES[name] in lines.columns
        }
    )


def original_columns() -> list[Column]:
    """Return the columns that reconstruct the raw transaction from a conformed line."""
    return [_restore_raw_column(name).alias(name) for name in TRANSACTIONS.columns]


def assign_feed_positions(
    raw_lines: DataFrame,
    century_pivot: int = CENTURY_PIVOT,
    scratch: ScratchDirectory | None = None,
) -> DataFrame:
    """Assign ``feed_pos`` to raw lines whose source has none, ordered by ``LINE_SORT_COLUMNS`` with nulls first."""
    return with_feed_positions(conform(raw_lines, century_pivot), scratch).select(
        original_columns()
    )


def with_feed_positions(
    lines: DataFrame, scratch: ScratchDirectory | None = None
) -> DataFrame:
    """Like ``assign_feed_positions``, but takes and returns conformed lines."""
    return with_row_number(
        lines,
        [
            *LINE_SORT_COLUMNS,
            *map(_restore_raw_column, RAW_COLUMN_NAMES),
            "quantity_ordered",
        ],
        "feed_pos",
        scratch,
    )


def deduplicate_by_product_quantity(lines: DataFrame) -> DataFrame:
    """Reduce conformed lines to one per product and quantity, at the first ``feed_pos`` that is valid apart from pricing.

    Nothing else affects whether a product is loaded, so frequent products can be collapsed before any join.
    """
    valid_lines = lines.dropna(subset=["order_id", "order_date", "customer_id"])
    min_exprs = [
        F.min(name).alias(name)
        for name in ("feed_pos", "order_id", "order_date", "customer_id")
    ]
    return valid_lines.groupBy("product_id", "quantity").agg(*min_exprs)


def filter_order_range(
    transactions: DataFrame, after_id: int, up_to_id: int
) -> DataFrame:
    """Keep the raw transactions whose parsed order id is greater than ``after_id`` and at most ``up_to_id``."""
    order_id = parse_id("order_id")
    return transactions.filter((order_id > after_id) & (order_id <= up_to_id))


def has_plausible_date(min_year: int = MIN_YEAR) -> Column:
    """Check whether a conformed line's date is valid for the time dimension."""
    return F.year("order_date") >= min_year


def enrich_with_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join conformed lines to the product master data and add ``sales_amount``."""
    return _with_sales_amount(join_lookup(lines, products, ["product_id"]))


def get_unmatched_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the conformed lines whose product id is invalid or missing from ``products``."""
    return join_lookup(
        lines, products.select("product_id").distinct(), ["product_id"], "left_anti"
    )


def screen(
    lines: DataFrame,
    products: DataFrame,
    keys: tuple[str, ...] = ("product_id",),
    where: Column | None = None,
) -> DataFrame:
    """Enrich and validate all conformed lines, adding a ``reject_reason`` that is null for valid lines.

    For each line, ``products`` must have at most one row that matches on ``keys`` and satisfies ``where``.
    ``nullify_redundant_raw_ids`` is applied to the lines before the join.
    """
    listed_products = products.withColumn("is_listed", F.lit(True))
    return _with_reject_reason(
        join_lookup(
            nullify_redundant_raw_ids(lines), listed_products, keys, "left", where
        )
    )


def validate_against_product_lists(
    lines: DataFrame, product_lists: Sequence[DataFrame], scratch: ScratchDirectory
) -> list[DataFrame]:
    """Return the equivalent of ``screen`` for each product list, with an added ``line_id``.

    The lines are joined and materialized in ``scratch`` only once for all lists.
    """
    struct_cols = [f"_product_{index}" for index in range(len(product_lists))]
    nested_lists = [
        products.select(
            "product_id", F.struct(*products.drop("product_id").columns).alias(name)
        )
        for name, products in zip(struct_cols, product_lists, strict=True)
    ]
    all_products = reduce(
        lambda left, right: left.join(right, "product_id", "full"), nested_lists
    )
    joined = join_lookup(
        nullify_redundant_raw_ids(lines), all_products, ["product_id"], "left"
    )
    materialized = scratch.materialize(
        joined.withColumn("line_id", F.monotonically_increasing_id()), **ZSTD_V2_OPTIONS
    )
    line_cols = materialized.drop(*struct_cols).columns
    return [
        _with_reject_reason(
            materialized.select(
                *line_cols,
                f"{name}.*",
                F.when(F.isnotnull(name), True).alias("is_listed"),
            )
        )
        for name in struct_cols
    ]


def _with_reject_reason(joined: DataFrame) -> DataFrame:
    reason_exprs = [
        F.when(F.isnull(column), reason)
        for reason, columns in REQUIRED_COLUMNS_BY_REASON.items()
        for column in columns
    ]
    return (
        _with_sales_amount(joined)
        .withColumn("reject_reason", F.coalesce(*reason_exprs))
        .drop("is_listed")
    )


def _restore_raw_column(name: str) -> Column:
    raw_value = F.col(RAW_COLUMN_NAMES.get(name, name))
    return (
        F.coalesce(raw_value, F.col(name).cast("string"))
        if name in _ID_COLUMNS
        else raw_value
    )


def _with_sales_amount(lines: DataFrame) -> DataFrame:
    return lines.withColumn("sales_amount", whole_dollar_sales("quantity", "price"))
