"""Determine which rows a load inserts into the warehouse and which it rejects.

The result is equivalent to inserting the valid lines one by one, in feed order, into tables with primary
and foreign key constraints. Each line first inserts any of its five dimension rows that are valid and have
a new key. It then inserts a fact if all five keys exist and its order id is unused. Nothing is ever updated.

The implementation is set-based. The foreign key check compares a line's feed position with the position at
which the key was first inserted, and the primary key check keeps the first admitted line of each order.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.demand import BatchKeyLookup
from tillhouse.operators.keys import (
    broadcast_if_small,
    deduplicate_by_key,
    build_key_filters,
    prefilter_by_batch_keys,
    prune_stored_keys,
)
from tillhouse.operators.row_sets import RowIdBitmap
from tillhouse.plans import dimensions
from tillhouse.plans.cleaning import (
    MIN_YEAR,
    RAW_COLUMN_NAMES,
    REQUIRED_COLUMNS_BY_REASON,
    original_columns,
    screen,
)
from tillhouse.schemas import (
    CUSTOMER_DIM,
    DIMENSIONS,
    FACTS,
    PRODUCT_DIM,
    STORE_DIM,
    SUPPLIER_DIM,
    TIME_DIM,
    Dimension,
    StarSchema,
)
from tillhouse.sources.scratch import ZSTD_V2_OPTIONS, ScratchDirectory

LOADED = "loaded"
MISSING_DIMENSION = "missing_dimension"
DUPLICATE_ORDER = "duplicate_order"
REJECT_REASONS = (*REQUIRED_COLUMNS_BY_REASON, MISSING_DIMENSION, DUPLICATE_ORDER)

_GROWING_TABLES = (FACTS, PRODUCT_DIM, SUPPLIER_DIM, CUSTOMER_DIM)

# Master dimensions depend only on a line's product. The rest depend on the line itself.
_MASTER_DIMENSIONS = (PRODUCT_DIM, SUPPLIER_DIM, STORE_DIM)
_LINE_DIMENSIONS = [
    dimension for dimension in DIMENSIONS if dimension not in _MASTER_DIMENSIONS
]

# The line columns needed to write dimension rows and rejects.
STAGED_DETAIL_COLUMNS = (
    *RAW_COLUMN_NAMES.values(),
    "quantity_ordered",
    *[
        name
        for dimension in DIMENSIONS
        for name in dimensions.get_attribute_columns(dimension)
    ],
)


def validate_without_enrichment(
    lines: DataFrame,
    get_products: Callable[[DataFrame], DataFrame],
    scratch: ScratchDirectory,
) -> tuple[DataFrame, DataFrame]:
    """Validate conformed lines for a ``LoadPlan`` without joining in the master data's string columns.

    Returns the lines and the ``products`` from which the plan reads those columns. The numeric product
    columns are small enough to broadcast, so only lines for rare products in a very large catalog are shuffled.
    ``get_products`` returns the product list for a DataFrame of the ``product_id`` values that were ordered,
    and that list is read once. The lines are read multiple times and must not change between reads.
    """
    product_lookup = BatchKeyLookup(lines, "product_id", scratch)
    batch_products = scratch.materialize(
        product_lookup.narrow(get_products(product_lookup.wanted)), **ZSTD_V2_OPTIONS
    )
    return (
        product_lookup.look_up(
            batch_products.select("product_id", *numeric_product_columns()), screen
        ),
        batch_products,
    )


def numeric_product_columns() -> list[Column | str]:
    """Return the only product columns a line needs when its ``LoadPlan`` is given ``products``."""
    invalid_mask = dimensions.invalid_entry_bitmask(among=_MASTER_DIMENSIONS).alias(
        "master_misfits"
    )
    return ["price", "supplier_id", "store_id", invalid_mask]


class LoadPlan:
    """The inserts and rejects from loading one batch of validated lines into the ``stored`` warehouse, or an empty one.

    The lines are parsed and joined once and staged in ``scratch``. Staging also keeps ``line_id``, which
    distinguishes exact duplicates, stable even if an executor is lost later. To keep the staged table
    narrow, a line holds only its fact columns, ``details`` and ``fact_details``, and a loaded line only
    its fact columns and ``fact_details``. Set ``is_written`` if the lines are already staged, as those
    from ``validate_against_product_lists`` are. Pass ``products`` if the lines hold only the
    ``numeric_product_columns``.
    """

    def __init__(
        self,
        lines: DataFrame,
        scratch: ScratchDirectory,
        stored: StarSchema | None = None,
        min_year: int = MIN_YEAR,
        details: Sequence[str] = (),
        fact_details: Sequence[str] = (),
        is_written: bool = False,
        products: DataFrame | None = None,
    ):
        self._scratch, self._products = scratch, products
        self._fact_columns = [*FACTS.columns, *fact_details]
        if products is None:
            bitmask = dimensions.invalid_entry_bitmask(min_year)
        else:
            bitmask = dimensions.invalid_entry_bitmask(
                min_year, _LINE_DIMENSIONS
            ) + F.col("master_misfits")
            details = [name for name in details if name not in products.columns]
        invalid_mask = (
            F.when(F.isnull("reject_reason"), bitmask).otherwise(0).alias("misfits")
        )
        staged_cols = [
            *self._fact_columns,
            *details,
            "feed_pos",
            "reject_reason",
            invalid_mask,
        ]
        if is_written:
            self._lines = lines.select(*staged_cols, "line_id")
        else:
            with_line_id = lines.select(
                *staged_cols, F.monotonically_increasing_id().alias("line_id")
            )
            self._lines = scratch.materialize(with_line_id, **ZSTD_V2_OPTIONS)
        self._usable = self._lines.filter(F.isnull("reject_reason"))
        self._usable_rows, self._stored = (
            _prune_stored_tables(stored, self._usable) if stored else (None, None)
        )

        # Dimensions whose attributes must be read from the lines. The others don't need another scan of the lines.
        self._told_by_lines = (
            [CUSTOMER_DIM, *_MASTER_DIMENSIONS] if products is None else [CUSTOMER_DIM]
        )
        is_from_line = F.col("dimension").isin(
            [DIMENSIONS.index(dimension) for dimension in self._told_by_lines]
        )
        origin = F.when(is_from_line, F.col("line_id")).otherwise(F.col("product_id"))
        self._entries = scratch.materialize(
            self._first_entries(origin), **ZSTD_V2_OPTIONS
        )
        self._new = self._entries.filter(~F.col("is_stored"))
        source_line_ids = self._new.filter(is_from_line).withColumnRenamed(
            "origin", "line_id"
        )
        self._adding = RowIdBitmap(
            source_line_ids, "line_id", scratch, per=["dimension"]
        )
        self._new_keys = (
            None
            if products is None
            else dict(self._new.groupBy("dimension").count().collect())
        )

    def new_entries(self, dimension: Dimension) -> DataFrame:
        """Return the rows to insert into a dimension. Requires ``STAGED_DETAIL_COLUMNS``."""
        new_keys = self._new.filter(dimensions.is_dimension_key(dimension))
        if dimension in self._told_by_lines:
            source_rows = self._adding.flag(
                self._lines, "adds_key", dimensions.is_dimension_key(dimension)
            ).filter("adds_key")
        elif dimension is TIME_DIM:
            source_rows = new_keys.select(
                dimensions.typed_key(dimension).alias(dimension.fact_column)
            )
        elif new_key_count := self._new_keys.get(DIMENSIONS.index(dimension)):
            # A product has one supplier and one store, so each new key maps to a distinct product.
            product_ids = broadcast_if_small(
                new_keys.select(F.col("origin").alias("product_id")), new_key_count
            )
            source_rows = self._products.join(product_ids, "product_id", "left_semi")
        else:
            source_rows = self._products.limit(0)
        return source_rows.select(
            dimensions.dimension_row_columns(dimension, F.col(dimension.fact_column))
        )

    def new_facts(self) -> DataFrame:
        """Return the rows to insert into the fact table."""
        return self.loaded_lines.select(FACTS.columns)

    def rejects(self) -> DataFrame:
        """Return the raw transactions that add no fact, with their reject reason. Requires ``STAGED_DETAIL_COLUMNS``."""
        rejected_lines = self.outcomes().filter(F.col("outcome") != LOADED)
        return rejected_lines.select(
            *original_columns(), F.col("outcome").alias("reject_reason")
        )

    def outcomes(self) -> DataFrame:
        """Return every line with its ``outcome``: ``loaded`` or a reject reason."""
        outcome = (
            F.when(F.col("is_loaded"), LOADED)
            .when(F.col("lacks_a_key"), MISSING_DIMENSION)
            .otherwise(F.coalesce("reject_reason", F.lit(DUPLICATE_ORDER)))
        )
        flagged = self._lacking_a_key.flag(
            self._loaded.flag(self._lines, "is_loaded"), "lacks_a_key"
        )
        return flagged.withColumn("outcome", outcome)

    @cached_property
    def admitted_lines(self) -> DataFrame:
        """The valid lines whose five dimension keys all exist as of their feed position."""
        return (
            self._lacking_a_key.flag(self._usable, "lacks_a_key")
            .filter(~F.col("lacks_a_key"))
            .drop("lacks_a_key")
        )

    @cached_property
    def loaded_lines(self) -> DataFrame:
        """The first admitted line of each order that is not already stored."""
        return (
            self._loaded.flag(self._usable, "is_loaded")
            .filter("is_loaded")
            .select(*self._fact_columns, "line_id")
        )

    @cached_property
    def _loaded(self) -> RowIdBitmap:
        """Bitmap of ``loaded_lines``. Only the order id, feed position and line id are shuffled to compute it."""
        candidates = self.admitted_lines.select("order_id", "feed_pos", "line_id")
        first_lines = deduplicate_by_key(
            candidates, ["order_id"], ["feed_pos", "line_id"]
        )
        if self._stored:
            stored_order_ids = prune_stored_keys(
                self._stored[FACTS], self._usable, "order_id", self._usable_rows
            )
            first_lines = first_lines.join(stored_order_ids, "order_id", "left_anti")
        return RowIdBitmap(first_lines, "line_id", self._scratch)

    @cached_property
    def _lacking_a_key(self) -> RowIdBitmap:
        """Bitmap of lines with an invalid dimension entry whose key is neither stored nor inserted by an earlier line.

        A line whose entries are all valid supplies its own keys, so only the remaining lines need a join.
        """
        foreign_keys = self._usable.filter(F.col("misfits") > 0).select(
            "*", dimensions.explode_foreign_keys()
        )
        invalid_entries = foreign_keys.filter(_is_invalid_entry()).select(
            *dimensions.KEY_COLUMNS, "feed_pos", "line_id"
        )
        staged_invalid = self._scratch.materialize(invalid_entries, **ZSTD_V2_OPTIONS)
        entries = prefilter_by_batch_keys(
            self._entries, staged_invalid.select("key"), staged_invalid.count()
        )
        known_keys = entries.selectExpr(
            "dimension AS known_in",
            "key AS known_key",
            "feed_pos AS since",
            "is_stored",
        )
        key_exists = F.expr(
            "dimension = known_in AND key = known_key AND (is_stored OR since < feed_pos)"
        )
        return RowIdBitmap(
            staged_invalid.join(known_keys, key_exists, "left_anti"),
            "line_id",
            self._scratch,
        )

    def _first_entries(self, origin: Column) -> DataFrame:
        """Return each dimension key the lines may reference, with its first line's ``origin`` unless already stored."""
        foreign_keys = self._usable.select("*", dimensions.explode_foreign_keys())
        candidates = foreign_keys.filter(~_is_invalid_entry()).withColumn(
            "origin", origin
        )
        if self._stored:
            # Matching on the key alone lets all five tables share one broadcast. False positives are harmless.
            batch_keys = foreign_keys.select("key").distinct()
            max_key_count = len(DIMENSIONS) * self._usable_rows
            stored_keys = prefilter_by_batch_keys(
                dimensions.get_primary_keys(self._stored), batch_keys, max_key_count
            )
            candidates = candidates.unionByName(stored_keys, allowMissingColumns=True)
        return dimensions.get_first_entry_per_key(candidates)


def _prune_stored_tables(
    stored: StarSchema, lines: DataFrame
) -> tuple[int, StarSchema]:
    """Return the line count and the stored tables pruned to the key ranges that the lines reference."""
    row_count, key_filters = build_key_filters(
        lines, [table.key for table in _GROWING_TABLES]
    )
    return row_count, stored | {
        table: stored[table].filter(key_filters[table.key]) for table in _GROWING_TABLES
    }


def _is_invalid_entry() -> Column:
    return F.bit_get("misfits", "dimension") == 1
