"""Create, copy, compact and export a warehouse."""

from functools import partial
from itertools import count

from pyspark.sql import SparkSession

from tillhouse.operators.ranking import in_sorted_ranges
from tillhouse.parallel import run_concurrently
from tillhouse.schemas import DIMENSIONS, FACTS, REJECTS, STAR_TABLES, StarSchema
from tillhouse.sources.files import FileSource
from tillhouse.sources.filesystem import HadoopDirectory
from tillhouse.sources.store import TableStore, Transaction
from tillhouse.warehouse.tables import (
    merge_newest_parts,
    open_snapshot,
    get_star_tables,
)

# Above this many directories, Spark launches a job just to list a table's files.
MAX_PARTS = 32


def create_star(store: TableStore, reset: bool = False) -> None:
    """Create any missing warehouse tables as empty tables.

    With ``reset``, everything in the store is dropped first, including rejects and reports.
    """
    with store.transaction() as transaction:
        if reset:
            transaction.drop_all()
        missing_tables = [
            table for table in STAR_TABLES if table.name not in transaction.tables
        ]
        _replace_tables(transaction, get_star_tables(transaction, missing_tables))


def create_empty_warehouse(
    spark: SparkSession, location: str | None, reset: bool = False
) -> TableStore:
    """Create an empty warehouse. Raises ``ValueError`` if the location contains rows, unless ``reset`` drops them."""
    store = TableStore(spark, location)
    snapshot = store.snapshot()
    if not reset and not all(snapshot.read(name).isEmpty() for name in snapshot.tables):
        raise ValueError(
            f"{store.location} is already loaded; ask for a reset to start it afresh"
        )
    create_star(store, reset)
    return store


def get_or_create_working_copy(
    spark: SparkSession, source: str, target: str | None, share_files: bool = True
) -> TableStore:
    """Return the warehouse at ``target``, cloning it from ``source`` if it doesn't exist yet.

    A store's files are immutable, so the default is a shallow clone that references the source's files. This
    is a metadata-only operation at any size, and loads into the clone don't affect the source.
    Without ``share_files`` the rows are rewritten as a deep clone, which survives deletion of the source.
    """
    store = TableStore(spark, target)
    with store.transaction() as transaction:
        if FACTS.name not in transaction.tables:
            source_snapshot = open_snapshot(spark, source)
            if share_files:
                for table in STAR_TABLES:
                    transaction.link(
                        table.name, table.schema, source_snapshot.parts(table.name)
                    )
            else:
                _replace_tables(transaction, get_star_tables(source_snapshot))
    return store


def compact_tables(store: TableStore) -> None:
    """Compact the warehouse and quarantine tables into well-sized sorted files, in one commit.

    Facts are sorted by date, so that a report on one year can skip the files of other years.
    """
    with store.transaction() as transaction:
        existing_tables = [
            table
            for table in (*STAR_TABLES, REJECTS)
            if table.name in transaction.tables
        ]
        sorted_tables = {
            table: in_sorted_ranges(
                df, ["order_date", table.key] if table is FACTS else [table.key]
            )
            for table, df in get_star_tables(transaction, existing_tables).items()
        }
        _replace_tables(transaction, sorted_tables)


def compact_recent_parts(transaction: Transaction, max_parts: int = MAX_PARTS) -> None:
    """Merge the newest parts of each table with more than ``max_parts``, a limit streaming writes quickly reach."""
    fragmented_tables = [
        name for name in transaction.tables if len(transaction.parts(name)) > max_parts
    ]
    run_concurrently(
        transaction.spark,
        [partial(merge_newest_parts, transaction, name) for name in fragmented_tables],
    )


def export_star_schema(
    star: StarSchema, location: str, file_format: str = "parquet"
) -> StarSchema:
    """Write the dimensions and then the facts to ``<location>/v<n>/<table>.<format>``, and read them back.

    Each export uses the next version number, so it doesn't affect readers of earlier exports. A
    ``_SUCCESS`` marker is created once all its tables are written.
    """
    spark = star[FACTS].sparkSession
    export_root = HadoopDirectory(spark, location)
    version_dir = HadoopDirectory(
        spark,
        next(
            f"{export_root.uri}/v{version}"
            for version in count(1)
            if not export_root.exists(f"v{version}")
        ),
    )
    targets = {
        table: FileSource(f"{version_dir.uri}/{table.name}.{file_format}", file_format)
        for table in STAR_TABLES
    }
    run_concurrently(
        spark,
        [
            partial(targets[dimension].write, star[dimension])
            for dimension in DIMENSIONS
        ],
    )
    targets[FACTS].write(star[FACTS])
    version_dir.create_text("_SUCCESS", "")
    return {table: target.read(spark, table) for table, target in targets.items()}


def _replace_tables(transaction: Transaction, star: StarSchema) -> None:
    write_tasks = [
        partial(transaction.replace, table.name, df) for table, df in star.items()
    ]
    run_concurrently(transaction.spark, write_tasks)
