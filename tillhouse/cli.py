"""Create, load, maintain and query a retail sales warehouse.

A location is a path or URI, or a JDBC URL. Database logins are read from TILLHOUSE_<ROLE>_USER and
TILLHOUSE_<ROLE>_PASSWORD, where the role is TRANSACTIONS, MASTER, CHANGES or WAREHOUSE.
"""

import argparse
import inspect
import os
import typing
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import (
    analytics,
    audits,
    dry_runs,
    loading,
    master_data,
    modelling,
    reporting,
    staging,
    streams,
    upkeep,
)
from tillhouse.plans.cleaning import (
    DEFAULT_DATE_RULES,
    DateRules,
    assign_feed_positions,
)
from tillhouse.plans.master import build_product_list
from tillhouse.schemas import (
    FEED,
    MASTER_CHANGES,
    MASTER_DATA,
    TRANSACTIONS,
    StarSchema,
    Table,
)
from tillhouse.session import build_session
from tillhouse.sources.datasets import read_order_lines
from tillhouse.sources.files import FORMAT_OPTIONS, FileSource
from tillhouse.sources.jdbc import Database, DatabaseSource
from tillhouse.sources.lookups import Source
from tillhouse.sources.store import TableStore
from tillhouse.streaming.inbox import MAX_FILES_PER_BATCH, Inbox
from tillhouse.streaming.loads import (
    make_point_in_time_validator,
    make_master_source_validator,
    start_load,
)
from tillhouse.streaming.sinks import run_until_signal
from tillhouse.warehouse.inspection import get_row_counts
from tillhouse.warehouse.loads import (
    LineLoader,
    load_in_pages,
    load_lines,
    load_transactions,
    retry_rejects,
)
from tillhouse.warehouse.maintenance import compact_tables, create_star
from tillhouse.warehouse.order_ranges import load_in_order_ranges
from tillhouse.warehouse.publishing import create_report_views, create_table_views
from tillhouse.warehouse.relational import RelationalWarehouse
from tillhouse.warehouse.tables import open_snapshot, get_star_tables

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        staging,
        dry_runs,
        loading,
        streams,
        reporting,
        upkeep,
        master_data,
        audits,
        analytics,
        modelling,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

_PARAMETER_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    bool: lambda text: bool(("false", "true").index(text.lower())),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.command(
            SparkSession.getActiveSession() or build_session(dict(args.conf)), args
        )
    except (ValueError, AnalysisException) as error:
        parser.error(str(error))


def _create(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the warehouse tables that don't exist yet."""
    if database := _get_database(args, "warehouse"):
        RelationalWarehouse(spark, database).create(args.reset)
    else:
        create_star(TableStore(spark, args.warehouse), args.reset)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load transactions into a warehouse, and show the size of its tables."""
    rules = DateRules(args.century_pivot, args.min_year)
    products = build_product_list(_read(spark, args, "master", MASTER_DATA))
    if args.unnumbered:
        transactions = read_order_lines(
            spark, _get_source(args, "transactions"), args.order_id_column
        )
    else:
        transactions = _read(spark, args, "transactions", TRANSACTIONS)

    store, load = _prepare_warehouse(spark, args)
    if args.unnumbered and args.page_length:
        screener = make_master_source_validator(spark, _get_source(args, "master"))
        load_in_order_ranges(
            store, transactions, screener, args.page_length, rules=rules, load=load
        )
    elif args.page_length:
        load_in_pages(store, transactions, products, args.page_length, rules, load)
    else:
        numbered = (
            assign_feed_positions(transactions, rules.century_pivot)
            if args.unnumbered
            else transactions
        )
        load_transactions(store, numbered, products, rules, load)
    get_row_counts(_read_warehouse(spark, args)).orderBy("table_name").show(
        truncate=False
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load transaction files as they arrive in a folder."""
    rules = DateRules(args.century_pivot, args.min_year)
    read_master = partial(_read, spark, args, "master", MASTER_DATA)
    table = TRANSACTIONS
    screener = make_master_source_validator(spark, _get_source(args, "master"))
    if args.changes:
        read_changes = partial(_read, spark, args, "changes", MASTER_CHANGES)
        table = FEED
        screener = make_point_in_time_validator(read_master, read_changes)
    feed = Inbox(
        FileSource(args.inbox, args.format), table, args.max_files_per_chunk
    ).stream(spark)
    store, load = _prepare_warehouse(spark, args)
    run_until_signal(
        start_load(
            feed, store, screener, rules=rules, load=load, interval=args.interval
        )
    )


def _retry(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the rows that lacked a product or price again, against corrected master data."""
    rules = DateRules(args.century_pivot, args.min_year)
    products = build_product_list(_read(spark, args, "master", MASTER_DATA))
    outcomes = retry_rejects(_open_file_warehouse(spark, args), products, rules=rules)
    outcomes.groupBy("outcome").count().orderBy("outcome").show(truncate=False)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files of many loads, and list the folders that are no longer used."""
    store = _open_file_warehouse(spark, args)
    compact_tables(store)
    print(*store.unlisted_parts(), sep="\n")


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL query over the warehouse's tables, saved reports and report views."""
    if not _get_database(args, "warehouse"):
        snapshot = open_snapshot(spark, args.warehouse)
        for name in snapshot.tables:
            snapshot.read(name).createOrReplaceTempView(name)
    star = _read_warehouse(spark, args)
    create_table_views(star, args.camel_case)
    create_report_views(star)
    _output_result(spark.sql(args.query), args)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the named jobs on a data folder or warehouse."""
    job = JOBS[args.job]
    parameters = {
        name: _parse_parameter(job, name, text) for name, text in args.parameters
    }
    _output_result(job(spark, args.data_dir, **parameters), args)


def _get_database(args: argparse.Namespace, role: str) -> Database | None:
    location = getattr(args, role)
    if not location.startswith("jdbc:"):
        return None
    prefix = f"TILLHOUSE_{role.upper()}"
    return Database(
        location, os.environ.get(f"{prefix}_USER"), os.environ.get(f"{prefix}_PASSWORD")
    )


def _get_source(args: argparse.Namespace, role: str) -> Source:
    if database := _get_database(args, role):
        return DatabaseSource(
            database, dict(args.table).get(role), dict(args.split_by).get(role)
        )
    return FileSource(getattr(args, role), args.format)


def _read(
    spark: SparkSession, args: argparse.Namespace, role: str, table: Table
) -> DataFrame:
    return _get_source(args, role).read(spark, table)


def _prepare_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[TableStore, LineLoader]:
    """Create missing tables. Returns the store that keeps rejects and progress, and what loads the lines."""
    database = _get_database(args, "warehouse")
    if not database:
        store = TableStore(spark, args.warehouse)
        create_star(store)
        return store, load_lines
    if not args.quarantine:
        raise ValueError(
            "a warehouse in a database needs --quarantine, a folder for refused rows and progress"
        )
    warehouse = RelationalWarehouse(spark, database)
    warehouse.create()
    return TableStore(spark, args.quarantine), warehouse.load_lines


def _open_file_warehouse(spark: SparkSession, args: argparse.Namespace) -> TableStore:
    if (
        not _get_database(args, "warehouse")
        and (store := TableStore(spark, args.warehouse)).snapshot().tables
    ):
        return store
    raise ValueError("this command needs a loaded warehouse in files")


def _read_warehouse(spark: SparkSession, args: argparse.Namespace) -> StarSchema:
    if database := _get_database(args, "warehouse"):
        return RelationalWarehouse(spark, database).star()
    return get_star_tables(open_snapshot(spark, args.warehouse))


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        FileSource(args.output, args.format).write(result)
    else:
        result.show(args.show, truncate=False)


def _parse_parameter(job: Callable, name: str, text: str) -> object:
    declared = typing.get_type_hints(job).get(name)
    for kind in typing.get_args(declared) or [declared]:
        if kind in _PARAMETER_PARSERS:
            try:
                return _PARAMETER_PARSERS[kind](text)
            except ValueError:
                raise ValueError(
                    f"{name} must be a {kind.__name__}, not {text!r}"
                ) from None
    raise ValueError(f"{job.__name__} has no parameter {name!r} that can be set here")


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError(f"must be at least 1, not {text}")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    verbatim = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        prog="tillhouse", description=__doc__, formatter_class=verbatim
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    files = argparse.ArgumentParser(add_help=False)
    files.add_argument(
        "--format",
        choices=FORMAT_OPTIONS,
        default="parquet",
        help="the format of files",
    )
    dates = argparse.ArgumentParser(add_help=False, parents=[files])
    dates.add_argument(
        "--century-pivot", type=int, default=DEFAULT_DATE_RULES.century_pivot
    )
    dates.add_argument("--min-year", type=int, default=DEFAULT_DATE_RULES.min_year)
    per_role = {
        "type": _setting,
        "action": "append",
        "default": [],
        "metavar": "ROLE=NAME",
    }
    dates.add_argument(
        "--table",
        help="a source's database table, such as transactions=sales",
        **per_role,
    )
    dates.add_argument(
        "--split-by",
        help="the column by which a source's table is read in parallel",
        **per_role,
    )
    loads = argparse.ArgumentParser(add_help=False, parents=[dates])
    loads.add_argument(
        "--quarantine",
        help="where refused rows and progress go if the warehouse is a database",
    )
    results = argparse.ArgumentParser(add_help=False, parents=[files])
    results.add_argument(
        "--output", help="write the whole result here instead of showing its first rows"
    )
    results.add_argument(
        "--show", type=int, default=20, help="the number of rows to show"
    )

    def add(
        command: Callable,
        *positionals: str,
        options: argparse.ArgumentParser | None = None,
    ):
        name = command.__name__.lstrip("_")
        parents = [options] if options else []
        sub = commands.add_parser(
            name, help=command.__doc__, parents=parents, formatter_class=verbatim
        )
        sub.set_defaults(command=command)
        for positional in positionals:
            sub.add_argument(positional)
        return sub

    add(_create, "warehouse").add_argument(
        "--reset", action="store_true", help="drop existing tables first"
    )

    load = add(_load, "transactions", "master", "warehouse", options=loads)
    load.add_argument(
        "--unnumbered",
        action="store_true",
        help="the source has no feed_pos: go by order id",
    )
    load.add_argument(
        "--page-length",
        type=_positive,
        help="load only new positions or orders, this many per commit",
    )
    load.add_argument(
        "--order-id-column",
        default="order_id",
        help="the order id's name in an unnumbered source",
    )

    stream = add(_stream, "inbox", "master", "warehouse", options=loads)
    stream.add_argument(
        "--changes", help="a change log, to price each order as of its recorded_at"
    )
    stream.add_argument(
        "--interval",
        help="keep running and look for files this often, such as '30 seconds'",
    )
    stream.add_argument(
        "--max-files-per-chunk", type=_positive, default=MAX_FILES_PER_BATCH
    )

    add(_retry, "master", "warehouse", options=dates)
    add(_compact, "warehouse")

    sql = add(_sql, "warehouse", "query", options=results)
    sql.add_argument(
        "--camel-case",
        action="store_true",
        help="name columns as ProductID, Date_ and Sales",
    )

    run = add(_run, options=results)
    run.epilog = "jobs:\n" + "\n".join(
        f"  {name}: {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("data_dir")
    run.add_argument("parameters", type=_setting, nargs="*", metavar="NAME=VALUE")
    return parser
