"""A versioned store of Parquet tables with atomic multi-table commits.

A load writes seven tables, and plain Parquet has no transactions. Every write therefore goes to a
new directory, called a part, and a small commit file, written last, lists the parts of each table::

    <location>/<table>/<part>/*.parquet
    <location>/_commits/<version>.json

Readers use the latest commit, so they never see a partial load. Files are never modified or
deleted. Each location supports one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.filesystem import HadoopDirectory
from tillhouse.sources.scratch import (
    ZSTD_OPTIONS,
    new_scratch_path,
    materialize_parquet,
)

_LAST_RESET_KEY = "last_reset"
_VIEW_PREFIX = "view/"
_PART_NAME_PATTERN = re.compile(r"\d{8,}-[0-9a-f]{12}")


class TableMetadata(NamedTuple):
    """A table's schema, as JSON, and the locations of its parts."""

    schema: dict
    parts: list[str]


class Snapshot:
    """The tables of a store at a specific version.

    ``marks`` are named offsets, such as a stream's last batch id, committed atomically with the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        version: int,
        tables: dict[str, TableMetadata],
        marks: dict[str, int],
    ):
        self.spark = spark
        self.version = version
        self.tables = tables
        self.marks = marks

    def read(self, name: str, if_missing: StructType | None = None) -> DataFrame:
        """Read a table. If it doesn't exist and ``if_missing`` is given, return an empty DataFrame with that schema."""
        if name in self.tables:
            return self.read_parts(name, self.tables[name].parts)
        if if_missing is None:
            raise LookupError(f"no table {name!r}; the store has {sorted(self.tables)}")
        return self._no_rows(if_missing)

    def read_parts(self, name: str, parts: list[str]) -> DataFrame:
        """Read the given parts of a table."""
        schema = StructType.fromJson(self.tables[name].schema)
        return (
            self.spark.read.schema(schema).parquet(*parts)
            if parts
            else self._no_rows(schema)
        )

    def parts(self, name: str) -> list[str]:
        return self.tables[name].parts if name in self.tables else []

    def link(self, name: str, schema: StructType, parts: list[str]) -> None:
        """Register existing Parquet files as a table's entire contents, without copying them."""
        self.tables[name] = TableMetadata(schema.jsonValue(), parts)

    def parts_since(self, earlier: "Snapshot", name: str) -> list[str] | None:
        """Return the parts appended to a table since an earlier snapshot, or None if it was overwritten."""
        old_parts = earlier.parts(name)
        current_parts = self.parts(name)
        return (
            current_parts[len(old_parts) :]
            if current_parts[: len(old_parts)] == old_parts
            else None
        )

    def _no_rows(self, schema: StructType) -> DataFrame:
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        return self.spark.createDataFrame([], schema).limit(0)


class Transaction(Snapshot):
    """The uncommitted next version of a store. It reads its own writes."""

    def __init__(self, base: Snapshot, location: str):
        super().__init__(
            base.spark, base.version + 1, dict(base.tables), dict(base.marks)
        )
        self._location = location

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed. Return the appended rows, read back from storage."""
        if name in self.tables:
            expected_schema = StructType.fromJson(
                self.tables[name].schema
            ).simpleString()
            if df.schema.simpleString() != expected_schema:
                raise ValueError(
                    f"{name} holds {expected_schema}, not {df.schema.simpleString()}"
                )
        return self._write(name, df, self.parts(name))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table. Return the written rows, read back from storage."""
        return self._write(name, df, [])

    def show_as(self, name: str, schema: str) -> None:
        """Register a view of the table in a catalog schema, refreshed on this and every later commit."""
        self.marks[f"{_VIEW_PREFIX}{schema}.{name}"] = self.version

    def drop_all(self) -> None:
        """Drop all tables and marks. Views stay registered and apply to tables recreated with the same names."""
        self.tables.clear()
        view_marks = {
            mark: version
            for mark, version in self.marks.items()
            if mark.startswith(_VIEW_PREFIX)
        }
        self.marks = {**view_marks, _LAST_RESET_KEY: self.version}

    def _write(self, name: str, df: DataFrame, retained_parts: list[str]) -> DataFrame:
        part = f"{self._location}/{name}/{self.version:08d}-{uuid.uuid4().hex[:12]}"
        written_df = materialize_parquet(df, part, **ZSTD_OPTIONS)
        self.link(name, df.schema, [*retained_parts, part])
        return written_df


class TableStore:
    """The versioned tables at one location, which defaults to a new path in the checkpoint directory."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = HadoopDirectory(
            spark, new_scratch_path(spark, "store") if location is None else location
        ).uri
        self._commits = HadoopDirectory(spark, f"{self.location}/_commits")
        self._known_version = 0

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at a version, by default the latest. Version 0 has no tables."""
        version = self._newest_version() if version is None else version
        if version == 0:
            return Snapshot(self.spark, 0, {}, {})
        commit = json.loads(self._commits.read_text(_commit_file_name(version)))
        tables = {
            name: TableMetadata(
                table["schema"], [self._absolute(part) for part in table["parts"]]
            )
            for name, table in commit["tables"].items()
        }
        return Snapshot(self.spark, version, tables, commit["marks"])

    def read(self, name: str) -> DataFrame:
        """Read a table's latest committed version. Later commits don't affect the returned DataFrame."""
        return self.snapshot().read(name)

    def checkpoint_location(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this store. ``drop_all`` resets it."""
        return f"{self.location}/_checkpoints/{stream_name}-{self.snapshot().marks.get(_LAST_RESET_KEY, 0)}"

    def stream_location(self, name: str) -> str:
        """Return the input location for a stream that writes to this store. It resets with ``checkpoint_location``."""
        return f"{self.location}/streams/{name}-{self.snapshot().marks.get(_LAST_RESET_KEY, 0)}"

    def unlisted_parts(self) -> list[str]:
        """Return the part directories that the latest version doesn't reference: replaced, dropped or uncommitted.

        They are safe to delete when no write is in progress and no reader is using an older version.
        """
        referenced_parts = {
            part for table in self.snapshot().tables.values() for part in table.parts
        }
        tables = [
            HadoopDirectory(self.spark, f"{self.location}/{name}")
            for name in HadoopDirectory(self.spark, self.location).names()
        ]
        parts = [
            f"{table.uri}/{name}"
            for table in tables
            for name in table.names()
            if _PART_NAME_PATTERN.fullmatch(name)
        ]
        return sorted(set(parts) - referenced_parts)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the ``with`` block atomically, or none of them if it raises.

        Raises ``FileExistsError`` if another writer committed concurrently.
        """
        base = self.snapshot()
        transaction = Transaction(base, self.location)
        yield transaction
        if (transaction.tables, transaction.marks) != (base.tables, base.marks):
            tables = {
                name: {
                    "schema": table.schema,
                    "parts": [self._relative(part) for part in table.parts],
                }
                for name, table in transaction.tables.items()
            }
            commit = json.dumps({"tables": tables, "marks": transaction.marks})
            self._commits.create_text(_commit_file_name(transaction.version), commit)
            self.refresh_views(transaction)

    def refresh_views(self, snapshot: Snapshot) -> None:
        """Recreate the registered catalog views over a snapshot's parts, in the order they were added."""
        for mark in filter(lambda mark: mark.startswith(_VIEW_PREFIX), snapshot.marks):
            schema, _, name = mark.removeprefix(_VIEW_PREFIX).partition(".")
            if name in snapshot.tables and self.spark.catalog.databaseExists(schema):
                columns = ", ".join(
                    StructType.fromJson(snapshot.tables[name].schema).names
                )
                scans = [
                    f"SELECT {columns} FROM parquet.`{part.replace('`', '``')}`"
                    for part in snapshot.parts(name)
                ]
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {schema}.{name} AS {' UNION ALL '.join(scans)}"
                )

    def _relative(self, part: str) -> str:
        """Return a relative path for a part inside the store, so that the store's directory can be moved."""
        return (
            f".{part.removeprefix(self.location)}"
            if part.startswith(f"{self.location}/")
            else part
        )

    def _absolute(self, part: str) -> str:
        return f"{self.location}{part[1:]}" if part.startswith("./") else part

    def _newest_version(self) -> int:
        # Versions are contiguous, so an exponential search finds the latest without listing every commit.
        version, step = self._known_version, 1
        while step:
            if self._commits.exists(_commit_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known_version = version
        return version


def _commit_file_name(version: int) -> str:
    return f"{version:08d}.json"
