"""File sources in Parquet, ORC, JSON or CSV format, and transaction exports."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from tillhouse.operators.totals import union_all
from tillhouse.schemas import STRING, Table
from tillhouse.sources.columns import conform_to_schema, match_columns
from tillhouse.sources.csv_headers import parse_csv_contents, group_files_by_header
from tillhouse.sources.filesystem import HadoopDirectory

# Column headers used in transaction exports.
EXPORT_HEADERS = {
    "order_id": "Order ID",
    "order_date": "Order Date",
    "product_id": "ProductID",
    "customer_id": "CustomerID",
    "customer_name": "CustomerName",
    "gender": "Gender",
    "quantity_ordered": "Quantity Ordered",
}

# Per-format options that preserve every value and column on a round trip.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"ignoreNullFields": "false"},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Spark fills a column that is missing from a file with the value of this metadata key (null by default).
_EXISTS_DEFAULT_KEY = "EXISTS_DEFAULT"
# Per-type sentinels that mark a missing column, chosen to be outside the range of real data.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\x00the file lacks this column'",
    "int": "-2147483601",
    "bigint": "-9223372036854775701L",
    "decimal(10,2)": "-99999999.01BD",
    "date": "DATE '9999-12-01'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-01 01:02:03'",
}
# A file stream stops tracking files this much older than its newest file, and skips them if they arrive late.
_MAX_FILE_AGE = "3650000d"


@dataclass(frozen=True)
class FileSource:
    """A file or directory of files. ``options`` are passed to Spark's reader or writer for the format."""

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if self.format not in FORMAT_OPTIONS:
            raise ValueError(
                f"format must be one of {sorted(FORMAT_OPTIONS)}, not {self.format!r}"
            )

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the table's columns by name, with their declared types.

        Raises ``ValueError`` if any file is missing a column, which Spark would otherwise fill with nulls.
        """
        dfs = []
        for paths, options in self._layouts(spark):
            df = spark.read.load(
                paths,
                self.format,
                self._file_schema(spark, table, paths[0], options),
                **options,
            )
            if (
                self.format != "csv"
                and not HadoopDirectory(spark, self.location).is_file()
            ):
                self._check_every_file(spark, df.schema)
            dfs.append(conform_to_schema(df, table))
        return union_all(dfs)

    def read_stream(
        self, spark: SparkSession, table: Table, max_files_per_chunk: int
    ) -> DataFrame:
        """Stream files as they arrive, oldest first and regardless of age. A missing column fails the query.

        Each CSV file is parsed in memory using its own header. Files in other formats must use the same
        column names as the existing files, or the declared names if the directory is empty.
        """
        reader = _stream_reader(spark, max_files_per_chunk)
        options = self._read_options()
        if self.format == "csv":
            return parse_csv_contents(
                reader.options(**self.options).text(self.location, wholetext=True),
                table,
                options,
            )
        has_files = HadoopDirectory(spark, self.location).has_files()
        schema = (
            self._file_schema(spark, table, self.location, options)
            if has_files
            else table.schema
        )
        if self.format == "json":
            return conform_to_schema(
                reader.load(self.location, self.format, schema, **options), table
            )

        def require_column(column: StructField) -> Column:
            error_message = F.concat(
                "_metadata.file_path",
                F.lit(f" lacks the required column {column.name}"),
            )
            return F.when(
                _is_missing_column_sentinel(column), F.raise_error(error_message)
            ).otherwise(F.col(column.name))

        df = reader.load(
            self.location,
            self.format,
            _with_missing_column_sentinels(schema),
            **options,
        )
        sentinel_columns = [
            column
            for column in schema
            if column.dataType.simpleString() in _MISSING_COLUMN_SENTINELS
        ]
        return conform_to_schema(
            df.withColumns(
                {column.name: require_column(column) for column in sentinel_columns}
            ),
            table,
        )

    def read_own_stream(
        self, spark: SparkSession, schema: StructType, max_files_per_chunk: int
    ) -> DataFrame:
        """Like ``read_stream``, but skip validation. For files that this library wrote with ``schema``."""
        return _stream_reader(spark, max_files_per_chunk).load(
            self.location, self.format, schema, **self.options
        )

    def write(self, df: DataFrame) -> None:
        """Write the DataFrame to this location, which must not already exist."""
        options = {
            "timestampNTZFormat": _TIMESTAMP_FORMAT,
            **FORMAT_OPTIONS[self.format],
            **self.options,
        }
        df.write.save(self.location, self.format, **options)

    def _layouts(self, spark: SparkSession) -> list[tuple[list[str], dict[str, str]]]:
        """Return groups of paths that can be read together, each with its reader options.

        Spark applies a single header to all CSV files in a read, so they are grouped by header line.
        """
        if self.format != "csv":
            return [([self.location], self._read_options())]
        paths_by_header = group_files_by_header(spark, self.location)
        if not paths_by_header:
            raise ValueError(f"{self.location} holds no file with a header line")
        return [
            (
                paths,
                self._read_options(lineSep="\r\n" if header.endswith("\r") else "\n"),
            )
            for header, paths in paths_by_header.items()
        ]

    def _file_schema(
        self, spark: SparkSession, table: Table, path: str, options: dict
    ) -> StructType:
        """Build a read schema from the files' column names and the table's declared types."""
        headers = spark.read.load(path, self.format, **options).columns
        types = {
            header: table.types[name]
            for name, header in match_columns(headers, table.columns).items()
        }
        # CSV columns are resolved by position, so the schema must also include the unused ones.
        read_columns = headers if self.format == "csv" else list(types)
        return StructType(
            [StructField(header, types.get(header, STRING)) for header in read_columns]
        )

    def _check_every_file(self, spark: SparkSession, schema: StructType) -> None:
        """Check all files for missing columns in one job. Parquet and ORC statistics let it skip valid files."""
        options = self._read_options()
        df = spark.read.load(
            self.location,
            self.format,
            _with_missing_column_sentinels(schema),
            **options,
        )
        missing_conditions = [_is_missing_column_sentinel(column) for column in schema]
        if self.format != "json":
            df = df.filter(reduce(Column.__or__, missing_conditions))
        missing_in_all_rows = [
            F.every(F.coalesce(is_missing, F.lit(False)))
            for is_missing in missing_conditions
        ]
        files = df.groupBy("_metadata.file_path").agg(
            reduce(Column.__or__, missing_in_all_rows).alias("is_suspect")
        )
        for path, _ in files.filter("is_suspect").toLocalIterator():
            file_columns = [
                name.lower()
                for name in spark.read.load(
                    unquote(path), self.format, **options
                ).columns
            ]
            if missing_columns := [
                name for name in schema.names if name.lower() not in file_columns
            ]:
                raise ValueError(
                    f"{path} lacks the required columns {missing_columns}; it has {file_columns}"
                )

    def _read_options(self, **detected_options: str) -> dict[str, str]:
        """Return reader options that fail fast on a malformed record or a mismatched header."""
        options = {**FORMAT_OPTIONS[self.format], "mode": "FAILFAST"}
        if self.format == "csv":
            # With a null marker that matches no value, an unquoted empty field is null and "" stays an empty string.
            options |= {"enforceSchema": "false", "nullValue": uuid.uuid4().hex}
        return {**options, **detected_options, **self.options}


def export_transactions(transactions: DataFrame, target: FileSource) -> None:
    """Write transactions with their columns renamed to the export headers."""
    target.write(transactions.withColumnsRenamed(EXPORT_HEADERS))


def list_files(
    spark: SparkSession, location: str | list[str], **options: str
) -> DataFrame:
    """Return the ``path``, ``modificationTime`` and ``length`` of each file."""
    return spark.read.load(location, "binaryFile", **options).drop("content")


def get_files_fingerprint(df: DataFrame) -> int | None:
    """Return a hash that changes whenever the DataFrame's input files do, or None if it is not file-based."""
    if not (paths := df.inputFiles()):
        return None
    files = list_files(df.sparkSession, list(map(unquote, paths)))
    return files.agg(
        F.bit_xor(F.xxhash64("path", "modificationTime", "length"))
    ).first()[0]


def _stream_reader(spark: SparkSession, max_files_per_chunk: int) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=max_files_per_chunk, maxFileAge=_MAX_FILE_AGE
    )


def _with_missing_column_sentinels(schema: StructType) -> StructType:
    def add_sentinel_default(column: StructField) -> StructField:
        sentinel = _MISSING_COLUMN_SENTINELS.get(column.dataType.simpleString(), "NULL")
        return StructField(
            column.name, column.dataType, metadata={_EXISTS_DEFAULT_KEY: sentinel}
        )

    return StructType(list(map(add_sentinel_default, schema)))


def _is_missing_column_sentinel(column: StructField) -> Column:
    """Check whether a value read using ``_with_missing_column_sentinels`` may come from a file without the column."""
    sentinel = _MISSING_COLUMN_SENTINELS.get(column.dataType.simpleString())
    return F.col(column.name) == F.expr(sentinel) if sentinel else F.isnull(column.name)
