"""Resolve each CSV file's columns from its own header, since Spark applies one header to all files in a read."""

import re
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.schemas import Table
from tillhouse.sources.columns import normalize_header


def group_files_by_header(spark: SparkSession, location: str) -> dict[str, list[str]]:
    """Group the paths of non-empty files by header line, reading all files in a single job."""
    lines = spark.read.text(location, lineSep="\n").filter(
        F.col("_metadata.file_block_start") == 0
    )
    indexed_lines = lines.select(
        "value", "_metadata.file_path", F.monotonically_increasing_id().alias("place")
    )
    headers = indexed_lines.groupBy("file_path").agg(
        F.min_by("value", "place").alias("header")
    )
    groups = (
        headers.filter(F.col("header") != "")
        .groupBy("header")
        .agg(F.collect_list("file_path"))
    )
    return {
        header: sorted(map(unquote, paths))
        for header, paths in sorted(groups.collect())
    }


def parse_csv_contents(
    contents: DataFrame, table: Table, options: Mapping[str, str]
) -> DataFrame:
    """Parse whole-file CSV text into the table's schema, so a stream can handle headers that vary between files.

    Each record's fields are reordered to match the schema and then passed to ``from_csv``. The query fails
    if a required column is missing or duplicated, or if a record has the wrong number of fields.
    """
    separator = options.get("sep", ",")
    escaped_sep = re.escape(separator)
    quoted_pattern = '"(?:[^"]++|"")*+"'
    record_pattern = F.lit(
        rf"(?:(?<![^{escaped_sep}\n]){quoted_pattern}|[^{escaped_sep}\r\n]++|{escaped_sep}|\r(?!\n))++"
    )

    def split_fields(line: Column) -> Column:
        return F.regexp_extract_all(
            F.concat(line, F.lit(separator)),
            F.lit(f"({quoted_pattern}|[^{escaped_sep}]*+){escaped_sep}"),
            1,
        )

    def raise_file_error(message: str) -> Column:
        return F.raise_error(F.concat("_metadata.file_path", F.lit(f" {message}")))

    def find_column_position(name: str) -> Column:
        occurs_once = (
            F.size("header") - F.size(F.array_remove("header", normalize_header(name)))
            == 1
        )
        position = F.array_position("header", normalize_header(name)).cast("int")
        return F.when(occurs_once, position).otherwise(
            raise_file_error(f"lacks or repeats the required column {name}")
        )

    header = split_fields(F.substring_index("value", "\n", 1))
    files = contents.filter(F.col("value").rlike(r"\S")).withColumn(
        "header",
        F.transform(header, lambda name: F.lower(F.translate(name, ' _"\r\ufeff', ""))),
    )
    positions = F.array(*map(find_column_position, table.columns)).alias("places")
    records = files.select("value", positions, F.size("header").alias("width")).select(
        "places",
        "width",
        F.posexplode(F.regexp_extract_all("value", record_pattern, 0)).alias(
            "number", "record"
        ),
    )
    data_records = records.filter(F.col("number") > 0).withColumn(
        "fields", split_fields(F.col("record"))
    )
    reordered_record = F.array_join(
        F.transform("places", lambda pos: F.element_at("fields", pos)), separator
    )
    validated_record = F.when(
        F.size("fields") == F.col("width"), reordered_record
    ).otherwise(raise_file_error("has a malformed record"))
    return data_records.select(
        F.inline(F.array(F.from_csv(validated_record, table.schema.toDDL(), options)))
    )
