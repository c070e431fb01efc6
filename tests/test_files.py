"""Tests that file sources resolve columns by name and preserve values."""

from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException

from tests.support import to_multiset, create_df, rows
from tillhouse.schemas import FEED, SUPPLIER_DIM
from tillhouse.sources.files import FORMAT_OPTIONS, FileSource, export_transactions
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.streaming.sinks import start_parquet_sink

# Synthetic strings that tend to break delimited file formats.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    '"',
    '""',
    '"a"',
    ",",
    "\\",
    '\\"',
    "a\rb",
    "\r",
    "\n",
    "#a",
    "null",
    "\0",
    "﻿a",
]


def create_csv_source(source_dir, *contents: str) -> FileSource:
    for index, content in enumerate(contents):
        (source_dir / f"{index}.csv").write_bytes(content.encode())
    return FileSource(str(source_dir), "csv")


def read_via_stream(spark, source: FileSource, table):
    landing_path = new_scratch_path(spark, "landing")
    start_parquet_sink(
        source.read_stream(spark, table, max_files_per_chunk=200), landing_path
    ).awaitTermination()
    return spark.read.parquet(landing_path)


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_export_round_trip(spark, dirty, tmp_path, file_format):
    feed = dirty[FEED] + [(None, None, *[text] * 6, None) for text in EDGE_CASE_TEXTS]
    export = FileSource(str(tmp_path / "export"), file_format)
    export_transactions(create_df(spark, FEED, feed), export)
    assert to_multiset(export.read(spark, FEED)) == Counter(feed)
    assert to_multiset(read_via_stream(spark, export, FEED)) == Counter(feed)


def test_export_writes_expected_headers(spark, dirty, tmp_path):
    export_transactions(
        create_df(spark, FEED, dirty[FEED][:1]),
        FileSource(str(tmp_path / "export"), "csv"),
    )
    header = next(tmp_path.glob("export/*.csv")).read_text().splitlines()[0]
    assert header.endswith(
        ",Order ID,Order Date,ProductID,CustomerID,CustomerName,Gender,Quantity Ordered"
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_columns_are_resolved_by_header_in_any_order(spark, tmp_path, line_end):
    source = create_csv_source(
        tmp_path,
        line_end.join(
            ["Supplier Name,note,supplierID", " Acme ,x,7", '"",y,8', ",z,9", ""]
        ),
    )
    assert rows(source.read(spark, SUPPLIER_DIM)) == [(7, " Acme "), (8, ""), (9, None)]


def test_headers_are_resolved_per_file(spark, tmp_path):
    source = create_csv_source(
        tmp_path,
        "supplier_id,supplier_name\n1,2\n",
        "SupplierName,extra,SupplierID\r\n3,x,4\r\n",
    )
    assert sorted(rows(source.read(spark, SUPPLIER_DIM))) == [(1, "2"), (4, "3")]


def test_many_files_with_mixed_headers_load_in_few_spark_jobs(spark, tmp_path):
    templates = [
        "supplier_id,supplier_name\n{0},n{0}\n",
        'Supplier Name,note,"supplierID"\r\nn{0},"a,\nb",{0}\r\n',
    ]
    source = create_csv_source(
        tmp_path, *[templates[key % 2].format(key) for key in range(300)], ""
    )
    expected = Counter((key, f"n{key}") for key in range(300))
    spark.sparkContext.setJobGroup("mixed headers", "")
    assert to_multiset(source.read(spark, SUPPLIER_DIM)) == expected
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("mixed headers")) < 20
    )
    assert to_multiset(read_via_stream(spark, source, SUPPLIER_DIM)) == expected


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_missing_column_in_any_file_raises(spark, tmp_path, file_format):
    suppliers_df = create_df(spark, SUPPLIER_DIM, [(1, "Acme")]).coalesce(1)
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    for name, df in (
        ("a", suppliers_df),
        ("b", suppliers_df.drop("supplier_id")),
        ("c", suppliers_df),
    ):
        FileSource(str(tmp_path / name), file_format).write(df)
        (source_dir / name).write_bytes(
            next(tmp_path.glob(f"{name}/part-*")).read_bytes()
        )
    source = FileSource(str(source_dir), file_format)
    with pytest.raises(ValueError, match="lacks the required columns"):
        source.read(spark, SUPPLIER_DIM)
    if file_format != "json":
        # The stream fails at startup if Spark happens to infer the schema from the file with the missing column.
        with pytest.raises(
            (ValueError, StreamingQueryException),
            match="required column.{1,4}supplier_id",
        ):
            read_via_stream(spark, source, SUPPLIER_DIM)


@pytest.mark.parametrize(
    "header, complaint",
    [
        ("supplier_id,name", "lacks the required columns"),
        ("supplier_id,SupplierID,supplier_name", "several columns"),
    ],
)
def test_invalid_header_raises(spark, tmp_path, header, complaint):
    with pytest.raises(ValueError, match=complaint):
        create_csv_source(tmp_path, header + "\n").read(spark, SUPPLIER_DIM)


def test_malformed_number_raises_instead_of_returning_null(spark, tmp_path):
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        create_csv_source(tmp_path, "supplier_id,supplier_name\nseven,Acme\n").read(
            spark, SUPPLIER_DIM
        ).collect()


def test_unknown_format_raises():
    with pytest.raises(ValueError, match="format must be"):
        FileSource("orders", "xlsx")
