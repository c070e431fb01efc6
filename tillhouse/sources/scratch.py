"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage, and allows column pruning in
downstream steps. Its file size also tells Spark whether it is small enough to broadcast.
"""

import atexit
import shutil
import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.filesystem import HadoopDirectory

# Dictionary encoding dominates write time and only pays off for long-lived tables.
_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}
# Write options for tables as large as their source. Intermediate tables also use Parquet v2 delta encoding.
ZSTD_OPTIONS = {"compression": "zstd"}
ZSTD_V2_OPTIONS = ZSTD_OPTIONS | {"parquet.writer.version": "v2"}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not context.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tillhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize_parquet(rows: DataFrame, location: str, **options: str) -> DataFrame:
    """Write the rows as Parquet to a location that must not already exist, and read them back."""
    rows.write.options(**options).parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize the rows in the checkpoint directory, where they persist like a Spark checkpoint."""
    return materialize_parquet(
        rows, new_scratch_path(rows.sparkSession, "table"), **_WRITE_OPTIONS | options
    )


class ScratchDirectory(HadoopDirectory):
    """A temporary directory for intermediate tables, deleted when its ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_scratch_path(spark, "scratch"))

    def materialize(self, rows: DataFrame, **options: str) -> DataFrame:
        """Materialize the rows as a table that is readable until the ``with`` block exits."""
        return materialize_parquet(
            rows, f"{self.uri}/{uuid.uuid4().hex}", **_WRITE_OPTIONS | options
        )

    def close(self) -> None:
        """Delete the directory and its tables. May be called before the ``with`` block exits."""
        self._fs.delete(self._root, True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.close()
