"""Landing zones for incoming files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.schemas import Table
from tillhouse.sources.files import FileSource, list_files

MAX_FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class Inbox:
    """A directory that receives files for one table. ``max_files_per_chunk`` limits the micro-batch size."""

    source: FileSource
    table: Table
    max_files_per_chunk: int = MAX_FILES_PER_BATCH

    def __post_init__(self):
        if self.max_files_per_chunk < 1:
            raise ValueError(
                f"max_files_per_chunk must be at least 1, not {self.max_files_per_chunk}"
            )

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.source.read_stream(spark, self.table, self.max_files_per_chunk)

    def arrival_time(self) -> Column:
        """Return each row's arrival time (its file's modification time) in epoch seconds."""
        return F.col("_metadata.file_modification_time").cast("double")

    def backlog(self, spark: SparkSession, loaded_until: float) -> DataFrame:
        """List the pending files: those that arrived after ``loaded_until``, in epoch seconds."""
        return list_files(spark, self.source.location).filter(
            F.col("modificationTime").cast("double") > loaded_until
        )
