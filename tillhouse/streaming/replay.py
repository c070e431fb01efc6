"""Backfill a streaming query from a stored table.

The table's rows are staged unchanged, one directory per chunk. A chunk is moved into the query's landing
zone only after the previous one has been processed, which preserves ordering on any file system.
"""

import math
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillhouse.operators.ranking import in_sorted_ranges
from tillhouse.schemas import Table
from tillhouse.sources.files import FileSource, get_files_fingerprint, list_files
from tillhouse.sources.filesystem import HadoopDirectory
from tillhouse.sources.scratch import ZSTD_V2_OPTIONS, ScratchDirectory
from tillhouse.sources.store import TableStore
from tillhouse.streaming.inbox import MAX_FILES_PER_BATCH, Inbox

# Even a small table is split into this many chunks.
_MIN_BATCHES = 3
_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true"}
# Small row groups let all cores read in parallel when a chunk has only a few large files.
_BATCH_WRITE_OPTIONS = ZSTD_V2_OPTIONS | {"parquet.block.size": str(8 << 20)}
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


class Replay:
    """Deliver each stored row once to a landing zone at ``location``, optionally ordered by ``order_by``.

    Progress is checkpointed at the same location. A later replay first completes an interrupted one, then
    delivers the table's new rows, regardless of how its files were added or rewritten.
    """

    def __init__(
        self,
        df: DataFrame,
        table: Table,
        location: str,
        order_by: str | None = None,
        max_files_per_chunk: int = MAX_FILES_PER_BATCH,
    ):
        self._rows, self._order_by = df, order_by
        self._folder = HadoopDirectory(df.sparkSession, location)
        self._progress = TableStore(df.sparkSession, location)
        self._inbox = Inbox(
            FileSource(f"{self._folder.uri}/inbox", options=_RECURSIVE_READ_OPTIONS),
            table,
            max_files_per_chunk,
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._inbox.source.read_own_stream(
            spark, self._inbox.table.schema, self._inbox.max_files_per_chunk
        )

    def arrival_time(self) -> Column:
        """Return the time the current chunk was published to the landing zone, in epoch seconds."""
        return F.lit(self._progress.snapshot().marks["published_at_micros"] / 1e6)

    def backlog(self, spark: SparkSession, loaded_to: float) -> DataFrame:
        """List the staged files that have not been published to the landing zone yet."""
        return list_files(
            spark,
            f"{self._folder.uri}/staged/{self._progress.snapshot().marks['batch']}",
            **_RECURSIVE_READ_OPTIONS,
        )

    def deliveries(self) -> Iterator[int]:
        """Publish one chunk per iteration. Advancing the iterator marks the previous chunk as processed."""
        yield from self._deliver_staged()
        fingerprint = get_files_fingerprint(self._rows)
        if fingerprint is None or fingerprint != self._progress.snapshot().marks.get(
            "source_version"
        ):
            self._stage(fingerprint or 0)
            yield from self._deliver_staged()

    def _deliver_staged(self) -> Iterator[int]:
        marks = self._progress.snapshot().marks
        for chunk_id in range(marks.get("finished", 0), marks.get("chunks", 0)):
            staged_path = f"staged/{marks['batch']}/chunk={chunk_id}"
            published_path = f"inbox/{marks['batch']}-{chunk_id}"
            if chunk_id >= marks["published"]:
                self._mark(
                    published=chunk_id + 1, published_at_micros=time.time_ns() // 1000
                )
            self._folder.move_folder(staged_path, published_path)
            yield chunk_id
            self._mark(finished=chunk_id + 1)

    def _stage(self, source_version: int) -> None:
        """Write the undelivered rows to a new staging directory, and commit it only once it is complete."""
        spark = self._rows.sparkSession
        pending_df = self._rows
        attempt = self._progress.snapshot().marks.get("attempts", 0) + 1
        self._mark(attempts=attempt)
        with ScratchDirectory(spark) as scratch:
            if self._folder.exists("inbox"):
                delivered_df = spark.read.load(
                    self._inbox.source.location,
                    "parquet",
                    pending_df.schema,
                    **_RECURSIVE_READ_OPTIONS,
                )
                pending_df = scratch.materialize(pending_df.exceptAll(delivered_df))
            chunks = self._write_chunks(
                pending_df, f"{self._folder.uri}/staged/{attempt}"
            )
        self._mark(
            batch=attempt,
            chunks=chunks,
            published=0,
            finished=0,
            source_version=source_version,
        )

    def _write_chunks(self, df: DataFrame, location: str) -> int:
        """Write the rows partitioned by chunk and return the number of chunks.

        Writes one file per input partition, or for a small table enough files that each chunk has several.
        """
        if not (count := df.count()):
            df.write.parquet(f"{location}/chunk=0")
            return 1
        num_partitions = df.rdd.getNumPartitions()
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        files_per_partition = math.ceil(
            _MIN_BATCHES * min(2 * num_partitions, num_cores) / num_partitions
        )
        num_files = min(files_per_partition * num_partitions, count)
        chunks = max(
            min(_MIN_BATCHES, num_files),
            math.ceil(num_files / self._inbox.max_files_per_chunk),
        )
        if (
            2 * num_partitions < num_cores
            or (chunk_id := self._chunk_in_place(df, count, chunks)) is None
        ):
            if self._order_by:
                df = in_sorted_ranges(df, [self._order_by], num_files)
                file_id = F.spark_partition_id()
            else:
                file_id = (
                    F.spark_partition_id()
                    + F.monotonically_increasing_id()
                    % files_per_partition
                    * num_partitions
                ) % num_files
            chunk_id = F.floor(file_id.cast("long") * chunks / num_files)
        with _concurrent_file_writers(df.sparkSession, _MIN_BATCHES + 1):
            df.withColumn("chunk", chunk_id).write.options(
                **_BATCH_WRITE_OPTIONS
            ).partitionBy("chunk").parquet(location)
        return chunks

    def _chunk_in_place(self, df: DataFrame, count: int, chunks: int) -> Column | None:
        """Return a chunk id expression that buckets rows by quantiles of an integer sort key, avoiding a shuffle.

        Returns None if there is no such key, or if a chunk would be empty, oversized or have too many files.
        Ordered rows must then be sorted instead.
        """
        if not self._order_by or not isinstance(
            df.schema[self._order_by].dataType, IntegralType
        ):
            return None
        probabilities = [i / chunks for i in range(1, chunks)]
        if not probabilities or not (
            boundaries := df.approxQuantile(
                self._order_by, probabilities, 0.01 / chunks
            )
        ):
            return None
        chunk_id = F.size(
            F.filter(
                F.lit(boundaries),
                lambda boundary: boundary < F.col(self._order_by).cast("double"),
            )
        )
        file_counts_df = (
            df.select(chunk_id.alias("chunk"), F.spark_partition_id().alias("file"))
            .groupBy("chunk", "file")
            .count()
        )
        chunk_stats = (
            file_counts_df.groupBy("chunk")
            .agg(F.count("*").alias("files"), F.sum("count").alias("rows"))
            .collect()
        )
        within_limits = [
            stats.files <= self._inbox.max_files_per_chunk
            and stats.rows <= 1.5 * count / chunks
            for stats in chunk_stats
        ]
        return chunk_id if sum(within_limits) == chunks else None

    def _mark(self, **marks: int) -> None:
        with self._progress.transaction() as transaction:
            transaction.marks.update(marks)


def run_replays(
    replays: Sequence[Replay], process_available: Callable[[], object]
) -> None:
    """Run the replays in lockstep. ``process_available`` runs their query on the available data and blocks until done."""
    for _ in zip_longest(*(replay.deliveries() for replay in replays)):
        process_available()


@contextmanager
def _concurrent_file_writers(spark: SparkSession, limit: int) -> Iterator[None]:
    """Let a task write to several chunks concurrently. Otherwise Spark first sorts the task's rows by chunk."""
    previous_limit = spark.conf.get(_MAX_WRITERS_CONF)
    spark.conf.set(_MAX_WRITERS_CONF, limit)
    try:
        yield
    finally:
        spark.conf.set(_MAX_WRITERS_CONF, previous_limit)
