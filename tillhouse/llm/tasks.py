"""Helpers for running vectorised Python in Spark tasks on Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillhouse
from tillhouse.llm.arrays import run_offsets, batch_slices
from tillhouse.sources.filesystem import HadoopDirectory
from tillhouse.sources.scratch import new_scratch_path

# Intermediate arrays use tens of bytes per byte of text, so each slice needs about 30 MB of memory.
SLICE_BYTES = 1 << 20
DIGEST_COLUMNS = ["digest_high", "digest_low"]
_BYTES_PER_ROW = 256
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 5 << 20

_contexts_with_library = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Distribute this library to the executors and cap the Arrow batch size, unless a limit is already set.

    Batches are kept small because the executor and its Python worker each hold several off-heap copies.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, _BATCH_BYTES)
    _distribute_library(spark)


def _distribute_library(spark: SparkSession) -> None:
    """Ship this library as a zip file so that executors can import it even if it is not installed there."""
    sc = spark.sparkContext
    package_dir = Path(tillhouse.__file__).parent
    if sc in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                str(source_file.relative_to(package_dir.parent)),
                source_file.read_bytes(),
            )
    staging_dir = HadoopDirectory(spark, new_scratch_path(spark, "library"))
    staging_dir.create_bytes("tillhouse-tasks.zip", zip_buffer.getvalue())
    sc.addPyFile(f"{staging_dir.uri}/tillhouse-tasks.zip")
    _contexts_with_library.add(sc)


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``max_bytes`` bytes. Texts are never split, so an oversized text gets its own slice."""
    return batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW, max_bytes
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[list]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It yields lists of columns, which are cast to ``schema``."""
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with returning_memory():
            for columns in func(batches):
                if len(columns[0]):
                    yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[list]],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like ``map_batches``, but slice each batch to about ``max_bytes`` bytes of the ``text`` column."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterable[list]:
        return func(
            batch[part]
            for batch in batches
            for part in iter_text_slices(batch["text"], max_bytes)
        )

    return map_batches(df, process_partition, schema)


def repartition_and_sort(
    df: DataFrame, keys: Sequence[str], *sort_cols: Column | str
) -> DataFrame:
    """Repartition by ``keys`` and sort within partitions so that rows with equal keys are contiguous."""
    return df.repartition(*keys).sortWithinPartitions(*keys, *sort_cols)


def iter_key_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of equal numeric keys. The caller must ensure that each group fits in memory."""

    def iter_runs() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            for start, stop in pairwise(run_offsets(*key_columns).tolist()):
                yield [column[start] for column in key_columns], batch[start:stop]

    for _, group in groupby(iter_runs(), itemgetter(0)):
        parts = [part for _, part in group]
        yield parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def make_text_udf(
    spark: SparkSession,
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF over a text column.

    Each task calls ``func_factory`` once to get the function that maps a slice of texts to their results.
    """
    prepare_session(spark)

    @F.arrow_udf(return_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with returning_memory():
            func = func_factory()
            for texts in batches:
                yield pa.concat_arrays(
                    [func(texts[part]) for part in iter_text_slices(texts)]
                )
            del func

    return lambda text: text_udf(sanitize_text(text))


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD. All operators read text this way."""
    return F.coalesce(F.make_valid_utf8(text), F.lit("")).alias("text")


def text_digest_columns() -> list[Column]:
    """Return the ``DIGEST_COLUMNS``: a 128-bit hash of ``text``, used as a join key independent of the row id."""
    return [
        F.xxhash64(F.lit(seed), sanitize_text()).alias(name)
        for seed, name in enumerate(DIGEST_COLUMNS)
    ]


@contextmanager
def returning_memory() -> Iterator[None]:
    """Make Arrow share the system allocator with numpy in a worker, and release unused memory when the task ends."""
    pa.set_memory_pool(pa.system_memory_pool())
    yield
    pa.system_memory_pool().release_unused()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action. Intended for steps that write out their results."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
