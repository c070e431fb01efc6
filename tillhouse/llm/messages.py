"""Message passing between numbered shards, using rows that hold compressed numpy arrays.

A corpus has about as many distinct bigrams as it has words. As individual Spark rows they would take several
times the size of the text in every shuffle, so they are shuffled as sorted, delta-encoded blocks instead.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import run_offsets
from tillhouse.llm.tasks import prepare_session

MESSAGE_SCHEMA = "shard long, sender long, body binary, amount double, kind string"
_ARROW_SCHEMA = pa.schema(
    {
        "shard": "int64",
        "sender": "int64",
        "body": "binary",
        "amount": "double",
        "kind": "string",
    }
)
# Up to this many values, compression saves little or no space and dominates a message's processing time.
_COMPRESSION_THRESHOLD = 256


class Message(NamedTuple):
    """Arrays addressed to a shard, or a partial sum (``amount``) that ``collect_totals`` aggregates."""

    kind: str
    shard: int = 0
    sender: int = 0
    arrays: Sequence[np.ndarray] = ()
    amount: float | None = None


MessagesByKind = dict[str, list[Message]]


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition 64-bit hashes into equal-width shards, so sorted keys are also sorted by shard."""
    return (((keys >> np.uint64(32)) * np.uint64(num_shards)) >> np.uint64(32)).view(
        np.int64
    )


def by_shard(sorted_keys: np.ndarray, num_shards: int) -> Iterator[tuple[int, slice]]:
    shard_ids = get_shard_ids(sorted_keys, num_shards)
    return (
        (int(shard_ids[start]), slice(start, stop))
        for start, stop in pairwise(run_offsets(shard_ids))
    )


def messages_to_columns(messages: Iterable[Message]) -> list[list]:
    """Serialise messages into the columns of ``MESSAGE_SCHEMA``."""
    rows = [
        (msg.shard, msg.sender, pack_arrays(msg.arrays), msg.amount, msg.kind)
        for msg in messages
    ]
    return [[row[col_idx] for row in rows] for col_idx in range(len(_ARROW_SCHEMA))]


def group_messages_by_kind(rows: pa.Table) -> MessagesByKind:
    """Deserialise one shard's messages and group them by kind, ordered by sender."""
    messages_by_kind = defaultdict(list)
    for row in rows.sort_by("sender").to_pylist():
        messages_by_kind[row["kind"]].append(
            Message(
                row["kind"], row["shard"], row["sender"], unpack_arrays(row["body"])
            )
        )
    return messages_by_kind


def deliver(
    messages: DataFrame, handler: Callable[[int, MessagesByKind], Iterable[Message]]
) -> DataFrame:
    """Group messages by shard, call ``handler`` on each group and return the messages it emits."""
    prepare_session(messages.sparkSession)

    def process_shard(rows: pa.Table) -> pa.Table:
        return pa.table(
            messages_to_columns(
                handler(rows["shard"][0].as_py(), group_messages_by_kind(rows))
            ),
            schema=_ARROW_SCHEMA,
        )

    return messages.groupBy("shard").applyInArrow(process_shard, MESSAGE_SCHEMA)


def write_messages(messages: DataFrame, path: str) -> DataFrame:
    """Write messages partitioned by kind and read them back, so later steps scan only the kinds they need."""
    options = {"compression": "none", "parquet.enable.dictionary": "false"}
    messages.write.options(**options).partitionBy("kind").parquet(path)
    return messages.sparkSession.read.schema(MESSAGE_SCHEMA).parquet(path)


def filter_by_kind(messages: DataFrame, *kinds: str) -> DataFrame:
    return messages.filter(F.col("kind").isin(*kinds))


def emit_partial_sums(values: Iterable[float]) -> Iterator[Message]:
    """Emit a shard's partial sums, keyed by position, for ``collect_totals`` to aggregate."""
    return (
        Message("amount", position, amount=float(value))
        for position, value in enumerate(values)
    )


def collect_totals(messages: DataFrame) -> list[float]:
    """Sum the values from ``emit_partial_sums`` element-wise across shards. The result is empty if there are no shards."""
    sums = filter_by_kind(messages, "amount").groupBy("shard").agg(F.sum("amount"))
    return [total for _, total in sorted(sums.collect())]


def pack_arrays(arrays: Sequence[np.ndarray]) -> bytes:
    """Serialise one-dimensional arrays of floats or non-negative integers.

    Integers are downcast to the smallest dtype that fits. In large messages, sorted integer arrays are
    delta-encoded and each byte plane is compressed separately, which keeps near-constant bytes apart from
    high-entropy ones. Small messages, which are numerous when there are many shards, are left uncompressed.
    """
    should_compress = sum(map(len, arrays)) > _COMPRESSION_THRESHOLD
    layout, columns = [], []
    for values in arrays:
        encoded, is_delta_encoded = values, False
        if values.dtype.kind != "f":
            is_delta_encoded = should_compress and bool(
                (values[1:] >= values[:-1]).all()
            )
            encoded = (
                np.diff(values, prepend=values.dtype.type(0))
                if is_delta_encoded
                else values
            )
            encoded = encoded.astype(np.min_scalar_type(encoded.max(initial=0)))
        layout.append(
            f"{values.dtype.str},{encoded.dtype.str},{len(values)},{is_delta_encoded:d}"
        )
        columns.append(encoded)
    blocks = (
        _compress_byte_planes(columns)
        if should_compress
        else [column.tobytes() for column in columns]
    )
    return b"".join([" ".join(layout).encode(), b"\n", *blocks])


def unpack_arrays(body: bytes) -> list[np.ndarray]:
    header, _, data = body.partition(b"\n")
    layout = [entry.split(",") for entry in header.decode().split()]
    is_compressed = (
        sum(int(length) for _, _, length, _ in layout) > _COMPRESSION_THRESHOLD
    )
    if is_compressed:
        data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
    arrays, offset = [], 0
    for dtype, encoded_dtype, length, delta_flag in layout:
        encoded = np.frombuffer(data, encoded_dtype, int(length), offset)
        offset += encoded.nbytes
        if is_compressed:
            encoded = (
                encoded.view(np.uint8)
                .reshape(encoded.itemsize, -1)
                .T.flatten()
                .view(encoded_dtype)
            )
        values = encoded.astype(dtype)
        arrays.append(np.cumsum(values, dtype=dtype) if delta_flag == "1" else values)
    return arrays


def _compress_byte_planes(columns: list[np.ndarray]) -> list[bytes]:
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    blocks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for column in columns
        for plane in np.ascontiguousarray(column)
        .view(np.uint8)
        .reshape(-1, column.itemsize)
        .T
    ]
    return [*blocks, compressor.flush()]
