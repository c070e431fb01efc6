"""BPE encoding with chunk-level deduplication, and decoding.

Texts are split into content-defined chunks, whose fingerprints are counted across the corpus. Each
duplicate chunk is encoded once and joined back to its documents; unique chunks are encoded in place.
Chunk boundaries can fall inside words, so the tokens at each boundary are repaired afterwards.
"""

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    row_indices,
    concat_ranges,
    row_sums,
    batch_slices,
    to_list_array,
)
from tillhouse.llm.bit_filter import BloomFilter
from tillhouse.llm.chunking import Chunks
from tillhouse.llm.codec import Codec, mark_word_starts
from tillhouse.llm.tasks import map_batches, map_texts, sanitize_text
from tillhouse.llm.words import hash_texts, from_utf8_bytes
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import ZSTD_OPTIONS, materialize

_PROBE_TEXT = "It's  one probe,\n of the 123 wörds in a text. "
_IDS_PER_SLICE = 1 << 20


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    decode: bool = False,
    chunk_bytes: int = 512,
    filter_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize each full ``text``, returning ``doc_id``, ``token_ids`` and, if ``decode`` is set, ``decoded``.

    The ids match the tokenizers library's output without special tokens, truncation or padding. Null
    or empty text yields no ids. Each input row produces one output row, including duplicate rows and
    rows with a null id. Other input columns are ignored.

    Only documents with a duplicate chunk are shuffled, as selected by a Bloom filter of ``filter_bytes``.
    An undersized filter causes more documents to be shuffled but does not affect the result.
    """
    spark = docs.sparkSession
    tokenizer_json = _broadcast_tokenizer(spark, tokenizer_path)
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    duplicate_filter = spark.sparkContext.broadcast(
        BloomFilter.build(
            _find_duplicate_fingerprints(texts, chunk_bytes), filter_bytes
        )
    )
    schema = "doc_id long, token_ids array<int>" + (
        ", decoded string" if decode else ""
    )

    def get_shared_chunks(batch: pa.RecordBatch) -> pa.ListArray:
        return _select_shared_chunks(
            Chunks.of(batch["text"], chunk_bytes), duplicate_filter.value
        )

    def filter_candidate_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield batch.filter(
                pc.greater(get_shared_chunks(batch).value_lengths(), 0)
            ).columns

    def extract_shared_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [batch["row_id"], get_shared_chunks(batch)]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        codec = Codec(tokenizer_json.value)
        for batch in batches:
            chunks = Chunks.of(batch["text"], chunk_bytes)
            reused = batch["reused"] if "reused" in batch.column_names else None
            ids = merge_chunk_ids(codec, chunks, _encode_chunks(codec, chunks, reused))
            yield [batch["doc_id"], ids, *([codec.decode(ids)] if decode else [])]

    def encode_unique_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return encode_batches(
            batch.filter(pc.equal(get_shared_chunks(batch).value_lengths(), 0))
            for batch in batches
        )

    candidate_docs = map_texts(texts, filter_candidate_docs, "doc_id long, text string")
    candidate_docs = materialize(
        candidate_docs.withColumn("row_id", F.monotonically_increasing_id()),
        **ZSTD_OPTIONS,
    )
    # Re-chunking is cheap, and materializing the chunks too would store most of the text twice.
    shared_chunks = map_texts(
        candidate_docs,
        extract_shared_chunks,
        "row_id long, shared array<struct<place:int,text:string>>",
    )
    docs_with_reused_ids = candidate_docs.join(
        _encode_shared_chunks(shared_chunks, tokenizer_json), "row_id"
    )
    return map_texts(texts, encode_unique_docs, schema).unionByName(
        map_texts(docs_with_reused_ids, encode_batches, schema)
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids``, including special tokens, and return ``doc_id`` and the ``decoded`` text.

    A null list decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    tokenizer_json = _broadcast_tokenizer(encoded.sparkSession, tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        codec = Codec(tokenizer_json.value)
        for batch in batches:
            for row_slice in batch_slices(
                batch["token_ids"].value_lengths().to_numpy(), _IDS_PER_SLICE
            ):
                yield [
                    batch["doc_id"][row_slice],
                    codec.decode(batch["token_ids"][row_slice]),
                ]

    vocab_size = Tokenizer.from_str(tokenizer_json.value).get_vocab_size()
    valid_ids = F.filter("token_ids", lambda token: token.between(0, vocab_size - 1))
    ids = F.coalesce(valid_ids, F.array()).cast("array<int>").alias("token_ids")
    return map_batches(
        encoded.select(F.col("doc_id").cast("long"), ids),
        decode_batches,
        "doc_id long, decoded string",
    )


def merge_chunk_ids(
    codec: Codec, chunks: Chunks, chunk_ids: pa.ListArray
) -> pa.ListArray:
    """Merge the ids of independently encoded chunks into the exact token ids of each text.

    At each chunk boundary, the split word is re-encoded both whole and as two halves. If the halves
    match the trailing ids of the left chunk and the leading ids of the right chunk, the whole word's
    ids replace them. If they don't, or the word extends beyond either chunk, the two chunks are merged
    and re-encoded. This repeats until every boundary is valid.
    """
    word_edges = np.append(mark_word_starts(chunks.data, chunks.bounds), True)
    word_edges[chunks.bounds] = True
    word_edges = np.flatnonzero(word_edges)
    while True:
        edges = chunks.edges
        ids, id_offsets = from_list_array(chunk_ids)
        split_indices = np.flatnonzero(~np.isin(edges, chunks.bounds))
        split_offsets = edges[split_indices]
        word_indices = np.searchsorted(word_edges, split_offsets, "right")
        word_starts = word_edges[word_indices - 1]
        word_stops = word_edges[word_indices]
        # The right chunk must also contain the byte after the space that terminates the word.
        is_valid = (word_starts >= edges[split_indices - 1]) & (
            word_stops + 1 < edges[split_indices + 1]
        )
        word_starts = np.where(is_valid, word_starts, split_offsets)
        word_stops = np.where(is_valid, word_stops, split_offsets)
        left_halves, right_halves, whole_words = _encode_spans(
            codec,
            chunks.data,
            [
                (word_starts, split_offsets),
                (split_offsets, word_stops),
                (word_starts, word_stops),
            ],
        )
        starts = id_offsets[:-1].copy()
        stops = id_offsets[1:].copy()
        stops[split_indices - 1] -= np.diff(left_halves[1])
        starts[split_indices] += np.diff(right_halves[1])
        is_valid &= (starts <= stops)[split_indices - 1] & (starts <= stops)[
            split_indices
        ]
        is_valid &= _matches_at(
            ids, stops[split_indices - 1], *left_halves
        ) & _matches_at(ids, id_offsets[split_indices], *right_halves)
        if is_valid.all():
            break
        chunks, chunk_ids = _merge_adjacent_chunks(
            codec, chunks, chunk_ids, split_indices[~is_valid]
        )

    # For each chunk, emit the re-encoded word at its left boundary, followed by its unchanged ids.
    source_starts, lengths = np.zeros((2, len(starts), 2), np.int64)
    source_starts[split_indices, 0], lengths[split_indices, 0] = len(ids) + whole_words[
        1
    ][:-1], np.diff(whole_words[1])
    source_starts[:, 1], lengths[:, 1] = starts, stops - starts
    merged_ids = np.concatenate([ids, whole_words[0]])[
        concat_ranges(source_starts.ravel(), lengths.ravel())
    ]
    return to_list_array(
        merged_ids, lengths_to_offsets(lengths.sum(axis=1))[chunks.first_chunks()]
    )


def _broadcast_tokenizer(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    """Broadcast the tokenizer JSON. Raises ``ValueError`` if word-by-word and full-text encoding differ."""
    tokenizer_json = json.dumps(
        json.loads(Path(tokenizer_path).read_bytes())
        | {"truncation": None, "padding": None}
    )
    expected_ids = (
        Tokenizer.from_str(tokenizer_json)
        .encode(_PROBE_TEXT, add_special_tokens=False)
        .ids
    )
    if Codec(tokenizer_json).encode(pa.array([_PROBE_TEXT])).to_pylist() != [
        expected_ids
    ]:
        raise ValueError(f"{tokenizer_path} has tokens that reach across words")
    return spark.sparkContext.broadcast(tokenizer_json)


def _find_duplicate_fingerprints(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    def fingerprint_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [
                hash_texts(Chunks.of(batch["text"], chunk_bytes).texts()).view(np.int64)
            ]

    return (
        map_texts(texts.select("text"), fingerprint_chunks, "key long")
        .groupBy("key")
        .count()
        .filter("count > 1")
    )


def _select_shared_chunks(
    chunks: Chunks, duplicate_filter: BloomFilter
) -> pa.ListArray:
    """Return the position and content of each text's potentially duplicated chunks."""
    texts = chunks.texts()
    chunk_offsets = chunks.first_chunks()
    shared_indices = duplicate_filter.passing(hash_texts(texts))
    offsets = np.searchsorted(shared_indices, chunk_offsets)
    positions = pa.array(
        shared_indices - chunk_offsets[row_indices(offsets)], pa.int32()
    )
    return to_list_array(
        pa.StructArray.from_arrays(
            [positions, texts.take(shared_indices).cast("string")], ["place", "text"]
        ),
        offsets,
    )


def _encode_shared_chunks(
    shared_chunks: DataFrame, tokenizer_json: Broadcast
) -> DataFrame:
    """Encode each distinct shared chunk once, then join the ids back and group them by ``row_id``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        codec = Codec(tokenizer_json.value)
        for batch in batches:
            yield [batch["digest"], codec.encode(batch["text"])]

    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    occurrences = shared_chunks.select("row_id", F.inline("shared"))
    encoded = map_texts(
        occurrences.select("text").distinct().select(digest, "text"),
        encode_batches,
        "digest binary, ids array<int>",
    )
    joined = join_lookup(
        occurrences.select("row_id", "place", digest), encoded, ["digest"]
    )
    return joined.groupBy("row_id").agg(
        F.collect_list(F.struct("place", "ids")).alias("reused")
    )


def _encode_chunks(
    codec: Codec, chunks: Chunks, reused: pa.ListArray | None
) -> pa.ListArray:
    if reused is None:
        return codec.encode(chunks.texts())
    cached = reused.flatten()
    base_offsets = np.repeat(
        chunks.first_chunks()[:-1], reused.value_lengths().to_numpy()
    )
    return _encode_remaining_chunks(
        codec,
        chunks,
        base_offsets + cached.field("place").to_numpy(),
        cached.field("ids"),
    )


def _encode_remaining_chunks(
    codec: Codec, chunks: Chunks, cached_indices: np.ndarray, cached_ids: pa.ListArray
) -> pa.ListArray:
    """Return the ids of all chunks, reusing ``cached_ids`` for the chunks at ``cached_indices``."""
    missing_indices = np.delete(np.arange(len(chunks.edges) - 1), cached_indices)
    new_ids = codec.encode(chunks.texts().take(missing_indices))
    return pa.concat_arrays([cached_ids.cast(new_ids.type), new_ids]).take(
        np.argsort(np.append(cached_indices, missing_indices))
    )


def _merge_adjacent_chunks(
    codec: Codec, chunks: Chunks, ids: pa.ListArray, split_indices: np.ndarray
) -> tuple[Chunks, pa.ListArray]:
    retained_indices = np.delete(np.arange(len(chunks.edges)), split_indices)
    unchanged = np.flatnonzero(np.diff(retained_indices) == 1)
    merged = chunks._replace(edges=chunks.edges[retained_indices])
    return merged, _encode_remaining_chunks(
        codec, merged, unchanged, ids.take(retained_indices[unchanged])
    )


def _encode_spans(
    codec: Codec, data: np.ndarray, groups: list[tuple]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Encode equal-sized groups of (starts, stops) byte spans, returning one ragged array of ids per group."""
    starts, stops = np.concatenate(groups, axis=1)
    encoded = codec.encode(
        from_utf8_bytes(
            data[concat_ranges(starts, stops - starts)],
            lengths_to_offsets(stops - starts),
        )
    )
    group_size = len(starts) // len(groups)
    return [
        from_list_array(encoded.slice(group * group_size, group_size))
        for group in range(len(groups))
    ]


def _matches_at(
    ids: np.ndarray, starts: np.ndarray, expected: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Check whether each row of the ragged array ``expected`` occurs in ``ids`` at the corresponding start."""
    actual = np.append(ids, -1).take(
        concat_ranges(starts, np.diff(offsets)), mode="clip"
    )
    return row_sums(actual != expected, offsets) == 0
