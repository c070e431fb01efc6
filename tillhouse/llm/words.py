"""Dictionary-encode the words in a batch of texts, so that expensive operations run once per distinct word."""

from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert texts to a ragged array of UTF-8 bytes. Nulls are treated as empty strings."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a ragged array of UTF-8 bytes as an Arrow string array without copying."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert texts to a ragged array of code points. The input must not contain nulls."""
    utf32 = to_utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32, np.uint32), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text that is stable across machines."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(texts))


class EncodedWords(NamedTuple):
    """A ragged array with one row per text, whose ``codes`` index into ``vocabulary``."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Split texts on ASCII whitespace. A null text has no words."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        empty_idx = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
        return cls(
            np.delete(codes, empty_idx),
            offsets - np.searchsorted(empty_idx, offsets),
            encoded.dictionary,
        )

    @classmethod
    def cut(cls, data: np.ndarray, offsets: np.ndarray, is_start: np.ndarray) -> Self:
        """Split a ragged byte array before each position where ``is_start`` is true. No bytes are dropped."""
        is_boundary = np.append(is_start, True)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        encoded = from_utf8_bytes(data, word_offsets).dictionary_encode()
        return cls(
            encoded.indices.to_numpy(),
            np.searchsorted(word_offsets, offsets),
            encoded.dictionary,
        )

    def rewritten(self, replacements: pa.Array) -> Self:
        """Replace each vocabulary entry with the zero or more words of the matching entry in ``replacements``."""
        expansions = self.split(replacements)
        lengths = np.diff(expansions.bounds)[self.codes]
        codes = expansions.codes[concat_ranges(expansions.bounds[self.codes], lengths)]
        return type(self)(
            codes, lengths_to_offsets(lengths)[self.bounds], expansions.vocabulary
        )


class WordCache:
    """Memoise a vectorised per-word function, caching up to ``max_bytes`` of words and results.

    Entries are never evicted. Frequent words tend to appear early, so they are cached before the limit is reached.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 10 << 20
    ):
        self._compute, self._capacity = compute, max_bytes
        self._words = pa.array([], pa.large_string())
        self._results = compute(self._words)
        self._hashes = np.empty(0, np.uint64)
        self._places = np.empty(0, np.int32)

    def __call__(self, words: pa.Array) -> pa.Array:
        words = words.cast(pa.large_string())
        hashes = hash_texts(words)
        order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[order])
        hits = np.flatnonzero(slots < len(self._hashes))
        hits = hits[self._hashes[slots[hits]] == hashes[order[hits]]]
        is_match = pc.equal(
            self._words.take(self._places[slots[hits]]), words.take(order[hits])
        )
        hits = hits[is_match.to_numpy(zero_copy_only=False)]
        misses = np.delete(np.arange(len(words)), hits)

        result_idx = np.empty(len(words), np.int32)
        result_idx[order[hits]] = self._places[slots[hits]]
        result_idx[order[misses]] = len(self._words) + np.arange(len(misses))
        new_words = words.take(order[misses])
        results = pa.concat_arrays([self._results, self._compute(new_words)])
        if self._words.nbytes + new_words.nbytes + results.nbytes <= self._capacity:
            self._words, self._results = (
                pa.concat_arrays([self._words, new_words]),
                results,
            )
            self._hashes = np.insert(self._hashes, slots[misses], hashes[order[misses]])
            self._places = np.insert(
                self._places, slots[misses], result_idx[order[misses]]
            )
        return results.take(result_idx)
