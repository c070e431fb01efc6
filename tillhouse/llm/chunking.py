"""Content-defined chunking: a passage gets the same chunk boundaries regardless of its offset in a text."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import mix64
from tillhouse.llm.words import from_utf8_bytes, to_utf8_bytes

_WINDOW_BYTES = 16
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_HASH_BASE = 0x9E3779B1


class Chunks(NamedTuple):
    """A ragged array of text bytes, with chunk offsets (``edges``) that include the text offsets (``bounds``)."""

    data: np.ndarray
    bounds: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, average_bytes: int) -> Self:
        """Split texts at character boundaries where the rolling hash of the last 16 bytes is below a threshold.

        Split points ignore word and token boundaries. A candidate too close to the previous one is dropped.
        """
        data, offsets = to_utf8_bytes(texts)
        split_offsets = (
            np.flatnonzero(_rolling_hash(data)[:-1] <= 0xFFFFFFFF // average_bytes) + 1
        )
        split_offsets = split_offsets[data[split_offsets] & 0xC0 != 0x80]
        split_offsets = split_offsets[
            split_offsets
            - offsets[np.searchsorted(offsets, split_offsets, "right") - 1]
            >= _WINDOW_BYTES
        ]
        text_indices = np.searchsorted(offsets, split_offsets, "right")
        has_min_gap = (np.diff(split_offsets, prepend=0) >= average_bytes // 8) | (
            np.diff(text_indices, prepend=0) > 0
        )
        return cls(data, offsets, np.union1d(split_offsets[has_min_gap], offsets))

    def texts(self) -> pa.Array:
        return from_utf8_bytes(self.data, self.edges)

    def first_chunks(self) -> np.ndarray:
        """Return the index of each text's first chunk, followed by the total chunk count."""
        return np.searchsorted(self.edges, self.bounds)


def _rolling_hash(data: np.ndarray) -> np.ndarray:
    """Compute the polynomial hash of the window ending at each byte by repeatedly doubling the window width."""
    hashes, width = _BYTE_HASHES.take(data), 1
    while width < _WINDOW_BYTES:
        hashes[width:] += hashes[:-width] * np.uint32(pow(_HASH_BASE, width, 1 << 32))
        width *= 2
    return hashes
