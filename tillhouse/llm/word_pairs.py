"""Tokenisation and bigram counts for a language model."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import GOLDEN_GAMMA, mix64, run_offsets
from tillhouse.llm.messages import get_shard_ids
from tillhouse.llm.words import EncodedWords, hash_texts

# Words never contain whitespace, so the end-of-text token cannot collide with a word.
_END_TOKEN = "\n"


class Tokens(NamedTuple):
    """A ragged array with one row per text: its ASCII-lower-cased words followed by an end-of-text token.

    ``codes`` index into the sorted hashes in ``words``. The end token is also the context of a text's first token.
    """

    words: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        encoded = EncodedWords.split(pc.ascii_lower(texts))
        vocabulary = pa.concat_arrays(
            [encoded.vocabulary, pa.array([_END_TOKEN], encoded.vocabulary.type)]
        )
        word_hashes, inverse = np.unique(hash_texts(vocabulary), return_inverse=True)
        codes = np.insert(inverse[encoded.codes], encoded.bounds[1:], inverse[-1])
        return cls(word_hashes, codes, encoded.bounds + np.arange(len(encoded.bounds)))

    def contexts(self) -> np.ndarray:
        return np.roll(self.codes, 1)


def hash_pair_keys(context_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    return mix64(context_hashes * GOLDEN_GAMMA + word_hashes)


class PairCounts(NamedTuple):
    """Bigram counts. ``contexts`` and ``dishes`` (the next words) index into the sorted hashes in ``words``."""

    words: np.ndarray
    contexts: np.ndarray
    dishes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, tokens: Tokens) -> Self:
        packed_pairs, counts = np.unique(
            (tokens.contexts() << 32) | tokens.codes, return_counts=True
        )
        return cls._from_joined(tokens.words, packed_pairs, counts)

    @classmethod
    def merged(cls, parts: Sequence[Self]) -> Self:
        word_hashes, inverse = np.unique(
            np.concatenate([part.words for part in parts]), return_inverse=True
        )
        inverse = np.split(
            inverse, np.cumsum([len(part.words) for part in parts[:-1]], dtype=np.int64)
        )
        packed_pairs = [
            (remap[part.contexts] << 32) | remap[part.dishes]
            for part, remap in zip(parts, inverse, strict=True)
        ]
        packed_pairs = np.concatenate(packed_pairs)
        order = np.argsort(packed_pairs)
        run_starts = run_offsets(packed_pairs[order])[:-1]
        counts = np.add.reduceat(
            np.concatenate([part.counts for part in parts])[order], run_starts
        )
        return cls._from_joined(word_hashes, packed_pairs[order[run_starts]], counts)

    @classmethod
    def _from_joined(
        cls, word_hashes: np.ndarray, packed_pairs: np.ndarray, counts: np.ndarray
    ) -> Self:
        return cls(
            word_hashes,
            (packed_pairs >> 32).astype(np.int32),
            packed_pairs.astype(np.int32),
            counts,
        )

    def keys(self) -> np.ndarray:
        return hash_pair_keys(self.words[self.contexts], self.words[self.dishes])

    def subset(self, indices: np.ndarray) -> Self:
        used_codes, inverse = np.unique(
            np.append(self.contexts[indices], self.dishes[indices]), return_inverse=True
        )
        return type(self)(
            self.words[used_codes],
            *np.split(inverse.astype(np.int32), 2),
            self.counts[indices]
        )

    def by_shard(self, num_shards: int) -> Iterator[tuple[int, Self]]:
        """Partition the bigrams by the hash of both words, so that frequent words do not cause skew."""
        shard_ids = get_shard_ids(self.keys(), num_shards).astype(
            np.min_scalar_type(num_shards)
        )
        order = np.argsort(shard_ids, kind="stable")
        for start, stop in pairwise(run_offsets(shard_ids[order])):
            yield int(shard_ids[order[start]]), self.subset(order[start:stop])

    def word_sums(self, values: np.ndarray) -> list[np.ndarray]:
        """Return two arrays of per-word totals of the bigram ``values``: grouped by context and by next word."""
        return [
            np.bincount(codes, values, len(self.words)).astype(np.int64)
            for codes in (self.contexts, self.dishes)
        ]
