"""Split texts into bags of passages and extract language-independent features for each passage."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    mix64,
    row_indices,
    concat_ranges,
    row_sums,
    window_hashes,
    window_starts,
)
from tillhouse.llm.words import EncodedWords, hash_texts, to_utf8_bytes

# Each set is one character class. Two extra classes cover the remaining ASCII bytes and non-ASCII bytes.
_CHARACTER_SETS = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
]
_NUM_CHAR_CLASSES = len(_CHARACTER_SETS) + 2
_BYTE_CLASSES = np.repeat(
    np.array([_NUM_CHAR_CLASSES - 2, _NUM_CHAR_CLASSES - 1], np.int32), 128
)
for _number, _characters in enumerate(_CHARACTER_SETS):
    _BYTE_CLASSES[list(_characters.encode())] = _number
_IS_WHITESPACE = np.isin(np.arange(256), list(string.whitespace.encode()))
_WORD_LENGTH_BINS = (2, 3, 4, 6, 9, 13, 21)
_NUM_WORD_BUCKETS = 16

NUM_FEATURES = _NUM_CHAR_CLASSES + len(_WORD_LENGTH_BINS) + 1 + _NUM_WORD_BUCKETS + 4


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a ragged array with one row per text and one vector of ``NUM_FEATURES`` values per passage.

    Each text is split evenly into passages of at most ``passage_words`` words. A text with no words
    yields one empty passage. Features cover the distributions of character classes, word lengths and
    hashed words, the repetition rates within the passage and its text, and the lengths of both.
    """
    words = EncodedWords.split(texts)
    words_per_text = np.diff(words.bounds)
    passage_counts = np.maximum(-(-words_per_text // passage_words), 1)
    offsets = lengths_to_offsets(passage_counts)
    text_idx = row_indices(offsets)
    word_offsets = np.append(
        words.bounds[text_idx]
        + concat_ranges(0, passage_counts)
        * words_per_text[text_idx]
        // passage_counts[text_idx],
        len(words.codes),
    )
    passage_lengths = np.diff(word_offsets)

    data, text_offsets = to_utf8_bytes(texts)
    byte_offsets = np.append(_find_word_offsets(data, text_offsets), len(data))[
        word_offsets
    ]
    byte_offsets[offsets] = text_offsets
    length_bins = np.searchsorted(
        _WORD_LENGTH_BINS, pc.utf8_length(words.vocabulary).to_numpy(), "right"
    )
    hashes = hash_texts(pc.utf8_lower(words.vocabulary))
    buckets = (hashes % np.uint64(_NUM_WORD_BUCKETS)).astype(np.int32)
    repeat_masks = [
        _flag_repeated_ngrams(hashes[words.codes], scope, n)
        for scope, n in ((word_offsets, 1), (words.bounds, 3))
    ]
    features = [
        _sqrt_class_frequencies(
            _BYTE_CLASSES.take(data), byte_offsets, _NUM_CHAR_CLASSES
        ),
        _sqrt_class_frequencies(
            length_bins[words.codes], word_offsets, len(_WORD_LENGTH_BINS) + 1
        ),
        _sqrt_class_frequencies(buckets[words.codes], word_offsets, _NUM_WORD_BUCKETS),
        *(
            row_sums(mask, word_offsets) / np.maximum(passage_lengths, 1)
            for mask in repeat_masks
        ),
        passage_lengths / passage_words,
        np.log1p(words_per_text[text_idx]) / 10,
    ]
    return np.column_stack(features).astype(np.float32), offsets


def _find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_whitespace = _IS_WHITESPACE.take(data)
    can_start_word = np.append(True, is_whitespace)
    can_start_word[text_offsets] = True
    return np.flatnonzero(can_start_word[:-1] & ~is_whitespace)


def _sqrt_class_frequencies(
    classes: np.ndarray, offsets: np.ndarray, num_classes: int
) -> np.ndarray:
    """Return each row's relative class frequencies, square-rooted to upweight rare classes."""
    lengths = np.diff(offsets)
    flat_idx = np.repeat(np.arange(len(lengths)) * num_classes, lengths) + classes
    return np.sqrt(
        np.bincount(flat_idx, minlength=len(lengths) * num_classes).reshape(
            -1, num_classes
        )
        / np.maximum(lengths, 1)[:, None]
    )


def _flag_repeated_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> np.ndarray:
    """Flag each word that starts an n-gram already seen earlier in the same row."""
    starts, start_offsets = window_starts(offsets, n)
    salts = np.repeat(
        mix64(np.arange(len(offsets) - 1, dtype=np.uint64)), np.diff(start_offsets)
    )
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[starts] = pd.Index(
        window_hashes(hashes, n)[starts] ^ salts
    ).duplicated()
    return is_repeated
