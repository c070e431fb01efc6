"""Encode and decode text arrays using a Hugging Face ``tokenizers`` definition."""

import json
import re
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from tillhouse.llm.arrays import lengths_to_offsets, from_list_array, to_list_array
from tillhouse.llm.merges import MergeRules
from tillhouse.llm.tasks import iter_text_slices
from tillhouse.llm.words import WordCache, EncodedWords, to_utf8_bytes

# In UTF-8, every whitespace character starts with a byte up to 0x20, or with 0xC2, 0xE1, 0xE2 or 0xE3.
_MAYBE_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# Latin characters whose case mapping and character class are stable across Unicode versions.
_LATIN_CHARACTERS = "\t\n\r" + "".join(
    map(chr, [*range(0x20, 0x7F), *range(0xA1, 0x180)])
)
_NON_LATIN_PATTERN = r"[^\t\n\r\x20-\x7E\xA1-\x{17F}]"
_WORD_END = "\0"
# A byte-level vocabulary maps these bytes to themselves, and the rest to consecutive code points from U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Codec:
    """A tokenizer wrapper that matches the library's output but encodes each distinct word only once."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._plain = _LatinWordTokenizer.of(
            json.loads(tokenizer_json), self._tokenizer
        )
        added_tokens = [
            re.escape(token.content)
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._not_plain = "|".join(
            [_NON_LATIN_PATTERN, *(f"(?i:{token})" for token in added_tokens)]
        )
        self._encode_words = WordCache(self._encode_new_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_utf8_bytes(texts)
        words = EncodedWords.cut(data, offsets, mark_word_starts(data, offsets))
        ids, word_offsets = from_list_array(
            self._encode_words(words.vocabulary).take(words.codes)
        )
        return to_list_array(ids, word_offsets[words.bounds])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        if self._tokenizer.decoder is not None:
            return pa.array(
                [
                    self._tokenizer.decode(row.as_py(), skip_special_tokens=False)
                    for row in ids
                ],
                "string",
            )
        flat_ids, offsets = from_list_array(ids)
        return pc.binary_join(to_list_array(self._tokens.take(flat_ids), offsets), " ")

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())),
            "string",
        )

    def _encode_new_words(self, words: pa.Array) -> pa.ListArray:
        """Encode uncached words, using the vectorized fast path for Latin words.

        Words that need the library's Unicode tables or special-token handling fall back to the library.
        """
        if self._plain is None:
            return self._encode_by_library(words)
        needs_fallback = pc.match_substring_regex(words, self._not_plain).to_numpy(
            zero_copy_only=False
        )
        parts = self._plain.encode(
            words.filter(~needs_fallback)
        ), self._encode_by_library(words.filter(needs_fallback))
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(needs_fallback, kind="stable"))
        )

    def _encode_by_library(self, words: pa.Array) -> pa.ListArray:
        parts = [pa.array([], pa.list_(pa.int32()))]
        for word_slice in iter_text_slices(words):
            encoding = self._tokenizer.encode(
                words[word_slice].to_pylist(),
                is_pretokenized=True,
                add_special_tokens=False,
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64),
                minlength=word_slice.stop - word_slice.start,
            )
            parts.append(
                to_list_array(
                    np.array(encoding.ids, np.int32), lengths_to_offsets(lengths)
                )
            )
        return pa.concat_arrays(parts)


def mark_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces followed by a non-whitespace character in the same text.

    These are safe split points because no token crosses them.
    """
    is_start = (data == ord(" ")) & ~_MAYBE_WHITESPACE.take(np.roll(data, -1))
    is_start[offsets[offsets > 0] - 1] = False
    return is_start


class _LatinWordTokenizer(NamedTuple):
    """A vectorized byte-level BPE tokenizer restricted to words of Latin characters."""

    lowers: bool
    pattern: regex.Pattern
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    merges: MergeRules

    @classmethod
    def of(cls, definition: dict, reference_tokenizer: Tokenizer) -> Self | None:
        """Build the fast-path tokenizer, or return None if the definition is unsupported.

        The definition must pre-tokenize with a single regex, and the output must match
        ``reference_tokenizer`` for every supported Latin character.
        """
        model = definition["model"]
        pre_tokenizers = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
        if (
            model["type"] != "BPE"
            or model.get("ignore_merges")
            or [s["type"] for s in pre_tokenizers] != ["Split", "ByteLevel"]
        ):
            return None
        vocab = model["vocab"]
        remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
        byte_chars = [
            chr(0x100 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
            for byte in range(256)
        ]
        merge_pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        try:
            tokenizer = cls(
                reference_tokenizer.normalizer is not None
                and reference_tokenizer.normalizer.normalize_str("A") == "a",
                regex.compile(pre_tokenizers[0]["pattern"]["Regex"]),
                np.array([vocab[char] for char in byte_chars], np.int32),
                np.array(
                    [
                        vocab[char + (model["end_of_word_suffix"] or "")]
                        for char in byte_chars
                    ],
                    np.int32,
                ),
                MergeRules.of(
                    [
                        (vocab[a], vocab[b], vocab[a + b], rank)
                        for rank, (a, b) in enumerate(merge_pairs)
                    ]
                ),
            )
        except KeyError:
            return None
        probes = [f" a{char}{char}b 1{char} .{char}'s" for char in _LATIN_CHARACTERS]
        expected = [
            reference_tokenizer.encode(probe, add_special_tokens=False).ids
            for probe in probes
        ]
        return (
            tokenizer
            if tokenizer.encode(pa.array(probes)).to_pylist() == expected
            else None
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Encode all words in one regex pass, terminating each with a sentinel outside the Latin character set."""
        terminated_words = pc.binary_join_element_wise(
            words.cast("string"), f" {_WORD_END} ", ""
        )
        text = to_utf8_bytes(terminated_words)[0].tobytes().decode()
        pre_tokens = pa.array(
            self.pattern.findall(text.lower() if self.lowers else text), "string"
        ).dictionary_encode()
        data, offsets = to_utf8_bytes(pre_tokens.dictionary)
        symbols = self.byte_ids[data]
        symbols[offsets[1:] - 1] = self.last_byte_ids[data[offsets[1:] - 1]]
        codes = pre_tokens.indices.to_numpy()
        sentinel_indices = np.flatnonzero(
            codes == pc.index(pre_tokens.dictionary, _WORD_END).as_py()
        )
        ids, id_offsets = from_list_array(
            to_list_array(*self.merges.apply(symbols, offsets)).take(
                np.delete(codes, sentinel_indices)
            )
        )
        return to_list_array(
            ids,
            id_offsets[
                np.append(0, sentinel_indices - np.arange(len(sentinel_indices)))
            ],
        )
