"""Normalise texts into templates: lower-case tokens with typed placeholders for numbers, names and units."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import mix64, window_hashes, window_starts
from tillhouse.llm.words import EncodedWords, hash_texts

LITERAL, NUMBER, NAME, UNIT = range(4)
_PLACEHOLDER_HASHES = mix64(np.arange(4, dtype=np.uint64))

# A token is a number, including its separators, or a run of letters. All other characters are delimiters.
_TOKEN_OR_SEPARATOR_PATTERN = (
    r"(\p{N}+(?:[.,:/]\p{N}+)*|[\p{L}\p{M}]+)|[^\p{L}\p{M}\p{N}]+"
)

# English number words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, money and proportion. Each also matches with a plural "s".
_UNITS = """
    mm cm m km meter metre kilometer kilometre centimeter centimetre inch inches foot feet ft yard mile mph
    mg g kg gram kilogram ounce oz pound lb ton ml l liter litre gallon pint cup
    second minute min hour h day week month year cent dollar euro yen percent degree
""".split()
# English words that commonly start a sentence or question, so capitalisation does not mark them as names.
_SENTENCE_OPENERS = """
    a an the this that these those there each every all some i you he she it we they his her its their my our your
    what which who whom whose when where why how if and but or so then after before while since because
    in on at for from to of by with as is are was were do does did can could will would
    find calculate compute determine solve suppose given let
""".split()


class Templates(NamedTuple):
    """A ragged array with one row per text, holding the hash of each lower-cased token and its kind."""

    values: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenise texts and classify each token.

        A name is a capitalised word that is not a common sentence opener. A unit must directly follow a number.
        """
        words = EncodedWords.split(texts)
        non_alpha = pc.invert(pc.utf8_is_alpha(words.vocabulary))
        tokenized = pc.replace_substring_regex(
            words.vocabulary.filter(non_alpha), _TOKEN_OR_SEPARATOR_PATTERN, r"\1 "
        )
        words = words.rewritten(
            pc.replace_with_mask(words.vocabulary, non_alpha, tokenized)
        )
        lower_vocab = pc.utf8_lower(words.vocabulary)

        def is_in(word_list: list[str]) -> pa.Array:
            return pc.is_in(lower_vocab, pa.array(word_list, lower_vocab.type))

        masks_by_kind = {
            NUMBER: pc.or_(
                pc.utf8_is_numeric(pc.utf8_slice_codeunits(lower_vocab, 0, 1)),
                is_in(_NUMBER_WORDS),
            ),
            UNIT: is_in([unit + suffix for unit in _UNITS for suffix in ("", "s")]),
            NAME: pc.and_not(
                pc.utf8_is_title(words.vocabulary), is_in(_SENTENCE_OPENERS)
            ),
        }
        conditions = [
            mask.to_numpy(zero_copy_only=False) for mask in masks_by_kind.values()
        ]
        kinds = np.select(conditions, list(masks_by_kind), LITERAL).astype(np.int8)[
            words.codes
        ]
        unit_idx = np.flatnonzero(kinds == UNIT)
        kinds[
            unit_idx[(kinds[unit_idx - 1] != NUMBER) | np.isin(unit_idx, words.bounds)]
        ] = LITERAL
        return cls(hash_texts(lower_vocab)[words.codes], kinds, words.bounds)

    def windows(self, width: int) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
        """Yield ``(is_template, starts, hashes)`` for all sliding windows, first verbatim, then with placeholders."""
        starts, _ = window_starts(self.bounds, width)
        yield False, starts, window_hashes(self.values, width)[starts]
        canonical = np.where(
            self.kinds == LITERAL, self.values, _PLACEHOLDER_HASHES.take(self.kinds)
        )
        yield True, starts, ~window_hashes(canonical, width)[starts]
