"""Exact token counts for a SentencePiece BPE model, with merges vectorised across all pre-tokens in a batch."""

import re
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import row_sums
from tillhouse.llm.merges import NO_SYMBOL, MergeRules
from tillhouse.llm.tasks import make_text_udf, sanitize_text
from tillhouse.llm.words import WordCache, EncodedWords, to_code_points, to_utf8_bytes

_SPACE_MARKER = "▁"
# The lowest code points that need two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)
_PROBE_TEXT = (
    "  The ﬁrst  Ünïcode probe\tof 1234 unmistakably \U0001f9ea counted tokens. "
)


def count_tokens(docs_df: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for the full ``text``, matching SentencePiece without BOS or EOS tokens.

    Both are 0 for null or empty text, and strings such as ``<s>`` are treated as ordinary text. All rows
    are kept, including duplicates, and existing columns with those names are overwritten. No shuffle is needed.
    """
    spark = docs_df.sparkSession
    model_bc = spark.sparkContext.broadcast(PieceModel.load(model_path))
    count_udf = make_text_udf(
        spark,
        lambda: partial(_count, WordCache(model_bc.value.count_pre_tokens)),
        "long",
    )
    return docs_df.withColumns(
        {
            "n_bytes": F.octet_length(sanitize_text()).cast("long"),
            "n_tokens": count_udf("text"),
        }
    )


@dataclass(frozen=True)
class PieceModel:
    """A BPE model's alphabet and merge rules. The last entry of ``character_pieces`` is for unknown characters."""

    characters: pd.Index
    character_pieces: np.ndarray
    merges: MergeRules

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a BPE model with byte fallback and no normalisation. Raise ``ValueError`` for any other model."""
        processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
        all_ids = range(processor.get_piece_size())
        vocab = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): piece_id
            for piece_id in all_ids
            if not (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_byte(piece_id)
            )
        }
        char_to_id = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        ranks = np.unique(
            [-processor.get_score(piece_id) for piece_id in all_ids],
            return_inverse=True,
        )[1]
        rules = [
            (
                vocab[piece[:split_idx]],
                vocab[piece[split_idx:]],
                piece_id,
                ranks[piece_id],
            )
            for piece, piece_id in vocab.items()
            for split_idx in range(1, len(piece))
            if piece[:split_idx] in vocab and piece[split_idx:] in vocab
        ]
        char_piece_ids = np.array([*char_to_id.values(), NO_SYMBOL], np.int32)
        model = cls(
            pd.Index(list(char_to_id), dtype=np.int64),
            char_piece_ids,
            MergeRules.of(rules),
        )
        probe_count = _count(model.count_pre_tokens, pa.array([_PROBE_TEXT]))[0].as_py()
        if probe_count != len(processor.encode(_PROBE_TEXT)) or any(
            re.search("[^ ] ", piece) for piece in vocab
        ):
            raise ValueError(
                f"{path} is not a word-bounded BPE model with byte fallback and no normalisation"
            )
        return model

    def count_pre_tokens(self, pre_tokens: pa.Array) -> pa.Array:
        """Count the tokens in each pre-token after merging. Out-of-vocabulary characters count once per byte."""
        code_points, offsets = to_code_points(pre_tokens)
        symbols = self.character_pieces[
            self.characters.get_indexer(code_points.astype(np.int64))
        ]
        is_unknown = symbols == NO_SYMBOL
        extra_bytes = np.zeros(len(symbols), np.int8)
        extra_bytes[is_unknown] = np.searchsorted(
            _UTF8_LENGTH_BOUNDARIES, code_points[is_unknown], "right"
        )
        _, merged_offsets = self.merges.apply(symbols, offsets)
        return pa.array(np.diff(merged_offsets) + row_sums(extra_bytes, offsets))


def _count(count_pre_tokens, texts: pa.Array) -> pa.Array:
    """Count tokens per text: prepend a space, split before each run of spaces and sum the pre-token counts."""
    prefixed = pc.binary_replace_slice(
        pc.replace_substring(texts, _SPACE_MARKER, " "), 0, 0, " "
    )
    data, offsets = to_utf8_bytes(prefixed)
    is_space = data == ord(" ")
    words = EncodedWords.cut(data, offsets, is_space & ~np.roll(is_space, 1))
    counts = row_sums(
        count_pre_tokens(words.vocabulary).to_numpy()[words.codes], words.bounds
    )
    return pa.array(np.where(np.diff(offsets) > 1, counts, 0))
