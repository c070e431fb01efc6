"""Word-based language identification with character n-gram backoff (HeLI; Jauhiainen et al., 2016)."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    mix64,
    row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
    window_hashes,
    window_starts,
)
from tillhouse.llm.tasks import map_texts, make_text_udf, sanitize_text
from tillhouse.llm.words import EncodedWords, to_code_points, hash_texts
from tillhouse.sources.scratch import ScratchDirectory

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5
MAX_LANGUAGES = 1000
# A feature's order is its n-gram length, or this sentinel for a whole word.
_WORD_FEATURE = 0
# Relative frequency assumed for a feature that never occurs in a language's training data.
_UNSEEN_FREQUENCY = 1e-7
_NON_WORD_PATTERN = r"^\p{M}+|[^\p{L}\p{M}]\P{L}*"


@dataclass(frozen=True)
class LanguageProfiles:
    """A sparse feature-by-language matrix of gains: log10 frequencies relative to the unseen baseline."""

    languages: list[str]
    features: pd.Index
    bounds: np.ndarray
    entry_languages: np.ndarray
    entry_gains: np.ndarray

    def score_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's per-language gains and its confidence: 1 if known, decreasing with n-gram backoff.

        An out-of-vocabulary word gets the mean gain of its known n-grams, using the longest n-gram
        length that has a match.
        """
        gains, is_known = self._mean_gains(hash_texts(words), np.arange(len(words) + 1))
        confidence = is_known.astype(np.float32)
        oov_indices = np.flatnonzero(~is_known)
        for length in range(MAX_NGRAM_LENGTH, 0, -1):
            gains[oov_indices], is_known = self._mean_gains(
                *_hash_ngrams(words.take(oov_indices), length)
            )
            confidence[oov_indices[is_known]] = length / MAX_NGRAM_LENGTH
            oov_indices = oov_indices[~is_known]
        return gains, confidence

    def _mean_gains(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        num_rows = len(offsets) - 1
        num_languages = len(self.languages)
        feature_indices = self.features.get_indexer(hashes.view(np.int64))
        matched_rows = row_indices(offsets)[feature_indices >= 0]
        feature_indices = feature_indices[feature_indices >= 0]
        lengths = self.bounds[feature_indices + 1] - self.bounds[feature_indices]
        entries = concat_ranges(self.bounds[feature_indices], lengths)
        flat_indices = (
            np.repeat(matched_rows, lengths) * num_languages
            + self.entry_languages[entries]
        )
        totals = np.bincount(
            flat_indices, self.entry_gains[entries], num_rows * num_languages
        ).reshape(num_rows, num_languages)
        match_counts = np.bincount(matched_rows, minlength=num_rows)
        return (totals / np.maximum(match_counts, 1)[:, None]).astype(
            np.float32
        ), match_counts > 0


def train_profiles(
    labelled_docs: DataFrame,
    rows_per_language: int = 10_000,
    max_features: int = 200_000,
) -> LanguageProfiles:
    """Train language profiles by counting words and n-grams per ``lang`` over full texts.

    Rows with a null ``lang`` or ``text`` contribute no features. A language with more than
    ``rows_per_language`` rows is downsampled to about that many, using a hash of ``doc_id`` and ``text``.
    A feature is kept if its relative frequency within its language and order is at least
    ``1 / max_features``, which caps the model at ``max_features`` features per language and order.
    """
    labelled_docs = labelled_docs.filter(F.col("lang").isNotNull()).select(
        "doc_id", F.col("lang").cast("string"), "text"
    )
    row_counts = dict(
        labelled_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(row_counts)
    language_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")).cast(
            "int"
        )
        - 1
    )
    row_count = F.get(
        F.lit([row_counts[name] for name in languages]).cast("array<long>"),
        language_index,
    )
    sample = labelled_docs.filter(
        F.pmod(F.xxhash64("doc_id", "text"), row_count) < rows_per_language
    )
    schema = "language int, order int, feature long, n long"
    counts = map_texts(
        sample.select(language_index.alias("language"), sanitize_text()),
        _count_features,
        schema,
    )
    with ScratchDirectory(labelled_docs.sparkSession) as scratch:
        counts = scratch.materialize(
            counts.groupBy("language", "order", "feature").agg(F.sum("n").alias("n"))
        )
        totals = counts.groupBy("language", "order").agg(F.sum("n").alias("total"))
        frequency = F.col("n") / F.col("total")
        # Safe to broadcast: totals has one row per language and order, bounded by the MAX_LANGUAGES check.
        frequent_features = counts.join(
            F.broadcast(totals), ["language", "order"]
        ).filter(frequency * max_features >= 1)
        gain = F.log10(frequency / _UNSEEN_FREQUENCY).cast("float").alias("gain")
        entries = (
            frequent_features.select("feature", "language", gain)
            .toArrow()
            .sort_by("feature")
        )
    features, entry_languages, gains = (column.to_numpy() for column in entries.columns)
    offsets = run_offsets(features)
    return LanguageProfiles(
        languages, pd.Index(features[offsets[:-1]]), offsets, entry_languages, gains
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` between 0 and 1, predicted only from the full ``text``.

    The score is the top language's normalised likelihood times the mean word confidence, so it is low
    for both mixed-language texts and unknown languages. Ties are broken by language name. Null texts and
    texts without letters get ``und`` with score 0, as do all texts if ``profiles`` has no languages.
    All rows are preserved, and existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    prediction = _make_predict_udf(docs.sparkSession, profiles)("text")
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.5,
    languages: list[str] | None = None,
) -> DataFrame:
    """Return the unmodified rows predicted as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all trained languages. If ``profiles`` has none, classification is not
    possible and only texts without letters are dropped.
    """
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = _make_predict_udf(docs.sparkSession, profiles)("text")
    return docs.filter(
        prediction["lang"].isin(languages or profiles.languages)
        & (prediction["score"] >= min_score)
    )


def _make_predict_udf(
    spark: SparkSession, profiles: LanguageProfiles
) -> Callable[[str], Column]:
    broadcast_profiles = spark.sparkContext.broadcast(profiles)
    return make_text_udf(
        spark,
        lambda: partial(_predict, broadcast_profiles.value),
        "struct<lang:string,score:double>",
    )


def _predict(profiles: LanguageProfiles, texts: pa.Array) -> pa.Array:
    labels = pa.array([*profiles.languages, UNDETERMINED])
    label_indices = np.full(len(texts), len(profiles.languages))
    scores = np.zeros(len(texts))
    if profiles.languages:
        words = _tokenize_words(texts)
        gains, confidence = profiles.score_words(words.vocabulary)
        totals = np.column_stack(
            [row_sums(column[words.codes], words.bounds) for column in gains.T.copy()]
        )
        word_counts = np.diff(words.bounds)
        divisor = np.maximum(word_counts, 1)
        # Words are strongly correlated, so damp the log-likelihoods by the square root of the word count.
        odds = 10 ** (
            (totals - totals.max(axis=1, keepdims=True)) / np.sqrt(divisor)[:, None]
        )
        scores = (
            row_sums(confidence[words.codes], words.bounds) / divisor / odds.sum(axis=1)
        )
        label_indices = np.where(word_counts > 0, totals.argmax(axis=1), label_indices)
    return pa.StructArray.from_arrays(
        [labels.take(label_indices), pa.array(scores)], ["lang", "score"]
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            words = _tokenize_words(
                batch["text"].filter(pc.equal(batch["language"], language))
            )
            counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            vocabulary = words.vocabulary.filter(counts > 0)
            counts = counts[counts > 0]
            counts_by_order = {_WORD_FEATURE: (hash_texts(vocabulary), counts)}
            for length in range(1, MAX_NGRAM_LENGTH + 1):
                hashes, offsets = _hash_ngrams(vocabulary, length)
                codes, unique_hashes = pd.factorize(hashes)
                counts_by_order[length] = unique_hashes, np.bincount(
                    codes, counts[row_indices(offsets)]
                ).astype(np.int64)
            for order, (hashes, totals) in counts_by_order.items():
                yield [
                    np.full(len(hashes), language),
                    np.full(len(hashes), order),
                    hashes.view(np.int64),
                    totals,
                ]


def _tokenize_words(texts: pa.Array) -> EncodedWords:
    """Split texts into lowercase runs of letters, keeping combining marks."""
    words = EncodedWords.split(texts)
    lowercased = pc.utf8_lower(words.vocabulary)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(lowercased))
    cleaned = pc.replace_substring_regex(
        lowercased.filter(has_non_alpha), _NON_WORD_PATTERN, " "
    )
    return words.rewritten(pc.replace_with_mask(lowercased, has_non_alpha, cleaned))


def _hash_ngrams(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word's character n-grams into a ragged array, padding both ends with a space if ``length > 1``."""
    if length > 1:
        words = pc.binary_join_element_wise(" ", words.cast("string"), " ", "")
    code_points, offsets = to_code_points(words)
    starts, ngram_offsets = window_starts(offsets, length)
    return (
        window_hashes(mix64(code_points.astype(np.uint64)), length)[starts],
        ngram_offsets,
    )
