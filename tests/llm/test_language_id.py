"""Test language identification by known words, with backoff to shorter n-grams for out-of-vocabulary words."""

import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, rows
from tillhouse.llm import queries
from tillhouse.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_profiles,
)

SYLLABLES_BY_LANGUAGE = {
    "north": "skr old vik ter ham nu",
    "south": "la mia çio bel ter nu",
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def profiles(spark):
    records = [
        (seed, generate_text(seed, 80, SYLLABLES_BY_LANGUAGE[lang], longest=2), lang)
        for seed in range(10)
        for lang in SYLLABLES_BY_LANGUAGE
    ]
    return train_profiles(
        create_df(
            spark, LABELLED_SCHEMA, [*records, (None, None, "north"), (99, "zzz", None)]
        )
    )


def collect_predictions(spark, profiles, texts):
    docs = with_conflicting_columns(create_documents(spark, texts), "lang_pred", "lang")
    return rows(identify_languages(docs, profiles).select("lang_pred", "score"))


def test_known_words_score_by_frequency_and_unknown_words_back_off(spark):
    model = train_profiles(
        create_df(
            spark, LABELLED_SCHEMA, [(1, "abcd abcd abcd ef", "x"), (2, "ef", "y")]
        )
    )
    scores, coverage = model.score_words(
        pa.array(["abcd", "ef", "abcdz", "abz", "zcz", "zzz"])
    )
    assert scores[0] == pytest.approx([7 + math.log10(0.75), 0])
    assert scores[1] == pytest.approx([7 + math.log10(0.25), 7])
    assert coverage == pytest.approx([1, 1, 1, 3 / 5, 1 / 5, 0])
    assert (scores[2:5, 0] > 0).all() and not scores[2:, 1].any()


def test_identifies_language_of_out_of_vocabulary_words(spark, profiles):
    predictions = collect_predictions(
        spark, profiles, ["skroldvikham vikhamoldskr", "MIAÇIOBELLA, bellamiaçio!"]
    )
    assert [lang for lang, _ in predictions] == ["north", "south"]
    assert all(score > 0.9 for _, score in predictions)


def test_edge_case_texts(spark, profiles):
    texts = [
        *EDGE_CASE_TEXTS,
        "\u0301",
        generate_text(50, 400_000, SYLLABLES_BY_LANGUAGE["south"]),
    ]
    predictions = collect_predictions(spark, profiles, texts)
    for text, (lang, score) in zip(texts, predictions, strict=True):
        assert (lang == "und") == (
            not any(character.isalpha() for character in text or "")
        )
        assert 0 <= score <= 1
    assert predictions[-1][0] == "south"


def test_unknown_script_ties_with_zero_score(spark, profiles):
    assert (
        collect_predictions(spark, profiles, ["日本語", "日本語"])
        == [("north", 0.0)] * 2
    )


def test_filter_returns_matching_rows_unchanged(spark, profiles):
    docs = with_conflicting_columns(
        create_documents(spark, ["skr old vik", "la mia bel", "日本語", "123", None]),
        "lang_pred",
    )
    assert rows(filter_by_language(docs, profiles)) == rows(docs)[:2]
    assert (
        rows(filter_by_language(docs, profiles, languages=["south"])) == rows(docs)[1:2]
    )


def test_empty_tables(spark, profiles):
    empty_profiles = train_profiles(create_df(spark, LABELLED_SCHEMA, []))
    assert collect_predictions(spark, empty_profiles, ["word"]) == [("und", 0.0)]
    assert rows(
        filter_by_language(create_documents(spark, ["word", "1", None]), empty_profiles)
    ) == [(0, "word")]
    assert collect_predictions(spark, profiles, []) == []
    assert collect_predictions(spark, profiles, [None]) == [("und", 0.0)]


def test_held_out_accuracy(spark, sample_dir):
    labelled_df = queries.read_table(spark, sample_dir, "documents")
    held_out_df = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labelled_df, "doc_id")
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))
        ).first()[0]
        > 0.95
    )
