"""Tests that token counts from the vectorized merge match SentencePiece exactly."""

import pyarrow as pa
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    create_documents_with_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows
from tillhouse.llm import queries
from tillhouse.llm.token_counts import PieceModel, count_tokens

TOKENIZER_PATH = queries.get_tokenizer_path(queries.PIECE_TOKENIZER)
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_file=TOKENIZER_PATH)
MODEL = PieceModel.load(TOKENIZER_PATH)

pre_tokens = st.builds(
    lambda spaces, word, repeats: " " * spaces + word * repeats,
    st.integers(0, 40),
    st.text("aenrst=-.1é日\n\U0001f9ea", min_size=1, max_size=30),
    st.sampled_from([1, 2, 40]),
)


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(pre_tokens, max_size=20))
def test_short_and_long_pre_tokens(texts):
    counts = MODEL.count_pre_tokens(pa.array([f" {text}" for text in texts], "string"))
    assert counts.to_pylist() == [
        len(REFERENCE_TOKENIZER.encode(text)) for text in texts
    ]


def test_edge_case_texts_and_duplicate_ids(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 400_000),
        generate_text(2, 20_000).replace(" ", ""),
    ]
    records = [*enumerate(texts), (4, "one"), (None, "no id")]
    counts_df = count_tokens(
        with_conflicting_columns(create_documents_with_ids(spark, records), "n_tokens"),
        TOKENIZER_PATH,
    )
    assert rows(counts_df.select("doc_id", "n_bytes", "n_tokens", "key")) == [
        (
            doc_id,
            len((text or "").encode()),
            len(REFERENCE_TOKENIZER.encode(text or "")),
            "clash",
        )
        for doc_id, text in records
    ]


def test_empty_table(spark):
    assert rows(count_tokens(create_documents(spark, []), TOKENIZER_PATH)) == []


def test_job_matches_reference_tokenizer(spark, sample_dir):
    documents = rows(
        queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, len(text.encode()), len(REFERENCE_TOKENIZER.encode(text)))
        for doc_id, text in documents
    ]
    assert sorted(rows(queries.token_counts(spark, sample_dir))) == sorted(
        (*row, row[2] > 4096) for row in expected
    )
