"""Test that chunked encoding matches the ``tokenizers`` library exactly, regardless of chunk boundaries."""

import hashlib
from collections import Counter
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    create_documents_with_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, rows
from tillhouse.llm import queries
from tillhouse.llm.bpe import decode_documents, encode_documents, merge_chunk_ids
from tillhouse.llm.chunking import Chunks
from tillhouse.llm.codec import Codec

WORD_TOKENIZER_PATH = queries.get_tokenizer_path(queries.WORD_TOKENIZER)
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    *"the 's ' ll É e\u0301 日本 12 ! <|endoftext|> Σ".split(),
]


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def tokenizers(request):
    tokenizer_json = Path(queries.get_tokenizer_path(request.param)).read_text()
    return Codec(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), min_size=20).map("".join) | st.text()
    ),
    st.integers(2, 24),
)
def test_merged_chunk_ids_match_unchunked_encoding(tokenizers, texts, chunk_bytes):
    codec, reference = tokenizers
    chunks = Chunks.of(pa.array(texts, "string"), chunk_bytes)
    merged_ids = merge_chunk_ids(codec, chunks, codec.encode(chunks.texts()))
    assert merged_ids.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(merged_ids).to_pylist() == reference.decode_batch(
        merged_ids.to_pylist(), skip_special_tokens=False
    )


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x17F))
        | st.text("aeinrst'", min_size=300, max_size=400)
    )
)
def test_latin_text_encoding_matches_reference_tokenizer(tokenizers, texts):
    codec, reference = tokenizers
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert codec.encode(pa.array(texts, "string")).to_pylist() == expected


def test_chunk_boundaries_are_independent_of_passage_offset():
    passage = generate_text(1, 2000)
    standalone_chunks = Chunks.of(pa.array([passage]), 128).texts().to_pylist()
    embedded_chunks = (
        Chunks.of(
            pa.array(["other text", f"{generate_text(2, 33)} {passage} end"]), 128
        )
        .texts()
        .to_pylist()
    )
    assert len(standalone_chunks) > 50
    assert set(standalone_chunks[2:-1]) <= set(embedded_chunks)


@pytest.mark.parametrize("filter_bytes", [8, 1 << 20])
def test_encodes_edge_cases_duplicates_and_shared_passages(spark, filter_bytes):
    passage = generate_text(1, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        passage,
        f"{generate_text(2, 9)} {passage} {generate_text(3, 9)}",
        generate_text(4, 60_000),
    ]
    records = [
        *enumerate(texts),
        (None, passage),
        (4, "one"),
        (4, generate_text(5, 50)),
    ]
    docs = with_conflicting_columns(
        create_documents_with_ids(spark, records), "shared", "reused", "token_ids"
    ).repartition(3)
    reference = Tokenizer.from_file(WORD_TOKENIZER_PATH)
    expected = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in records
    ]
    encoded_df = encode_documents(
        docs,
        WORD_TOKENIZER_PATH,
        decode=True,
        chunk_bytes=64,
        filter_bytes=filter_bytes,
    )
    assert Counter(
        (doc_id, tuple(ids), text) for doc_id, ids, text in rows(encoded_df)
    ) == Counter(
        (doc_id, tuple(ids), reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected
    )


def test_texts_with_shared_chunks_are_materialized_once(spark):
    texts = [generate_text(seed, 2000) for seed in range(20)]
    encoded_df = encode_documents(
        create_documents(spark, texts).union(create_documents(spark, texts)),
        WORD_TOKENIZER_PATH,
    )
    paths = [urlsplit(uri).path for uri in encoded_df.inputFiles()]
    text_bytes = 2 * sum(map(len, texts))
    assert (
        text_bytes
        <= sum(pq.read_table(path).nbytes for path in paths)
        < 1.1 * text_bytes
    )


def test_decoding_skips_null_and_invalid_token_ids(spark):
    records = [(1, None), (2, []), (3, [585, None, -1, 49407, 10**6])]
    encoded_df = create_df(spark, "doc_id long, token_ids array<int>", records)
    assert rows(decode_documents(encoded_df, WORD_TOKENIZER_PATH)) == [
        (1, ""),
        (2, ""),
        (3, "it</w> <|endoftext|>"),
    ]


def test_empty_table(spark):
    assert (
        rows(encode_documents(create_documents(spark, []), WORD_TOKENIZER_PATH)) == []
    )


def test_job_digests_match_reference_tokenizer(spark, sample_dir):
    reference = Tokenizer.from_file(WORD_TOKENIZER_PATH)

    def compute_digests(text):
        ids = reference.encode(text, add_special_tokens=False).ids
        results = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(
            hashlib.sha256(result.encode()).hexdigest() for result in results
        )

    records = rows(
        queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    assert sorted(rows(queries.bpe_round_trip(spark, sample_dir))) == sorted(
        (doc_id, *compute_digests(text)) for doc_id, text in records
    )
