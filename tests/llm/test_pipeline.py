"""Test that the corpus pipeline applies every stage end to end. All documents and PII are synthetic."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import create_df, rows
from tillhouse.llm import queries

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(99, 30)


def write_data_dir(spark, data_dir, id_text_pairs: list[tuple]) -> str:
    records = [
        (doc_id, text, None if doc_id == 2 else "xx", None, len(text or ""))
        for doc_id, text in id_text_pairs
    ]
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, records),
        "row",
        "spans",
        "lang_pred",
        "token_ids",
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    create_df(spark, "item_id long, text string", [(0, BENCHMARK_ITEM)]).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_records = [
        (1, generate_text(1, 200)),
        (2, generate_text(2, 200)),
        (None, generate_text(3, 50_000)),
    ]
    dropped_records = [
        clean_records[0],
        (5, generate_text(1, 199)),
        (6, None),
        (7, ""),
        (8, "12 34"),
        (9, f"{generate_text(4, 80)} {BENCHMARK_ITEM}"),
    ]
    data_dir = write_data_dir(
        spark,
        tmp_path,
        [
            *clean_records,
            *dropped_records,
            (10, f"{generate_text(5, 80)} a@example.com"),
        ],
    )
    reference = Tokenizer.from_file(queries.get_tokenizer_path(queries.WORD_TOKENIZER))
    expected = {
        doc_id: reference.encode(text).ids
        for doc_id, text in [*clean_records, (10, f"{generate_text(5, 80)} [EMAIL]")]
    }
    result = rows(
        corpus_pipeline.run_pipeline(spark, data_dir).select("doc_id", "token_ids")
    )
    assert len(result) == len(expected) and dict(result) == expected


def test_empty_table(spark, tmp_path):
    assert (
        rows(corpus_pipeline.run_pipeline(spark, write_data_dir(spark, tmp_path, [])))
        == []
    )


@pytest.mark.parametrize(
    ("text", "expected"), [("to a@example.com", ("to [EMAIL]", 10)), (None, (None, 16))]
)
def test_redaction_updates_n_chars(spark, text, expected):
    redacted_df = corpus_pipeline.redact(
        spark, create_df(spark, DOCUMENTS_SCHEMA, [(1, text, "xx", "web", 16)]), ""
    )
    assert rows(redacted_df) == [(1, expected[0], "xx", "web", expected[1])]
