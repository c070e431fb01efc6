"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, PII redaction and tokenization.

Each stage's output is written as Parquet to the shared checkpoint directory and read back by the next
stage, so losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe import encode_documents
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.language_id import filter_by_language, train_profiles
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.pii import fit_span_classifier, redact_personal_data
from tillhouse.llm.queries import (
    WORD_TOKENIZER,
    read_table,
    round_trip_digests,
    get_tokenizer_path,
)
from tillhouse.sources.scratch import ScratchDirectory, materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language profiles on the ``lang`` labels and keep the documents that confidently match one.

    Null texts, texts with no letters and texts that match no trained language are dropped.
    """
    return filter_by_language(docs, train_profiles(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, including re-parameterised variants."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. No documents are dropped."""
    redacted_df = redact_personal_data(docs, fit_span_classifier(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and the decoded text."""
    encoded_df = encode_documents(docs, get_tokenizer_path(WORD_TOKENIZER), decode=True)
    return encoded_df.select("doc_id", *round_trip_digests(), "token_ids")


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("bpe", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the final stage's output is retained."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with ScratchDirectory(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
