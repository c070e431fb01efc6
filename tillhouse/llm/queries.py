"""Runnable jobs for the corpus operators. Each takes a SparkSession and a data directory and returns a DataFrame."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe import encode_documents
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.language_id import identify_languages, train_profiles
from tillhouse.llm.lm_scoring import score_documents
from tillhouse.llm.near_duplicates import find_near_duplicate_classes
from tillhouse.llm.neighbours import find_nearest_neighbours
from tillhouse.llm.pii import find_personal_data, fit_span_classifier
from tillhouse.llm.pii_labelers import BASE_KINDS
from tillhouse.llm.pitman_yor import train_language_model
from tillhouse.llm.quality import score_quality, train_quality_model
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.warc import (
    build_page_chunks,
    read_archives,
    build_record_index,
    write_archives,
)
from tillhouse.sources.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(directory, name)


def round_trip_digests() -> list[Column]:
    """Return columns for the length and SHA-256 of ``token_ids``, and the SHA-256 of ``decoded``."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return its token count and digests of both results."""
    docs = read_table(spark, data_dir, "documents")
    encoded_df = encode_documents(
        docs, get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), decode=True
    )
    return encoded_df.select("doc_id", *round_trip_digests())


def warc_round_trip(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write every page to WARC, storing duplicate payloads as revisit records, then read back and index the records."""
    target = target or new_scratch_path(spark, "warc")
    write_archives(
        build_page_chunks(read_table(spark, data_dir, "pages")), target, in_order=True
    )
    return build_record_index(read_archives(spark, target))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's PII: counts and a digest of the base spans, and a list of all spans."""
    docs = read_table(spark, data_dir, "documents")
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(docs, fit_span_classifier(docs)).select(
        "doc_id",
        *[count_spans(kind.name) for kind in BASE_KINDS],
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context window of ``limit`` tokens."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(PIECE_TOKENIZER, tokenizer_dir),
    )
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles trained on 75% of the documents."""
    docs = _with_holdout_flag(read_table(spark, data_dir, "documents"), folds=4, fold=2)
    profiles = train_profiles(docs.filter(~F.col("held_out")))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by the cluster's lowest id."""
    return find_near_duplicate_classes(read_table(spark, data_dir, "documents"))


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Predict each document's probability of being high quality, using a model trained on 80% of the labels."""
    docs = _with_holdout_flag(read_table(spark, data_dir, "documents"), folds=5, fold=0)
    model = train_quality_model(
        docs.filter(~F.col("held_out")), read_table(spark, data_dir, "labels")
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return score_quality(docs, model).select("doc_id", "held_out", "score", predicted)


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours, by inner product, of each embedding whose id is divisible by ``query_every``."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors_df, vectors_df.filter(F.col("vec_id") % query_every == 0), k
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or re-parameterised, and which item."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under a model trained on 90% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(
        _with_holdout_flag(docs, folds=10, fold=0).filter(~F.col("held_out"))
    )
    scored_df = _with_holdout_flag(score_documents(docs, model), folds=10, fold=0)
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def _with_holdout_flag(docs: DataFrame, folds: int, fold: int) -> DataFrame:
    """Flag one fold of the ids as ``held_out``. Null ids belong to no fold: they are scored but excluded from training."""
    return docs.withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % folds == fold
    )
