"""Test that MinHash signatures estimate weighted Jaccard similarity and clusters match an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    create_documents_with_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, rows, settings
from tillhouse.llm.bag_minhash import hash_shingles, compute_signatures
from tillhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_classes,
)


def count_shingles(text: str | None, shingle_size: int = 5) -> Counter:
    words = [word.decode().lower() for word in (text or "").encode().split()]
    return Counter(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    intersection = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
    return intersection / (left.total() + right.total() - intersection)


def brute_force_clusters(texts: list[str | None]) -> list[tuple]:
    shingle_counts, cluster_ids = [count_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if (
            cluster_ids[a] != cluster_ids[b]
            and weighted_jaccard(shingle_counts[a], shingle_counts[b]) >= 0.8
        ):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return [
        (doc_id, cluster_id, cluster_ids.count(cluster_id))
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ("a " * 3 + "b " * 100, "a " * 7 + "b " * 41 + "c"),
        ("a b c d", "a b c d d d e"),
        ("a", "a a a a a"),
        ("a", "b"),
    ],
)
def test_signature_agreement_estimates_weighted_jaccard(left, right):
    left_signature, right_signature = compute_signatures(
        *hash_shingles(pa.array([left, right]), 1), slots=20_000
    )
    assert (left_signature == right_signature).mean() == pytest.approx(
        weighted_jaccard(count_shingles(left, 1), count_shingles(right, 1)), abs=0.015
    )


def test_signature_is_independent_of_batch():
    texts = [generate_text(1, 3000), "tiny", generate_text(2, 40)]
    batch_signatures = compute_signatures(*hash_shingles(pa.array(texts), 5), slots=125)
    for text, signature in zip(texts, batch_signatures, strict=True):
        assert (
            compute_signatures(*hash_shingles(pa.array([text]), 5), slots=125)[0]
            == signature
        ).all()


def test_clusters_match_brute_force_when_buckets_span_many_tiles(spark):
    base_text = generate_text(1, 150)
    passage = generate_text(2, 100)
    edit_chain = [generate_text(3, 150)]
    for step in range(8):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, step))
    texts = [
        *EDGE_CASE_TEXTS,
        # Most of these are similar to the base text but not to each other, so a pivot alone cannot connect them.
        *(apply_random_edits(base_text, 3 + seed % 3, seed) for seed in range(60)),
        *[base_text] * 3,
        *(f"{passage} {generate_text(seed, seed - 95)}" for seed in range(100, 140)),
        *edit_chain,
        *("the same five words again " * repeats for repeats in (10, 12, 40)),
        generate_text(4, 30_000),
        generate_text(4, 29_000).upper(),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        clusters_df = find_near_duplicate_classes(
            create_documents(spark, texts).repartition(3),
            SimilarityConfig(block_bytes=8000),
        )
    assert sorted(rows(clusters_df)) == brute_force_clusters(texts)


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    a, b, c, d = (generate_text(seed, 100) for seed in range(4))
    records = [(5, a), (5, a), (9, apply_random_edits(a, 1, 0)), (None, a), (5, b)]
    records += [(None, c), (None, c), (None, d), (3, None), (4, "")]
    docs = with_conflicting_columns(
        create_documents_with_ids(spark, records),
        "row",
        "node",
        "digest_high",
        "class_id",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        [(5, a), (5, b), (None, c), (None, d), (3, None)]
    )


def test_empty_table(spark):
    assert rows(find_near_duplicate_classes(create_documents(spark, []))) == []
