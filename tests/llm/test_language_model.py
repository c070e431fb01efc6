"""Test that the sampler draws from the exact seating posterior and the sharded model is a valid distribution."""

import math
import random
import re
from collections import Counter
from functools import cache
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    create_documents_with_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows
from tillhouse.llm.lm_scoring import score_documents
from tillhouse.llm.messages import filter_by_kind, pack_arrays, unpack_arrays
from tillhouse.llm.pitman_yor import train_language_model
from tillhouse.llm.seating import PitmanYorParams, estimate_discount

END_TOKEN = "\n"


def tokens(text: str | None) -> list[str]:
    return [
        word.encode().lower().decode() for word in re.findall(r"[^ \t-\r]+", text or "")
    ] + [END_TOKEN]


def chain_text(seed: int) -> str:
    """Generate text from a Markov chain in which each word strongly depends on the previous one."""
    rng = random.Random(seed)
    word_id = seed % 50
    words = []
    for _ in range(60):
        word_id = (
            (word_id * 7 + rng.choice([1, 2])) % 50
            if rng.random() < 0.9
            else rng.randrange(50)
        )
        words.append(f"w{word_id}")
    return " ".join(words)


TRAINING_TEXTS = [
    *map(chain_text, range(150)),
    *EDGE_CASE_TEXTS,
    "one",
    generate_text(1, 500),
]


@pytest.fixture(scope="module")
def model(spark):
    docs = with_conflicting_columns(
        create_documents(spark, TRAINING_TEXTS), "shard", "kind"
    ).repartition(3)
    return train_language_model(docs, burn_in=1, samples=2, shard_bytes=15_000)


@cache
def stirling(customers: int, tables: int, discount: float) -> float:
    if not 0 < tables <= customers:
        return float(tables == customers)
    existing_table_term = (customers - 1 - discount * tables) * stirling(
        customers - 1, tables, discount
    )
    return stirling(customers - 1, tables - 1, discount) + existing_table_term


def test_gibbs_sweeps_converge_to_seating_posterior():
    params = PitmanYorParams(0.6, 1.5)
    customers = [5, 3]
    parent_probs = [0.7, 0.1]
    posterior = {
        seating: math.prod(
            params.strength + params.discount * table for table in range(sum(seating))
        )
        * math.prod(
            stirling(c, t, params.discount) * p**t
            for c, t, p in zip(customers, seating, parent_probs, strict=True)
        )
        for seating in product(range(1, 6), range(1, 4))
    }
    rng, num_chains = np.random.default_rng(0), 20_000
    tables = np.ones((num_chains, 2))
    for _ in range(8):
        rates = np.outer(params.opening_rates(tables.sum(axis=1), rng), parent_probs)
        tables = params.reseat(
            np.tile(customers, num_chains), rates.ravel(), rng
        ).reshape(num_chains, 2)
    sample_counts = Counter(map(tuple, tables.tolist()))
    for seating, weight in posterior.items():
        assert sample_counts[seating] / num_chains == pytest.approx(
            weight / sum(posterior.values()), abs=0.01
        )


@pytest.mark.parametrize("rate", [10.0, 100.0, 2000.0])
def test_large_count_approximation_matches_exact_sampling(rate):
    params = PitmanYorParams(0.75, 1.0)
    rng = np.random.default_rng(0)
    exact, approximate = (
        params.reseat(np.full(3000, count), np.full(3000, rate), rng)
        for count in (512, 513)
    )
    assert approximate.mean() == pytest.approx(exact.mean(), abs=2)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.15)


def test_packing_round_trip():
    arrays = [
        np.array([1, 2**63, 2**64 - 1], np.uint64),
        np.array([9, 0, 70_000]),
        np.empty(0),
        np.float32([0.5, -2]),
    ]
    for original, unpacked in zip(
        arrays, unpack_arrays(pack_arrays(arrays)), strict=True
    ):
        assert (
            original.dtype == unpacked.dtype and original.tolist() == unpacked.tolist()
        )


def test_token_counts_and_baseline_score_on_edge_cases_and_duplicates(spark, model):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    assert (model.tokens, model.distinct_tokens) == (
        counts.total(),
        len(counts),
    ) and model.shards > 2
    records = [
        *enumerate([*EDGE_CASE_TEXTS, "W1 É w2", generate_text(2, 300_000)], -3),
        (99, "w1"),
        (99, "w1"),
        (None, "w3 new"),
    ]
    scored_df = score_documents(
        with_conflicting_columns(create_documents_with_ids(spark, records)), model
    )
    for row, (doc_id, text) in zip(
        scored_df.orderBy(scored_df.doc_id.asc_nulls_last()).collect(),
        records,
        strict=True,
    ):
        training_counts = [counts[token] for token in tokens(text)]
        base_score = sum(
            math.log10((count + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for count in training_counts
        )
        assert row[:4] == (
            doc_id,
            len(training_counts),
            sum(map(bool, training_counts)),
            pytest.approx(base_score, rel=1e-9),
        )
        assert -math.inf < row.score < 0


def test_held_out_scores_match_with_and_without_common_table(spark, model):
    docs = create_documents(
        spark, [f"{chain_text(seed)} unseen" for seed in range(1000, 1020)]
    )
    scored_rows = sorted(score_documents(docs, model).collect())
    shard_only_rows = sorted(
        score_documents(
            docs, model._replace(weights=filter_by_kind(model.weights, "weights"))
        ).collect()
    )
    assert np.array(shard_only_rows) == pytest.approx(np.array(scored_rows))
    assert sum(row.score for row in scored_rows) > 0.5 * sum(
        row.base_score for row in scored_rows
    )


def test_deterministic_seating_matches_closed_form(spark):
    # Each token is observed once, so every customer has its own table and only one seating is possible.
    training_tokens = [END_TOKEN, *tokens("a b c")]
    model = train_language_model(
        create_documents(spark, ["a b c"]), burn_in=0, samples=1, strength=2
    )
    discount = estimate_discount(4, 0)

    def compute_probability(context: str, word: str) -> float:
        parent_prob = (
            (1 - discount) * (word in training_tokens) + (2 + 4 * discount) / 5
        ) / (2 + 4)
        discounted_count = (1 - discount) * (
            (context, word) in pairwise(training_tokens)
        )
        return (
            (discounted_count + (2 + discount) * parent_prob) / (2 + 1)
            if context in training_tokens
            else parent_prob
        )

    texts = ["a b c", "c b a", "", "x a b y z"]
    expected = [
        sum(
            math.log10(compute_probability(*bigram))
            for bigram in pairwise([END_TOKEN, *tokens(text)])
        )
        for text in texts
    ]
    scored_rows = sorted(
        score_documents(create_documents(spark, texts), model).collect()
    )
    assert [row.score for row in scored_rows] == pytest.approx(expected, rel=1e-5)


def test_empty_tables(spark, model):
    assert rows(score_documents(create_documents(spark, []), model)) == []
    untrained_model = train_language_model(
        create_documents(spark, []), burn_in=0, samples=1
    )
    assert rows(
        score_documents(create_documents(spark, ["two words"]), untrained_model)
    ) == [(0, 3, 0, 0.0, 0.0, 1.0)]


@pytest.mark.parametrize("length", [0, 1, 51, 52, 3000])
def test_packing_preserves_values_and_dtypes_across_lengths(length):
    rng = np.random.default_rng(length)
    keys = rng.integers(0, 2**64, length, np.uint64)
    arrays = [
        np.sort(keys),
        rng.geometric(0.5, length),
        keys,
        rng.random(length, np.float32),
        np.ones(length),
    ]
    arrays.append(keys[:0])
    for original, unpacked in zip(
        arrays, unpack_arrays(pack_arrays(arrays)), strict=True
    ):
        assert (
            unpacked.dtype == original.dtype
            and unpacked.tolist() == original.tolist()
            and unpacked.flags.writeable
        )


def test_single_word_message_has_no_compression_overhead():
    assert (
        len(
            pack_arrays([np.array([2**63], np.uint64), np.array([3])]).partition(
                b"\n"
            )[2]
        )
        == 9
    )
