"""A hierarchical Pitman-Yor language model (Teh, 2006), trained on every word of a corpus.

The code uses Chinese restaurant process terminology. Each context word has a restaurant whose customers
are the words that follow it. Each of its tables adds one customer to the shared parent restaurant, whose
own tables draw from a uniform distribution over the vocabulary plus one unknown word.

Pair shards store the seating of the context restaurants. Word shards store per-context totals and the
parent's seating. In each Gibbs sweep, pair shards resample their seating and send table counts, then word
shards resample the parent and respond with new rates. No executor needs to hold an entire restaurant.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.messages import (
    MESSAGE_SCHEMA,
    MessagesByKind,
    Message,
    emit_partial_sums,
    by_shard,
    deliver,
    filter_by_kind,
    write_messages,
    messages_to_columns,
    collect_totals,
)
from tillhouse.llm.seating import PitmanYorParams, estimate_discount
from tillhouse.llm.tasks import map_texts, releasing_shuffles, sanitize_text
from tillhouse.llm.word_pairs import PairCounts, Tokens
from tillhouse.operators.totals import union_all
from tillhouse.sources.scratch import ScratchDirectory, new_scratch_path

BLOCK_BYTES = 6 << 20
# A word or pair is common if its relative frequency is at least 1 / MAX_COMMON_KEYS, so there are at most this many of each.
MAX_COMMON_KEYS = 1 << 18
_PAIR_SHARD, _WORD_SHARD, _WHOLE = range(3)


class LanguageModel(NamedTuple):
    """A text's log10 probability is ``unknown_weight`` per token, plus the weights of its known words and pairs.

    ``weights`` holds per-shard messages of (sorted keys, weights, word counts). Messages of kind ``weights``
    cover all keys, and messages of kind ``common`` duplicate the most frequent ones.
    """

    weights: DataFrame
    shards: int
    unknown_weight: float
    tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame,
    burn_in: int = 2,
    samples: int = 3,
    strength: float = 10.0,
    shard_bytes: int = 8 << 20,
) -> LanguageModel:
    """Train on the full ``text`` of every row, including duplicates. A null or empty text is one end token.

    Runs ``burn_in`` Gibbs sweeps followed by ``samples`` sweeps, and averages each restaurant's predictive
    probabilities over the latter. Discounts are estimated from the counts. There is one shard per
    ``shard_bytes`` of text. RNGs are seeded by sweep and shard, so task retries and reruns produce the
    same model. A model trained on empty input assigns probability 1 to every text.
    """
    if samples < 1 or strength <= 0:
        raise ValueError("samples and strength must be positive")
    spark = docs.sparkSession
    texts_df = docs.select(sanitize_text())
    shards = math.ceil(
        (texts_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1) / shard_bytes
    )

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            sharded_pairs = PairCounts.of(Tokens.of(batch["text"])).by_shard(shards)
            yield messages_to_columns(
                Message("pairs", shard, arrays=pairs) for shard, pairs in sharded_pairs
            )

    with releasing_shuffles(spark), ExitStack() as stack:
        latest_dirs: dict[str, ScratchDirectory] = {}

        def run_step(name: str, handler, *message_dfs: DataFrame) -> DataFrame:
            """Run a step, materialize its output, and delete the previous output with the same name."""
            scratch = stack.enter_context(ScratchDirectory(spark))
            output_df = write_messages(
                deliver(union_all(message_dfs), handler), f"{scratch.uri}/{name}"
            )
            if name in latest_dirs:
                latest_dirs[name].close()
            latest_dirs[name] = scratch
            return output_df

        pair_counts_df = map_texts(texts_df, count_pairs, MESSAGE_SCHEMA, BLOCK_BYTES)
        pairs_df = initial_df = run_step(
            "opened", partial(_init_pair_shard, shards), pair_counts_df
        )
        context_params = PitmanYorParams(
            estimate_discount(*(collect_totals(initial_df) or (0, 0))), strength
        )
        sweep = _GibbsSweep(
            0, burn_in, shards, context_params, context_params, _GlobalStats()
        )
        words_df = run_step(
            "words", sweep.open_parent, filter_by_kind(initial_df, "census", "tables")
        )
        stats = _GlobalStats(*collect_totals(words_df))
        parent_params = PitmanYorParams(
            estimate_discount(stats.seen_once, stats.seen_twice), strength
        )
        for iteration in range(1, burn_in + samples + 1):
            sweep = _GibbsSweep(
                iteration, burn_in, shards, context_params, parent_params, stats
            )
            pairs_df = run_step(
                "pairs",
                sweep.reseat_contexts,
                filter_by_kind(pairs_df, "seating"),
                filter_by_kind(words_df, "rates"),
            )
            words_df = run_step(
                "words",
                sweep.reseat_parent,
                filter_by_kind(words_df, "words"),
                filter_by_kind(pairs_df, "tables"),
            )
            stats = _GlobalStats(*collect_totals(words_df))

        sweep = sweep._replace(number=sweep.number + 1, before=stats)
        words_df = run_step(
            "words",
            sweep.weigh_words,
            filter_by_kind(words_df, "words"),
            filter_by_kind(initial_df, "census"),
        )
        state_dfs = [
            filter_by_kind(initial_df, "singles"),
            filter_by_kind(pairs_df, "seating"),
            words_df,
        ]
        weights_df = write_messages(
            deliver(union_all(state_dfs), sweep.weigh_pairs),
            new_scratch_path(spark, "language-model"),
        )
        unknown_weight = math.log10(collect_totals(words_df)[0]) if stats.words else 0.0
    return LanguageModel(
        weights_df, shards, unknown_weight, int(stats.tokens), int(stats.words)
    )


class _GlobalStats(NamedTuple):
    """Totals across all word shards. All fields after the first two describe the parent restaurant."""

    tokens: float = 0
    words: float = 0
    customers: float = 0
    tables: float = 0
    drawn_mass: float = 0
    seen_once: float = 0
    seen_twice: float = 0


class _WordShard(NamedTuple):
    """Word shard state. ``single_*`` count singleton pairs, which always have one table; ``*_sums`` accumulate samples."""

    keys: np.ndarray
    counts: np.ndarray
    single_tables: np.ndarray
    single_customers: np.ndarray
    context_tables: np.ndarray
    parent_customers: np.ndarray
    parent_tables: np.ndarray
    context_table_sums: np.ndarray
    seated_probability_sums: np.ndarray
    unknown_probability_sum: np.ndarray


def _route_to_word_shards(
    kind: str, sender: int, shards: int, words: np.ndarray, *values: np.ndarray
) -> Iterator[Message]:
    for shard, selection in by_shard(words, shards):
        yield Message(
            kind,
            shard,
            sender,
            [words[selection], *(array[selection] for array in values)],
        )


def _concat_responses(responses: list[Message], num_arrays: int) -> list[np.ndarray]:
    """Concatenate the word shards' responses. The result is in the same order as the requested words."""
    return [
        np.concatenate([np.empty(0), *(response.arrays[i] for response in responses)])
        for i in range(num_arrays)
    ]


def _init_pair_shard(
    shards: int, shard: int, mail: MessagesByKind
) -> Iterator[Message]:
    """Merge a pair shard's counts and initialise its seating. Only repeated pairs are ever resampled."""
    pairs = PairCounts.merged(
        [PairCounts(*message.arrays) for message in mail.pop("pairs")]
    )
    is_singleton = pairs.counts == 1
    repeated = pairs.subset(~is_singleton)
    tables = np.ceil(repeated.counts**0.75).astype(np.int64)
    yield Message("singles", shard, arrays=pairs.subset(is_singleton))
    yield Message("seating", shard, arrays=[*repeated, np.zeros_like(tables)])
    word_stats = pairs.word_sums(pairs.counts)[0], *pairs.word_sums(is_singleton)
    yield from _route_to_word_shards("census", shard, shards, pairs.words, *word_stats)
    yield from _route_to_word_shards(
        "tables", shard, shards, repeated.words, *repeated.word_sums(tables)
    )
    yield from emit_partial_sums([is_singleton.sum(), (pairs.counts == 2).sum()])


class _GibbsSweep(NamedTuple):
    """Per-shard message handlers for one Gibbs sweep. ``before`` holds the previous sweep's global totals."""

    number: int
    burn_in: int
    shards: int
    contexts: PitmanYorParams
    parent: PitmanYorParams
    before: _GlobalStats

    def open_parent(self, shard: int, mail: MessagesByKind) -> Iterator[Message]:
        requested_keys, *partial_stats = map(
            np.concatenate,
            zip(*(message.arrays for message in mail["census"]), strict=True),
        )
        keys, inverse = np.unique(requested_keys, return_inverse=True)
        word_stats = [
            np.bincount(inverse, values).astype(np.int64) for values in partial_stats
        ]
        zeros = np.zeros(len(keys), np.int64)
        state = _WordShard(
            keys,
            *word_stats,
            zeros,
            zeros,
            zeros + 1,
            zeros,
            np.zeros(len(keys), np.float32),
            np.zeros(1),
        )
        return self._answer(
            shard,
            self._with_reported_tables(state, mail),
            mail,
            self._random(_WORD_SHARD, shard),
        )

    def reseat_contexts(self, shard: int, mail: MessagesByKind) -> Iterator[Message]:
        *pairs, table_sums = mail["seating"][0].arrays
        pairs, (rates, masses) = PairCounts(*pairs), _concat_responses(mail["rates"], 2)
        # The parent distribution is a Dirichlet sample over its existing dishes and the mass reserved for new tables.
        new_table_mass = self._random(_WHOLE, 0).gamma(
            self.parent.strength + self.parent.discount * self.before.tables
        )
        parent_probs = (masses + new_table_mass / (self.before.words + 1)) / (
            self.before.drawn_mass + new_table_mass
        )
        rng = self._random(_PAIR_SHARD, shard)
        tables = self.contexts.reseat(
            pairs.counts, rates[pairs.contexts] * parent_probs[pairs.dishes], rng
        )
        yield Message(
            "seating",
            shard,
            arrays=[*pairs, table_sums + tables * (self.number > self.burn_in)],
        )
        yield from _route_to_word_shards(
            "tables", shard, self.shards, pairs.words, *pairs.word_sums(tables)
        )

    def reseat_parent(self, shard: int, mail: MessagesByKind) -> Iterator[Message]:
        state = self._with_reported_tables(self._with_last_sample(mail), mail)
        rate = self.parent.opening_rates(
            self.before.tables, self._random(_WHOLE, 1)
        ) / (self.before.words + 1)
        rng = self._random(_WORD_SHARD, shard)
        tables = self.parent.reseat(
            state.parent_customers, np.full(len(state.keys), rate), rng
        )
        return self._answer(shard, state._replace(parent_tables=tables), mail, rng)

    def weigh_words(self, shard: int, mail: MessagesByKind) -> Iterator[Message]:
        """Average the samples into word weights. Each token is both a target and a context, so one weight covers both."""
        state = self._with_last_sample(mail)
        samples = self.number - 1 - self.burn_in
        unknown_prob = state.unknown_probability_sum[0] / samples
        probs = state.seated_probability_sums / samples + unknown_prob
        backoffs = self.contexts.backoff(
            state.counts, state.context_table_sums / samples
        )
        backoff_masses = backoffs * (self.contexts.strength + state.counts)
        for request in mail["census"]:
            indices = np.searchsorted(state.keys, request.arrays[0])
            response = [
                values[indices].astype(np.float32) for values in (backoff_masses, probs)
            ]
            yield Message("means", request.sender, shard, response)
        weights = np.log10(backoffs * probs / unknown_prob).astype(np.float32)
        yield Message("word_weights", shard, arrays=[state.keys, weights, state.counts])
        yield from emit_partial_sums(
            [unknown_prob * len(state.keys) / self.before.words]
        )

    def weigh_pairs(self, shard: int, mail: MessagesByKind) -> Iterator[Message]:
        """Compute each pair's weight: the log10 ratio of its full probability to its backoff-only probability."""
        chunks = [
            (*message.arrays, message.arrays[2]) for message in mail["word_weights"]
        ]
        for seating, singletons in zip(mail["seating"], mail["singles"], strict=True):
            repeated = PairCounts(*seating.arrays[:-1])
            singletons = PairCounts(*singletons.arrays)
            all_words = np.sort(np.append(repeated.words, singletons.words))
            all_words = all_words[np.append(True, all_words[1:] != all_words[:-1])]
            backoff_masses, probs = _concat_responses(mail["means"], 2)
            for pairs, tables in (
                (repeated, seating.arrays[-1] / (self.number - 1 - self.burn_in)),
                (singletons, 1),
            ):
                indices = np.searchsorted(all_words, pairs.words)
                parent_mass = (
                    backoff_masses[indices][pairs.contexts]
                    * probs[indices][pairs.dishes]
                )
                weights = np.log10(
                    1 + (pairs.counts - self.contexts.discount * tables) / parent_mass
                )
                chunks.append(
                    (
                        pairs.keys(),
                        weights.astype(np.float32),
                        np.zeros_like(pairs.counts),
                        pairs.counts,
                    )
                )
        *columns, frequencies = map(np.concatenate, zip(*chunks, strict=True))
        order = np.argsort(columns[0])
        yield Message("weights", shard, arrays=[column[order] for column in columns])
        common_indices = order[
            frequencies[order] * MAX_COMMON_KEYS >= self.before.tokens
        ]
        yield Message(
            "common", shard, arrays=[column[common_indices] for column in columns]
        )

    def _with_last_sample(self, mail: MessagesByKind) -> _WordShard:
        """Return the word shard with the previous sweep's sample added to its sums, now that its totals are known."""
        state = _WordShard(*mail["words"][0].arrays)
        if self.number - 1 <= self.burn_in:
            return state
        seated_probs = (
            state.parent_customers - self.parent.discount * state.parent_tables
        )
        seated_probs = (
            seated_probs / (self.parent.strength + self.before.customers)
        ).astype(np.float32)
        unknown_prob = self.parent.backoff(
            self.before.customers, self.before.tables
        ) / (self.before.words + 1)
        return state._replace(
            context_table_sums=state.context_table_sums + state.context_tables,
            seated_probability_sums=state.seated_probability_sums + seated_probs,
            unknown_probability_sum=state.unknown_probability_sum + unknown_prob,
        )

    @staticmethod
    def _with_reported_tables(state: _WordShard, mail: MessagesByKind) -> _WordShard:
        context_tables = state.single_tables.copy()
        parent_customers = state.single_customers.copy()
        for keys, tables_by_context, tables_by_dish in (
            message.arrays for message in mail["tables"]
        ):
            indices = np.searchsorted(state.keys, keys)
            context_tables[indices] += tables_by_context
            parent_customers[indices] += tables_by_dish
        return state._replace(
            context_tables=context_tables, parent_customers=parent_customers
        )

    def _answer(
        self,
        shard: int,
        state: _WordShard,
        mail: MessagesByKind,
        rng: np.random.Generator,
    ) -> Iterator[Message]:
        """Sample each context's new-table rate and each word's parent mass, and send them to the requesting shards."""
        rates = self.contexts.opening_rates(state.context_tables, rng).astype(
            np.float32
        )
        masses = rng.gamma(
            state.parent_customers - self.parent.discount * state.parent_tables
        )
        for request in mail["tables"]:
            indices = np.searchsorted(state.keys, request.arrays[0])
            yield Message(
                "rates",
                request.sender,
                shard,
                [rates[indices], masses[indices].astype(np.float32)],
            )
        yield Message("words", shard, arrays=state)
        customers = state.parent_customers
        # Round the mass so that its floating-point total doesn't depend on Spark's aggregation order.
        sums = (
            state.counts.sum(),
            len(state.keys),
            customers.sum(),
            state.parent_tables.sum(),
        )
        yield from emit_partial_sums(
            [
                *sums,
                round(masses.sum() * 256) / 256,
                (customers == 1).sum(),
                (customers == 2).sum(),
            ]
        )

    def _random(self, scope: int, stream_id: int) -> np.random.Generator:
        return np.random.default_rng([self.number, scope, stream_id])
