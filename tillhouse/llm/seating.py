"""Gibbs sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

With discount ``d`` and strength ``s``, the weight of a seating arrangement with ``T`` tables includes the
factor ``d^T Gamma(s/d + T)``, which couples all dishes. Writing that Gamma function as an integral introduces
one auxiliary variable per restaurant. Conditioned on it, the dishes are independent, so they can be resampled
in parallel across tasks: ``c`` customers occupy ``t`` tables with probability proportional to
``S(c, t) x^t``. Here ``S`` is the generalised Stirling number, which sums over seating arrangements, and ``x``
is the restaurant's table-opening rate times the dish's probability under the parent distribution.
"""

from functools import lru_cache
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    batch_slices,
)

_MAX_TABULATED_COUNT = 512
_CELLS_PER_SLICE = 1 << 19
_BISECTION_STEPS = 60


class PitmanYorParams(NamedTuple):
    """Hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def opening_rates(
        self, table_counts: np.ndarray | float, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each restaurant's auxiliary variable given its table count."""
        return self.discount * rng.gamma(self.strength / self.discount + table_counts)

    def backoff(
        self, customer_counts: np.ndarray | float, table_counts: np.ndarray | float
    ) -> np.ndarray:
        """Return the probability that the next customer opens a table, backing off to the parent distribution."""
        return (self.strength + self.discount * table_counts) / (
            self.strength + customer_counts
        )

    def reseat(
        self, customer_counts: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count: exactly for up to 512 customers, by normal approximation above that."""
        table_counts = np.empty(len(customer_counts), np.int64)
        rates = np.maximum(rates, 1e-30, dtype=np.float64)
        small_idx = np.flatnonzero(customer_counts <= _MAX_TABULATED_COUNT)
        for batch in batch_slices(customer_counts[small_idx], _CELLS_PER_SLICE):
            table_counts[small_idx[batch]] = _sample_tables_exact(
                customer_counts[small_idx[batch]],
                rates[small_idx[batch]],
                self.discount,
                rng,
            )
        is_large = customer_counts > _MAX_TABULATED_COUNT
        table_counts[is_large] = _sample_tables_asymptotic(
            customer_counts[is_large], rates[is_large], self.discount, rng
        )
        return table_counts


def estimate_discount(num_singletons: float, num_doubletons: float) -> float:
    """Return the leave-one-out estimate of Ney, Essen and Kneser (1994), clipped away from 0 and 1."""
    return float(
        np.clip(
            (num_singletons + 1) / (num_singletons + 2 * num_doubletons + 2), 0.1, 0.95
        )
    )


@lru_cache(maxsize=4)
def _log_stirling(discount: float) -> np.ndarray:
    """Tabulate ``log S(c, t)`` at index ``[c, t]``.

    A new customer either opens a table or joins one, so S(c, t) = S(c-1, t-1) + (c-1-dt) S(c-1, t).
    """
    log_s = np.full((_MAX_TABULATED_COUNT + 1, _MAX_TABULATED_COUNT + 1), -np.inf)
    log_s[1, 1] = 0
    for count in range(1, _MAX_TABULATED_COUNT):
        join_term = log_s[count, 1 : count + 1] + np.log(
            count - discount * np.arange(1, count + 1)
        )
        log_s[count + 1, 1 : count + 2] = np.logaddexp(
            log_s[count, : count + 1], np.append(join_term, -np.inf)
        )
    return log_s


def _sample_tables_exact(
    customer_counts: np.ndarray,
    rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    offsets = lengths_to_offsets(customer_counts)
    candidates = concat_ranges(1, customer_counts)
    log_weights = _log_stirling(discount)[
        np.repeat(customer_counts, customer_counts), candidates
    ]
    log_weights += candidates * np.repeat(np.log(rates), customer_counts)
    log_weights -= np.repeat(
        np.maximum.reduceat(log_weights, offsets[:-1]), customer_counts
    )
    cum_weights = np.append(0, np.cumsum(np.exp(log_weights)))
    samples = rng.uniform(cum_weights[offsets[:-1]], cum_weights[offsets[1:]])
    return np.maximum(
        row_sums(cum_weights[:-1] <= np.repeat(samples, customer_counts), offsets), 1
    )


def _sample_tables_asymptotic(
    customer_counts: np.ndarray,
    rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts from a normal approximation.

    The mean and variance come from the saddle point ``z = 1 - y`` of exp(x (1 - (1 - z)^d) / d) / z^c.
    """
    low = np.full(len(customer_counts), -700.0)
    high = np.zeros(len(customer_counts))
    for _ in range(_BISECTION_STEPS):
        log_y = (low + high) / 2
        exceeds_count = np.log(rates * -np.expm1(log_y)) + (
            discount - 1
        ) * log_y > np.log(customer_counts)
        low = np.where(exceeds_count, log_y, low)
        high = np.where(exceeds_count, high, log_y)
    y = np.exp(low)
    mean = rates * (1 - y**discount) / discount
    variance = np.maximum(
        mean - customer_counts * y / (y + (1 - discount) * (1 - y)), 0
    )
    return np.clip(np.rint(rng.normal(mean, np.sqrt(variance))), 1, customer_counts)
