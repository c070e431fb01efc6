"""Probability that each customer buys again in the next quarter.

Training data comes from two point-in-time snapshots whose following quarter is already known: a year before
the cutoff, which has the same season, and a quarter before it, which is the most recent. A logistic
regression is trained on both snapshots and scores the snapshot at the cutoff.

A snapshot is used for training only if it has at least a quarter of history. If neither does, the prediction
falls back to a gamma-Poisson model, which needs no labels.
"""

from datetime import date

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_literal
from tillhouse.models.periods import HORIZON_MONTHS, is_before_cutoff, is_in_horizon
from tillhouse.sources.scratch import materialize

# Snapshot dates, in months before the cutoff. The last snapshot is the one that is scored.
SNAPSHOT_OFFSET_MONTHS = (12, HORIZON_MONTHS, 0)
# Lookback windows, in days before each snapshot, for the additional order count features.
LOOKBACK_DAYS = (30, 90, 180, 365)

_HORIZON_DAYS = 92
# Order counts are capped at this value in the fit, so that a shared walk-in account cannot skew it.
_REGULAR_CUSTOMER_ORDERS = 8


def predict_repeat_purchases(facts: DataFrame, cutoff: date) -> DataFrame:
    """Predict each existing customer's ``probability`` of buying in the quarter from ``cutoff``, with the actual outcome."""
    snapshots = materialize(_build_customer_snapshots(facts, cutoff)).withColumn(
        "features", _build_feature_vector()
    )
    history_days = dict(snapshots.groupBy("months_back").max("tenure_days").collect())
    train_offsets = [
        offset
        for offset, days in history_days.items()
        if offset > 0 and days >= _HORIZON_DAYS
    ]
    train_df = snapshots.filter(F.col("months_back").isin(train_offsets))
    scoring_df = snapshots.filter(F.col("months_back") == 0)
    example_count, positive_count = train_df.agg(
        F.count("*"), F.count_if("bought_again")
    ).first()
    if 0 < positive_count < example_count:
        estimator = LogisticRegression(regParam=0.001, tol=1e-4)
        scoring_df = estimator.fit(
            train_df.withColumn("label", F.col("bought_again").cast("double"))
        ).transform(scoring_df)
        probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    else:
        probability = F.round(
            _probability_from_order_rate(scoring_df, history_days.get(0, 1)), 6
        )
    return scoring_df.select(
        "customer_id", "recency_days", "bought_again", probability.alias("probability")
    )


def _probability_from_order_rate(customers: DataFrame, history_days: int) -> Column:
    """Estimate the probability of an order within the horizon, assuming constant, gamma-distributed order rates.

    The distribution is fitted to the histogram of orders per customer, and is zero-truncated because customers
    with no orders are unobserved. A customer's order count is decayed by the time since their last order.
    """
    histogram = (
        customers.groupBy(F.least("orders", F.lit(_REGULAR_CUSTOMER_ORDERS)))
        .count()
        .collect()
    )
    observed = np.zeros(_REGULAR_CUSTOMER_ORDERS + 1)
    for order_count, customer_count in histogram:
        observed[order_count] = customer_count
    shapes, scales = np.reshape(
        np.meshgrid(np.geomspace(0.02, 20, 60), np.geomspace(0.02, 50, 60)), (2, -1, 1)
    )
    steps = np.arange(_REGULAR_CUSTOMER_ORDERS - 1)
    p_zero = (1 + scales) ** -shapes
    truncated_pmf = (
        p_zero
        * np.cumprod((shapes + steps) / (steps + 1) * scales / (1 + scales), axis=1)
        / (1 - p_zero)
    )
    bin_probs = np.column_stack(
        [truncated_pmf, np.maximum(1 - truncated_pmf.sum(axis=1), 1e-12)]
    )
    best_index = (
        np.log(bin_probs) @ observed[1:]
        - (np.log(shapes) ** 2 + np.log(scales) ** 2).ravel() / 2
    ).argmax()
    shape = float(shapes[best_index, 0])
    exposure = history_days * (1 + 1 / float(scales[best_index, 0]))
    order_count = F.col("orders") * F.exp(-F.col("recency_days") / 365)
    return 1 - F.pow(exposure / (exposure + _HORIZON_DAYS), shape + order_count)


def _build_customer_snapshots(facts: DataFrame, cutoff: date) -> DataFrame:
    """Build point-in-time features per snapshot and customer, labeled by whether they bought in the next quarter."""
    snapshot_date = F.add_months(date_literal(cutoff), -F.col("months_back"))
    order_age_days = F.when(
        F.col("order_date") < F.col("view_date"), F.datediff("view_date", "order_date")
    )
    return (
        facts.filter(is_before_cutoff(cutoff) | is_in_horizon(date_literal(cutoff)))
        .withColumn("months_back", F.explode(F.lit(list(SNAPSHOT_OFFSET_MONTHS))))
        .withColumn("view_date", snapshot_date)
        .groupBy("months_back", "customer_id")
        .agg(
            F.min(order_age_days).alias("recency_days"),
            F.max(order_age_days).alias("tenure_days"),
            F.count(order_age_days).alias("orders"),
            *[
                F.count_if(order_age_days <= days).alias(f"orders_{days}")
                for days in LOOKBACK_DAYS
            ],
            F.max(is_in_horizon(F.col("view_date"))).alias("bought_again"),
        )
        .filter(F.col("orders") > 0)
    )


def _build_feature_vector() -> Column:
    count_cols = [
        "recency_days",
        "tenure_days",
        "orders",
        *[f"orders_{days}" for days in LOOKBACK_DAYS],
    ]
    # Expected number of orders since the customer's last one, at their average order rate.
    missed_orders = F.col("orders") * F.col("recency_days") / F.col("tenure_days")
    is_same_season = (F.col("months_back") % 12 == 0).cast("double")
    return array_to_vector(
        F.array(*map(F.log1p, count_cols), F.log1p(missed_orders), is_same_season)
    )
