"""Monthly sales forecasts per store.

A single store's monthly sales are too noisy to estimate seasonality. Trend and seasonality are therefore
fitted on the whole chain, and that forecast is allocated to stores by their recent share of sales.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_literal, month_index
from tillhouse.models.periods import HORIZON_MONTHS, is_before_cutoff, is_in_horizon
from tillhouse.sources.scratch import materialize

# Amounts beyond this quantile are clipped for training, so that a data entry error isn't fitted as seasonality.
CLIP_QUANTILE = 0.999
SHARE_HALF_LIFE_MONTHS = 6
BASELINE_MONTHS = 3

# Ridge penalties on the trend and seasonal coefficients, as a fraction of an average month's weight.
_TREND_PENALTY = 0.5
_SEASON_PENALTY = 0.05


def store_forecasts(facts: DataFrame, cutoff: date) -> DataFrame:
    """Forecast each store's sales for the three months from ``cutoff``, alongside actuals and a naive baseline."""
    if cutoff.day != 1:
        raise ValueError(f"the cutoff must be the first day of a month, not {cutoff}")
    horizon_start = date_literal(cutoff)
    clip_threshold = _compute_clip_threshold(facts.filter(is_before_cutoff(cutoff)))
    store_months = materialize(
        facts.filter(is_before_cutoff(cutoff) | is_in_horizon(horizon_start))
        .groupBy(
            "store_id",
            (month_index("order_date") - month_index(horizon_start)).alias("offset"),
        )
        .agg(
            F.count("*").alias("orders"),
            F.sum("sales_amount").alias("sales"),
            F.sum(
                F.greatest(
                    F.least("sales_amount", F.lit(clip_threshold)),
                    F.lit(-clip_threshold),
                )
            ).alias("clipped"),
        )
    )
    offset = F.col("offset")
    chain_history = sorted(
        store_months.filter(offset < 0)
        .groupBy("offset")
        .sum("orders", "clipped")
        .collect()
    )
    latest_offset = chain_history[-1].offset if chain_history else 0
    recent_chain_sales = sum(
        max(sales, 0) * 2 ** ((month - latest_offset) / SHARE_HALF_LIFE_MONTHS)
        for month, _, sales in chain_history
    )

    weighted_sales = F.col("clipped") * F.pow(
        2, (offset - latest_offset) / SHARE_HALF_LIFE_MONTHS
    )
    monthly_actuals = [
        F.sum(F.when(offset == month, F.col("sales")).otherwise(0))
        for month in range(HORIZON_MONTHS)
    ]
    store_totals = store_months.groupBy("store_id").agg(
        F.sum(F.when(offset < 0, weighted_sales)).alias("recent_sales"),
        F.sum(
            F.when(offset.between(-BASELINE_MONTHS, -1), F.col("sales")).otherwise(0)
        ).alias("last_quarter"),
        F.array(*monthly_actuals).alias("outcomes"),
    )
    store_share = F.greatest(
        F.col("recent_sales") / max(recent_chain_sales, 1.0), F.lit(0.0)
    )
    return (
        store_totals.filter(F.isnotnull("recent_sales"))
        .select("*", F.posexplode("outcomes").alias("offset", "actual_sales"))
        .select(
            "store_id",
            F.add_months(horizon_start, offset).alias("month_start"),
            "actual_sales",
            (F.col("last_quarter") / BASELINE_MONTHS).alias("baseline_sales"),
            F.round(
                store_share
                * F.get(F.lit(_forecast_chain_sales(chain_history)), offset),
                2,
            ).alias("forecast_sales"),
        )
    )


def _compute_clip_threshold(history: DataFrame) -> int:
    """Return the power of two above ``CLIP_QUANTILE`` of the amounts, using an exact histogram of at most 33 bins."""
    bit_length = F.ceil(F.log2(F.abs(F.col("sales_amount").cast("bigint")) + 1))
    histogram = sorted(history.groupBy(bit_length).count().collect())
    remaining = CLIP_QUANTILE * sum(count for _, count in histogram)
    for exponent, count in histogram:
        remaining -= count
        if remaining < 1:
            return 2**exponent
    return 0


def _forecast_chain_sales(chain_history: list[Row]) -> list[float]:
    """Regress monthly log sales on trend and month of year, and extrapolate over the horizon.

    ``chain_history`` has one row per past month. Months are weighted by order count, so an isolated old date
    has little influence.
    """
    if not chain_history:
        return [0.0] * HORIZON_MONTHS
    months, orders, sales = np.array(chain_history, dtype=float).T
    weights = orders / np.average(orders, weights=orders)
    mean_offset = np.average(months, weights=weights)

    def build_design_matrix(offsets: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.ones(len(offsets)),
                (offsets - mean_offset) / 12,
                np.eye(12)[offsets.astype(int) % 12],
            ]
        )

    x_train = build_design_matrix(months)
    penalty = np.diag([0.0, _TREND_PENALTY, *[_SEASON_PENALTY] * 12])
    coefficients = np.linalg.solve(
        (x_train.T * weights) @ x_train + penalty,
        (x_train.T * weights) @ np.log1p(np.maximum(sales, 0)),
    )
    return np.maximum(
        np.expm1(build_design_matrix(np.arange(HORIZON_MONTHS)) @ coefficients), 0.0
    ).tolist()
