"""Test that models beat simple baselines on a holdout quarter, avoid data leakage, and handle edge cases."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, create_df, rows
from tillhouse.models.duplicates import resolve_customer_identities
from tillhouse.models.forecast import store_forecasts
from tillhouse.models.periods import is_before_cutoff
from tillhouse.models.recommendations import recommendations
from tillhouse.models.repeat_purchase import predict_repeat_purchases
from tillhouse.models.segments import RFM_COLUMNS, customer_segments
from tillhouse.schemas import CUSTOMER_DIM, FACTS
from tillhouse.warehouse.tables import read_table

CUTOFF = date(2019, 10, 1)


@pytest.fixture(scope="module")
def facts(spark, sample_dir):
    return read_table(spark, sample_dir, FACTS)


@pytest.fixture(scope="module")
def history(facts):
    return facts.filter("order_date < '2019-10-01'").toArrow().to_pandas()


@pytest.fixture(scope="module")
def held_out(facts):
    return (
        facts.filter("order_date BETWEEN '2019-10-01' AND '2019-12-31'")
        .toArrow()
        .to_pandas()
    )


@pytest.fixture(scope="module")
def blind_facts(facts):
    """Return only the pre-cutoff facts, repartitioned to expose data leakage or dependence on row order."""
    return facts.filter(is_before_cutoff(CUTOFF)).repartition(5, "sales_amount")


def create_facts(spark, purchases):
    """Create a facts DataFrame from (date, customer ID, product ID, amount) tuples."""
    records = [
        (order_id, order_date, product_id, customer_id, 1, 1, amount)
        for order_id, (order_date, customer_id, product_id, amount) in enumerate(
            purchases
        )
    ]
    return create_df(spark, FACTS, records)


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_forecast_beats_baseline_without_leakage(facts, blind_facts, history, held_out):
    result_df = store_forecasts(facts, CUTOFF)
    pdf = result_df.toArrow().to_pandas()
    assert len(pdf) == 3 * history.store_id.nunique()
    assert (
        pdf.actual_sales.sum()
        == held_out[held_out.store_id.isin(history.store_id)].sales_amount.sum()
    )
    last_quarter = history[history.order_date >= date(2019, 7, 1)]
    assert pdf.baseline_sales.sum() == pytest.approx(last_quarter.sales_amount.sum())
    assert pdf.forecast_sales.sum() == pytest.approx(pdf.actual_sales.sum(), rel=0.25)
    squared_errors = (
        pdf[["forecast_sales", "baseline_sales"]]
        .sub(pdf.actual_sales, axis=0)
        .pow(2)
        .sum()
    )
    assert squared_errors.forecast_sales < squared_errors.baseline_sales
    train_only_df = store_forecasts(blind_facts, CUTOFF)
    assert to_multiset(train_only_df.drop("actual_sales")) == to_multiset(
        result_df.drop("actual_sales")
    )


@pytest.mark.parametrize("amounts", [(-5, -7), (0, 0), (1, 2_000_000_000)])
def test_forecast_is_finite_and_non_negative_for_extreme_history(spark, amounts):
    purchases = [
        (date(1000, month, 1), 1, 1, amount)
        for month, amount in zip((1, 12), amounts, strict=True)
    ]
    forecasts = [
        row[-1] for row in rows(store_forecasts(create_facts(spark, purchases), CUTOFF))
    ]
    assert len(forecasts) == 3 and all(0 <= forecast < 1e12 for forecast in forecasts)


def test_segments_are_compact_and_non_empty(facts):
    pdf = customer_segments(facts, 2019, 5).toArrow().to_pandas()
    assert pdf.order_count.sum() == facts.filter(F.year("order_date") == 2019).count()
    log_features = np.log1p(pdf[list(RFM_COLUMNS)].clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(pdf.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert (
        squared_distances[pdf.index, pdf.segment].sum()
        <= 0.4 * (scaled_features**2).to_numpy().sum()
    )


def test_identical_customers_share_a_segment(spark):
    facts_df = create_facts(
        spark, [(date(2019, 12, 30), customer_id, 1, -3) for customer_id in range(3)]
    )
    assert {row[1:] for row in rows(customer_segments(facts_df, 2019, 5))} == {
        (1, 1, -3, 0)
    }
    assert customer_segments(facts_df, 2018, 5).isEmpty()


def test_repeat_purchase_beats_baseline_without_leakage(
    facts, blind_facts, history, held_out
):
    result_df = predict_repeat_purchases(facts, CUTOFF)
    pdf = result_df.toArrow().to_pandas().set_index("customer_id").sort_index()
    last_order_dates = history.groupby("customer_id").order_date.max()
    assert pdf.recency_days.to_dict() == {
        customer_id: (CUTOFF - day).days
        for customer_id, day in last_order_dates.items()
    }
    labels = pdf.bought_again
    assert labels.tolist() == pdf.index.isin(held_out.customer_id).tolist()
    assert roc_auc(pdf.probability, labels) > roc_auc(-pdf.recency_days, labels)
    assert ((pdf.probability - labels) ** 2).mean() < labels.var(ddof=0)
    train_only_df = predict_repeat_purchases(blind_facts, CUTOFF)
    assert to_multiset(train_only_df.drop("bought_again")) == to_multiset(
        result_df.drop("bought_again")
    )


def test_repeat_purchase_beats_baseline_with_three_months_of_history(facts):
    pdf = (
        predict_repeat_purchases(facts.filter("order_date >= '2019-07-01'"), CUTOFF)
        .toArrow()
        .to_pandas()
    )
    labels = pdf.bought_again
    assert roc_auc(pdf.probability, labels) > roc_auc(-pdf.recency_days, labels)
    assert ((pdf.probability - labels) ** 2).mean() < labels.var(ddof=0)


def test_repeat_purchase_probability_decreases_with_recency_days_without_training_data(
    spark,
):
    facts_df = create_facts(
        spark,
        [(date(2019, 9, 30), 1, 1, 5), (date(2019, 8, 1), 2, 1, 5), (CUTOFF, 1, 1, 5)],
    )
    first, second = sorted(rows(predict_repeat_purchases(facts_df, CUTOFF)))
    assert (first[:3], second[:3]) == ((1, 1, True), (2, 61, False))
    assert 1 > first[3] > second[3] > 0


def test_recommendations_beat_popularity_baseline(
    facts, blind_facts, history, held_out
):
    result_df = recommendations(facts, CUTOFF, 5)
    assert to_multiset(
        recommendations(blind_facts, CUTOFF, 5).drop("was_bought")
    ) == to_multiset(result_df.drop("was_bought"))
    pdf = result_df.toArrow().to_pandas()
    products_by_customer = history.groupby("customer_id").product_id.agg(set)
    holdout_purchases = set(zip(held_out.customer_id, held_out.product_id, strict=True))
    assert set(pdf.customer_id) == set(products_by_customer.index)
    for customer_id, recommended in pdf.groupby("customer_id"):
        assert sorted(recommended.list_rank) == [1, 2, 3, 4, 5]
        assert len(set(recommended.product_id) - products_by_customer[customer_id]) == 5
        assert recommended.was_bought.tolist() == [
            (customer_id, product_id) in holdout_purchases
            for product_id in recommended.product_id
        ]

    buyer_counts = history.groupby("product_id").customer_id.nunique()
    bestsellers = buyer_counts.sort_values(
        ascending=False, kind="stable"
    ).index.tolist()
    baseline = {
        (customer_id, product_id)
        for customer_id, purchased_ids in products_by_customer.items()
        for product_id in [
            candidate for candidate in bestsellers if candidate not in purchased_ids
        ][:5]
    }
    assert pdf.was_bought.sum() > 1.5 * len(baseline & holdout_purchases)


def test_recommends_remaining_products_when_nearly_all_are_purchased(spark):
    products_by_customer = {1: range(1200), 2: range(1198), 2**40: [0]}
    purchases = [
        (date(2019, 1, 1), customer_id, product_id, 1)
        for customer_id in products_by_customer
        for product_id in products_by_customer[customer_id]
    ]
    result_df = recommendations(
        create_facts(spark, [*purchases, (CUTOFF, 2, 1199, 1), (CUTOFF, 2, 5000, 1)]),
        CUTOFF,
        3,
    )
    assert sorted(rows(result_df)) == [
        (2, 1, 1198, False),
        (2, 2, 1199, True),
        *[(2**40, rank, rank, False) for rank in (1, 2, 3)],
    ]


def test_identity_resolution_requires_similar_names_and_purchases(spark):
    # Synthetic customers: (customer ID, name, gender, purchased products, expected person ID).
    customers = [
        (1, "Marta Lindqvist", "Female", [1, 2, 3], 1),
        (2, "MÁRTA  LINDQVIST", "F", [2, 3, 4], 1),
        (3, "M. Lindqvist", None, [4, 5], 1),
        (4, "Marta Lindkvist", "Female", [1, 3], 1),
        (5, "Marta Lindqvist", "Female", [10, 11], 5),
        (6, "Marty Lindqvist", "Male", [1, 2, 3], 6),
        (7, "Olof Berg", "Male", [1, 2, 3], 7),
        (8, None, None, [20], 8),
        (9, "", None, [20], 9),
        *[
            (customer_id, "Walk In", None, [customer_id], customer_id)
            for customer_id in range(100, 400)
        ],
    ]
    bestseller_id = 0
    purchases = [
        (customer_id, product_id)
        for customer_id, _, _, product_ids, _ in customers
        for product_id in [*product_ids, bestseller_id]
    ]
    customer_dim_df = create_df(
        spark,
        CUSTOMER_DIM,
        [customer[:3] for customer in customers if customer[0] != 2],
    )
    facts = create_facts(
        spark,
        [
            (CUTOFF, customer_id, product_id, 1)
            for customer_id, product_id in purchases
            if customer_id != 2
        ],
    )
    lines_df = create_df(
        spark,
        "customer_id bigint, customer_name string, gender string, product_id bigint",
        [
            (*customers[1][:3], product_id)
            for customer_id, product_id in purchases
            if customer_id == 2
        ]
        + [(None, "Olof Berg", None, 1)],
    )
    identities_df = resolve_customer_identities(
        lines_df, customer_dim_df, facts
    ).select("customer_id", "person_id", "person_ids")
    assert sorted(rows(identities_df)) == [
        (customer_id, person_id, 4 if person_id == 1 else 1)
        for customer_id, *_, person_id in customers
    ]


def test_identity_resolution_handles_same_name_with_lower_id_and_single_word_names(
    spark,
):
    # Synthetic customers. Customer 1 shares products with customers 2 and 3 but mostly buys different ones.
    names = {
        1: "Marta Berg",
        2: "Marta Berg",
        3: "Marta Berg",
        4: "Sukarno",
        5: "SUKARNO",
        6: "Suharto",
    }
    baskets = {
        1: range(79),
        2: range(3),
        3: range(3),
        4: [100, 101],
        5: [100, 101],
        6: [100, 101],
    }
    customer_dim_df = create_df(
        spark,
        CUSTOMER_DIM,
        [(customer_id, name, None) for customer_id, name in names.items()],
    )
    facts = create_facts(
        spark,
        [
            (CUTOFF, customer_id, product_id, 1)
            for customer_id in baskets
            for product_id in baskets[customer_id]
        ],
    )
    lines_df = create_df(
        spark,
        "customer_id bigint, customer_name string, gender string, product_id bigint",
        [],
    )
    identities_df = resolve_customer_identities(
        lines_df, customer_dim_df, facts
    ).select("customer_id", "person_id")
    assert dict(rows(identities_df)) == {1: 1, 2: 2, 3: 2, 4: 4, 5: 4, 6: 6}
