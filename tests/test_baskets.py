"""Tests for product pairs and PageRank, checked against a dense all-pairs computation."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import create_df, rows
from tillhouse.operators.joins import salted_join
from tillhouse.plans.baskets import compute_copurchase_rank, find_frequent_pairs

ORDER_ITEMS_SCHEMA = "order_id bigint, product_id bigint"


def test_rank_is_within_tolerance_of_exact_solution(spark):
    rng = random.Random(4)
    orders = [rng.sample(range(120), rng.choice([1, 2, 2, 3])) for _ in range(150)]
    orders += [[0, product] for product in range(120, 400)]
    orders += [
        [400, 401],
        [402],
        list(range(20, 110)),
        list(range(60, 200)),
        list(range(100, 250, 2)),
    ]
    lines = [
        (order, product)
        for order, products in enumerate(orders)
        for product in products
    ]
    result = rows(
        compute_copurchase_rank(
            create_df(
                spark,
                ORDER_ITEMS_SCHEMA,
                [*lines, *lines[:50], (None, 1), (None, 2), (1, None)],
            )
        )
    )

    weights = np.zeros((403, 403))
    for products in orders:
        weights[np.ix_(products, products)] += 1
    np.fill_diagonal(weights, 0)
    connected_products = np.flatnonzero(weights.any(axis=0))
    weights = weights[np.ix_(connected_products, connected_products)]
    teleport = np.full(len(connected_products), 0.15 / len(connected_products))
    exact_scores = np.linalg.solve(
        np.eye(len(connected_products)) - 0.85 * weights / weights.sum(axis=0), teleport
    )

    products, neighbour_counts, scores = zip(*sorted(result), strict=True)
    assert list(products) == connected_products.tolist()
    assert list(neighbour_counts) == np.count_nonzero(weights, axis=0).tolist()
    assert scores == pytest.approx(exact_scores, rel=0.001)
    assert sum(scores) == pytest.approx(1)


def test_large_order_is_counted_without_generating_all_pairs(spark):
    large_order_df = spark.range(200_000).selectExpr(
        "0L AS order_id", "id AS product_id"
    )
    lines_df = large_order_df.union(
        create_df(spark, ORDER_ITEMS_SCHEMA, [(1, 5), (1, 6), (2, 7), (2, -1)])
    )
    assert rows(find_frequent_pairs(lines_df, min_orders=2)) == [(5, 6, 2, 2, 2, 1.5)]


def test_min_orders_of_one_returns_all_pairs(spark):
    lines_df = create_df(
        spark, ORDER_ITEMS_SCHEMA, [(1, 1), (1, 2), (1, 3), (2, 2), (2, 3), (3, 4)]
    )
    assert sorted(
        row[:3] for row in rows(find_frequent_pairs(lines_df, min_orders=1))
    ) == [(1, 2, 1), (1, 3, 1), (2, 3, 2)]


def test_neighbour_counts_are_exact_for_overlapping_large_orders(spark):
    lines_df = spark.range(40_000).selectExpr(
        "id div 20000 AS order_id", "id - 5000 * order_id AS product_id"
    )
    counts_df = (
        compute_copurchase_rank(lines_df, tolerance=0.5)
        .groupBy("neighbour_count")
        .count()
    )
    assert dict(rows(counts_df)) == {19_999: 30_000, 34_999: 5_000}


def test_salted_join_distributes_skewed_key_across_partitions(spark):
    order_df = (
        spark.range(3000).selectExpr("0 AS order_id", "id AS product_id").coalesce(1)
    )
    pairs_df = salted_join(order_df, order_df.toDF("order_id", "partner"), ["order_id"])
    partition_sizes = [
        size for _, size in rows(pairs_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 9_000_000 and max(partition_sizes) < 3_000_000
