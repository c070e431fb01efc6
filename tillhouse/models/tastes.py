"""Clustering of customers by taste, using regularized spectral clustering (Qin and Rohe, 2013).

The leading singular vectors of the customer-product matrix give each customer a low-dimensional embedding,
which is clustered with k-means. The vectors are computed by power iteration, where each step is a join
and a sum. A bestseller's buyers therefore never end up in a single task, as they would in an ALS block.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.clustering import with_clusters
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import ScratchDirectory, materialize

EMBEDDING_DIM = 16
NUM_TASTE_CLUSTERS = 24
POWER_ITERATIONS = 3

_EMBEDDING_COLUMNS = [f"axis_{index}" for index in range(EMBEDDING_DIM)]


def cluster_customers_by_taste(purchases: DataFrame) -> DataFrame:
    """Return ``customer_id``, ``taste`` cluster and ``owned`` product count, given distinct customer-product pairs."""
    with ScratchDirectory(purchases.sparkSession) as scratch:
        edges = scratch.materialize(_build_weighted_edges(purchases))
        embeddings = _whiten_embeddings(
            scratch.materialize(_run_power_iteration(edges))
        )
        norm = F.sqrt(
            F.expr(" + ".join(f"{axis} * {axis}" for axis in _EMBEDDING_COLUMNS))
        )
        unit_vector = [
            F.expr(f"zeroifnull(try_divide({axis}, length))")
            for axis in _EMBEDDING_COLUMNS
        ]
        clustered = with_clusters(
            embeddings.withColumn("length", norm),
            key="customer_id",
            point=unit_vector,
            name="taste",
            k=NUM_TASTE_CLUSTERS,
            tolerance=0.1,
            weight=F.sqrt("owned"),
        )
        return materialize(clustered.select("customer_id", "owned", "taste"))


def _build_weighted_edges(purchases: DataFrame) -> DataFrame:
    """Build customer-product edges with a degree-normalized ``weight``.

    Purchases by heavy buyers and of bestsellers say little about taste, so they are down-weighted.
    """
    edges, degree_product = purchases, F.lit(1.0)
    for key, degree_col in (("customer_id", "owned"), ("product_id", "buyers")):
        degrees = purchases.groupBy(key).agg(F.count("*").alias(degree_col))
        edges = join_lookup(edges, degrees, [key])
        degree_product *= F.col(degree_col) + degrees.agg(F.avg(degree_col)).scalar()
    return edges.select(
        "customer_id", "product_id", F.pow(degree_product, -0.5).alias("weight")
    )


def _run_power_iteration(edges: DataFrame) -> DataFrame:
    """Compute customer embeddings by power iteration, starting from pseudo-random product vectors."""
    weighted_sums = _weighted_sums("weight")
    vectors = edges.withColumns(
        {
            axis: F.expr(f"hash(product_id, '{axis}') / {2**31}")
            for axis in _EMBEDDING_COLUMNS
        }
    )
    for _ in range(POWER_ITERATIONS):
        for key in ("customer_id", "product_id"):
            vectors = join_lookup(
                edges, vectors.groupBy(key).agg(*weighted_sums), [key]
            )
    return vectors.groupBy("customer_id").agg(
        *weighted_sums, F.count("*").alias("owned")
    )


def _whiten_embeddings(embeddings: DataFrame) -> DataFrame:
    """Orthonormalize the embedding columns, so that the bestseller component doesn't dominate the others."""
    exploded = embeddings.select(
        F.posexplode(F.array(*_EMBEDDING_COLUMNS)).alias("row", "value"),
        *_EMBEDDING_COLUMNS,
    )
    gram_matrix = [
        row[1:]
        for row in sorted(
            exploded.groupBy("row").agg(*_weighted_sums("value")).collect()
        )
    ]
    if not gram_matrix:
        return embeddings
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    is_nonzero = eigenvalues > 1e-12 * eigenvalues.max()
    whitening_matrix = (
        eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    ) @ eigenvectors[:, is_nonzero].T
    return embeddings.withColumns(
        dict(
            zip(
                _EMBEDDING_COLUMNS,
                map(_linear_combination, whitening_matrix),
                strict=True,
            )
        )
    )


def _weighted_sums(weight_col: str) -> list[Column]:
    return [
        F.expr(f"sum({weight_col} * {axis}) AS {axis}") for axis in _EMBEDDING_COLUMNS
    ]


def _linear_combination(coefficients: np.ndarray) -> Column:
    return F.expr(
        " + ".join(
            f"{value:.17e} * {axis}"
            for value, axis in zip(coefficients, _EMBEDDING_COLUMNS, strict=True)
        )
    )
