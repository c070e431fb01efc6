"""Connected components, using the alternating large-star/small-star algorithm of Kiveris et al. (SoCC 2014)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import ScratchDirectory, materialize


def connected_components_by_keys(
    df: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Group nodes that share a key, directly or transitively.

    Returns ``node_col`` and ``group_id``, the lowest node of its component, for every node that is
    not itself the lowest. Each node is linked only to the lowest node with the same key, so the
    number of edges per key is linear rather than quadratic.
    """
    key_bounds = df.groupBy(*keys).agg(
        F.min(node_col).alias("low"), F.max(node_col).alias("_highest")
    )
    shared_keys = key_bounds.filter(F.col("low") < F.col("_highest"))
    edges = join_lookup(df, shared_keys, keys).select(
        F.col(node_col).alias("high"), "low"
    )
    return connected_components(edges.filter(F.col("high") != F.col("low")), node_col)


def connected_components(edges: DataFrame, node_col: str) -> DataFrame:
    """Find the connected components of (``high``, ``low``) edges, returned as ``node_col`` and ``group_id``.

    Edges are rewired until each component is a star rooted at its lowest node, which gets no row itself.
    Each iteration roughly halves the length of a path.
    """
    with ScratchDirectory(edges.sparkSession) as scratch:
        edges = scratch.materialize(edges.select("high", "low").distinct())
        while not _is_star_forest(edges):
            edges = scratch.materialize(_small_star(_large_star(edges)))
        return materialize(edges.toDF(node_col, "group_id"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the lowest node in its neighbourhood."""
    parents = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("parent")
    )
    edges_with_parent = join_lookup(
        edges.withColumnRenamed("low", "node"), parents, ["node"], "left"
    )
    return edges_with_parent.select("high", F.coalesce("parent", "node").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them."""
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    child = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        join_lookup(edges, parents, ["high"])
        .select(child, "parent")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has no other edges."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("links") > 1)).isEmpty()
