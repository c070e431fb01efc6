"""PageRank on a graph whose nodes are connected by shared group membership."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import ScratchDirectory, materialize

_STEPS_PER_CHECKPOINT = 3


def page_rank(
    members: DataFrame,
    node_col: str,
    group_col: str,
    group_size_col: str,
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Compute each node's PageRank ``score``, where two nodes have one edge for each group they share.

    ``members`` has one row per node and group, for groups of at least two. Scores sum to 1, and each
    has a relative error of at most ``tolerance`` from its converged value.

    Scores are propagated from nodes to groups and back, so an iteration costs one row per membership
    rather than per edge. The graph is undirected, which allows Chebyshev acceleration (Golub and Varga,
    1961): combining each iterate with the previous one takes about a third as many steps as power iteration.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must be between 0 and 1, not {damping}")
    convergence_rate = (1 - math.sqrt(1 - damping**2)) / damping
    weights = _chebyshev_weights(damping)
    with ScratchDirectory(members.sparkSession) as scratch:
        memberships = scratch.materialize(
            _build_memberships(
                members.select(node_col, group_col, group_size_col).toDF(
                    "node", "group", "size"
                )
            )
        )
        state = _init_scores(memberships, damping)
        error = 1.0
        while error > tolerance:
            for remaining_steps in reversed(
                range(math.ceil(math.log(tolerance / error, convergence_rate)))
            ):
                state = _run_iteration(memberships, state, damping, next(weights))
                if remaining_steps % _STEPS_PER_CHECKPOINT == 0:
                    state = scratch.materialize(state)
            error = _compute_error_bound(state, damping)
        total_score = state.agg(F.sum("walked")).scalar()
        return materialize(
            state.select(
                F.col("node").alias(node_col),
                (F.col("walked") / total_score).alias("score"),
            )
        )


def _build_memberships(members: DataFrame) -> DataFrame:
    """Return each node's group memberships, plus a singleton group that carries its state through an iteration.

    Each iteration then reads the state only once, so several iterations can be chained into one query plan.
    """
    singletons = members.groupBy("node").agg(
        F.count("*").alias("groups"), F.sum(F.col("size") - 1).alias("links")
    )
    singletons = singletons.withColumns({"group": F.col("node"), "is_own": F.lit(True)})
    return singletons.unionByName(
        members.select("node", "group", F.lit(False).alias("is_own")),
        allowMissingColumns=True,
    )


def _init_scores(memberships: DataFrame, damping: float) -> DataFrame:
    """Initialize scores with mean 1 from node degrees, which they would follow in a walk without teleportation."""
    degrees = memberships.filter("is_own").select(
        "node", F.col("links").alias("degree")
    )
    initial_score = (
        1 - damping + damping * F.col("degree") / degrees.agg(F.avg("degree")).scalar()
    )
    return degrees.withColumns({"score": initial_score, "before": initial_score})


def _run_iteration(
    memberships: DataFrame, state: DataFrame, damping: float, weight: float
) -> DataFrame:
    """Return the next state: ``walked`` is a power iteration step, and ``score`` combines it with the previous iterate."""
    group_totals = (
        join_lookup(memberships, state, ["node"])
        .groupBy("group", "is_own")
        .agg(F.expr("sum(score / degree) AS pot"), F.expr("max(before) AS before"))
    )
    return (
        join_lookup(memberships, group_totals, ["group", "is_own"])
        .groupBy("node")
        .agg(
            F.expr("max(links) AS degree"),
            F.expr("max(links * pot) AS score"),
            F.expr("max(before) FILTER (WHERE is_own) AS before"),
            # Subtract the node's own contribution to each of its groups, to exclude self-loops.
            F.expr(
                f"{1 - damping}D + {damping}D * sum(if(is_own, -groups, 1) * pot) AS walked"
            ),
        )
        .selectExpr(
            "node",
            "degree",
            "walked",
            f"before + {weight}D * (walked - before) AS score",
            "score AS before",
        )
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _compute_error_bound(state: DataFrame, damping: float) -> float:
    """Return an upper bound on the relative error of every ``walked`` score, for scores with mean 1.

    The residual is the change made by the last power iteration step. The converged scores are the uniform
    teleport term summed over all steps of the walk, so a residual below some fraction of that term implies
    a relative error below the same fraction. Any multiple of the degree vector is also stationary under
    the walk, which bounds the error per degree. The tighter of the two bounds is returned.
    """
    residual = F.abs(F.col("walked") - F.col("before"))
    max_residual, max_residual_per_degree, min_score_per_degree = state.agg(
        F.max(residual),
        F.max(residual / F.col("degree")),
        F.min(F.col("walked") / F.col("degree")),
    ).first()
    if max_residual is None:
        return 0.0
    amplification = damping / (1 - damping)
    error_per_degree = amplification * max_residual_per_degree
    return min(
        amplification * max_residual,
        (
            error_per_degree / (min_score_per_degree - error_per_degree)
            if min_score_per_degree > error_per_degree
            else math.inf
        ),
    )
