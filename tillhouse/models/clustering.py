"""K-means over plain number columns."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_POINTS_PER_TASK = 100_000


def with_clusters(
    rows: DataFrame,
    key: str,
    point: Sequence[Column],
    name: str,
    k: int,
    tolerance: float,
    weight: Column | float = 1.0,
) -> DataFrame:
    """Add the number, from 0, of the nearest of up to ``k`` centres learned from all the rows.

    Learning ends when no centre moves further than ``tolerance``. The first centres are drawn by row
    position, so the rows are arranged by their unique ``key`` first. The result then depends on
    neither the layout of the files nor the size of the cluster.
    """
    count = rows.count()
    if count == 0:
        return rows.withColumn(name, F.lit(0))
    points = rows.withColumns(
        {"_point": array_to_vector(F.array(*point)), "_weight": F.lit(weight)}
    )
    arranged = points.repartition(
        count // _POINTS_PER_TASK + 1, key
    ).sortWithinPartitions(key)
    k_means = KMeans(
        k=k,
        tol=tolerance,
        maxIter=100,
        seed=1,
        # The block solver fails when there are fewer distinct points than clusters.
        solver="row",
        featuresCol="_point",
        weightCol="_weight",
        predictionCol=name,
    )
    return k_means.fit(arranged).transform(points).drop("_point", "_weight")
