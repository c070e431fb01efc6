"""Product recommendations based on the purchases of customers with similar tastes.

Each taste cluster ranks the full catalog by its own recent orders. A customer is recommended the top-ranked
products they haven't bought yet, which avoids scoring every customer against every product.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_literal
from tillhouse.models.periods import is_before_cutoff, is_in_horizon
from tillhouse.models.tastes import cluster_customers_by_taste
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import with_row_number
from tillhouse.sources.scratch import ScratchDirectory, materialize

HALF_LIFE_DAYS = 365
# Weight of any customer's order in a cluster's product score. Orders by cluster members get an additional 1.
GLOBAL_RANKING_WEIGHT = 0.05

_GLOBAL_GROUP_ID = -1
_CANDIDATE_CHUNK_SIZE = 1000
_CUSTOMER_PRODUCT_KEYS = ["customer_id", "product_id"]


def recommendations(facts: DataFrame, cutoff: date, n: int) -> DataFrame:
    """Return each existing customer's top ``n`` new products, and whether they bought each in the next quarter."""
    time_decay = F.pow(
        0.5, F.datediff(date_literal(cutoff), "order_date") / HALF_LIFE_DAYS
    )
    # Integer weights make the sum independent of row order, so tied scores stay exactly equal.
    interest = F.sum(F.ceil(1000 * time_decay)).alias("interest")
    purchases = materialize(
        facts.filter(is_before_cutoff(cutoff))
        .groupBy(_CUSTOMER_PRODUCT_KEYS)
        .agg(interest)
    )
    customers = cluster_customers_by_taste(purchases)

    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    holdout = facts.filter(is_in_horizon(date_literal(cutoff))).select(
        *_CUSTOMER_PRODUCT_KEYS, F.lit(True).alias("was_bought")
    )
    return (
        _generate_candidates(customers, _rank_products(purchases, customers), n)
        .join(purchases, _CUSTOMER_PRODUCT_KEYS, "left_anti")
        .withColumn("list_rank", F.row_number().over(rank_window))
        .filter(F.col("list_rank") <= n)
        .join(holdout.distinct(), _CUSTOMER_PRODUCT_KEYS, "left")
        .select("customer_id", "list_rank", "product_id", "was_bought")
        .fillna({"was_bought": False})
    )


def _rank_products(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank the products each taste cluster bought, plus a global ranking as the fallback for all other products.

    The rankings are concatenated, and ``position`` is the row number across all of them.
    """
    global_scores = purchases.groupBy("product_id").agg(
        (GLOBAL_RANKING_WEIGHT * F.sum("interest")).alias("score")
    )
    cluster_scores = (
        purchases.join(customers, "customer_id")
        .groupBy("taste", "product_id")
        .agg(F.sum("interest").alias("own_score"))
        .join(global_scores, "product_id")
        .select(
            "taste", "product_id", (F.col("own_score") + F.col("score")).alias("score")
        )
    )
    with ScratchDirectory(purchases.sparkSession) as scratch:
        scores = scratch.materialize(
            cluster_scores.unionByName(
                global_scores.withColumn("taste", F.lit(_GLOBAL_GROUP_ID))
            )
        )
        return with_row_number(
            scores, ["taste", F.desc("score"), "product_id"], "position"
        )


def _generate_candidates(
    customers: DataFrame, rankings: DataFrame, n: int
) -> DataFrame:
    """Take the top of each customer's cluster and global rankings, deep enough to include ``n`` new products.

    Long position ranges are split into chunks and repartitioned before being exploded, to avoid skew.
    """
    first_position = F.col("first")
    position_ranges = rankings.groupBy("taste").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    customer_clusters = customers.withColumn(
        "taste", F.explode(F.array("taste", F.lit(_GLOBAL_GROUP_ID)))
    )
    return (
        join_lookup(customer_clusters, position_ranges, ["taste"])
        .withColumn("last", F.least("last", first_position + F.col("owned") + n - 1))
        .select(
            "customer_id",
            F.explode(
                F.sequence(first_position, "last", F.lit(_CANDIDATE_CHUNK_SIZE))
            ).alias("first"),
            "last",
        )
        .repartition("customer_id", first_position)
        .withColumn(
            "position",
            F.explode(
                F.sequence(
                    first_position,
                    F.least("last", first_position + _CANDIDATE_CHUNK_SIZE - 1),
                )
            ),
        )
        .join(rankings, "position")
        .groupBy(_CUSTOMER_PRODUCT_KEYS)
        .agg(F.max("score").alias("score"))
    )
