"""Market basket analysis of products that are ordered together.

An order with k products generates k * (k - 1) pairs, and a reused order id can make k huge. To avoid
this blowup, a product's largest order is excluded from the self-join. Its partners are found in its other
orders and then looked up in the largest one. The result is exact, and the largest order overall generates
no pairs. Products with the same set of orders have the same neighbours, so those are counted once per set.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import salted_join, join_lookup
from tillhouse.operators.pagerank import page_rank
from tillhouse.sources.scratch import materialize


def find_frequent_pairs(lines: DataFrame, min_orders: int) -> DataFrame:
    """Return the product pairs that share at least ``min_orders`` orders in the conformed lines, with their lift."""
    items = materialize(_get_order_items(lines))
    order_counts = items.groupBy("product_id").count()
    frequent_items = join_lookup(
        items,
        order_counts.filter(F.col("count") >= min_orders),
        ["product_id"],
        "left_semi",
    )
    basket_items = _filter_multi_item_orders(frequent_items)
    pair_filter = F.col("product_id") < F.col("partner")
    if min_orders > 1:
        orders_together = F.col("other_orders") + F.col("in_largest_order").cast("int")
        pairs = _count_cooccurrences(basket_items, pair_filter).select(
            "product_id", "partner", orders_together
        )
    else:
        # One shared order is enough, so pairs that occur only in the largest orders must be generated too.
        cooccurrences = salted_join(
            basket_items, _select_partner_items(basket_items), ["order_id"]
        ).filter(pair_filter)
        pairs = cooccurrences.groupBy("product_id", "partner").count()
    pairs = pairs.toDF("product_a", "product_b", "orders_together").filter(
        F.col("orders_together") >= min_orders
    )
    for side in ("a", "b"):
        pairs = join_lookup(
            pairs,
            order_counts.toDF(f"product_{side}", f"orders_{side}"),
            [f"product_{side}"],
        )
    total_orders = items.agg(F.count_distinct("order_id").cast("double")).scalar()
    lift = (
        F.col("orders_together")
        * total_orders
        / (F.col("orders_a").cast("double") * F.col("orders_b"))
    )
    return pairs.select(
        "product_a",
        "product_b",
        "orders_together",
        "orders_a",
        "orders_b",
        lift.alias("lift"),
    )


def compute_copurchase_rank(
    lines: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute PageRank on the co-purchase graph, weighting each edge by the number of shared orders.

    Returns ``product_id``, ``neighbour_count`` and ``score`` for products with at least one edge.
    """
    items = _filter_multi_item_orders(_get_order_items(lines))
    scores = page_rank(
        items, "product_id", "order_id", "order_size", damping, tolerance
    )
    return _count_neighbours(items).join(scores, "product_id")


def _count_neighbours(items: DataFrame) -> DataFrame:
    """Count each product's neighbours, using one representative per order set (identified by a 128-bit hash)."""
    hash_cols = ["set_high", "set_low"]
    hash_exprs = [
        F.bit_xor(F.xxhash64(F.lit(name), "order_id")).alias(name) for name in hash_cols
    ]
    products = materialize(
        items.groupBy("product_id").agg(
            *hash_exprs, F.max("order_size").alias("largest_size")
        )
    )
    order_sets = products.groupBy(hash_cols).agg(
        F.min("product_id").alias("product_id"), F.count("*").alias("products")
    )
    representative_items = materialize(
        join_lookup(items, order_sets.drop(*hash_cols), ["product_id"])
    )
    other_order_pairs = _count_cooccurrences(
        representative_items, F.col("product_id") != F.col("partner"), "products"
    ).filter(~F.col("in_largest_order"))
    other_neighbour_counts = order_sets.join(
        other_order_pairs.groupBy("product_id").agg(
            F.sum("products").alias("elsewhere")
        ),
        "product_id",
    )
    products_with_counts = join_lookup(
        products,
        other_neighbour_counts.select(*hash_cols, "elsewhere"),
        hash_cols,
        "left",
    )
    neighbour_count = F.col("largest_size") - 1 + F.zeroifnull("elsewhere")
    return products_with_counts.select(
        "product_id", neighbour_count.alias("neighbour_count")
    )


def _get_order_items(lines: DataFrame) -> DataFrame:
    return lines.select("order_id", "product_id").dropna().distinct()


def _filter_multi_item_orders(items: DataFrame) -> DataFrame:
    """Keep the items of orders with more than one product and add ``order_size``."""
    order_sizes = items.groupBy("order_id").agg(F.count("*").alias("order_size"))
    return materialize(
        join_lookup(items, order_sizes.filter(F.col("order_size") > 1), ["order_id"])
    )


def _select_partner_items(items: DataFrame, *partner_cols: str) -> DataFrame:
    return items.select("order_id", F.col("product_id").alias("partner"), *partner_cols)


def _count_cooccurrences(
    items: DataFrame, pair_filter: Column, *partner_cols: str
) -> DataFrame:
    """Count co-occurrences outside each product's largest order, for the pairs matching ``pair_filter``.

    Each row includes the ``partner`` and its ``partner_cols``. ``other_orders`` holds the count, and
    ``in_largest_order`` indicates whether the pair also occurs in the largest order.
    """
    largest_order = F.max_by("order_id", F.struct("order_size", "order_id")).alias(
        "largest_order"
    )
    with_largest_order = join_lookup(
        items.drop(*partner_cols),
        items.groupBy("product_id").agg(largest_order),
        ["product_id"],
    )
    other_order_items = materialize(
        with_largest_order.filter(F.col("order_id") != F.col("largest_order"))
    )
    pair_counts = (
        salted_join(
            other_order_items, _select_partner_items(items, *partner_cols), ["order_id"]
        )
        .filter(pair_filter)
        .groupBy("product_id", "partner", "largest_order", *partner_cols)
        .agg(F.count("*").alias("other_orders"))
    )
    membership = (
        _select_partner_items(items)
        .toDF("largest_order", "partner")
        .withColumn("in_largest_order", F.lit(True))
    )
    return pair_counts.join(membership, ["largest_order", "partner"], "left").fillna(
        {"in_largest_order": False}
    )
