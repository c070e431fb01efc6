"""Entity resolution for customer ids that belong to the same person.

Many customers share a name, so a name alone is not a match. Two ids match if their names are similar,
their genders don't conflict, and they buy the same products, with rare products weighted highest.
Matches are then merged transitively into one person.

Candidate pairs are generated by blocking on name key and product, and comparing all ids within a block.
Products too common to make either basket similar enough on their own are excluded from blocking. This
loses no matches and keeps bestsellers from pairing up all customers with the same name.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.names import normalize_name
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import salted_join, join_lookup
from tillhouse.sources.scratch import ScratchDirectory, materialize

MAX_NAME_EDITS = 2
MIN_BASKET_SIMILARITY = 0.3

# Spellings of the two genders that can conflict, encoded as votes of opposite sign.
GENDER_VOTES = {"f": 1, "female": 1, "m": -1, "male": -1}


def resolve_customer_identities(
    lines: DataFrame,
    customers: DataFrame,
    facts: DataFrame,
    min_similarity: float = MIN_BASKET_SIMILARITY,
) -> DataFrame:
    """Map every customer id in the conformed lines or the dimension to a ``person_id``, the person's lowest id.

    ``person_ids`` is the person's number of ids and ``compared_name`` is the name used for matching.
    ``closest_id`` is the candidate with the highest ``habit_similarity``, which ranges from 0 to 1. It is
    reported even below ``min_similarity``, so that near misses can be reviewed manually.
    """
    identified_lines = lines.filter(F.isnotnull("customer_id"))
    profiles = materialize(
        _build_profiles(
            identified_lines.select(customers.columns).unionByName(customers)
        )
    )
    purchases = identified_lines.select("customer_id", "product_id").union(
        facts.select("customer_id", "product_id")
    )
    with ScratchDirectory(lines.sparkSession) as scratch:
        distinct_purchases = scratch.materialize(purchases.dropna().distinct())
        baskets = scratch.materialize(
            _build_weighted_baskets(distinct_purchases, profiles.count())
        )
        pairs = _filter_compatible_profiles(
            _generate_candidate_pairs(profiles, baskets, min_similarity, scratch),
            profiles,
        )
        scored_pairs = materialize(_with_basket_similarity(pairs, baskets))

    components = connected_components(
        scored_pairs.filter(F.col("habit_similarity") >= min_similarity), "customer_id"
    )
    id_mapping = profiles.join(components, "customer_id", "left").select(
        "customer_id",
        F.coalesce("group_id", "customer_id").alias("person_id"),
        F.col("name").alias("compared_name"),
    )
    id_counts = id_mapping.groupBy("person_id").agg(F.count("*").alias("person_ids"))
    return (
        join_lookup(id_mapping, id_counts, ["person_id"])
        .join(_select_best_matches(scored_pairs), "customer_id", "left")
        .select(
            "customer_id",
            "person_id",
            "person_ids",
            "compared_name",
            "closest_id",
            "habit_similarity",
        )
    )


def _build_profiles(customer_records: DataFrame) -> DataFrame:
    """Return each customer's most frequent normalized ``name``, and their ``gender`` as +1, -1 or 0 for unknown."""
    gender = F.lower(F.trim("gender"))
    vote = F.coalesce(
        *[
            F.when(gender == spelling, value)
            for spelling, value in GENDER_VOTES.items()
        ],
        F.lit(0),
    )
    return (
        customer_records.groupBy("customer_id", "customer_name")
        .agg(F.count("*").alias("uses"), F.sum(vote).alias("votes"))
        .groupBy(
            "customer_id",
            F.nullif(normalize_name(F.col("customer_name")), F.lit("")).alias("name"),
        )
        .agg(F.sum("uses").alias("uses"), F.sum("votes").alias("votes"))
        .groupBy("customer_id")
        .agg(
            F.max_by(
                "name", F.struct(F.isnotnull("name"), "uses", F.length("name"), "name")
            ).alias("name"),
            F.signum(F.sum("votes")).alias("gender"),
        )
    )


def _build_weighted_baskets(purchases: DataFrame, customer_count: int) -> DataFrame:
    """Return each customer's products with an IDF ``weight``, which approaches 0 as more customers buy them."""
    idf = F.greatest(F.log((customer_count + 1) / F.count("*")), F.lit(0.001))
    return join_lookup(
        purchases,
        purchases.groupBy("product_id").agg(idf.alias("weight")),
        ["product_id"],
    )


def _generate_candidate_pairs(
    profiles: DataFrame,
    baskets: DataFrame,
    min_similarity: float,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return all (``high``, ``low``) id pairs that share a name key and could meet ``min_similarity``.

    One blocking key tolerates a mistyped or abbreviated given name, the other a phonetic variant of the family
    name. The cosine similarity of two ids is at most the product of their suffix norms (``reach``) at the
    rarest product they share.
    """
    given_name, family_name = _split_name("name")
    name_keys = F.array(
        F.xxhash64(F.substring(given_name, 1, 1), family_name),
        F.xxhash64(given_name, F.soundex(family_name)),
    )
    name_keys = F.when(
        family_name == "", F.array(F.xxhash64(F.soundex(given_name)))
    ).otherwise(name_keys)
    customer_keys = profiles.filter(F.isnotnull("name")).select(
        "customer_id", F.explode(name_keys).alias("name_key")
    )
    threshold = min_similarity - 1e-6
    blocks = (
        _with_suffix_norm(baskets)
        .filter(F.col("reach") >= threshold)
        .join(customer_keys, "customer_id")
    )
    blocks = scratch.materialize(
        blocks.select("name_key", "product_id", "customer_id", "reach")
    )
    high_df, low_df = (
        blocks.toDF("name_key", "product_id", side, f"{side}_reach")
        for side in ("high", "low")
    )
    pairs = salted_join(high_df, low_df, ["name_key", "product_id"]).filter(
        F.col("high") > F.col("low")
    )
    return (
        pairs.filter(F.col("high_reach") * F.col("low_reach") >= threshold)
        .select("high", "low")
        .distinct()
    )


def _with_suffix_norm(baskets: DataFrame) -> DataFrame:
    """Add ``reach``: the L2 norm of the basket's weights up to and including this product's, over the basket's norm."""
    weight_levels = baskets.groupBy("customer_id", "weight").agg(
        F.sum(F.col("weight") ** 2).alias("squares")
    )
    basket_window = Window.partitionBy("customer_id")
    suffix_norm = F.sqrt(
        F.sum("squares").over(basket_window.orderBy("weight"))
        / F.sum("squares").over(basket_window)
    )
    return join_lookup(
        baskets,
        weight_levels.select("customer_id", "weight", suffix_norm.alias("reach")),
        ["customer_id", "weight"],
    )


def _filter_compatible_profiles(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Keep the pairs whose names are similar and whose genders don't conflict."""
    for side in ("low", "high"):
        pairs = pairs.join(profiles.toDF(side, f"{side}_name", f"{side}_gender"), side)
    (low_given, low_family), (high_given, high_family) = _split_name(
        "low_name"
    ), _split_name("high_name")
    is_abbreviation = (F.least(F.length(low_given), F.length(high_given)) == 1) & (
        low_family == high_family
    )
    is_abbreviation &= low_family != ""
    is_name_match = is_abbreviation | (
        F.levenshtein("low_name", "high_name", MAX_NAME_EDITS) >= 0
    )
    return pairs.filter(
        is_name_match & (F.col("low_gender") * F.col("high_gender") >= 0)
    ).select("high", "low")


def _with_basket_similarity(pairs: DataFrame, baskets: DataFrame) -> DataFrame:
    """Add the cosine similarity of each pair's weighted baskets. Only the smaller basket is expanded into rows."""
    squared_weight = F.col("weight") * F.col("weight")
    basket_stats = baskets.groupBy("customer_id").agg(
        F.count("*"), F.sqrt(F.sum(squared_weight))
    )
    for side in ("low", "high"):
        pairs = join_lookup(
            pairs, basket_stats.toDF(side, f"{side}_products", f"{side}_length"), [side]
        )
    is_low_smaller = F.col("low_products") <= F.col("high_products")
    oriented_pairs = pairs.withColumns(
        {
            "customer_id": F.when(is_low_smaller, F.col("low")).otherwise(
                F.col("high")
            ),
            "other_id": F.when(is_low_smaller, F.col("high")).otherwise(F.col("low")),
        }
    )
    cosine_similarity = F.sum(
        squared_weight / (F.col("low_length") * F.col("high_length"))
    )
    return (
        oriented_pairs.join(baskets, "customer_id")
        .join(
            baskets.withColumnRenamed("customer_id", "other_id"),
            ["other_id", "product_id"],
            "left_semi",
        )
        .groupBy("high", "low")
        .agg(F.round(cosine_similarity, 6).alias("habit_similarity"))
    )


def _select_best_matches(scored_pairs: DataFrame) -> DataFrame:
    symmetric_pairs = scored_pairs.union(
        scored_pairs.select("low", "high", "habit_similarity")
    )
    best_match = F.max(
        F.struct("habit_similarity", F.col("low").alias("closest_id"))
    ).alias("best")
    return (
        symmetric_pairs.groupBy(F.col("high").alias("customer_id"))
        .agg(best_match)
        .select("customer_id", "best.*")
    )


def _split_name(name_col: str) -> tuple[Column, Column]:
    """Split a normalized name into the given name (first word) and the family name (the rest)."""
    given_name = F.substring_index(name_col, " ", 1)
    return given_name, F.substr(name_col, F.length(given_name) + 2)
