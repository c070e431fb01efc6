"""Detect and resolve supplier ids and names that don't map one to one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.names import ascii_lower
from tillhouse.operators.components import connected_components_by_keys
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import with_row_number

_SUPPLIER_KEY_COLUMNS = ("supplier_id", "supplier_name")


def check_supplier_id_usage(
    master: DataFrame, stored_suppliers: DataFrame
) -> DataFrame:
    """For each (id, name) pair in the conformed master, flag whether the id is stored and whether its name conflicts."""
    lookup = stored_suppliers.select(
        "supplier_id",
        F.col("supplier_name").alias("stored_name"),
        F.lit(True).alias("id_in_use"),
    )
    return (
        join_lookup(
            master.select(*_SUPPLIER_KEY_COLUMNS).distinct(),
            lookup,
            ["supplier_id"],
            "left",
        )
        .fillna({"id_in_use": False})
        .withColumn(
            "name_conflict",
            F.col("id_in_use") & ~F.equal_null("supplier_name", "stored_name"),
        )
    )


def generate_supplier_ids(
    master: DataFrame,
    stored_suppliers: DataFrame,
    existing_mapping: DataFrame | None = None,
) -> DataFrame:
    """Assign a sequential ``new_supplier_id`` to each pair with a name conflict, starting after the highest id in use.

    Pairs in ``existing_mapping`` keep the id assigned by an earlier run and are not returned.
    """
    used_ids = master.select("supplier_id").union(
        stored_suppliers.select("supplier_id")
    )
    conflicts = (
        check_supplier_id_usage(master, stored_suppliers)
        .filter("name_conflict")
        .select(*_SUPPLIER_KEY_COLUMNS)
    )
    if existing_mapping is not None:
        used_ids = used_ids.union(existing_mapping.select("new_supplier_id"))
        conflicts = conflicts.subtract(existing_mapping.select(*_SUPPLIER_KEY_COLUMNS))
    new_id = F.col("number") + used_ids.agg(F.max("supplier_id")).scalar()
    return with_row_number(conflicts, _SUPPLIER_KEY_COLUMNS, "number").select(
        *_SUPPLIER_KEY_COLUMNS, new_id.alias("new_supplier_id")
    )


def remap_supplier_ids(products: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace the supplier ids in a product list using a mapping from ``generate_supplier_ids``."""
    # Join on a struct so that null names compare equal.
    join_key = F.struct(*_SUPPLIER_KEY_COLUMNS).alias("_pair")
    mapped = join_lookup(
        products.select("*", join_key),
        mapping.select(join_key, "new_supplier_id"),
        ["_pair"],
        "left",
    )
    return mapped.withColumn(
        "supplier_id", F.coalesce("new_supplier_id", "supplier_id")
    ).select(products.columns)


def rekeying_summary(
    suppliers: DataFrame, mapping: DataFrame, new_facts: DataFrame
) -> DataFrame:
    """Return each stored supplier with its previous id, if any, and its new order count and sales."""
    old_ids = mapping.select(
        F.col("new_supplier_id").alias("supplier_id"),
        F.col("supplier_id").alias("old_supplier_id"),
    )
    new_totals = new_facts.groupBy("supplier_id").agg(
        F.count("*").alias("new_orders"), F.sum("sales_amount").alias("new_sales")
    )
    return (
        suppliers.join(old_ids, "supplier_id", "left")
        .join(new_totals, "supplier_id", "left")
        .fillna({"new_orders": 0, "new_sales": 0})
    )


def group_linked_suppliers(
    master: DataFrame, stored_suppliers: DataFrame, facts: DataFrame
) -> DataFrame:
    """Group supplier ids into connected components by shared name, and add each group's size and sales.

    Id 0 represents an unknown supplier and is excluded.
    """
    names = (
        master.select(*_SUPPLIER_KEY_COLUMNS)
        .union(stored_suppliers.select(*_SUPPLIER_KEY_COLUMNS))
        .filter(F.col("supplier_id") != 0)
        .select("supplier_id", ascii_lower(F.trim("supplier_name")).alias("name"))
        .distinct()
    )
    components = connected_components_by_keys(
        names.filter(F.col("name") != ""), "supplier_id", ["name"]
    )
    sales = facts.groupBy("supplier_id").agg(F.sum("sales_amount").alias("sales"))
    members = (
        names.select("supplier_id")
        .distinct()
        .join(components, "supplier_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "supplier_id"))
    )
    groups = (
        members.join(sales, "supplier_id", "left")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("group_size"),
            F.zeroifnull(F.sum("sales")).alias("group_sales"),
        )
    )
    return join_lookup(members, groups, ["group_id"]).select(
        "supplier_id", *groups.columns
    )
