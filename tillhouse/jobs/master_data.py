"""Jobs that maintain product and supplier master data."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.inputs import read_change_log, read_products
from tillhouse.jobs.staging import PRODUCT_COLUMNS
from tillhouse.plans import suppliers
from tillhouse.plans.master import conform_master, build_price_history
from tillhouse.schemas import FACTS, SUPPLIER_DIM
from tillhouse.sources.datasets import read_master
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.products import (
    read_current_products,
    merge_changes,
    init_product_table,
)
from tillhouse.warehouse.tables import read_star_schema, read_table


def merge_master_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the change log into the product table and return the current products."""
    store = TableStore(spark, target)
    init_product_table(store, read_products(spark, data_dir))
    merge_changes(store, read_change_log(spark, data_dir))
    return read_current_products(store).select(*PRODUCT_COLUMNS, "last_change_id")


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each product's price, supplier and store, for tracing past order prices."""
    products_df = read_products(spark, data_dir)
    return build_price_history(products_df, read_change_log(spark, data_dir))


def supplier_ids_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return master data suppliers, flagging ids that already exist in the warehouse and any name conflicts."""
    master_df = conform_master(read_master(spark, data_dir))
    return suppliers.check_supplier_id_usage(
        master_df, read_table(spark, data_dir, SUPPLIER_DIM)
    )


def rekey_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an unused id for each master data supplier whose id exists in the warehouse under another name."""
    master_df = conform_master(read_master(spark, data_dir))
    return suppliers.generate_supplier_ids(
        master_df, read_table(spark, data_dir, SUPPLIER_DIM)
    )


def supplier_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group supplier ids into connected components linked by shared names, with total sales per group."""
    tables = read_star_schema(spark, data_dir, SUPPLIER_DIM)
    return suppliers.group_linked_suppliers(
        read_master(spark, data_dir), tables[SUPPLIER_DIM], tables[FACTS]
    )
