"""Stored master data: the current product list and the new ids assigned to suppliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.master import to_initial_versions, get_latest_versions
from tillhouse.plans.suppliers import generate_supplier_ids
from tillhouse.schemas import SUPPLIER_DIM
from tillhouse.sources.store import TableStore, Transaction

PRODUCT_VERSIONS = "product_versions"
SUPPLIER_ID_MAPPING = "supplier_id_mapping"


def init_product_table(store: TableStore, products: DataFrame) -> None:
    """Initialize the product table from a product list if the table does not exist."""
    with store.transaction() as transaction:
        if PRODUCT_VERSIONS not in transaction.tables:
            transaction.replace(PRODUCT_VERSIONS, to_initial_versions(products))


def merge_changes(store: TableStore, change_log: DataFrame) -> None:
    """Upsert and delete products according to a batch of the conformed change log.

    The table keeps each product's latest version with its timestamp, and stores deletes as tombstones.
    Batches can therefore be replayed or arrive out of order, and a late change never overwrites a newer one.
    """
    with store.transaction() as transaction:
        transaction.replace(
            PRODUCT_VERSIONS,
            get_latest_versions(
                transaction.read(PRODUCT_VERSIONS).unionByName(change_log)
            ),
        )


def read_current_products(store: TableStore) -> DataFrame:
    """Return the non-deleted products, with each row's latest change in ``last_change_id``."""
    active_products = store.read(PRODUCT_VERSIONS).filter(~F.col("is_removed"))
    return active_products.withColumnRenamed("change_id", "last_change_id").drop(
        "changed_at", "is_removed"
    )


def assign_supplier_ids(transaction: Transaction, master: DataFrame) -> DataFrame:
    """Assign a new id to each newly conflicting supplier in the conformed master data and return the full mapping."""
    existing_mapping = (
        transaction.read(SUPPLIER_ID_MAPPING)
        if SUPPLIER_ID_MAPPING in transaction.tables
        else None
    )
    transaction.append(
        SUPPLIER_ID_MAPPING,
        generate_supplier_ids(
            master, transaction.read(SUPPLIER_DIM.name), existing_mapping
        ),
    )
    return transaction.read(SUPPLIER_ID_MAPPING)
