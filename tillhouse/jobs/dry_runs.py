"""Dry-run jobs that preview a load's output, rejected rows and lost revenue without writing to the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.inputs import read_lines, read_products, read_validated_lines
from tillhouse.plans import accounting, dimensions
from tillhouse.plans.cleaning import deduplicate_by_product_quantity, screen
from tillhouse.plans.loading import LoadPlan
from tillhouse.schemas import (
    CUSTOMER_DIM,
    DIMENSIONS,
    FACTS,
    PRODUCT_DIM,
    STORE_DIM,
    SUPPLIER_DIM,
    TIME_DIM,
)
from tillhouse.sources.scratch import ScratchDirectory, materialize
from tillhouse.warehouse.tables import read_star_schema


def build_product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from valid transactions, with names and prices to the cent."""
    lines_df = deduplicate_by_product_quantity(read_lines(spark, data_dir))
    return dimensions.build(
        screen(lines_df, read_products(spark, data_dir)), PRODUCT_DIM
    )


def build_supplier_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supplier dimension from valid transactions, keeping the first name seen per supplier."""
    return dimensions.build(read_validated_lines(spark, data_dir), SUPPLIER_DIM)


def build_customer_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from valid transactions, keeping the first name and gender seen per customer."""
    return dimensions.build(read_validated_lines(spark, data_dir), CUSTOMER_DIM)


def build_store_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension from valid transactions, keeping the first name seen per store."""
    return dimensions.build(read_validated_lines(spark, data_dir), STORE_DIM)


def build_time_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension (day, month, quarter, year) from the in-range dates of valid transactions."""
    return dimensions.build(read_validated_lines(spark, data_dir), TIME_DIM)


def build_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table for an initial load into an empty warehouse, with one row per order."""
    with ScratchDirectory(spark) as scratch:
        return materialize(
            LoadPlan(read_validated_lines(spark, data_dir), scratch).new_facts()
        )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed row counts and sales for each outcome of an incremental load (loaded or a reject reason)."""
    existing_tables = read_star_schema(spark, data_dir, *DIMENSIONS)
    with ScratchDirectory(spark) as scratch:
        plan = LoadPlan(read_validated_lines(spark, data_dir), scratch, existing_tables)
        return materialize(accounting.reconcile_lines(plan))


def restate_late_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previously reported monthly supplier totals that late-arriving orders would restate."""
    existing_tables = read_star_schema(spark, data_dir, *DIMENSIONS)
    with ScratchDirectory(spark) as scratch:
        plan = LoadPlan(read_validated_lines(spark, data_dir), scratch, existing_tables)
        return materialize(
            accounting.find_restated_months(existing_tables[FACTS], plan.new_facts())
        )


def dropped_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue lost per order because the fact table keeps only one line per order."""
    with ScratchDirectory(spark) as scratch:
        plan = LoadPlan(read_validated_lines(spark, data_dir), scratch)
        return materialize(accounting.summarize_dropped_lines(plan))


def truncation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue lost per store and month by truncating sales amounts to whole dollars."""
    with ScratchDirectory(spark) as scratch:
        plan = LoadPlan(
            read_validated_lines(spark, data_dir),
            scratch,
            fact_details=["quantity", "product_price"],
        )
        return materialize(accounting.compute_truncation_loss(plan.loaded_lines))
