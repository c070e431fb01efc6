"""Machine learning jobs on the sales history. Jobs that take a ``cutoff`` return actuals alongside predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.inputs import read_lines
from tillhouse.models.duplicates import (
    MIN_BASKET_SIMILARITY,
    resolve_customer_identities,
)
from tillhouse.models.forecast import store_forecasts
from tillhouse.models.periods import DEFAULT_CUTOFF
from tillhouse.models.recommendations import recommendations
from tillhouse.models.repeat_purchase import predict_repeat_purchases
from tillhouse.models.segments import customer_segments
from tillhouse.plans.reports import DEFAULT_TOP_N, DEFAULT_YEAR
from tillhouse.schemas import CUSTOMER_DIM, FACTS
from tillhouse.warehouse.tables import read_star_schema, read_table


def forecast_store_sales(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each store's sales for the three months starting at the cutoff."""
    return store_forecasts(read_table(spark, data_dir, FACTS), cutoff)


def segment_customers(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, segments: int = 5
) -> DataFrame:
    """Segment the given year's customers by recency, frequency and monetary value (RFM)."""
    return customer_segments(read_table(spark, data_dir, FACTS), year, segments)


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each customer's probability of a repeat purchase in the quarter starting at the cutoff."""
    return predict_repeat_purchases(read_table(spark, data_dir, FACTS), cutoff)


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Recommend the top ``n`` products for each customer, excluding products they have already purchased."""
    return recommendations(read_table(spark, data_dir, FACTS), cutoff, n)


def match_duplicate_customers(
    spark: SparkSession, data_dir: str, min_similarity: float = MIN_BASKET_SIMILARITY
) -> DataFrame:
    """Assign each customer id a ``person_id``, shared by ids with similar names and purchase histories."""
    tables = read_star_schema(spark, data_dir, CUSTOMER_DIM)
    return resolve_customer_identities(
        read_lines(spark, data_dir), tables[CUSTOMER_DIM], tables[FACTS], min_similarity
    )
