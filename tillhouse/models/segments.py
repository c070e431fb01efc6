"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_literal, in_year
from tillhouse.models.clustering import with_clusters
from tillhouse.sources.scratch import materialize

RFM_COLUMNS = ("recency_days", "order_count", "total_sales")


def customer_segments(facts: DataFrame, year: int, num_segments: int) -> DataFrame:
    """Return the RFM metrics and ``segment`` of each customer who ordered in ``year``.

    The metrics are heavy-tailed, so they are log-transformed and standardized before clustering.
    """
    customers = materialize(
        facts.filter(in_year("order_date", year))
        .groupBy("customer_id")
        .agg(
            F.datediff(date_literal(date(year, 12, 31)), F.max("order_date")).alias(
                "recency_days"
            ),
            F.count("*").alias("order_count"),
            F.sum("sales_amount").alias("total_sales"),
        )
    )
    log_metrics = [F.log1p(F.greatest(name, F.lit(0))) for name in RFM_COLUMNS]
    moments = [
        F.struct(F.avg(metric).alias("mean"), F.stddev_pop(metric).alias("spread"))
        for metric in log_metrics
    ]
    features = [
        (metric - mean) / stddev if stddev and stddev > 1e-9 else F.lit(0.0)
        for metric, (mean, stddev) in zip(
            log_metrics, customers.agg(*moments).first(), strict=True
        )
    ]
    return with_clusters(
        customers, "customer_id", features, "segment", num_segments, tolerance=0.01
    )
