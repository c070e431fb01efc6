"""Time-based split of the facts into a training period and a one-quarter prediction horizon."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_literal

DEFAULT_CUTOFF = date(2019, 10, 1)
HORIZON_MONTHS = 3


def is_before_cutoff(cutoff: date) -> Column:
    """Return whether a fact is dated before the cutoff. Models train only on these rows."""
    return F.col("order_date") < date_literal(cutoff)


def is_in_horizon(start: Column) -> Column:
    """Return whether a fact is dated in the three months from ``start``."""
    return (F.col("order_date") >= start) & (
        F.col("order_date") < F.add_months(start, HORIZON_MONTHS)
    )
