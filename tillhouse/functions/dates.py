"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PARTS = {"year": F.year, "quarter": F.quarter, "month": F.month}


def date_literal(value: date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def in_year(column: str, year: int) -> Column:
    """Check whether a date is in ``year``, using a range predicate so Parquet can skip row groups."""
    return F.col(column).between(
        date_literal(date(year, 1, 1)), date_literal(date(year, 12, 31))
    )


def order_date_parts(*parts: str) -> list[Column]:
    """Extract the ``year``, ``quarter`` or ``month`` of ``order_date``, aliasing each to its part name."""
    return [_DATE_PARTS[part]("order_date").alias(part) for part in parts]


def month_index(date_col: Column | str) -> Column:
    """Return months since January of year 0, so consecutive months differ by one across year boundaries."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def epoch_micros(column: str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` column to microseconds since the Unix epoch."""
    elapsed = F.col(column) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (elapsed.cast("decimal(20,6)") * 1_000_000).cast("bigint")


def to_event_time(column: str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` column to an event-time timestamp for watermarking.

    The watermark starts at the Unix epoch and would drop rows at or before it as late, so values
    are clamped to at least one second after the epoch.
    """
    return F.timestamp_micros(F.greatest(epoch_micros(column), F.lit(1_000_000)))
