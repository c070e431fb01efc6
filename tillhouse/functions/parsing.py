"""Parse IDs, dates and prices from raw source strings. Invalid input yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import PRICE

CENTURY_PIVOT = 50

# Accepted input formats. Anchor with \z because $ would also match before a trailing newline.
ID_PATTERN = r"\A[+-]?[0-9]+\z"
DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{1,2}(?: |\z)"
PRICE_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\$"


def parse_id(column: str) -> Column:
    """Parse a 64-bit integer from an optional sign and digits, allowing no surrounding characters."""
    text = F.col(column)
    return F.when(text.rlike(ID_PATTERN), text.try_cast("bigint"))


def parse_order_date(column: str, century_pivot: int = CENTURY_PIVOT) -> Column:
    """Parse the text before the first space as month/day/year, with one or two digits per part.

    Years below ``century_pivot`` map to the 2000s and the rest to the 1900s.
    """
    date_text = F.substring_index(column, " ", 1)
    month_and_day = F.replace(
        F.substring_index(date_text, "/", 2), F.lit("/"), F.lit("-")
    )
    short_year = F.substring_index(date_text, "/", -1).try_cast("int")
    year = F.pmod(short_year - century_pivot, 100) + (1900 + century_pivot)
    iso_date = F.concat_ws("-", year.cast("string"), month_and_day)
    return F.when(F.col(column).rlike(DATE_PATTERN), iso_date.try_cast("date"))


def parse_price_in_cents(column: str) -> Column:
    """Parse the number before the first ``$`` directly as a decimal, rounded to cents (half away from zero)."""
    price_text = _extract_price_text(column)
    # Treat tiny values as zero: the cost of rounding a decimal such as 1e-999999999 grows with its exponent.
    is_near_zero = F.abs(price_text.try_cast("double")) < 0.001
    return F.when(
        F.col(column).rlike(PRICE_PATTERN),
        F.when(is_near_zero, "0").otherwise(price_text).try_cast(PRICE),
    )


def parse_price(column: str) -> Column:
    """Parse the number before the first ``$`` as an unrounded double, or null if it does not fit ``PRICE``."""
    return F.when(
        parse_price_in_cents(column).isNotNull(),
        _extract_price_text(column).try_cast("double"),
    )


def whole_dollar_sales(quantity_col: str, price_col: str) -> Column:
    """Multiply quantity by price in floating point and truncate toward zero. Return null on 32-bit overflow.

    Existing fact rows were computed this way, so 100 units at 19.99 must give 1998, not 1999.
    """
    return (F.col(quantity_col) * F.col(price_col)).try_cast("int")


def _extract_price_text(column: str) -> Column:
    return F.trim(F.substring_index(column, "$", 1))
