"""Test the accepted formats for IDs, dates and prices. The malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.dirty_data import INVALID_DATES, INVALID_IDS, INVALID_PRICES
from tests.support import create_df, rows, settings
from tillhouse.functions import parsing
from tillhouse.functions.dates import epoch_micros
from tillhouse.functions.names import normalize_name


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Yield a helper asserting that an expression over the ``text`` column maps each input to its expected value."""

    def assert_maps(expression, expected: dict):
        input_df = create_df(
            spark, "text string", [(text,) for text in expected]
        ).repartition(1)
        assert dict(rows(input_df.select("text", expression))) == expected

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_maps


def test_parse_id(check):
    valid = {
        "7": 7,
        "007": 7,
        "+7": 7,
        "-1": -1,
        "0" * 40 + "7": 7,
        "-9223372036854775808": -(2**63),
    }
    check(parsing.parse_id("text"), valid | dict.fromkeys(INVALID_IDS))


def test_parse_order_date(check):
    valid = {
        "04/20/19 08:46": date(2019, 4, 20),
        "4/9/9": date(2009, 4, 9),
        "2/29/0 not a/time": date(2000, 2, 29),
        "12/31/49": date(2049, 12, 31),
        "01/01/50": date(1950, 1, 1),
    }
    check(
        parsing.parse_order_date("text"),
        valid | dict.fromkeys([*INVALID_DATES, "13/01/19", "02/29/19", "1/1"]),
    )


def test_parse_order_date_with_custom_century_pivot(check):
    check(
        parsing.parse_order_date("text", 70),
        {"1/1/69": date(2069, 1, 1), "1/1/70": date(1970, 1, 1)},
    )


def test_parse_price(check):
    valid = {
        "24.95$": 24.95,
        " 5 $ or 6$": 5.0,
        "-.5$": -0.5,
        "7.$": 7.0,
        "1.5E2$": 150.0,
        "1.005$": 1.005,
    }
    extreme = {
        "1e-999999999$": 0.0,
        "0e999$": 0.0,
        "1e999999999$": None,
        "99999999.994$": 99999999.994,
    }
    check(
        parsing.parse_price("text"),
        valid | extreme | dict.fromkeys([*INVALID_PRICES, "$", ".$", "1e$"]),
    )


def test_parse_price_in_cents_avoids_float_rounding_errors(check):
    expected = {
        "1.005$": Decimal("1.01"),
        "-2.675$": Decimal("-2.68"),
        "1.00499999999999999999$": Decimal("1.00"),
    }
    check(parsing.parse_price_in_cents("text"), expected)


def test_normalize_name(check):
    name_variants = ["Zoë  d'Øst", "ZOE DOST ", 'Zoë "Z" Dost', "Zoe\nDost 📦"]
    check(normalize_name(F.col("text")), dict.fromkeys(name_variants, "zoe dost"))


def test_whole_dollar_sales_truncates_float_amount_toward_zero(spark):
    cases = [
        (100, 19.99, 1998),
        (-1, 8.2, -8),
        (2**31 - 1, 1.0000000002, 2**31 - 1),
        (2**30, 2.0, None),
        (2**30, -2.0, -(2**31)),
    ]
    lines_df = create_df(
        spark, "quantity int, price double", [case[:2] for case in cases]
    )
    assert (
        rows(
            lines_df.withColumn(
                "sales", parsing.whole_dollar_sales("quantity", "price")
            )
        )
        == cases
    )


def test_epoch_micros_ignores_dst_gap_in_session_time_zone(spark):
    timestamps_df = create_df(
        spark,
        "at timestamp_ntz",
        [(datetime(2020, 3, 8, 2, 30, 0, 1),), (datetime(1969, 12, 31),)],
    )
    assert rows(timestamps_df.select(epoch_micros("at"))) == [
        (1_583_634_600_000_001,),
        (-86_400_000_000,),
    ]
