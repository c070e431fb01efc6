"""Generate a small random dataset with frequent invalid values, edge cases and duplicate keys.

All names and malformed strings are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tillhouse import schemas

INVALID_IDS = [
    None,
    "",
    "n/a",
    "7.0",
    " 7",
    "7 ",
    "7\n",
    "1e3",
    "٧",
    "+",
    "9223372036854775808",
]
INVALID_DATES = [
    None,
    "",
    "02/30/19",
    "04/19/2019 10:00",
    "2019-04-19",
    " 04/19/19",
    "4/19/19\n",
    "00/00/00",
]
VALID_DATES = [
    "04/20/19 08:46",
    "4/9/9",
    "02/29/20 x",
    "12/31/49",
    "01/01/00",
    "03/08/20 02:30",
    "7/4/20",
    "3/1/20",
]
PRE_2000_DATES = ["04/19/99 10:00", "01/01/50", "12/31/99"]
VALID_PRICES = [
    "19.99$",
    "5$",
    "5.00$",
    " 8.20 $",
    "1.5e2$",
    "1.005$",
    "-2.675$",
    "0$",
    ".5$ each",
    "99999999.99$",
]
INVALID_PRICES = [
    None,
    "9.99",
    "$9.99",
    "1,200$",
    "NaN$",
    "Infinity$",
    "99999999.995$",
    "5d$",
    "\t5$",
]
EDGE_CASE_NAMES = [
    None,
    "",
    "x" * 256,
    "📦" * 255,
    'a "b", \\c\\',
    "line\nbreak",
    "cr\r\nlf",
    "～",
    "\\N",
]
GENDERS = ["Female", "Male", "F", "", None, "Non-binary", "Undisclosed"]
QUANTITIES = [1, 1, 1, 2, 3, 100, -1, 0, None, 2_147_483_647]

# Daylight saving time starts in New York on this date: clocks skip from 02:00 to 03:00.
FEED_START = datetime(2020, 3, 8, 1, 30)

# Rows covering nulls, duplicates, repeated orders, and values that violate the constraints of several dimensions.
EDGE_CASE_MASTER_ROWS = [
    ("1", "Cable", "5$", 1, "Acme", 1, "Depot"),
    ("2", "x" * 256, "3$", 1, "Apex", 2, "Annex"),
    ("3", None, "2$", None, None, None, None),
    ("4", "Plug", "1$", 2, "y" * 256, 1, "Shed"),
    (None, None, None, None, None, None, None),
]
EDGE_CASE_FEED_ROWS = [
    (1, FEED_START, "1", "06/01/20", "2", "1", None, None, None),
    (2, FEED_START, "2", "06/01/99", "4", "2", "z" * 256, "F", 1),
    *[(3, FEED_START, "3", "06/02/20", "1", "2", "Ada", "F", 1)] * 2,
    (4, FEED_START, "1", "06/03/20", "3", "2", "z" * 256, "", 2),
    (5, FEED_START, None, None, None, None, None, None, None),
    (6, FEED_START, "3", "06/04/20", "1", "3", "", None, 1),
]


def generate_dirty_tables(seed: int) -> dict[schemas.Table, list[tuple]]:
    rng = random.Random(seed)

    def sample_value(normal_values: list, edge_cases: list, edge_case_rate: float):
        return rng.choice(
            edge_cases if rng.random() < edge_case_rate else normal_values
        )

    def generate_id(upper_bound: int) -> str | None:
        number = rng.randrange(-1, upper_bound)
        return sample_value([str(number)] * 6 + [f"{number:+05d}"], INVALID_IDS, 0.05)

    def sample_name(*normal_names: str) -> str | None:
        return sample_value(list(normal_names), EDGE_CASE_NAMES + ["y" * 300] * 3, 0.3)

    def sample_supplier_name() -> str | None:
        return sample_name(
            "DJI",
            "DJI",
            "dji ",
            "Acme",
            "ACME",
            "Ärla",
            "ärla",
            *[f"Maker {n}" for n in range(20)],
        )

    def generate_master_row(num_products: int) -> tuple:
        return (
            generate_id(num_products),
            sample_name("Drone", "Cable", "cable", "Mouse"),
            sample_value(VALID_PRICES, INVALID_PRICES, 0.15),
            sample_value(list(range(14)), [None], 0.1),
            sample_supplier_name(),
            sample_value(list(range(6)), [None], 0.1),
            sample_name("Tech Haven", "tech haven", "Depot"),
        )

    feed, timestamp = [], FEED_START
    for position in range(-6, 1800, 3):
        timestamp += timedelta(
            seconds=rng.choice(
                [0, 0.000001, 1, 500, 500, 60_000 if position > 90 else 0]
            )
        )
        order_date = sample_value(VALID_DATES, INVALID_DATES + PRE_2000_DATES * 2, 0.15)
        customer = (
            generate_id(60),
            sample_name("Ada Lund", "ADA LUND", "Ben Oak"),
            rng.choice(GENDERS),
        )
        row = (
            position,
            timestamp,
            generate_id(400),
            order_date,
            generate_id(46),
            *customer,
            rng.choice(QUANTITIES),
        )
        feed += [row] * sample_value([1], [2, 3], 0.1)
    change_timestamps = [
        row[1] + timedelta(days=days) for row in feed[::25] for days in (0, 14)
    ]
    changes = [
        (
            change_id,
            rng.choice(change_timestamps),
            rng.random() < 0.25,
            *generate_master_row(46),
        )
        for change_id in range(-3, 150)
    ]
    rng.shuffle(feed)

    dates = [
        date(1999, 4, 19),
        *[date(2017, 12, 2) + timedelta(days=11 * n) for n in range(76)],
    ]
    amounts = [0, -5, 10, 10, 10, 12, 25, 40, 2_000_000_000]
    facts = [
        (
            order_id,
            rng.choice(dates),
            *[rng.randrange(n) for n in (22, 22, 9, 5)],
            rng.choice(amounts),
        )
        for order_id in range(-900, 300, 3)
    ]
    return {
        schemas.FEED: feed,
        schemas.MASTER_DATA: [generate_master_row(40) for _ in range(90)],
        schemas.MASTER_CHANGES: changes,
        schemas.FACTS: facts,
        schemas.PRODUCT_DIM: [
            (key, sample_name("Drone", "Cable", "Mouse"), Decimal("5.00"))
            for key in range(20)
        ],
        schemas.SUPPLIER_DIM: [
            (key, "DJI" if key < 2 else sample_supplier_name()) for key in range(8)
        ],
        schemas.CUSTOMER_DIM: [
            (key, sample_name("Ada Lund", "Ben Oak"), rng.choice(GENDERS))
            for key in range(20)
        ],
        schemas.STORE_DIM: [
            (0, None),
            (1, "Tech Haven"),
            (2, "Tech Haven"),
            (3, "Tech Haven "),
        ],
        schemas.TIME_DIM: [
            (day, day.day, day.month, (day.month + 2) // 3, day.year)
            for day in dates[:-8]
        ],
    }
