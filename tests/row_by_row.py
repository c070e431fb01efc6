"""Row-by-row Python reference implementation of the load rules, used to verify the set-based load."""

import re
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from tests.support import to_multiset
from tillhouse import schemas


def to_id(text):
    if (
        text is not None
        and re.fullmatch(r"[+-]?[0-9]+", text)
        and -(2**63) <= int(text) < 2**63
    ):
        return int(text)
    return None


def to_date(text):
    match = re.fullmatch(
        r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{1,2})", (text or "").split(" ")[0]
    )
    if not match:
        return None
    month, day, year = map(int, match.groups())
    try:
        return date(year + (2000 if year < 50 else 1900), month, day)
    except ValueError:
        return None


def to_price(text):
    amount, dollar_sign, _ = (text or "").partition("$")
    if not dollar_sign or not re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", amount
    ):
        return None
    return Decimal(amount) if abs(Decimal(amount)) < Decimal("99999999.995") else None


def build_product_lookup(master) -> dict:
    """Map each product ID to its lowest (supplier ID, store ID, raw price, product name, supplier name, store name)."""
    candidates = {}
    for (
        product_id,
        product_name,
        price,
        supplier_id,
        supplier_name,
        store_id,
        store_name,
    ) in master:
        values = (
            supplier_id or 0,
            store_id or 0,
            price,
            product_name,
            supplier_name,
            store_name,
        )
        candidates.setdefault(to_id(product_id), []).append(values)
    candidates.pop(None, None)
    return {
        product_id: min(rows, key=lambda row: [(v is not None, v) for v in row])
        for product_id, rows in candidates.items()
    }


class RowByRowWarehouse:
    def __init__(self, existing_tables=None):
        existing_tables = existing_tables or {}
        self.tables = {
            table: {row[0]: row for row in existing_tables.get(table, [])}
            for table in schemas.STAR_TABLES
        }
        self.rejects = []

    def load(self, feed, master) -> "RowByRowWarehouse":
        products = build_product_lookup(master)
        for position, _, *transaction in sorted(feed, key=lambda line: line[0]):
            if reason := self._insert(products, *transaction):
                self.rejects.append((position, *transaction, reason))
        return self

    def assert_equals(self, read_table) -> None:
        """Assert that all seven tables match the output of ``read_table(table)``."""
        for table, expected in self.tables.items():
            assert to_multiset(read_table(table)) == Counter(
                expected.values()
            ), table.name
        assert to_multiset(read_table(schemas.REJECTS)) == Counter(self.rejects)

    def assert_stored_in(self, store) -> None:
        self.assert_equals(lambda table: store.read(table.name))

    def _insert(
        self,
        products,
        order_id,
        order_date,
        product_id,
        customer_id,
        customer_name,
        gender,
        quantity,
    ):
        order_id = to_id(order_id)
        order_date = to_date(order_date)
        product_id = to_id(product_id)
        customer_id = to_id(customer_id)
        if product_id not in products:
            return "unmatched_product"
        supplier_id, store_id, price, product_name, supplier_name, store_name = (
            products[product_id]
        )
        if order_date is None:
            return "bad_date"
        if (price := to_price(price)) is None:
            return "bad_price"
        if order_id is None or customer_id is None:
            return "bad_id"
        if not -(2**31) <= (sales := int((quantity or 0) * float(price))) < 2**31:
            return "bad_sales"

        def is_valid_length(text, max_length=255):
            return len(text or "") <= max_length

        rounded_price = price.quantize(Decimal("0.01"), ROUND_HALF_UP)
        dimension_rows = [
            (
                schemas.PRODUCT_DIM,
                is_valid_length(product_name),
                (product_id, product_name, rounded_price),
            ),
            (
                schemas.SUPPLIER_DIM,
                is_valid_length(supplier_name),
                (supplier_id, supplier_name),
            ),
            (
                schemas.CUSTOMER_DIM,
                is_valid_length(customer_name) and is_valid_length(gender, 10),
                (customer_id, customer_name, gender),
            ),
            (schemas.STORE_DIM, is_valid_length(store_name), (store_id, store_name)),
            (
                schemas.TIME_DIM,
                order_date.year >= 2000,
                (
                    order_date,
                    order_date.day,
                    order_date.month,
                    (order_date.month + 2) // 3,
                    order_date.year,
                ),
            ),
        ]
        for table, is_valid, row in dimension_rows:
            if is_valid:
                self.tables[table].setdefault(row[0], row)
        if any(row[0] not in self.tables[table] for table, _, row in dimension_rows):
            return "missing_dimension"
        if order_id in self.tables[schemas.FACTS]:
            return "duplicate_order"
        self.tables[schemas.FACTS][order_id] = (
            order_id,
            order_date,
            product_id,
            customer_id,
            supplier_id,
            store_id,
            sales,
        )
        return None
