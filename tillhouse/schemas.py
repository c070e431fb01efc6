"""Table definitions for the sources and the star schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(21, 2)

MAX_BIGINT = 2**63 - 1

# Maximum length of each warehouse string column, in Unicode code points.
MAX_LENGTHS = {
    "product_name": 255,
    "supplier_name": 255,
    "customer_name": 255,
    "gender": 10,
    "store_name": 255,
}


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and its column types, in column order."""

    name: str
    types: dict[str, DataType]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        """The first column, which is the primary key of a warehouse table."""
        return self.columns[0]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.types.items()]
        )


@dataclass(frozen=True, eq=False)
class Dimension(Table):
    """A dimension table, with its short name and the fact table's foreign key column."""

    label: str
    fact_column: str


# Transactions from a source that provides no feed position.
ORDER_LINES = Table(
    "transactions",
    {
        "order_id": STRING,
        "order_date": STRING,
        "product_id": STRING,
        "customer_id": STRING,
        "customer_name": STRING,
        "gender": STRING,
        "quantity_ordered": INT,
    },
)
# feed_pos increases in arrival order, and rows with the same feed_pos are exact duplicates.
TRANSACTIONS = Table("transactions", {"feed_pos": BIGINT, **ORDER_LINES.types})
FEED = Table(
    "raw_transactions",
    {"feed_pos": BIGINT, "recorded_at": TIMESTAMP, **ORDER_LINES.types},
)
MASTER_DATA = Table(
    "master_data",
    {
        "product_id": STRING,
        "product_name": STRING,
        "product_price": STRING,
        "supplier_id": BIGINT,
        "supplier_name": STRING,
        "store_id": BIGINT,
        "store_name": STRING,
    },
)
MASTER_CHANGES = Table(
    "master_changes",
    {
        "change_id": BIGINT,
        "changed_at": TIMESTAMP,
        "is_removed": BooleanType(),
        **MASTER_DATA.types,
    },
)

PRODUCT_DIM = Dimension(
    "product_dim",
    {"product_id": BIGINT, "product_name": STRING, "product_price": PRICE},
    label="product",
    fact_column="product_id",
)
SUPPLIER_DIM = Dimension(
    "supplier_dim",
    {"supplier_id": BIGINT, "supplier_name": STRING},
    label="supplier",
    fact_column="supplier_id",
)
CUSTOMER_DIM = Dimension(
    "customer_dim",
    {"customer_id": BIGINT, "customer_name": STRING, "gender": STRING},
    label="customer",
    fact_column="customer_id",
)
STORE_DIM = Dimension(
    "store_dim",
    {"store_id": BIGINT, "store_name": STRING},
    label="store",
    fact_column="store_id",
)
TIME_DIM = Dimension(
    "time_dim",
    {
        "date_key": DATE,
        "cal_day": INT,
        "cal_month": INT,
        "cal_quarter": INT,
        "cal_year": INT,
    },
    label="date",
    fact_column="order_date",
)
FACTS = Table(
    "transactions_fact",
    {
        "order_id": BIGINT,
        "order_date": DATE,
        "product_id": BIGINT,
        "customer_id": BIGINT,
        "supplier_id": BIGINT,
        "store_id": BIGINT,
        "sales_amount": INT,
    },
)
REJECTS = Table("rejected_rows", {**TRANSACTIONS.types, "reject_reason": STRING})

DIMENSIONS = (PRODUCT_DIM, SUPPLIER_DIM, CUSTOMER_DIM, STORE_DIM, TIME_DIM)
STAR_TABLES = (*DIMENSIONS, FACTS)

# A snapshot of the six warehouse tables.
StarSchema = dict[Table, DataFrame]
