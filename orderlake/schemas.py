"""One definition per store table: columns, key, required columns, text limits, topic.

Every other module derives schemas, validity rules and message layouts from
these specs, so a column is declared exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 2)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    nullable: bool = False
    max_len: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    topic: str | None = None
    stored_as: str | None = None  # file/table name in the store, if different
    extra: dict = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    @property
    def limits(self) -> dict[str, int]:
        return {c.name: c.max_len for c in self.columns if c.max_len}

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def store_name(self) -> str:
        return self.stored_as or self.name


USERS = TableSpec("users", (
    Column("user_id", T.LongType()),
    Column("first_name", T.StringType(), max_len=255),
    Column("last_name", T.StringType(), max_len=255),
    Column("email", T.StringType(), max_len=255),
    Column("phone_number", T.StringType(), max_len=50),
    Column("registration_date", T.TimestampType()),
    Column("loyalty_status", T.StringType(), max_len=50),
), topic="users", stored_as="shop_users")

PRODUCTS = TableSpec("products", (
    Column("product_id", T.LongType()),
    Column("name", T.StringType(), max_len=255),
    Column("description", T.StringType(), max_len=1000),
    Column("category_id", T.LongType()),
    Column("price", MONEY),
    Column("stock_quantity", T.IntegerType()),
    Column("creation_date", T.TimestampType()),
), topic="products")

CATEGORIES = TableSpec("product_categories", (
    Column("category_id", T.LongType()),
    Column("name", T.StringType(), max_len=255),
    Column("parent_category_id", T.LongType(), nullable=True),
), topic="product_categories")

ORDERS = TableSpec("orders", (
    Column("order_id", T.LongType()),
    Column("user_id", T.LongType()),
    Column("order_date", T.TimestampType()),
    Column("total_amount", MONEY),
    Column("status", T.StringType(), max_len=255),
    Column("delivery_date", T.TimestampType()),
), topic="orders", stored_as="shop_orders")

ORDER_DETAILS = TableSpec("order_details", (
    Column("order_detail_id", T.LongType()),
    Column("order_id", T.LongType()),
    Column("product_id", T.LongType()),
    Column("quantity", T.IntegerType()),
    Column("price_per_unit", MONEY),
    Column("total_amount", MONEY),
), topic="orders")

STORE_TABLES = (CATEGORIES, PRODUCTS, USERS, ORDERS, ORDER_DETAILS)
BY_NAME = {t.name: t for t in STORE_TABLES}

#: The documented value domains (case-sensitive, untrimmed).
ORDER_STATUSES = ("Aborted", "Pending", "Paid", "Completed")
LOYALTY_TIERS = ("Platinum", "Gold", "Silver", "Basic")

#: Columns of a message as a broker delivers it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])
