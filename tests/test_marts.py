from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderlake import jobs
from orderlake.operators import marts
from tests.oracle import assert_same

CASES = [
    ("order_calendar", marts.ORDER_CALENDAR_SQL, ["order_id"]),
    ("orders_with_users", marts.ORDERS_WITH_USERS_SQL, ["order_id"]),
    ("user_sales", marts.USER_SALES_SQL, ["order_month", "loyalty_status"]),
    ("order_lines_enriched", marts.ORDER_LINES_ENRICHED_SQL, ["order_detail_id"]),
    ("product_sales", marts.PRODUCT_SALES_SQL, ["order_month", "product_category", "product_name"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, odd, name, sql, key):
    for folder in (sf01, odd):
        assert_same(getattr(jobs, name)(spark, folder), sql, folder, key)


def _ts(s):
    return dt.datetime.fromisoformat(s)


def golden_tables(spark):
    """A hand-checkable shop: same-named products and categories, a repeated
    product in one order, midnight boundaries, an all-Aborted group, a user
    without orders and orphans on every join."""
    users = spark.createDataFrame([
        (1, "Ada", "Ash", "u1@example.com", "+15550101", _ts("2023-01-01 00:00:00"), "Gold"),
        (2, "Bo", "Birch", "u2@example.com", "+15550102", _ts("2023-01-02 00:00:00"), "Gold"),
        (3, "Cy", "Cedar", "u3@example.com", "+15550103", _ts("2023-01-03 00:00:00"), "Basic"),
        (4, "Di", "Dale", "u4@example.com", "+15550104", _ts("2023-01-04 00:00:00"), "Platinum"),
        (5, "Zoé", "Elm", "u5@example.com", "+15550105", _ts("2024-06-01 00:00:00"), "Silver"),
    ], "user_id long, first_name string, last_name string, email string, phone_number string,"
       " registration_date timestamp, loyalty_status string")
    categories = spark.createDataFrame([
        (1, "Outdoor", None), (2, "Gear", 1), (3, "Kitchen", None), (4, "Gear", 3), (5, "Knives", 4),
    ], "category_id long, name string, parent_category_id long")
    products = spark.createDataFrame([
        (1, "Steel Cup", "For camping", 2, Decimal("2.50"), 10, _ts("2020-01-01 00:00:00")),
        (2, "Steel Cup", "For measuring", 4, Decimal("3.00"), 20, _ts("2020-01-02 00:00:00")),
        (3, "Bread Knife", "Serrated", 5, Decimal("10.01"), 30, _ts("2020-01-03 00:00:00")),
        (4, "Tarp", "Waterproof", 1, Decimal("7.25"), 1, _ts("2020-01-04 00:00:00")),
        (5, "Lost Item", "Unfiled", 99, Decimal("1.00"), 50, _ts("2020-01-05 00:00:00")),
    ], "product_id long, name string, description string, category_id long,"
       " price decimal(19,2), stock_quantity int, creation_date timestamp")
    orders = spark.createDataFrame([
        (1, 1, _ts("2024-01-31 23:00:00"), Decimal("10.50"), "Completed", _ts("2024-02-01 02:00:00")),
        (2, 1, _ts("2024-01-10 01:00:00"), Decimal("10.01"), "Paid", _ts("2024-01-10 23:00:00")),
        (3, 2, _ts("2024-01-15 12:00:00"), Decimal("6.00"), "Aborted", _ts("2024-01-19 12:00:00")),
        (4, 3, _ts("2024-02-28 08:00:00"), Decimal("21.75"), "Aborted", _ts("2024-03-01 08:00:00")),
        (5, 5, _ts("2024-02-01 00:00:00"), Decimal("3.50"), "Pending", _ts("2024-02-04 00:00:00")),
        (6, 99, _ts("2024-02-05 10:00:00"), Decimal("20.02"), "Completed", _ts("2024-02-06 10:00:00")),
    ], "order_id long, user_id long, order_date timestamp, total_amount decimal(19,2),"
       " status string, delivery_date timestamp")
    lines = spark.createDataFrame([
        (1, 1, 1, 2, Decimal("2.50"), Decimal("5.00")),
        (2, 1, 1, 1, Decimal("2.50"), Decimal("2.50")),
        (3, 1, 2, 1, Decimal("3.00"), Decimal("3.00")),
        (4, 2, 3, 1, Decimal("10.01"), Decimal("10.01")),
        (5, 3, 2, 2, Decimal("3.00"), Decimal("6.00")),
        (6, 4, 4, 3, Decimal("7.25"), Decimal("21.75")),
        (7, 5, 1, 1, Decimal("2.50"), Decimal("2.50")),
        (8, 5, 5, 1, Decimal("1.00"), Decimal("1.00")),
        (9, 6, 3, 2, Decimal("10.01"), Decimal("20.02")),
        (10, 77, 1, 1, Decimal("2.50"), Decimal("2.50")),
    ], "order_detail_id long, order_id long, product_id long, quantity int,"
       " price_per_unit decimal(19,2), total_amount decimal(19,2)")
    return users, categories, products, orders, lines


def test_user_sales_golden(spark):
    users, _, _, orders, _ = golden_tables(spark)
    rows = [tuple(r) for r in marts.user_sales(orders, users)
            .orderBy("order_month", "loyalty_status").collect()]
    assert rows == [
        (_ts("2024-01-01 00:00:00"), "Gold", 3, 1, 1, 0, 1, 2, Decimal("26.51"),
         Decimal("8.836667"), Decimal("20.51"), pytest.approx(5 / 3)),
        (_ts("2024-02-01 00:00:00"), "Basic", 1, 0, 0, 0, 1, 1, Decimal("21.75"),
         Decimal("21.750000"), None, 2.0),
        (_ts("2024-02-01 00:00:00"), "Silver", 1, 0, 0, 1, 0, 1, Decimal("3.50"),
         Decimal("3.500000"), Decimal("3.50"), 3.0),
    ]


def test_product_sales_golden(spark):
    _, categories, products, orders, lines = golden_tables(spark)
    rows = [tuple(r) for r in marts.product_sales(lines, orders, products, categories)
            .orderBy("order_month", "product_category", "product_name").collect()]
    jan, feb = _ts("2024-01-01 00:00:00"), _ts("2024-02-01 00:00:00")
    assert rows == [
        (jan, "Gear", "Steel Cup", 2, 6, 2, None, None, 4, Decimal("16.50"), Decimal("10.50")),
        (jan, "Knives", "Bread Knife", 1, 1, None, 1, None, None, Decimal("10.01"), Decimal("10.01")),
        (feb, "Gear", "Steel Cup", 1, 1, None, None, 1, None, Decimal("2.50"), Decimal("2.50")),
        (feb, "Knives", "Bread Knife", 1, 2, None, None, None, 2, Decimal("20.02"), Decimal("20.02")),
        (feb, "Outdoor", "Tarp", 1, 3, 3, None, None, None, Decimal("21.75"), None),
    ]


def test_mart_schemas(spark, sf001):
    us = jobs.user_sales(spark, sf001)
    assert [f.dataType.simpleString() for f in us.schema.fields] == [
        "timestamp", "string", "bigint", "bigint", "bigint", "bigint", "bigint", "bigint",
        "decimal(29,2)", "decimal(23,6)", "decimal(29,2)", "double"]
    ps = jobs.product_sales(spark, sf001)
    assert [f.dataType.simpleString() for f in ps.schema.fields] == [
        "timestamp", "string", "string", "bigint", "bigint", "bigint", "bigint", "bigint",
        "bigint", "decimal(29,2)", "decimal(29,2)"]
