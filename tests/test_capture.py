"""A capture that breaks off anywhere and is repeated leaves what an undisturbed one leaves.

The requests are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.plans import capture

DAY = dt.datetime(2026, 1, 1)


def _requests(spark, first=1):
    orders = [(first + k, 7, DAY, "Paid", DAY) for k in range(6)]
    lines = [(first + k, 10 * k + n, 9 - n % 2, n + 1) for k in range(5) for n in range(k)] + [(first + 5, 99, 12345, 1)]
    return (spark.createDataFrame(orders, "source_order_id long, user_id long, order_date timestamp, status string, delivery_date timestamp"),
            spark.createDataFrame(lines, "source_order_id long, source_line_id long, product_id long, quantity int"))


def _products(spark, price):
    return spark.createDataFrame([(9, Decimal(price)), (8, Decimal("2.00"))], "product_id long, price decimal(19,2)")


def _left(target, run):
    spark = target.spark
    tables = [spark.read.parquet(f"{target.root}/{name}").collect() for name in ("shop_orders", "order_details")]
    return [sorted(map(tuple, rows)) for rows in (*tables, target.report(run).collect(), target.messages().collect())]


@pytest.mark.parametrize("broken", ["store_lines", "store_headers", "publish", None])
def test_repeated_capture(spark, tmp_path, monkeypatch, broken):
    calm, target = (capture.CaptureStore(spark, f"{tmp_path}/{name}/store", f"{tmp_path}/{name}/topic") for name in ("calm", "broken"))
    capture.capture_once(calm, "a", *_requests(spark), _products(spark, "1.50"), 100, None)
    if broken:
        def fail(captured):
            raise RuntimeError("made-up failure for the test")
        with monkeypatch.context() as patch:
            patch.setattr(target, broken, fail)
            with pytest.raises(RuntimeError):
                capture.capture_once(target, "a", *_requests(spark), _products(spark, "1.50"), 100, None)
    price, last = ("99.00", (105, 10)) if broken else ("1.50", (100, None))
    for _ in range(2):  # after a failure the price and the highest ids may have changed
        captured = capture.capture_once(target, "a", *_requests(spark), _products(spark, price), *last)
    assert _left(target, "a") == _left(calm, "a")
    assert [r.order_id for r in target.report("a").orderBy("order_id").collect()] == [101, 102, 103, 104, 105]
    assert [tuple(r) for r in captured.rejected.collect()] == [(6, 12345)]


def test_an_unfinished_run_keeps_its_ids(spark, tmp_path):
    target = capture.CaptureStore(spark, f"{tmp_path}/store", f"{tmp_path}/topic")
    target.prepare("first", *_requests(spark), _products(spark, "1.00"), None, None)
    other = capture.capture_once(target, "second", *_requests(spark, 50), _products(spark, "1.00"), None, None)
    assert other.headers.agg(F.min("order_id")).first()[0] == 6 and other.lines.agg(F.min("order_detail_id")).first()[0] == 11
    capture.capture_once(target, "first", *_requests(spark), _products(spark, "1.00"), 10, 20)
    orders = spark.read.parquet(f"{target.root}/shop_orders")
    assert sorted(r.order_id for r in orders.collect()) == list(range(1, 11))
