"""JDBC store round trip on an embedded Derby database (in-process, no server)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from orderlake import jobs
from orderlake import schemas as S
from orderlake.operators import marts
from orderlake.sources import jdbc


def _rows(df):
    return {tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r)
            for r in df.collect()}


def test_store_round_trip_and_mart(spark, sf001):
    folder = tempfile.mkdtemp(prefix="derby-")
    db = jdbc.JdbcStore(url=f"jdbc:derby:{os.path.join(folder, 'shop')};create=true",
                        properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
                        num_partitions=4)
    u, _, _, o, _ = jobs._tables(spark, sf001)
    jdbc.append_table(u, db, S.USERS.store_name, S.USERS.limits)
    jdbc.append_table(o, db, S.ORDERS.store_name, S.ORDERS.limits)
    users = jdbc.read_table(spark, db, S.USERS)
    orders = jdbc.read_table(spark, db, S.ORDERS)
    assert users.rdd.getNumPartitions() == 4
    assert _rows(users) == _rows(u)
    assert _rows(orders) == _rows(o)
    mart = marts.user_sales(orders, users)
    jdbc.overwrite_table(mart, db, "user_sales")
    jdbc.overwrite_table(mart, db, "user_sales")
    back = spark.read.jdbc(db.url, "user_sales", properties=db.properties)
    assert back.count() == mart.count()
