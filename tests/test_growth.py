"""What a job moves and holds stays in proportion to its tables; the rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlake import session
from orderlake.operators import dealing, marts, models, recommend
from orderlake.operators.replication import Merged
from orderlake.plans import backlog, capture
from tests.test_plans import _plan


def _store(spark, orders=40):
    ids = spark.range(1, orders + 1)
    day = F.to_timestamp(F.lit("2026-01-01"))
    return (ids.select((F.col("id") * 10).alias("order_detail_id"), F.col("id").alias("order_id"), (F.col("id") % 3 + 1).alias("product_id"),
                       F.lit(2).alias("quantity"), F.lit(3).cast("decimal(19,2)").alias("total_amount")),
            ids.select(F.col("id").alias("order_id"), (F.col("id") % 4).alias("user_id"), day.alias("order_date"), day.alias("delivery_date"),
                       F.lit("Paid").alias("status"), F.lit(3).cast("decimal(19,2)").alias("total_amount")),
            spark.createDataFrame([(k, f"p{k}", 1) for k in (1, 2, 3)], "product_id long, name string, category_id long"),
            spark.createDataFrame([(1, "all", None)], "category_id long, name string, parent_category_id long"))


def test_buyers_months_take_more_partitions_for_more_orders(spark, monkeypatch):
    _, orders, _, _ = _store(spark)
    users = spark.createDataFrame([(k, "Gold") for k in range(3)], "user_id long, loyalty_status string")
    few = marts.user_sales(orders, users).collect()
    monkeypatch.setattr(dealing, "ROWS", 2)
    many = marts.user_sales(orders, users)
    assert ", 20), REPARTITION_BY_NUM" in _plan(many) and many.collect() == few and few[0].orders_cnt == 30


def test_merges_shuffle_into_more_partitions_for_longer_tables(spark, monkeypatch):
    lines, orders, _, _ = _store(spark)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(dealing, "ROWS", 2)
    with dealing.sized_shuffles(lines, orders):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_tasks_read_no_more_from_longer_tables(spark, tmp_path):
    session.prepare(spark)
    # Numbers that don't compress, 40 MB in one file.
    spark.range(0, 5_000_000, 1, 1).select(F.xxhash64("id").alias("id")).write.option("parquet.block.size", 4 << 20).parquet(f"{tmp_path}/rows")
    few = "spark.sql.files.minPartitionNum"  # as if the table was long for the number of cores
    spark.conf.set(few, "1")
    try:
        per_task = spark.read.parquet(f"{tmp_path}/rows").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        assert per_task < 3_000_000
    finally:
        spark.conf.unset(few)


def test_touched_months_are_found_where_orders_and_lines_are(spark):
    lines, orders, products, tree = _store(spark)
    users = spark.createDataFrame([(1, "Gold")], "user_id long, loyalty_status string")
    merged = backlog.MergedStore(Merged(users, users, None), Merged(products, products.where("product_id = 2"), None),
                                 *[Merged(t, t.where("false"), None) for t in (tree, orders, lines)])
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for touched, key in ((backlog.user_sales_touched_months, "user_id"), (backlog.product_sales_touched_months, "product_id")):
            months = touched(merged)
            assert [str(r.order_month)[:7] for r in months.collect()] == ["2026-01"]
            assert f"SortMergeJoin [{key}" not in _plan(months)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def test_suggestions_are_scored_where_the_buyers_products_are(spark, monkeypatch):
    lines, orders, products, _ = _store(spark)
    # made up for the test: product 4 is in each of buyer 1's orders with product 2
    more = lines.where("order_id % 4 = 1").withColumns({"order_detail_id": F.col("order_detail_id") + 1, "product_id": F.lit(4).cast("long")})
    args = orders, lines.unionByName(more), products.unionByName(spark.createDataFrame([(4, "p4", 1)], products.schema))
    found = recommend.recommend_products(*args)
    assert _plan(found).count("hashpartitioning(user_id") == 2  # one removes repeated products, one brings them together
    rows = sorted(map(tuple, found.collect()))
    assert [r[:3] for r in rows] == [(0, 1, 4), (2, 1, 4), (3, 1, 4)]
    monkeypatch.setattr(recommend, "SMALL_CATALOGUE", 0)
    assert sorted(map(tuple, recommend.recommend_products(*args).collect())) == rows


def test_abort_model_learns_from_stored_features(spark, monkeypatch):
    lines, orders, _, _ = _store(spark)
    users = spark.createDataFrame([], "user_id long, loyalty_status string, registration_date timestamp")
    seen = []
    monkeypatch.setattr(models, "train_abort_model", seen.append)
    monkeypatch.setattr(models, "score_abort_risk", lambda model, features: features)
    models.order_abort_risk(orders, users, lines, orders, lines)
    assert "Exchange" not in _plan(seen[0]) and seen[0].count() == 40


def test_captured_orders_are_stored_with_their_lines(spark, tmp_path):
    lines, orders, products, _ = _store(spark)
    target = capture.CaptureStore(spark, f"{tmp_path}/store", f"{tmp_path}/topic")
    captured = target.prepare("a", orders.withColumnRenamed("order_id", "source_order_id"),
                              lines.withColumnsRenamed({"order_id": "source_order_id", "order_detail_id": "source_line_id"}),
                              products.withColumn("price", F.lit(2).cast("decimal(19,2)")), None, None)
    for part in (captured.documents, captured.headers, captured.lines):  # so storing and publishing them moves no row
        assert "Exchange" not in _plan(part) and part.count() == 40
