from __future__ import annotations

from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.operators import models


def test_abort_model_is_calibrated_on_held_out_orders(spark, sf01):
    u, _, _, o, d = jobs._tables(spark, sf01)
    feats = models.order_features(o, u, d)
    train, test = feats.randomSplit([0.8, 0.2], seed=7)
    model = models.train_abort_model(train)
    scored = models.score_abort_risk(model, test).join(test.select("order_id", "status"), "order_id")
    stats = scored.agg(F.avg("abort_probability").alias("p"),
                       F.avg((F.col("status") == "Aborted").cast("double")).alias("rate"),
                       F.min("abort_probability").alias("lo"),
                       F.max("abort_probability").alias("hi")).first()
    assert 0.0 <= stats.lo <= stats.hi <= 1.0
    assert abs(stats.p - stats.rate) < 0.03


def test_abort_risk_scores_every_new_order(spark, odd):
    out = jobs.order_abort_risk(spark, odd)
    assert out.count() == jobs.replicate_orders(spark, odd).count()
    assert out.where("abort_probability IS NULL").count() == 0


def test_forecast_beats_nothing_and_covers_catalogue(spark, sf01):
    _, p, _, o, d = jobs._tables(spark, sf01)
    out = models.product_demand_forecast(d, o, p)
    assert out.count() == p.count()
    assert out.where("forecast_quantity < 0").count() == 0
    # held out: forecast the last month from the months before it
    last = o.select(F.max(F.date_trunc("month", "order_date"))).first()[0]
    before = o.where(F.date_trunc("month", "order_date") < F.lit(last))
    f = models.product_demand_forecast(d, before, p)
    actual = (d.join(o.where(F.date_trunc("month", "order_date") == F.lit(last)), "order_id")
              .groupBy("product_id").agg(F.sum("quantity").alias("q")))
    miss = F.col("forecast_quantity") - F.col("q")
    err = (f.join(actual, "product_id", "left").fillna(0, ["q"])
           .agg(F.avg(miss * miss).alias("squared"), F.avg(F.col("q") * F.col("q")).alias("zero_squared"),
                F.avg(F.abs(miss)).alias("mae"), F.avg("q").alias("zero_mae")).first())
    # an average is judged by its squared error: most products sell nothing in a month, so zeros have the least absolute one
    assert err.squared < 0.6 * err.zero_squared
    assert err.mae <= err.zero_mae * 1.5


def test_abort_risk_tells_risky_orders_apart(spark, sf01):
    u, _, _, o, d = jobs._tables(spark, sf01)
    # made up for the test: orders over a certain total are aborted
    risky = F.col("log_total") > 7
    feats = models.order_features(o, u, d).withColumn("status", F.when(risky, "Aborted").otherwise("Paid"))
    train, test = feats.randomSplit([0.8, 0.2], seed=7)
    scored = models.score_abort_risk(models.train_abort_model(train), test).join(test.select("order_id", risky.alias("risky")), "order_id")
    p = {r.risky: r.p for r in scored.groupBy("risky").agg(F.avg("abort_probability").alias("p")).collect()}
    assert p[True] > p[False] + 0.3
