"""Streaming monitors over the raw topic: message rate and de-duplicated messages.

Both keep their state in tables rather than in streaming state, so results are
exact, late messages are never dropped, and a restart (or a replayed batch)
changes nothing:

* every micro-batch appends the positions it has not seen before to a message
  store (an anti join against the store, restricted to the partitions the batch
  touches);
* results are derived from the store, so each result row exists once: the
  message rate recomputes the days a batch touches and overwrites just those
  day partitions; the copy report aggregates the store when it is read.

``message_rate`` partitions by day of broker time and recomputes the touched
days; ``dedupe`` keeps the position-deduplicated store and aggregates copies
when the report is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.json import payload_text
from orderlake.operators.messages import POSITION
from orderlake.sources.topics import TopicSource, read_stream
from orderlake.streaming.replicate import await_all

def _append_new(batch: DataFrame, path: str, part: str) -> DataFrame:
    """Append batch rows whose position is not stored yet; returns the new rows."""
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(POSITION)
    try:
        stored = spark.read.parquet(path)
        parts = F.broadcast(fresh.select(part).distinct())
        have = stored.join(parts, part, "left_semi").select(*POSITION)
        fresh = fresh.join(have, POSITION, "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    fresh = fresh.persist()
    fresh.write.mode("append").partitionBy(part).parquet(path)
    return fresh


def _window_counts(messages: DataFrame) -> DataFrame:
    w = F.window("timestamp", "1 minute")
    empty = F.col("value").isNull() | (F.length("value") == 0)
    return (messages.groupBy("topic", w.alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct(F.col("key")).alias("distinct_keys"),
        F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.count(F.when(empty, 1)).alias("null_values"))
        .select("topic", F.col("w.start").alias("window_start"), "messages", "distinct_keys",
                "value_bytes", "null_values"))


def message_rate_query(spark: SparkSession, source: TopicSource, root: str,
                       available_now: bool = True):
    store_path, out_path = f"{root}/messages", f"{root}/message_rate"

    def process(batch: DataFrame, epoch_id: int) -> None:
        s = batch.sparkSession
        b = batch.withColumn("day", F.date_format("timestamp", "yyyy-MM-dd"))
        new = _append_new(b, store_path, "day")
        # Days of the whole batch: a replay counts what was stored before a crash.
        days = F.broadcast(b.select("day").distinct())
        touched = s.read.parquet(store_path).join(days, "day", "left_semi")
        counts = _window_counts(touched).withColumn("day", F.date_format("window_start", "yyyy-MM-dd"))
        counts.write.mode("overwrite").partitionBy("day").parquet(out_path)
        new.unpersist()

    writer = (read_stream(spark, source).writeStream
              .option("checkpointLocation", f"{root}/_checkpoints/message_rate")
              .foreachBatch(process))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(), out_path


def dedupe_messages(messages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per group of copies (same topic, key bytes and value bytes): the
    earliest copy by (timestamp, partition, offset) and its number of positions.

    ``messages`` must hold each (topic, partition, offset) once.
    """
    group = [*(extra or []), "topic", "key", "value"]
    first = F.struct("timestamp", "partition", "offset")
    return (messages.groupBy(*group)
            .agg(F.min_by(F.struct("partition", "offset", "timestamp"), first).alias("f"),
                 F.count(F.lit(1)).alias("copies"))
            .select("topic", "f.partition", "f.offset", F.col("f.timestamp").alias("broker_time"),
                    payload_text("key").alias("key_text"), payload_text("value").alias("value_text"),
                    "copies", *(extra or [])))


def dedupe_query(spark: SparkSession, source: TopicSource, root: str, available_now: bool = True):
    """Keep an exactly-once store of delivered messages (one row per position).

    Each micro-batch appends only positions not stored yet; re-deliveries carry
    the same broker time, so the check reads only the days the batch touches.
    The per-group report is an aggregation over this store (``dedupe_report``),
    so a group's earliest copy and its copy count stay exact whenever a later
    copy arrives, and no micro-batch rewrites earlier results.
    """
    store_path = f"{root}/messages"

    def process(batch: DataFrame, epoch_id: int) -> None:
        b = batch.withColumn("day", F.date_format("timestamp", "yyyy-MM-dd"))
        _append_new(b, store_path, "day").unpersist()

    writer = (read_stream(spark, source).writeStream
              .option("checkpointLocation", f"{root}/_checkpoints/dedupe")
              .foreachBatch(process))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(), store_path


def dedupe_report(spark: SparkSession, store_path: str) -> DataFrame:
    """One row per group of copies over the stored messages."""
    return dedupe_messages(spark.read.parquet(store_path).drop("day"))


def run_message_rate(spark: SparkSession, source: TopicSource, root: str) -> DataFrame:
    q, out = message_rate_query(spark, source, root)
    await_all([q])
    return spark.read.parquet(out).drop("day")


def run_dedupe(spark: SparkSession, source: TopicSource, root: str) -> DataFrame:
    q, store_path = dedupe_query(spark, source, root)
    await_all([q])
    return dedupe_report(spark, store_path)
