"""Topic sources: where messages come from, as a batch or as a stream.

Offline, a topic backlog is a Parquet dataset with the broker's columns
(``topic, partition, offset, timestamp, timestamp_type, key, value``).  In
production the same columns come from Kafka; ``kafka_options`` switches the
reader to ``format("kafka")`` with ``subscribe`` and ``startingOffsets``.
The Kafka path needs the Kafka connector on the classpath and is not exercised
by the test suite.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas as S
from orderlake.sources import store


@dataclass(frozen=True)
class TopicSource:
    """A Parquet path (file or folder) or a set of Kafka options."""
    path: str | None = None
    kafka_options: dict = field(default_factory=dict)
    max_files_per_trigger: int | None = None
    max_offsets_per_trigger: int | None = None
    fail_on_data_loss: bool = True


def _kafka_columns(df: DataFrame) -> DataFrame:
    return df.select("topic", "partition", "offset", "timestamp",
                     F.col("timestampType").cast("int").alias("timestamp_type"), "key", "value")


def _split(path: str) -> tuple[str, str | None]:
    """A single Parquet file is streamed as its folder filtered to that name."""
    local = path[5:] if path.startswith("file:") else path
    if "://" not in path.replace("file://", "") and os.path.isfile(local):
        return os.path.dirname(path), os.path.basename(path)
    return path, None


def read_batch(spark: SparkSession, source: TopicSource, topics: list[str] | None = None) -> DataFrame:
    """All messages currently in the source, as a bounded DataFrame."""
    if source.kafka_options:
        opts = {"startingOffsets": "earliest", "endingOffsets": "latest",
                "subscribe": ",".join(topics or []), **source.kafka_options}
        df = _kafka_columns(spark.read.format("kafka").options(**opts).load())
    else:
        df = spark.read.schema(S.MESSAGE_SCHEMA).parquet(source.path)
    return df.where(F.col("topic").isin(*topics)) if topics else df


def read_stream(spark: SparkSession, source: TopicSource, topics: list[str] | None = None) -> DataFrame:
    """Follow the source from its earliest message as a streaming DataFrame."""
    if source.kafka_options:
        opts = {"startingOffsets": "earliest",
                "failOnDataLoss": str(source.fail_on_data_loss).lower(),
                "subscribe": ",".join(topics or []), **source.kafka_options}
        if source.max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(source.max_offsets_per_trigger)
        return _kafka_columns(spark.readStream.format("kafka").options(**opts).load())
    folder, name = _split(source.path)
    reader = spark.readStream.schema(S.MESSAGE_SCHEMA)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(source.max_files_per_trigger))
    df = reader.parquet(folder)
    return df.where(F.col("topic").isin(*topics)) if topics else df


def write_messages(messages: DataFrame, path: str | None = None,
                   kafka_options: dict | None = None) -> None:
    """Append keyed messages (``topic, key, value`` as text) to a topic sink.

    With ``kafka_options`` the rows go to Kafka (topic taken from the row);
    otherwise they are appended to a Parquet folder with the columns a broker delivers.
    There each task writes a partition, whose offsets continue after the highest in the
    folder, and all rows carry the time of the append.  One writer at a time may append.
    """
    rows = messages.select("topic", F.col("key").cast("binary").alias("key"),
                           F.col("value").cast("binary").alias("value"))
    if kafka_options:
        rows.write.format("kafka").options(**kafka_options).save()
        return
    spark = messages.sparkSession
    last = -1
    if store.exists(spark, path):
        last = spark.read.schema(S.MESSAGE_SCHEMA).parquet(path).agg(F.coalesce(F.max("offset"), F.lit(-1))).first()[0]
    in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    (rows.withColumns({"partition": F.spark_partition_id(), "offset": in_task + F.lit(last + 1),
                       "timestamp": F.current_timestamp(), "timestamp_type": F.lit(0)})
     .select(*S.MESSAGE_SCHEMA.names).write.mode("append").parquet(path))
