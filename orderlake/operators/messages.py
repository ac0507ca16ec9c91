"""Topic messages: scan, decode, unnest, nest and publish.

A message has ``topic, partition, offset, timestamp, key, value``; rows that
repeat a (topic, partition, offset) are copies of one delivery and count once.
Payloads are UTF-8 JSON objects with the store's column names; an order embeds
its lines in an ``order_details`` array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake import schemas as S
from orderlake.functions import json as J

POSITION = ["topic", "partition", "offset"]


def distinct_messages(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """One row per (topic, partition, offset), optionally for one topic.

    Rows sharing a position are whole copies of one delivery, so a plain
    ``distinct`` (a hash aggregate with no buffers) removes them.
    """
    m = messages if topic is None else messages.where(F.col("topic") == F.lit(topic))
    return m.distinct()


def fence(df: DataFrame) -> DataFrame:
    """Re-emit ``df``'s rows through a generator.

    Filters on the emitted columns cannot be pushed below a generator, so an
    expensive expression computed before the fence (a JSON parse, a decode) is
    evaluated once per row instead of once per reference in later predicates.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def with_payload(messages: DataFrame) -> DataFrame:
    """Add ``value_text`` and ``doc`` (the parsed payload, NULL unless a JSON object)."""
    text = J.payload_text("value")
    parsed = (messages
              .withColumn("value_text", text)
              .withColumn("doc", F.when(J.is_object_text(F.col("value_text")),
                                        J.parse(F.col("value_text")))))
    return fence(parsed)


def topic_scan(messages: DataFrame) -> DataFrame:
    """Every distinct message with key and value decoded as UTF-8 text."""
    return (distinct_messages(messages)
            .select("topic", "partition", "offset", F.col("timestamp").alias("broker_time"),
                    J.payload_text("key").alias("key_text"),
                    J.payload_text("value").alias("value_text")))


def decode_topic(messages: DataFrame, spec: S.TableSpec) -> DataFrame:
    """Decode every message of ``spec.topic`` permissively against ``spec``."""
    m = with_payload(distinct_messages(messages, spec.topic))
    return m.select("partition", "offset", F.col("timestamp").alias("broker_time"),
                    *J.decode_columns(F.col("doc"), spec))


def decode_order_headers(messages: DataFrame) -> DataFrame:
    """Decode order headers and count the embedded lines (0 when there is no array)."""
    m = with_payload(distinct_messages(messages, S.ORDERS.topic))
    arr = J.array_field(F.col("doc"), "order_details")
    return m.select("partition", "offset", F.col("timestamp").alias("broker_time"),
                    *J.decode_columns(F.col("doc"), S.ORDERS),
                    F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("int")
                    .alias("line_count"))


def order_line_candidates(parsed_orders: DataFrame) -> DataFrame:
    """One row per element of each parsed order's ``order_details`` array.

    ``parsed_orders`` carries ``with_payload`` columns.  Elements that are
    objects, or JSON strings holding an object, decode permissively; any other
    element yields all-NULL line columns.  ``order_id`` is the line's own.
    """
    exploded = (parsed_orders.where(F.col("doc").isNotNull())
                .select("*", F.posexplode(J.array_field(F.col("doc"), "order_details"))
                        .alias("line_pos", "elem")))
    obj = J.element_object(F.col("elem"))
    return fence(exploded.select(
        "topic", "partition", "offset", "timestamp",
        F.col("line_pos").cast("int").alias("line_pos"),
        F.to_json(F.col("elem")).alias("line_text"),
        *J.decode_columns(obj, S.ORDER_DETAILS)))


def explode_order_lines(messages: DataFrame) -> DataFrame:
    """Unnest embedded order lines, one permissively decoded row per array element."""
    lines = order_line_candidates(with_payload(distinct_messages(messages, S.ORDERS.topic)))
    return lines.select("partition", "offset", "line_pos", *S.ORDER_DETAILS.names)


# ------------------------------------------------------------------ nesting and publishing

LINE_STRUCT = T.StructType([T.StructField(c.name, c.dtype) for c in S.ORDER_DETAILS.columns])


def nest_order_documents(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order with its lines embedded in ascending ``order_detail_id``.

    Lines are grouped per order with a partial (map-side) aggregation; the
    group of one order is its own line list.  An order without lines gets an
    empty array; lines without an order are left out.
    """
    nested = (lines.groupBy("order_id")
              .agg(F.sort_array(F.collect_list(F.struct(*S.ORDER_DETAILS.names)))
                   .alias("order_details")))
    empty = F.array().cast(T.ArrayType(LINE_STRUCT))
    return (orders.join(nested.hint("merge"), "order_id", "left")
            .select(*S.ORDERS.names,
                    F.coalesce(F.col("order_details"), empty).alias("order_details")))


def to_messages(rows: DataFrame, spec: S.TableSpec, extra: list[str] | None = None) -> DataFrame:
    """Rows as keyed messages: key = id as decimal text, value = JSON object."""
    cols = spec.names + (extra or [])
    return rows.select(F.lit(spec.topic).alias("topic"),
                       F.col(spec.key).cast("string").alias("key"),
                       J.encode(*cols).alias("value"))


def publish_order_documents(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return to_messages(nest_order_documents(orders, lines), S.ORDERS, ["order_details"])


def message_key_mismatches(messages: DataFrame) -> DataFrame:
    """Messages whose key is missing or differs from the payload's entity id."""
    m = with_payload(distinct_messages(messages))
    payload_id = F.coalesce(*[
        F.when(F.col("topic") == F.lit(spec.topic), J.typed_field(F.col("doc"), spec.key, T.LongType()))
        for spec in (S.USERS, S.PRODUCTS, S.CATEGORIES, S.ORDERS)])
    key_text = J.payload_text("key")
    out = m.select("topic", "partition", "offset", key_text.alias("key_text"),
                   payload_id.alias("payload_id"))
    return out.where(F.col("key_text").isNull() | F.col("payload_id").isNull()
                     | (F.col("key_text") != F.col("payload_id").cast("string")))


# DuckDB statements stating the same results over the Parquet tables.

TOPIC_SCAN_SQL = """
SELECT topic, "partition", "offset", any_value("timestamp") AT TIME ZONE 'UTC' AS broker_time,
       any_value(decode(key)) AS key_text, any_value(decode(value)) AS value_text
FROM topic_messages GROUP BY topic, "partition", "offset"
"""
