"""Validation, de-duplication and idempotent merging of topic backlogs.

The same functions serve the batch backlog merges and every micro-batch of the
streaming replication, so both apply identical rules:

1. copies of one delivery (same topic, partition, offset) count once;
2. a payload that is NULL, empty or not a JSON object is *unparseable*;
3. a decoded row with a required column NULL or a text over its limit is *invalid*;
4. among valid rows with one key, the earliest by (broker time, partition,
   offset[, array position]) wins; later equal rows are dropped and differing
   rows are quarantined as *conflict*;
5. merging into a stored table appends only keys it does not hold; a backlog
   row equal to the stored one is dropped, a differing one is quarantined -- the
   stored row always wins, so a replay adds nothing.

Winners are picked with ``min_by`` in a hash aggregate (partial aggregation
before the shuffle), so a key re-sent many times never gathers its rows on one
task; conflicts are found by joining rows back to their single winner.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake import schemas as S
from orderlake.functions import json as J
from orderlake.operators import messages as M

UNPARSEABLE, INVALID, CONFLICT = "unparseable", "invalid", "conflict"

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("line_pos", T.IntegerType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("entity_id", T.LongType()),
    T.StructField("raw", T.StringType()),
])
QUARANTINE_COLUMNS = [f.name for f in QUARANTINE_SCHEMA.fields]


@dataclass
class Classified:
    """Accepted rows (one per key) and quarantined rows of one backlog."""
    accepted: DataFrame
    quarantine: DataFrame


def is_valid(spec: S.TableSpec) -> Column:
    """All required columns present and every text within its length limit."""
    checks = [F.col(c).isNotNull() for c in spec.required]
    checks += [F.coalesce(F.char_length(F.col(c)) <= F.lit(n), F.lit(True))
               for c, n in spec.limits.items()]
    return reduce(lambda a, b: a & b, checks)


def same_row(cols: list[str], left: str = "a", right: str = "b") -> Column:
    """Null-safe equality of all ``cols`` between two aliased sides."""
    return reduce(lambda x, y: x & y,
                  [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols])


#: Where a row came from: its message, its place in an order's array, its payload.
ORIGIN = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("line_pos", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("raw", T.StringType()),
])
POSITION = ["topic", "partition", "offset", "line_pos"]


@dataclass
class Decoded:
    """Valid rows of one target with their origin, and quarantined messages."""
    valid: DataFrame
    quarantine: DataFrame


def _quarantine(df: DataFrame, spec: S.TableSpec, reason: Column) -> DataFrame:
    return df.select(F.lit(spec.name).alias("target"), reason.alias("reason"), *POSITION,
                     F.col("timestamp").alias("broker_time"),
                     F.col(spec.key).cast("bigint").alias("entity_id"), "raw")


def decode(parsed: DataFrame, spec: S.TableSpec) -> Decoded:
    """Decode and validate the rows that a topic's messages hold for one table.

    ``parsed`` holds distinct messages of the topic with ``with_payload`` columns.
    """
    if spec is S.ORDER_DETAILS:  # the header's table reports unparseable messages
        rows = (M.order_line_candidates(parsed).withColumnRenamed("line_text", "raw")
                .withColumn("parsed", F.lit(True)))
    else:
        rows = M.fence(parsed.select("topic", "partition", "offset", "timestamp",
                                     F.lit(None).cast("int").alias("line_pos"),
                                     F.col("value_text").alias("raw"),
                                     F.col("doc").isNotNull().alias("parsed"),
                                     *J.decode_columns(F.col("doc"), spec)))
    ok = F.col("parsed") & is_valid(spec)
    reason = F.when(F.col("parsed"), F.lit(INVALID)).otherwise(F.lit(UNPARSEABLE))
    return Decoded(rows.where(ok).select(*spec.names, *ORIGIN.names),
                   _quarantine(rows.where(~ok), spec, reason))


def earliest(valid: DataFrame, spec: S.TableSpec, keep: list[str] | None = None) -> DataFrame:
    """The earliest valid row per key, with the columns or expressions of ``keep``."""
    order = F.struct("timestamp", "partition", "offset", "line_pos")
    return (valid.groupBy(spec.key)
            .agg(F.min_by(F.struct(*(keep or spec.names)), order).alias("w")).select("w.*"))


def pick_first(valid: DataFrame, spec: S.TableSpec) -> Classified:
    """Earliest valid row per key; differing later rows become conflicts.

    ``accepted`` carries the winner's origin in a ``_src`` struct column.
    """
    accepted = earliest(valid.withColumn("_src", F.struct(*ORIGIN.names)), spec, [*spec.names, "_src"])
    return Classified(accepted, differing(valid, accepted, spec))


def differing(valid: DataFrame, accepted: DataFrame, spec: S.TableSpec) -> DataFrame:
    """The valid rows that differ from the accepted row of their key, for the quarantine."""
    losers = (valid.alias("a").join(accepted.alias("b"), F.col(f"a.{spec.key}") == F.col(f"b.{spec.key}"))
              .where(~same_row(spec.names)).select("a.*"))
    return _quarantine(losers, spec, F.lit(CONFLICT))


def classify(parsed: DataFrame, spec: S.TableSpec) -> Classified:
    """Decode, validate and de-duplicate the rows of one table."""
    decoded = decode(parsed, spec)
    first = pick_first(decoded.valid, spec)
    return Classified(first.accepted, decoded.quarantine.unionByName(first.quarantine))


def parsed_topic(messages: DataFrame, topic: str) -> DataFrame:
    """Distinct messages of one topic with their parsed payloads."""
    return M.with_payload(M.distinct_messages(messages, topic))


def replicate(messages: DataFrame, spec: S.TableSpec) -> Classified:
    """Accepted rows and quarantine of one target table from a message backlog."""
    return classify(parsed_topic(messages, spec.topic), spec)


#: Up to this many keys are looked up one by one.
FEW_KEYS = 200


@dataclass
class Merged:
    """A store table after a merge, the rows it gained, and stored-key conflicts."""
    table: DataFrame
    added: DataFrame
    quarantine: DataFrame


def may_hold(keys: DataFrame, key: str) -> Column | None:
    """A condition on ``key`` that holds for all of ``keys`` and that the Parquet reader can use.

    It lists the keys if they are few, so that statistics and Bloom filters rule out row
    groups one by one; otherwise it is their range.  None if there is no key.
    """
    low, high, count = keys.agg(F.min(key), F.max(key), F.count(key)).first()
    if low is None:
        return None
    if count <= FEW_KEYS:
        return F.col(key).isin([r[0] for r in keys.select(key).where(F.col(key).isNotNull()).distinct().collect()])
    return F.col(key).between(low, high)


def merge_into(stored: DataFrame, accepted: DataFrame, spec: S.TableSpec,
               target: str | None = None, prune: bool = False) -> Merged:
    """Idempotently apply accepted backlog rows to a stored table.

    Only stored rows whose keys occur in the backlog are compared (a semi join
    that adaptive execution turns into a broadcast when the backlog's keys are
    small); the table itself is the stored rows plus the new ones, a union with
    no shuffle of the stored side.  With ``prune`` the backlog's keys, or their range
    if they are many, are looked up first, so that the stored side is read only
    where they can be (see :func:`may_hold`).
    """
    key = spec.key
    target = target or spec.name
    touched = stored.join(accepted.select(key), key, "left_semi")
    if prune:
        within = may_hold(accepted, key)
        if within is not None:
            touched = stored.where(within).join(accepted.select(key), key, "left_semi")
    a, s = accepted.alias("a"), touched.alias("b")
    j = a.join(s, F.col(f"a.{key}") == F.col(f"b.{key}"), "left")
    added = j.where(F.col(f"b.{key}").isNull()).select(*[F.col(f"a.{c}") for c in spec.names])
    differing = j.where(F.col(f"b.{key}").isNotNull() & ~same_row(spec.names))
    if "_src" in accepted.columns:
        src = [F.col("a._src.topic").alias("topic"), F.col("a._src.partition").alias("partition"),
               F.col("a._src.offset").alias("offset"), F.col("a._src.line_pos").alias("line_pos"),
               F.col("a._src.timestamp").alias("broker_time")]
        raw = F.col("a._src.raw")
    else:
        src = [F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition"),
               F.lit(None).cast("bigint").alias("offset"), F.lit(None).cast("int").alias("line_pos"),
               F.lit(None).cast("timestamp").alias("broker_time")]
        raw = F.to_json(F.struct(*[F.col(f"a.{c}").alias(c) for c in spec.names]))
    quarantine = differing.select(
        F.lit(target).alias("target"), F.lit(CONFLICT).alias("reason"), *src,
        F.col(f"a.{key}").cast("bigint").alias("entity_id"), raw.alias("raw"))
    return Merged(stored.select(*spec.names).unionByName(added), added, quarantine)


def stored_conflicts(messages: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """Per table, how valid backlog rows compare with the stored row of the same id.

    ``stored`` maps table names to tables.  Re-sends at other positions all count;
    rows whose id isn't stored count nowhere.  Only stored rows that the backlog names
    are compared, and a message counts once even where a stored id is repeated.
    """
    compared = []
    for spec in S.STORE_TABLES:
        parsed = parsed_topic(messages, spec.topic)
        if spec is S.ORDER_DETAILS:
            rows = M.order_line_candidates(parsed)
        else:
            rows = M.fence(parsed.select("partition", "offset", F.lit(0).alias("line_pos"),
                                         *J.decode_columns(F.col("doc"), spec)))
        sent = rows.where(is_valid(spec)).select("partition", "offset", "line_pos", *spec.names)
        held = stored[spec.name].join(sent.select(spec.key), spec.key, "left_semi")
        compared.append(
            sent.alias("a").join(held.alias("b"), F.col(f"a.{spec.key}") == F.col(f"b.{spec.key}"))
            .groupBy("a.partition", "a.offset", "a.line_pos", F.col(f"a.{spec.key}").alias("id"))
            .agg(F.max(~same_row(spec.names)).alias("differs"))
            .select(F.lit(spec.name).alias("table_name"), "id", "differs"))
    counts = reduce(DataFrame.unionByName, compared).groupBy("table_name").agg(
        F.count_if("differs").alias("conflicts"),
        F.count_distinct(F.when(F.col("differs"), F.col("id"))).alias("conflicting_keys"),
        F.count_if(~F.col("differs")).alias("unchanged"))
    names = messages.sparkSession.createDataFrame([(s.name,) for s in S.STORE_TABLES], "table_name string")
    return names.join(counts, "table_name", "left").na.fill(0)


def quarantine_report(quarantine: DataFrame) -> DataFrame:
    """Rejections per (target, reason): distinct messages or message lines, and time span."""
    q = quarantine.dropDuplicates(["target", "reason", "topic", "partition", "offset", "line_pos"])
    return (q.groupBy("target", "reason")
            .agg(F.count(F.lit(1)).alias("rejected"),
                 F.min("broker_time").alias("first_time"),
                 F.max("broker_time").alias("last_time")))


def replay_conflicts(messages: DataFrame) -> DataFrame:
    """Entity ids sent more than once with different decoded content.

    Groups by (topic, id) with a hash aggregate: message count, number of
    distinct decoded versions, and the broker time span.
    """
    parts = []
    for spec in (S.USERS, S.PRODUCTS, S.CATEGORIES, S.ORDERS):
        p = parsed_topic(messages, spec.topic).where(F.col("doc").isNotNull())
        d = p.select("topic", "timestamp",
                     F.struct(*J.decode_columns(F.col("doc"), spec)).alias("v"))
        parts.append(d.select("topic", F.col(f"v.{spec.key}").alias("entity_id"),
                              F.to_json("v").alias("version"), "timestamp")
                     .where(F.col("entity_id").isNotNull()))
    all_rows = reduce(DataFrame.unionByName, parts)
    return (all_rows.groupBy("topic", "entity_id")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("version").alias("versions"),
                 F.min("timestamp").alias("first_time"),
                 F.max("timestamp").alias("last_time"))
            .where(F.col("versions") > 1))
