"""Restart-safe replication of topics into validated store tables.

One Structured Streaming query per topic reads from the earliest message and
hands each micro-batch to ``foreachBatch``.  The orders topic is decoded once
per micro-batch and feeds both the ``orders`` and ``order_details`` tables, so
headers and lines always advance together.

A micro-batch costs what it brings.  Its valid rows are appended with their origin to
``_received``, rejected messages to ``_quarantine`` with payload and reason; a position
that is already there is left out, so a batch replayed after a crash or a lost
checkpoint adds nothing.

:func:`compact` then brings the tables up to date.  It follows ``_received`` as a stream
of its own, so each run meets the rows that came since the last.  The tables are plain
Parquet folders with one row per key, the earliest one, which any tool can read while
replication goes on; rows that differ from it are quarantined as conflicts.  New keys
are appended.  Only when a message turns up that is earlier than an accepted one are
a table and its conflicts written anew.  The result is the same in whatever order and
batches the messages arrive, and however often the tables are compacted.

Checkpoints live under the warehouse folder, one per query, so a stopped
replication resumes where it left off.  If one query fails, all are stopped.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderlake import schemas as S
from orderlake.operators import replication as R
from orderlake.sources import store
from orderlake.sources.topics import TopicSource, read_stream

log = logging.getLogger(__name__)

TOPIC_TARGETS = {
    "users": (S.USERS,),
    "products": (S.PRODUCTS,),
    "product_categories": (S.CATEGORIES,),
    "orders": (S.ORDERS, S.ORDER_DETAILS),
}
QUARANTINE = "_quarantine"
QUARANTINE_KEY = ["target", "reason", "topic", "partition", "offset", "line_pos"]


@dataclass
class Warehouse:
    """Replicated tables under ``root``; optional ``base`` tables are the rows a
    table held before replication started (they are compared, never copied)."""
    spark: SparkSession
    root: str
    base: dict[str, DataFrame] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, query: str) -> str:
        return self.path(f"_checkpoints/{query}")

    def ensure(self, topics: list[str] | None = None) -> "Warehouse":
        """Create the target tables of ``topics`` (default: all) and their quarantine if absent."""
        topics = topics or list(TOPIC_TARGETS)
        for topic in topics:
            for spec in TOPIC_TARGETS[topic]:
                self.spark.createDataFrame([], spec.schema).write.mode("ignore") \
                    .parquet(self.path(spec.name))
            self.spark.createDataFrame([], R.QUARANTINE_SCHEMA).write.mode("ignore") \
                .parquet(self.quarantine_path(topic))
        return self

    def quarantine_path(self, topic: str) -> str:
        """Each topic's query writes its own quarantine folder: concurrent queries
        never commit into the same output directory."""
        return self.path(f"{QUARANTINE}/source={topic}")

    def appended(self, spec: S.TableSpec) -> DataFrame:
        """All rows in a table's folder (none before the first append)."""
        if not store.exists(self.spark, self.path(spec.name)):
            return self.spark.createDataFrame([], spec.schema)
        return self.spark.read.schema(spec.schema).parquet(self.path(spec.name))

    def delta(self, spec: S.TableSpec) -> DataFrame:
        """Rows the table has gained over its base."""
        return self.appended(spec)

    def table(self, spec: S.TableSpec) -> DataFrame:
        """The table as it stands: base rows plus replicated rows."""
        d = self.delta(spec)
        b = self.base.get(spec.name)
        return d if b is None else b.select(*spec.names).unionByName(d)

    def quarantine(self, topic: str | None = None) -> DataFrame:
        """Quarantined rows, of one topic's query or of all."""
        return self.rejected(topic)

    def rejected(self, topic: str | None = None) -> DataFrame:
        """Rows of the quarantine folder, of one topic's query or of all."""
        if topic:
            if not store.exists(self.spark, self.quarantine_path(topic)):
                return self.spark.createDataFrame([], R.QUARANTINE_SCHEMA)
            return self.spark.read.schema(R.QUARANTINE_SCHEMA).parquet(self.quarantine_path(topic))
        schema = T.StructType([*R.QUARANTINE_SCHEMA.fields, T.StructField("source", T.StringType())])
        return self.spark.read.schema(schema).parquet(self.path(QUARANTINE)).drop("source")


@dataclass
class Changes:
    """What rows received since the last compaction do to a table."""
    gained: DataFrame     # rows to add
    lost: DataFrame       # rows whose key has an earlier message now, as they were
    conflicts: DataFrame  # rows received for the same keys that differ from the table's


class Replica(Warehouse):
    """Tables kept by streaming replication and :func:`compact`.

    A table's folder holds its accepted rows with their declared columns and nothing else.
    """

    def ensure(self, topics: list[str] | None = None) -> "Replica":
        """Create what is absent; a table that a crash took away is rebuilt from what was received."""
        for topic in topics or list(TOPIC_TARGETS):
            for spec in TOPIC_TARGETS[topic]:
                self._create(self.received_path(spec), T.StructType([*spec.schema.fields, *R.ORIGIN.fields]))
                self._create(self.conflict_path(spec), R.QUARANTINE_SCHEMA)
                if not store.exists(self.spark, self.path(spec.name)):
                    rows = self._not_in_base(R.earliest(self.received(spec), spec), spec)
                    store.keyed_writer(rows, spec.key).mode("ignore").parquet(self.path(spec.name))
            self._create(self.quarantine_path(topic), R.QUARANTINE_SCHEMA)
        return self

    def _create(self, path: str, schema: T.StructType) -> None:
        if not store.exists(self.spark, path):
            self.spark.createDataFrame([], schema).write.mode("ignore").parquet(path)

    def _not_in_base(self, rows: DataFrame, spec: S.TableSpec) -> DataFrame:
        base = self.base.get(spec.name)
        return rows if base is None else rows.join(base.select(spec.key), spec.key, "left_anti")

    def received_path(self, spec: S.TableSpec) -> str:
        return self.path(f"_received/table={spec.name}")

    def received(self, spec: S.TableSpec) -> DataFrame:
        """Every valid row received for a table, with its origin."""
        return self.spark.read.schema(T.StructType([*spec.schema.fields, *R.ORIGIN.fields])).parquet(self.received_path(spec))

    def conflict_path(self, spec: S.TableSpec) -> str:
        return self.path(f"{QUARANTINE}/source=conflicts-{spec.name}")

    def conflicts(self, spec: S.TableSpec) -> DataFrame:
        """Rows received for a table that differ from the accepted one."""
        return self.spark.read.schema(R.QUARANTINE_SCHEMA).parquet(self.conflict_path(spec))

    def quarantine(self, topic: str | None = None) -> DataFrame:
        """Rejected messages and conflicting rows, of one topic or of all."""
        if topic is None:
            return self.rejected()
        return reduce(DataFrame.unionByName, [self.rejected(topic), *[self.conflicts(spec) for spec in TOPIC_TARGETS[topic]]])

    def changes(self, spec: S.TableSpec, news: DataFrame) -> Changes | None:
        """What the received rows ``news`` change; None if there are none.

        Only keys that ``news`` names are looked up, and only row groups read that may hold them.
        """
        key = spec.key
        within, named = R.may_hold(news, key), news.select(key)
        if within is None:
            return None
        table = self.appended(spec)
        if table.isEmpty():
            touched, held = news, table
        else:
            touched = self.received(spec).where(within).join(named, key, "left_semi")
            held = table.where(within).join(named, key, "left_semi")
        right = first = R.earliest(touched, spec)
        if spec.name in self.base:
            stored = self.base[spec.name].select(*spec.names).where(within).join(named, key, "left_semi")
            first = first.join(stored.select(key), key, "left_anti")
            right = first.unionByName(stored)
        both = first.alias("a").join(held.alias("b"), F.col(f"a.{key}") == F.col(f"b.{key}"), "left")
        gained = both.where(F.col(f"b.{key}").isNull() | ~R.same_row(spec.names)).select("a.*")
        lost = both.where(F.col(f"b.{key}").isNotNull() & ~R.same_row(spec.names)).select("b.*")
        return Changes(gained, lost, R.differing(touched, right, spec))

    def apply(self, spec: S.TableSpec, gained: DataFrame, lost: DataFrame) -> None:
        """Bring a table up to date; doing so again changes nothing."""
        table = self.appended(spec)
        if lost.isEmpty():
            fresh = gained.join(table.select(spec.key), spec.key, "left_anti")
            store.keyed_writer(fresh, spec.key).mode("append").parquet(self.path(spec.name))
        else:
            kept = table.join(gained.select(spec.key), spec.key, "left_anti")
            store.replace_folder(kept.unionByName(gained), self.path(spec.name), self.path("_replaced"), spec.key)

    def settle(self, spec: S.TableSpec, news: DataFrame) -> None:
        """Take received rows into the table and the conflicts."""
        found = self.changes(spec, news)
        if found is None:
            return
        # Written once: the table that they were compared with is about to change.
        run = self.path(f"_changes/{spec.name}-{uuid.uuid4().hex}")
        parts = {name: getattr(found, name) for name in ("gained", "lost", "conflicts")}
        for name, rows in parts.items():
            rows.write.parquet(f"{run}/{name}")
        gained, lost, conflicts = (self.spark.read.schema(rows.schema).parquet(f"{run}/{name}") for name, rows in parts.items())
        # Conflicts come first: if the job ends between the two, the next run still sees what the table lacks.
        stored = self.conflicts(spec)
        if not lost.isEmpty():
            stored = stored.join(lost.select(F.col(spec.key).alias("entity_id")), "entity_id", "left_anti").select(*R.QUARANTINE_COLUMNS)
            fresh = _not_in(conflicts, stored, QUARANTINE_KEY)
            store.replace_folder(stored.unionByName(fresh), self.conflict_path(spec), self.path("_replaced"))
        else:
            _not_in(conflicts, stored, QUARANTINE_KEY).write.mode("append").parquet(self.conflict_path(spec))
        self.apply(spec, gained, lost)


def _not_in(rows: DataFrame, have: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose ``columns``, nulls included, don't occur in ``have``."""
    same = reduce(lambda a, b: a & b, [F.col(f"n.{c}").eqNullSafe(F.col(f"h.{c}")) for c in columns])
    return rows.alias("n").join(have.select(*columns).alias("h"), same, "left_anti")


def append_quarantine(wh: Warehouse, topic: str, rows: DataFrame) -> None:
    fresh = _not_in(rows.dropDuplicates(QUARANTINE_KEY), wh.rejected(topic), QUARANTINE_KEY)
    fresh.select(*R.QUARANTINE_COLUMNS).write.mode("append").parquet(wh.quarantine_path(topic))


def append_received(replica: Replica, spec: S.TableSpec, parsed: DataFrame) -> R.Decoded:
    """Append the valid rows that messages hold for one table, but for those received before."""
    decoded = R.decode(parsed, spec)
    low, high = parsed.agg(F.min("offset"), F.max("offset")).first()
    if low is not None:
        # literal bounds let Parquet statistics skip what was received long before
        known = replica.received(spec).where(F.col("offset").between(low, high))
        store.keyed_writer(_not_in(decoded.valid, known, R.POSITION), spec.key).mode("append").parquet(replica.received_path(spec))
    return decoded


def apply_batch(batch: DataFrame, replica: Replica, topic: str) -> None:
    """Append the valid rows that one micro-batch of ``topic`` brings, and its rejected messages."""
    parsed = R.parsed_topic(batch, topic).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected = [append_received(replica, spec, parsed).quarantine for spec in TOPIC_TARGETS[topic]]
        append_quarantine(replica, topic, reduce(DataFrame.unionByName, rejected))
    finally:
        parsed.unpersist()


def _batch_writer(root: str, base: dict[str, DataFrame], topic: str):
    def process(batch: DataFrame, epoch_id: int) -> None:
        apply_batch(batch, Replica(batch.sparkSession, root, base), topic)
    return process


def start(spark: SparkSession, source: TopicSource, wh: Replica,
          topics: list[str] | None = None, available_now: bool = True,
          processing_time: str | None = None,
          name_prefix: str = "replicate") -> list[StreamingQuery]:
    """Start one streaming query per topic."""
    wh.ensure(topics)
    queries = []
    for topic in topics or list(TOPIC_TARGETS):
        stream = read_stream(spark, source, [topic])
        writer = (stream.writeStream
                  .queryName(f"{name_prefix}_{topic}_{wh.root.rsplit('/', 1)[-1]}")
                  .option("checkpointLocation", wh.checkpoint(f"{name_prefix}_{topic}"))
                  .foreachBatch(_batch_writer(wh.root, wh.base, topic)))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        queries.append(writer.start())
    return queries


def compact(wh: Replica, topics: list[str] | None = None) -> None:
    """Take all rows received since the last compaction into the plain tables.

    One compaction at a time may run for a table; replication may go on meanwhile.
    """
    wh.ensure(topics)
    queries = []
    for spec in [spec for topic in topics or list(TOPIC_TARGETS) for spec in TOPIC_TARGETS[topic]]:
        def process(news: DataFrame, epoch_id: int, spec: S.TableSpec = spec) -> None:
            Replica(news.sparkSession, wh.root, wh.base).settle(spec, news)
        received = wh.spark.readStream.schema(wh.received(spec).schema).parquet(wh.received_path(spec))
        queries.append(received.writeStream.option("checkpointLocation", wh.checkpoint(f"compact_{spec.name}"))
                       .foreachBatch(process).trigger(availableNow=True).start())
    await_all(queries)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait until every query has ended; if one fails, stop the others and raise."""
    try:
        running = list(queries)
        while running:  # one that never ends doesn't hide the failure of another
            for q in list(running):
                if q.awaitTermination(1 if len(running) > 1 else None) is False:
                    continue
                running.remove(q)
                err = q.exception()
                if err is not None:
                    raise RuntimeError(f"streaming query {q.name} failed: {err}")
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        raise


def replicate(spark: SparkSession, source: TopicSource, warehouse_root: str,
              topics: list[str] | None = None, base: dict[str, DataFrame] | None = None,
              name_prefix: str = "replicate") -> Replica:
    """Consume everything available now from ``source`` into plain tables.

    Each source needs a ``name_prefix`` of its own, under which its position is kept.
    """
    wh = Replica(spark, warehouse_root, base or {})
    await_all(start(spark, source, wh, topics, available_now=True, name_prefix=name_prefix))
    compact(wh, topics)
    return wh


def compaction_report(spark: SparkSession, sources: dict[str, TopicSource], warehouse_root: str) -> DataFrame:
    """Replicate two sources, the later one first read last, into the same tables.

    Returns for each table its rows after the first source and after both, as any reader
    counts them, and the rows received that conflict with them.
    """
    counts = []
    for prefix, source in sources.items():
        wh = replicate(spark, source, warehouse_root, name_prefix=prefix)
        counts.append({spec.name: spark.read.parquet(wh.path(spec.name)).count() for spec in S.STORE_TABLES})
    rows = [(spec.name, counts[0][spec.name], counts[-1][spec.name], wh.conflicts(spec).count()) for spec in S.STORE_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, conflicts bigint")


def summary(wh: Replica) -> DataFrame:
    """Rows held and quarantined per target table (five rows, zeros included)."""
    spark = wh.spark
    counts = reduce(DataFrame.unionByName, [
        wh.delta(spec).select(F.lit(spec.name).alias("table_name"),
                              F.lit(1).alias("r"), F.lit(0).alias("q"))
        for spec in S.STORE_TABLES])
    q = (wh.quarantine().dropDuplicates(QUARANTINE_KEY)
         .select(F.col("target").alias("table_name"), F.lit(0).alias("r"), F.lit(1).alias("q")))
    names = spark.createDataFrame([(s.name,) for s in S.STORE_TABLES], "table_name string")
    totals = counts.unionByName(q).groupBy("table_name").agg(
        F.sum("r").cast("bigint").alias("rows_written"),
        F.sum("q").cast("bigint").alias("quarantined"))
    return (names.join(totals, "table_name", "left")
            .select("table_name",
                    F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written"),
                    F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined")))
