"""The sales marts maintained incrementally, exactly and replay-safely.

Every measure of both marts is additive except one distinct count (buyers in
user_sales, orders in product_sales), so a mart is kept as a state table per
group holding counts and sums, plus a membership table of (group, member)
pairs that makes the distinct count additive too.  A micro-batch costs in
proportion to its own rows and the rows they complete, however many months
late orders reach.

A row contributes once everything it joins to exists.  For epoch ``e`` with
the tables before the epoch (``X0``) and the rows the epoch adds (``dX``), the
new contributions are the delta join, each term with its first new table:

* user_sales: ``dO x U1`` and ``O0 x dU``;
* product_sales: ``dL x O1 x P1 x C1``, ``L0 x dO x P1 x C1``,
  ``L0 x O0 x dP x C1`` and ``L0 x O0 x P0 x dC``.

The earliest message of a key wins, even if it arrives last.  Then the row it replaces
is taken back: its contributions are found by the same joins and count as minus one.
The membership table therefore holds signed numbers of contributions, and a member
counts while their sum is above zero.

Replay safety: the changed rows, the increments and the members of an epoch
are first written to a write-ahead folder, and a log notes which batch of which
streaming checkpoint it belongs to.  An epoch that the log holds unfinished is
finished from that folder before anything else happens; a finished one is skipped.
Epochs are numbered on, whatever the batch number, so after a lost checkpoint the topic
is read again from its start and only messages not yet applied change anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake import schemas as S
from orderlake.operators import marts
from orderlake.operators import replication as R
from orderlake.plans import refresh
from orderlake.sources import store
from orderlake.sources.topics import TopicSource, read_stream
from orderlake.streaming.replicate import Replica, append_received, await_all


def _exists(spark: SparkSession, path: str) -> bool:
    return store.exists(spark, path)


def _state_schema(keys: list[T.StructField], counts: list[str], sums: list[str]) -> T.StructType:
    return T.StructType(keys + [T.StructField(c, T.LongType()) for c in counts]
                        + [T.StructField(c, T.DecimalType(38, 2)) for c in sums])


def _number(condition=None):
    """Contributions that meet a condition, those taken back counted down."""
    sign = F.col("_sign") if condition is None else F.when(condition, F.col("_sign"))
    return F.coalesce(F.sum(sign), F.lit(0)).cast("bigint")


def _total(amount, condition=None):
    signed = F.col(amount) * F.col("_sign")
    return F.coalesce(F.sum(signed if condition is None else F.when(condition, signed)), F.lit(0))


def _zeros(counts: list[str], sums: list[str], skip: str) -> list:
    return ([F.lit(0).cast("bigint").alias(c) for c in counts if c != skip]
            + [F.lit(0).cast("decimal(38,2)").alias(c) for c in sums])


def _not_aborted():
    return F.col("status") != F.lit(marts.ABORTED)


def _status(word: str):
    return F.col("status") == F.lit(word)


def _matching(stored: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Stored rows that new ones refer to.  The new rows are read from files of known
    size, so Spark broadcasts their keys if few and the stored table isn't shuffled."""
    return stored.join(new.select(key), key, "left_semi")


class _Mart:
    """What differs between the two marts."""
    name: str
    topics: list[str]
    specs: tuple
    keys: list[str]
    member: str
    distinct: str
    counts: list[str]
    sums: list[str]
    schema: T.StructType

    def contributions(self, before: dict, after: dict, new: dict) -> DataFrame:
        """What the rows ``new`` contribute, given the tables without and with the epoch's changes."""
        raise NotImplementedError

    def partial(self, contrib: DataFrame) -> DataFrame:
        raise NotImplementedError

    def mart(self, state: DataFrame) -> DataFrame:
        raise NotImplementedError

    def increments(self, contrib: DataFrame, changed_members: DataFrame) -> DataFrame:
        per = self.partial(contrib)
        members = changed_members.groupBy(*self.keys).agg(F.sum("joined").alias(self.distinct))
        m = members.select(*self.keys, self.distinct, *_zeros(self.counts, self.sums, self.distinct))
        return per.select(*self.schema.names).unionByName(m.select(*self.schema.names))

    def add(self, state: DataFrame, inc: DataFrame) -> DataFrame:
        both = state.unionByName(inc.select(*self.schema.names))
        return both.groupBy(*self.keys).agg(
            *[F.sum(c).cast("bigint").alias(c) for c in self.counts],
            *[F.sum(c).cast("decimal(38,2)").alias(c) for c in self.sums])


class _UserSales(_Mart):
    name = "user_sales"
    topics = ["users", "orders"]
    specs = (S.USERS, S.ORDERS)
    keys = ["order_month", "loyalty_status"]
    member = "user_id"
    distinct = "unique_users"
    counts = ["orders_cnt", "paid_orders", "completed_orders", "pending_orders", "aborted_orders",
              "unique_users", "total_cnt", "revenue_cnt", "period_sum", "period_cnt"]
    sums = ["total_sum", "revenue_sum"]
    schema = _state_schema([T.StructField("order_month", T.TimestampType()),
                            T.StructField("loyalty_status", T.StringType())], counts, sums)

    def contributions(self, before, after, new):
        o, u = "orders", "users"
        return (marts.orders_with_users(new[o], _matching(after[u], new[o], "user_id"))
                .unionByName(marts.orders_with_users(_matching(before[o], new[u], "user_id"), new[u])))

    def partial(self, contrib):
        return contrib.groupBy(*self.keys).agg(
            _number().alias("orders_cnt"), _number(_status("Paid")).alias("paid_orders"),
            _number(_status("Completed")).alias("completed_orders"),
            _number(_status("Pending")).alias("pending_orders"),
            _number(_status(marts.ABORTED)).alias("aborted_orders"),
            F.lit(0).cast("bigint").alias("unique_users"),
            _number(F.col("total_amount").isNotNull()).alias("total_cnt"),
            _number(_not_aborted() & F.col("total_amount").isNotNull()).alias("revenue_cnt"),
            _total("delivery_period").cast("bigint").alias("period_sum"),
            _number(F.col("delivery_period").isNotNull()).alias("period_cnt"),
            _total("total_amount").cast("decimal(38,2)").alias("total_sum"),
            _total("total_amount", _not_aborted()).cast("decimal(38,2)").alias("revenue_sum"))

    def mart(self, state):
        # the same arithmetic as Spark's decimal average: the sum at its declared
        # decimal(29,2), divided by the count as decimal(20,0), then rounded to 6 places
        avg = (F.col("total_sum").cast("decimal(29,2)") / F.col("total_cnt").cast("decimal(20,0)")) \
            .cast("decimal(23,6)")
        return state.where(F.col("orders_cnt") > 0).select(
            *self.keys, "orders_cnt", "paid_orders", "completed_orders", "pending_orders",
            "aborted_orders", "unique_users",
            F.when(F.col("total_cnt") > 0, F.col("total_sum")).cast("decimal(29,2)")
            .alias("total_order_amount"),
            F.when(F.col("total_cnt") > 0, avg).alias("avg_order_amount"),
            F.when(F.col("revenue_cnt") > 0, F.col("revenue_sum")).cast("decimal(29,2)")
            .alias("total_revenue"),
            F.when(F.col("period_cnt") > 0, F.col("period_sum").cast("double") / F.col("period_cnt"))
            .alias("avg_delivery_period"))


STATUS_WORDS = (("aborted", marts.ABORTED), ("paid", "Paid"), ("pending", "Pending"),
                ("completed", "Completed"))


class _ProductSales(_Mart):
    name = "product_sales"
    topics = ["product_categories", "products", "orders"]
    specs = (S.CATEGORIES, S.PRODUCTS, S.ORDERS, S.ORDER_DETAILS)
    keys = ["order_month", "product_category", "product_name"]
    member = "order_id"
    distinct = "order_cnt"
    counts = (["line_cnt", "order_cnt", "qty_sum", "revenue_cnt"]
              + [f"{w}_{k}" for w, _ in STATUS_WORDS for k in ("sum", "cnt")])
    sums = ["total_sum", "revenue_sum"]
    schema = _state_schema([T.StructField("order_month", T.TimestampType()),
                            T.StructField("product_category", T.StringType()),
                            T.StructField("product_name", T.StringType())], counts, sums)

    def contributions(self, before, after, new):
        ln, o, p, c = "order_details", "orders", "products", "product_categories"
        e = marts.order_lines_enriched
        found = (e(new[ln], _matching(after[o], new[ln], "order_id"), after[p], after[c])
                 .unionByName(e(_matching(before[ln], new[o], "order_id"), new[o], after[p], after[c])))
        # stored lines that waited for their product or category: seldom any
        of_products = _matching(before[ln], new[p], "product_id")
        if not of_products.isEmpty():
            found = found.unionByName(e(of_products, before[o], new[p], after[c]))
        of_categories = _matching(before[ln], _matching(before[p], new[c], "category_id"), "product_id")
        if not of_categories.isEmpty():
            found = found.unionByName(e(of_categories, before[o], before[p], new[c]))
        return found

    def partial(self, contrib):
        per_status = []
        for w, word in STATUS_WORDS:
            per_status += [_total("quantity", _status(word)).cast("bigint").alias(f"{w}_sum"), _number(_status(word)).alias(f"{w}_cnt")]
        return contrib.groupBy(*self.keys).agg(
            _number().alias("line_cnt"), F.lit(0).cast("bigint").alias("order_cnt"),
            _total("quantity").cast("bigint").alias("qty_sum"),
            _number(_not_aborted() & F.col("total_amount").isNotNull()).alias("revenue_cnt"), *per_status,
            _total("total_amount").cast("decimal(38,2)").alias("total_sum"),
            _total("total_amount", _not_aborted()).cast("decimal(38,2)").alias("revenue_sum"))

    def mart(self, state):
        return state.where(F.col("line_cnt") > 0).select(
            *self.keys, "order_cnt", F.col("qty_sum").alias("ordered_quantity"),
            *[F.when(F.col(f"{w}_cnt") > 0, F.col(f"{w}_sum")).alias(f"{w}_quantity")
              for w, _ in STATUS_WORDS],
            F.col("total_sum").cast("decimal(29,2)").alias("total_amount"),
            F.when(F.col("revenue_cnt") > 0, F.col("revenue_sum")).cast("decimal(29,2)")
            .alias("total_revenue"))


MARTS = {"user_sales": _UserSales(), "product_sales": _ProductSales()}


LOG_SCHEMA = "epoch long, checkpoint string, batch long, finished boolean"


class IncrementalMart:
    """Replicated tables (over optional bases), the membership table, per-epoch
    write-ahead folders and state versions of one mart, under ``root``."""

    def __init__(self, spark: SparkSession, root: str, name: str,
                 base: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.m = MARTS[name]
        self.wh = Replica(spark, f"{self.root}/tables", base or {})

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def members(self, spark: SparkSession) -> DataFrame:
        """Signed numbers of contributions that each epoch brought, by group and member."""
        schema = T.StructType([*self.m.schema.fields[:len(self.m.keys)],
                               T.StructField(self.m.member, T.LongType()), T.StructField("n", T.LongType())])
        if not _exists(spark, self.path("members")):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.path("members"))

    def state(self, spark: SparkSession, epoch: int) -> DataFrame:
        """The state that an epoch left; empty before the first."""
        path = self.path(f"state/epoch={epoch}")
        if not _exists(spark, path):
            return spark.createDataFrame([], self.m.schema)
        return spark.read.schema(self.m.schema).parquet(path)

    def _checkpoint(self) -> str:
        return self.path(f"_checkpoints/{self.m.name}")

    def _latest(self, spark: SparkSession):
        """The last epoch of the log, or None: epoch, checkpoint, batch, finished."""
        if not _exists(spark, self.path("log")):
            return None
        return (spark.read.schema(LOG_SCHEMA).parquet(self.path("log"))
                .groupBy("epoch", "checkpoint", "batch").agg(F.max("finished").alias("finished"))
                .orderBy(F.desc("epoch")).first())

    def _note(self, spark: SparkSession, epoch: int, checkpoint: str, batch: int, finished: bool) -> None:
        (spark.createDataFrame([(epoch, checkpoint, batch, finished)], LOG_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.path("log")))

    def _write_ahead(self, batch: DataFrame, epoch: int) -> None:
        """Compute the epoch's changed rows, increments and members, before any table changes."""
        spark = batch.sparkSession
        wal = self.path(f"wal/epoch={epoch}")
        wh = Replica(spark, self.wh.root, self.wh.base)
        parsed = {topic: R.parsed_topic(batch, topic).persist() for topic in self.m.topics}
        before, after, gained, lost = {}, {}, {}, {}
        for spec in self.m.specs:
            valid = append_received(wh, spec, parsed[spec.topic]).valid
            changes = wh.changes(spec, valid)
            before[spec.name] = after[spec.name] = wh.table(spec)
            for kind, rows in (("gained", gained), ("lost", lost)):
                path = f"{wal}/{kind}/{spec.name}"
                found = getattr(changes, kind) if changes else spark.createDataFrame([], spec.schema)
                found.write.mode("overwrite").parquet(path)
                rows[spec.name] = spark.read.schema(spec.schema).parquet(path)
            if not lost[spec.name].isEmpty():
                after[spec.name] = before[spec.name].join(lost[spec.name].select(spec.key), spec.key, "left_anti")
            after[spec.name] = after[spec.name].unionByName(gained[spec.name])
        contrib = self.m.contributions(before, after, gained).withColumn("_sign", F.lit(1))
        if any(not rows.isEmpty() for rows in lost.values()):
            contrib = contrib.unionByName(self.m.contributions(before, after, lost).withColumn("_sign", F.lit(-1)))
        contrib.write.mode("overwrite").parquet(f"{wal}/contrib")
        contrib = spark.read.parquet(f"{wal}/contrib")
        who = [*self.m.keys, self.m.member]
        pairs = contrib.groupBy(*who).agg(F.sum("_sign").alias("n")).where("n != 0")
        have = (self.members(spark).join(pairs.select(*who), who, "left_semi").groupBy(*who).agg(F.sum("n").alias("had")))
        had = F.coalesce("had", F.lit(0))
        (pairs.join(have, who, "left")
         .select(*who, "n", ((had + F.col("n") > 0).cast("bigint") - (had > 0).cast("bigint")).alias("joined"))
         .write.mode("overwrite").parquet(f"{wal}/members"))
        self.m.increments(contrib, spark.read.parquet(f"{wal}/members")) \
            .write.mode("overwrite").parquet(f"{wal}/increments")
        for rows in parsed.values():
            rows.unpersist()

    def apply(self, batch: DataFrame, number: int) -> None:
        """Apply batch ``number`` of the current streaming checkpoint, once."""
        spark = batch.sparkSession
        checkpoint = spark.read.text(f"{self._checkpoint()}/metadata").first()[0]  # holds its id
        last = self._latest(spark)
        if last and not last.finished:
            self._finish(spark, last.epoch)
            self._note(spark, *last[:3], True)
        if last and (last.checkpoint, last.batch) == (checkpoint, number):
            return
        epoch = last.epoch + 1 if last else 0
        self._write_ahead(batch, epoch)
        self._note(spark, epoch, checkpoint, number, False)
        self._finish(spark, epoch)
        self._note(spark, epoch, checkpoint, number, True)

    def _finish(self, spark: SparkSession, epoch: int) -> None:
        """Bring tables, members, state and mart to where the write-ahead folder leads.

        Each step may be repeated: rows are stored by key, the rest by epoch.
        """
        wal = self.path(f"wal/epoch={epoch}")
        wh = Replica(spark, self.wh.root, self.wh.base)
        for spec in self.m.specs:
            gained, lost = (spark.read.schema(spec.schema).parquet(f"{wal}/{kind}/{spec.name}") for kind in ("gained", "lost"))
            wh.apply(spec, gained, lost)
        spark.read.parquet(f"{wal}/members").drop("joined").write.mode("overwrite").parquet(self.path(f"members/epoch={epoch}"))
        new_state = self.m.add(self.state(spark, epoch - 1), spark.read.parquet(f"{wal}/increments"))
        new_state.write.mode("overwrite").parquet(self.path(f"state/epoch={epoch}"))
        refresh.replace_mart(self.m.mart(self.state(spark, epoch)), self.path(f"mart/{self.m.name}"), self.m.name)

    def start(self, source: TopicSource, available_now: bool = True,
              processing_time: str | None = None):
        self.wh.ensure(self.m.topics)
        writer = (read_stream(self.spark, source, self.m.topics).writeStream
                  .option("checkpointLocation", self._checkpoint())
                  .foreachBatch(self.apply))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def mart(self) -> DataFrame:
        return refresh.read_mart(self.spark, self.path(f"mart/{self.m.name}"), self.m.name)


def run_incremental(spark: SparkSession, source: TopicSource, root: str, name: str,
                    base: dict[str, DataFrame] | None = None) -> DataFrame:
    """Consume everything available now and return the stored mart."""
    job = IncrementalMart(spark, root, name, base)
    await_all([job.start(source)])
    return job.mart()
