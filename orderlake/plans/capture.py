"""Bulk order capture and product registration.

``capture_orders`` turns order requests into stored, priced orders:

1. a request with any line whose product is not in the catalogue is rejected
   whole (and reported with the unknown product);
2. each accepted line is priced at the product's current price; its total is
   price x quantity as ``decimal(19,2)``; the order total is the sum of its line
   totals (0.00 without lines);
3. new ids are assigned once -- orders after the highest stored order id in
   request order, lines after the highest stored line id in (request, line)
   order -- and the same order id is used for the header and its lines;
4. headers and lines are appended to the store and each new order is published
   as one keyed, nested JSON message.

``capture_once`` does all this for a named run and can be repeated.  The priced orders are
written once, under the run's name, and a ledger then reserves their ids.  Each later
step adds what its target lacks of them, so an attempt that broke off anywhere is
finished by the next one, with the same ids and prices, and a finished run adds nothing.

``register_products`` resolves or creates each new product's category chain, assigns
product ids after the highest stored one, stores both tables and publishes both
topics.  ``register_users`` does the same for buyers.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake import schemas as S
from orderlake.operators import messages as M
from orderlake.operators.categories import resolve_categories
from orderlake.operators.quality import price_order_lines
from orderlake.operators.ranking import positions, running_totals
from orderlake.sources import store
from orderlake.sources.topics import write_messages


@dataclass
class Captured:
    documents: DataFrame    # new order rows with source_order_id, line_count and their priced lines in order_details
    rejected: DataFrame     # source_order_id, product_id of unknown products

    @property
    def headers(self) -> DataFrame:
        """New order rows plus source_order_id and line_count."""
        return self.documents.drop("order_details")

    @property
    def lines(self) -> DataFrame:
        """New, priced order_details rows."""
        return self.documents.select(F.inline("order_details"))


def capture_orders(requests: DataFrame, request_lines: DataFrame, products: DataFrame,
                   last_order_id, last_line_id) -> Captured:
    """Price, total and number order requests.

    ``requests``: source_order_id, user_id, order_date, status, delivery_date.
    ``request_lines``: source_order_id, source_line_id, product_id, quantity.
    ``last_order_id`` / ``last_line_id``: the highest stored ids (Column or int);
    NULL, as for an empty store, starts at 1.
    """
    known = products.select("product_id")
    rejected = (request_lines.join(known, "product_id", "left_anti")
                .select("source_order_id", "product_id"))
    # Only ids and counts are put in order; each order's columns and lines then meet once.
    counts = request_lines.groupBy("source_order_id").agg(F.count(F.lit(1)).alias("n"))
    accepted = (requests.select("source_order_id").join(rejected.select("source_order_id"), "source_order_id", "left_anti")
                .join(counts, "source_order_id", "left").na.fill(0, ["n"]))
    numbered = running_totals(accepted, ["source_order_id"], {"seq": F.lit(1).cast("bigint"), "lines_so_far": F.col("n")}).select(
        "source_order_id", F.col("n").cast("int").alias("line_count"),
        (F.coalesce(F.lit(last_order_id), F.lit(0)) + F.col("seq")).cast("bigint").alias("order_id"),
        (F.coalesce(F.lit(last_line_id), F.lit(0)) + F.col("lines_so_far") - F.col("n")).cast("bigint").alias("last_line"))
    priced = price_order_lines(request_lines.select(F.col("source_line_id").alias("order_detail_id"), F.col("source_order_id").alias("order_id"),
                                                    "product_id", "quantity"), products)
    nested = priced.groupBy(F.col("order_id").alias("source_order_id")).agg(
        F.sum("total_amount").alias("t"),
        F.sort_array(F.collect_list(F.struct("order_detail_id", "product_id", "quantity", "price_per_unit", "total_amount"))).alias("own"))
    own_lines = F.transform("own", lambda line, n: F.struct(
        (F.col("last_line") + n + 1).alias("order_detail_id"), F.col("order_id"),
        *[line[name].alias(name) for name in S.ORDER_DETAILS.names[2:]]))
    documents = (requests.join(numbered.hint("merge"), "source_order_id").join(nested.hint("merge"), "source_order_id", "left")
                 .select("order_id", "source_order_id", "user_id", "order_date",
                         F.coalesce("t", F.lit(0)).cast(S.MONEY).alias("total_amount"), "status", "delivery_date", "line_count",
                         F.coalesce(own_lines, F.array().cast(T.ArrayType(M.LINE_STRUCT))).alias("order_details")))
    return Captured(documents, rejected)


#: One row for each run whose orders are priced: the ids it continues from and how many it takes.
LEDGER_SCHEMA = "run string, last_order_id long, last_line_id long, orders long, lines long"


@dataclass
class CaptureStore:
    """Where captured orders go: store tables and a topic, with the runs' own files beside them."""
    spark: SparkSession
    root: str
    topic_path: str

    def ledger(self) -> DataFrame:
        path = f"{self.root}/_captures/ledger"
        if not store.exists(self.spark, path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(path)

    def prepared(self, run: str) -> Captured | None:
        """The priced orders of a run, as they were written; None before that."""
        if self.ledger().where(F.col("run") == run).isEmpty():
            return None
        return Captured(*[self.spark.read.parquet(f"{self.root}/_captures/{run}/{part}") for part in ("documents", "rejected")])

    def prepare(self, run: str, requests: DataFrame, request_lines: DataFrame, products: DataFrame,
                last_order_id: int | None, last_line_id: int | None) -> Captured:
        """Price and number a run's orders, after all ids stored or reserved, unless that is done."""
        found = self.prepared(run)
        if found is not None:
            return found
        reserved = self.ledger().agg(F.max(F.col("last_order_id") + F.col("orders")), F.max(F.col("last_line_id") + F.col("lines"))).first()
        last_order, last_line = (max(a or 0, b or 0) for a, b in zip((last_order_id, last_line_id), reserved))
        captured = capture_orders(requests, request_lines, products, last_order, last_line)
        for part in ("documents", "rejected"):
            # The ledger doesn't know the run, so whatever an earlier attempt left here was never used.
            getattr(captured, part).write.mode("overwrite").parquet(f"{self.root}/_captures/{run}/{part}")
        counts = (self.spark.read.parquet(f"{self.root}/_captures/{run}/documents")
                  .agg(F.count(F.lit(1)), F.coalesce(F.sum("line_count"), F.lit(0))).first())
        (self.spark.createDataFrame([(run, last_order, last_line, *counts)], LEDGER_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/_captures/ledger"))
        return self.prepared(run)

    def _append(self, rows: DataFrame, spec: S.TableSpec) -> None:
        path = f"{self.root}/{spec.store_name}"
        rows = rows.select(*spec.names)
        if store.exists(self.spark, path):
            low, high = rows.agg(F.min(spec.key), F.max(spec.key)).first()
            if low is None:
                return
            # New ids follow the stored ones, so statistics skip nearly all of the table.
            have = self.spark.read.schema(spec.schema).parquet(path).where(F.col(spec.key).between(low, high))
            if rows.select(spec.key).join(have.select(spec.key), spec.key, "left_anti").isEmpty():
                return
            rows = rows.join(have.select(spec.key), spec.key, "left_anti")
        rows.select(*spec.names).write.mode("append").parquet(path)

    def store_lines(self, captured: Captured) -> None:
        self._append(captured.lines, S.ORDER_DETAILS)

    def store_headers(self, captured: Captured) -> None:
        self._append(captured.headers, S.ORDERS)

    def messages(self) -> DataFrame:
        """``order_id`` of each order message in the topic."""
        if not store.exists(self.spark, self.topic_path):
            return self.spark.createDataFrame([], "order_id long")
        sent = self.spark.read.schema(S.MESSAGE_SCHEMA).parquet(self.topic_path).where(F.col("topic") == S.ORDERS.topic)
        return sent.select(F.col("key").cast("string").cast("long").alias("order_id"))

    def publish(self, captured: Captured) -> None:
        unsent = captured.documents
        if store.exists(self.spark, self.topic_path):
            unsent = unsent.join(self.messages(), "order_id", "left_anti")
        if not unsent.isEmpty():
            write_messages(M.to_messages(unsent, S.ORDERS, ["order_details"]), self.topic_path)

    def report(self, run: str) -> DataFrame:
        """The run's orders in the store: ``order_id, source_order_id, total_amount, stored_lines, messages``."""
        def counted(rows: DataFrame, name: str) -> DataFrame:
            return rows.groupBy("order_id").agg(F.count(F.lit(1)).alias(name))

        own = self.prepared(run).headers.select("order_id", "source_order_id")
        headers = self.spark.read.schema(S.ORDERS.schema).parquet(f"{self.root}/{S.ORDERS.store_name}")
        lines = self.spark.read.schema(S.ORDER_DETAILS.schema).parquet(f"{self.root}/{S.ORDER_DETAILS.store_name}")
        return (headers.join(own, "order_id").join(counted(lines, "stored_lines"), "order_id", "left")
                .join(counted(self.messages(), "messages"), "order_id", "left").na.fill(0, ["stored_lines", "messages"])
                .select("order_id", "source_order_id", "total_amount", "stored_lines", "messages"))


def capture_once(target: CaptureStore, run: str, requests: DataFrame, request_lines: DataFrame, products: DataFrame,
                 last_order_id: int | None, last_line_id: int | None) -> Captured:
    """Capture the orders of a run, or finish what an earlier attempt at it began.

    ``run`` names the requests; a repeat must bring the same ones.  One capture at a time
    may run for a store.  Rejected requests stay with the run's files, listed once.
    """
    captured = target.prepare(run, requests, request_lines, products, last_order_id, last_line_id)
    for step in (target.store_lines, target.store_headers, target.publish):
        step(captured)
    return captured


def register_users(requests: DataFrame, last_user_id) -> tuple[DataFrame, DataFrame]:
    """Number new users in the order of their requests.

    ``requests`` has the user columns with ``source_user_id`` in place of ``user_id``.
    Returns (users to store with their source id, rejected requests).  A request is
    rejected if a text is over its limit.  Equal requests are registered separately.
    """
    fits = reduce(lambda a, b: a & b, [F.coalesce(F.char_length(c) <= n, F.lit(True)) for c, n in S.USERS.limits.items()])
    columns = S.USERS.names[1:]
    numbered = positions(requests.where(fits), ["source_user_id", *columns], name="seq")
    users = numbered.select((F.coalesce(F.lit(last_user_id), F.lit(0)) + F.col("seq")).cast("bigint").alias("user_id"),
                            "source_user_id", *columns)
    return users, requests.where(~fits)


def store_users(users: DataFrame, rejected: DataFrame, store_root: str, topic_path: str | None = None) -> None:
    """Append registered users and rejected requests; publish the users."""
    rows = users.select(*S.USERS.names)
    rejected.write.mode("append").parquet(f"{store_root}/_rejected_users")
    rows.write.mode("append").parquet(f"{store_root}/{S.USERS.store_name}")
    write_messages(M.to_messages(rows, S.USERS), topic_path or f"{store_root}/_topics")


def register_products(new_products: DataFrame, categories: DataFrame, last_product_id, last_category_id,
                      fallback: tuple[str, ...] = ("Unsorted",)) -> tuple[DataFrame, DataFrame]:
    """Resolve categories and number new products.

    ``new_products`` has the product columns with ``source_product_id`` in place
    of ``product_id``.  Returns (products to store with source id and whether
    their category was created, categories to store).
    """
    numbered = positions(new_products, ["source_product_id"], name="seq")
    products = numbered.withColumn("product_id", (F.coalesce(F.lit(last_product_id), F.lit(0)) + F.col("seq")).cast("bigint"))
    resolution, new_categories = resolve_categories(
        products.select("product_id", "category_id"), categories, last_category_id, fallback)
    out = (products.drop("category_id", "seq")
           .join(resolution, "product_id", "inner")
           .select(*S.PRODUCTS.names, "source_product_id", F.col("created").alias("category_created")))
    return out, new_categories


def store_products(products: DataFrame, new_categories: DataFrame, store_root: str,
                   topic_path: str | None = None) -> None:
    """Append registered products and created categories; publish both topics."""
    rows = products.select(*S.PRODUCTS.names)
    new_categories.write.mode("append").parquet(f"{store_root}/{S.CATEGORIES.store_name}")
    rows.write.mode("append").parquet(f"{store_root}/{S.PRODUCTS.store_name}")
    topics = topic_path or f"{store_root}/_topics"
    write_messages(M.to_messages(new_categories, S.CATEGORIES), topics)
    write_messages(M.to_messages(rows, S.PRODUCTS), topics)
