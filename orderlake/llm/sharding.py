"""A uniform shuffle of documents into shards of exact size.

A global shuffle would give every row a random place and sort by it.  Here the rows of
each input partition are permuted where they lie.  How many of them go to each shard is
drawn beforehand, from the distribution that a uniform permutation of all rows has: a
matrix of partitions by shards whose rows and columns have exact sums.  Rows then move
once, and are permuted again within their shard.

The matrix is drawn down a tree.  A node holds some neighbouring partitions and the
number of rows that they send to each shard; it deals these numbers to its children by
hypergeometric draws.  Nodes of one level are independent rows of a table, so no task
sees the whole matrix.  All expressions are Spark's own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.rules import let
from orderlake.llm.scratch import stored
from orderlake.operators.ranking import positions

#: Children of a node: 32, as a power of two.
FAN_OUT = 5
#: Standard deviations around the mean outside which a draw's chance is below 1e-17.
REACH = 9


def _long(value) -> Column:
    return F.lit(value).cast("long")


def hypergeometric(pool: Column, good: Column, draws: Column, chance: Column) -> Column:
    """How many of ``draws`` rows taken from ``pool`` are among its ``good`` ones.

    ``chance``, uniform from 0 to 1, is looked up in the running sum of the
    probabilities.  Each of these follows from the one before, so no factorial is needed.
    """
    one = F.greatest(pool, _long(1))
    mean = draws * good / one
    spread = F.sqrt(F.greatest(mean * (one - good) / one * (one - draws) / one, F.lit(0.0))) * REACH + 10
    low = F.greatest(_long(0), draws + good - pool, F.floor(mean - spread).cast("long"))
    high = F.least(draws, good, F.ceil(mean + spread).cast("long"))

    def grown(weight: Column, k: Column) -> Column:
        return weight * ((good - k + 1).cast("double") * (draws - k + 1)) / (k.cast("double") * (pool - good - draws + k))

    def drawn(r: Column) -> Column:
        steps = F.when(r["high"] > r["low"], F.sequence(r["low"] + 1, r["high"])).otherwise(F.array().cast("array<long>"))
        total = F.aggregate(steps, F.struct(F.lit(1.0).alias("w"), F.lit(1.0).alias("sum")), lambda a, k: let(
            grown(a["w"], k), lambda w: F.struct(w.alias("w"), (a["sum"] + w).alias("sum"))), lambda a: a["sum"])
        start = F.struct(F.lit(1.0).alias("w"), F.lit(1.0).alias("sum"), r["low"].alias("pick"))
        return let(F.struct(steps.alias("steps"), (total * chance).alias("goal")), lambda s: F.aggregate(
            s["steps"], start, lambda a, k: let(grown(a["w"], k), lambda w: F.struct(
                w.alias("w"), (a["sum"] + w).alias("sum"), F.when(a["sum"] < s["goal"], k).otherwise(a["pick"]).alias("pick"))),
            lambda a: a["pick"]))

    return let(F.struct(low.alias("low"), high.alias("high")), drawn)


def _chance(seed: int, *place: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), *place), _long(1 << 53)) / float(1 << 53)


def _dealt(children: Column, quota: Column, level: int, seed: int) -> Column:
    """For each of the ``children`` (``node, n``) how many of its rows go to each shard."""
    none = F.array().cast("array<long>")

    def one(child: Column, left: Column) -> Column:
        start = F.struct(child["n"].alias("need"), F.aggregate(left, _long(0), lambda a, x: a + x).alias("pool"), none.alias("taken"))
        return F.aggregate(left, start, lambda a, good: let(
            hypergeometric(a["pool"], good, a["need"], _chance(seed, F.lit(level), child["node"], F.size(a["taken"]))),
            lambda k: F.struct((a["need"] - k).alias("need"), (a["pool"] - good).alias("pool"), F.concat(a["taken"], F.array(k)).alias("taken"))),
            lambda a: a["taken"])

    rows = F.array().cast("array<struct<node: long, quota: array<long>>>")
    return F.aggregate(children, F.struct(quota.alias("left"), rows.alias("rows")), lambda a, child: let(
        one(child, a["left"]), lambda taken: F.struct(
            F.zip_with(a["left"], taken, lambda x, y: x - y).alias("left"),
            F.concat(a["rows"], F.array(F.struct(child["node"].alias("node"), taken.alias("quota")))).alias("rows"))),
        lambda a: a["rows"])


def communication_matrix(counts: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``node, quota``: for each partition how many of its rows go to each shard.

    ``counts`` holds ``node``, the partition's number from 0, and ``n``, its rows.  Shards
    differ by one row at most.
    """
    total, last = F.sum("n").alias("total"), counts.agg(F.max("node")).first()[0] or 0
    sizes = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda j: F.floor(F.col("total") / shards) + F.when(j < F.col("total") % shards, 1).otherwise(0))
    matrix = counts.agg(total).where("total > 0").select(_long(0).alias("node"), sizes.cast("array<long>").alias("quota"))
    for level in reversed(range(max(1, -(-int(last).bit_length() // FAN_OUT)))):
        nodes = counts.groupBy(F.shiftright("node", FAN_OUT * level).alias("node")).agg(F.sum("n").alias("n"))
        families = (nodes.groupBy(F.shiftright("node", FAN_OUT).alias("parent"))  # 32 children at most
                    .agg(F.sort_array(F.collect_list(F.struct("node", "n"))).alias("children")))
        matrix = (families.join(matrix.withColumnRenamed("node", "parent"), "parent")
                  .select(F.inline(_dealt(F.col("children"), F.col("quota"), level, seed))))
    return matrix


def shuffle_into_shards(documents: DataFrame, shards: int = 24, seed: int = 0, id: str = "doc_id",
                        text: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Deal all rows to ``shards`` shards at random, as evenly as their number allows.

    Returns ``doc_id, size, text_crc32, shard, slot`` and the columns of ``carry``, one row
    for each input row.  ``size`` is the text's bytes in UTF-8 plus 8; a null text has none and
    the checksum of an empty one.  ``slot`` counts from 0 without gaps within its shard.
    Each way to deal the rows is equally likely, whatever their ids, texts or repeats.
    The same files, read in the same partitions, give the same result.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    rows = documents.select(F.col(id).alias("doc_id"), (F.octet_length(content) + _long(8)).alias("size"),
                            F.crc32(content).alias("text_crc32"), *carry, F.rand(seed).alias("_draw"))
    # Spark numbers rows within their partition in the lower 33 bits, here after the first permutation.
    local = stored(rows.sortWithinPartitions("_draw").drop("_draw").withColumn("_at", F.monotonically_increasing_id()), "permuted")
    local = local.withColumn("_node", F.shiftright("_at", 33))
    counts = stored(local.groupBy(F.col("_node").alias("node")).agg(F.count(F.lit(1)).alias("n")), "partitions")
    matrix = stored(communication_matrix(counts, shards, seed), "matrix")
    ends = F.transform("quota", lambda x, j: F.aggregate(F.slice("quota", 1, j + 1), _long(0), lambda a, y: a + y))
    sent = (local.join(matrix.select(F.col("node").alias("_node"), ends.alias("_ends")), "_node")
            .withColumn("shard", F.size(F.filter("_ends", lambda e: e <= F.col("_at").bitwiseAND(_long((1 << 33) - 1)))))
            .drop("_ends", "_node").withColumn("_again", F.xxhash64(F.lit(seed), F.lit("slot"), "_at")))
    placed = positions(sent, ["_again", "_at"], ["shard"], name="slot")
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"), *carry)


def write_shards(placed: DataFrame, folder: str, files: int = 200) -> None:
    """Write rows with ``shard`` and ``slot`` as one folder for each shard, in the order of slots.

    A shard of many rows spans several files, whose names follow the slots.
    """
    (placed.repartitionByRange(files, "shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(folder))
