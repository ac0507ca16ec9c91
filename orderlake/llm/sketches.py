"""Counting Bloom filters as tables: which rows may have company, without moving them.

The filter has a fixed number of buckets with 32,768 counters each.  A hash raises two
counters of one bucket.  What is kept is a bitmap for each bucket of the counters that
enough rows raised, at most 4 kB, so a filter has a size that no table can exceed and
may be broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Counters in a bucket: as many as Spark's bitmaps have bits.
BUCKET = 1 << 15


def _cells(hash: Column, buckets: int) -> list[Column]:
    """The bucket of a hash and its two counters there."""
    more = F.xxhash64(hash, F.lit("counters"))
    return [F.pmod(hash, F.lit(buckets)).alias("bucket"), more.bitwiseAND(F.lit(BUCKET - 1)).alias("one"),
            F.shiftright(more, 20).bitwiseAND(F.lit(BUCKET - 1)).alias("two")]


def raised(hashes: DataFrame, buckets: int, least: int = 1) -> DataFrame:
    """``bucket, bits``: the counters that at least ``least`` rows of ``hashes`` raise.

    Counters are added up within each task first, so a hash that very many rows share
    sends one row a task.
    """
    counters = (hashes.select(*_cells(F.col("hash"), buckets))
                .select("bucket", F.explode(F.array_distinct(F.array("one", "two"))).alias("counter"))
                .groupBy("bucket", "counter").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least))
    return counters.groupBy("bucket").agg(F.bitmap_construct_agg("counter").alias("bits"))


def may_hold(rows: DataFrame, sketch: DataFrame, buckets: int) -> DataFrame:
    """Add ``maybe``: false only if the row's ``hash`` is certainly not in the sketch."""
    def up(counter: str) -> Column:
        return F.expr(f"getbit(conv(hex(substring(bits, int({counter} div 8) + 1, 1)), 16, 10)::int, int({counter} % 8)) = 1")

    return (rows.select("*", *_cells(F.col("hash"), buckets)).join(F.broadcast(sketch), "bucket", "left")
            .withColumn("maybe", F.coalesce(up("one") & up("two"), F.lit(False))).drop("bucket", "one", "two", "bits"))
