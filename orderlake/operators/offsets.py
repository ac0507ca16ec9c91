"""Gaps in a topic: offsets whose message never arrived, or arrived unreadable.

A topic's partition counts its messages without gaps, so what is missing shows between
two neighbours.  One partition can hold most messages of a topic.  Its offsets are
therefore cut into blocks, within which neighbours are found side by side; only the
first and last message of each block are looked at in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.messages import distinct_messages, with_payload

MISSING, UNPARSEABLE = "missing", "unparseable"
LOG = ["topic", "partition"]


def _neighbours(messages: DataFrame, block: int) -> DataFrame:
    """Each message with the ``prev`` and ``next`` one of its partition."""
    here = F.struct("offset", "timestamp", "lost")
    rows = messages.withColumn("block", F.floor(F.col("offset") / block))
    ends = rows.groupBy(*LOG, "block").agg(F.min(here).alias("first"), F.max(here).alias("last"))
    across = Window.partitionBy(*LOG).orderBy("block")  # one row for each block
    ends = ends.select(*LOG, "block", F.lag("last").over(across).alias("before"), F.lead("first").over(across).alias("after"))
    within = Window.partitionBy(*LOG, "block").orderBy("offset")
    return (rows.join(ends, [*LOG, "block"])
            .withColumn("prev", F.coalesce(F.lag(here).over(within), "before"))
            .withColumn("next", F.coalesce(F.lead(here).over(within), "after")).drop("before", "after"))


def lost_messages(messages: DataFrame, block: int = 1_000_000) -> DataFrame:
    """Unbroken runs of offsets that are missing or hold no JSON object, as long as possible.

    Offsets count from 0 in each (topic, partition).  ``before_time`` and ``after_time`` are
    the broker times of the neighbours of a run, whatever these hold.
    """
    seen = with_payload(distinct_messages(messages)).select(*LOG, "offset", "timestamp", F.col("doc").isNull().alias("lost"))
    rows = _neighbours(seen, block)
    before = F.coalesce(F.col("prev.offset"), F.lit(-1))
    gaps = rows.where(F.col("offset") > before + 1).select(
        *LOG, (before + 1).alias("first_offset"), (F.col("offset") - 1).alias("last_offset"), F.lit(MISSING).alias("reason"),
        F.col("prev.timestamp").alias("before_time"), F.col("timestamp").alias("after_time"))

    def adjoins(side: str):
        """Whether the neighbour on that side belongs to the same run."""
        return F.coalesce(F.col(f"{side}.lost") & (F.abs(F.col(f"{side}.offset") - F.col("offset")) == 1), F.lit(False))

    within = Window.partitionBy(*LOG, "block").orderBy("offset")
    parts = (rows.where("lost").withColumn("run", F.col("offset") - F.row_number().over(within))
             .withColumn("joins", adjoins("prev")).withColumn("goes_on", adjoins("next"))
             .groupBy(*LOG, "block", "run").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.min_by("prev.timestamp", "offset").alias("before_time"), F.max_by("next.timestamp", "offset").alias("after_time"),
        F.min_by("joins", "offset").alias("joins"), F.max_by("goes_on", "offset").alias("goes_on")))
    # A run that a block cuts in two, at most two parts for each block, is put together again.
    whole = parts.where(~F.col("joins") & ~F.col("goes_on"))
    order = Window.partitionBy(*LOG).orderBy("first_offset")
    cut = (parts.where("joins or goes_on").withColumn("run", F.count_if(~F.col("joins")).over(order))
           .groupBy(*LOG, "run").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
        F.min_by("before_time", "first_offset").alias("before_time"), F.max_by("after_time", "first_offset").alias("after_time")))
    columns = [*LOG, "first_offset", "last_offset", F.lit(UNPARSEABLE).alias("reason"), "before_time", "after_time"]
    return (gaps.unionByName(whole.select(*columns)).unionByName(cut.select(*columns))
            .select(*LOG, "first_offset", "last_offset", "reason", (F.col("last_offset") - F.col("first_offset") + 1).alias("messages"),
                    "before_time", "after_time"))
