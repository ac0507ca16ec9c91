"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.scratch import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for each end of the links ``a, b``; the smallest node names it.

    Each round takes the smallest label among a node's neighbours, then the label of that
    label, so that chains shorten fast.  Labels are written in each round, and the loop
    ends when none has changed.
    """
    edges = stored(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct(), "links")
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")), "labels")
    while True:
        near = (edges.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"),
                                                 F.least("component", "near").alias("via"))
        onward = labels.select(F.col("node").alias("via"), F.col("component").alias("next"))
        moved = stored(lower.join(onward, "via").select("node", "old", F.least("via", "next").alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.where("old != component").isEmpty():
            return labels
