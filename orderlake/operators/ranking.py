"""Exact positions and running totals in a total order, computed without a single-task window.

A window with no ``partitionBy`` -- or partitioned by a key that holds a third
of the rows -- runs on one task.  ``running_totals`` instead range-partitions the rows
by (group, order), adds up values inside each range partition, and adds the
total of the same group in all earlier range partitions (a prefix sum
over a small table of per-partition totals).  A hot group is spread over as
many range partitions as its size needs.  A position is a running count.

The range-partitioned rows are checkpointed to the shared checkpoint folder
before they are added up, so both branches see the same partition
boundaries even when an executor is lost and work is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_range_bucket"


def running_totals(df: DataFrame, order: list[str], totals: dict[str, Column],
                   group: list[str] | None = None, buckets: int | None = None) -> DataFrame:
    """Add, for each name in ``totals``, the sum of its expression up to and including each row.

    Sums run by ``order`` within ``group``.  ``order`` must be unique within a group (add
    a key as a tie-breaker), so they are the same for any partitioning of the input.
    """
    group = group or []
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *group, *order)
              .withColumn(BUCKET, F.spark_partition_id())
              .withColumns({f"_value_{name}": value for name, value in totals.items()})
              .checkpoint(eager=True))
    sums = ranged.groupBy(*group, BUCKET).agg(*[F.sum(f"_value_{name}").alias(f"_sum_{name}") for name in totals])
    before = Window.partitionBy(*group).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*group, BUCKET, *[F.coalesce(F.sum(f"_sum_{name}").over(before), F.lit(0)).alias(f"_offset_{name}")
                                            for name in totals])
    local = Window.partitionBy(BUCKET, *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = ranged.withColumns({f"_local_{name}": F.coalesce(F.sum(f"_value_{name}").over(local), F.lit(0)) for name in totals})
    helpers = [f"_{part}_{name}" for name in totals for part in ("value", "offset", "local")]
    return (within.join(offsets, [*group, BUCKET], "inner")
            .withColumns({name: F.col(f"_offset_{name}") + F.col(f"_local_{name}") for name in totals})
            .drop(BUCKET, *helpers))


def positions(df: DataFrame, order: list[str], group: list[str] | None = None,
              name: str = "pos", buckets: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group by ``order``.

    ``order`` must be unique within a group, so positions are dense and the same for
    any partitioning of the input.
    """
    return running_totals(df, order, {name: F.lit(1).cast("bigint")}, group, buckets)


def nearest_rank(n: Column, numerator: int, denominator: int) -> Column:
    """Position of the nearest-rank quantile p = numerator/denominator among n values:
    the least k with k >= p*n (at least 1), in exact integer arithmetic."""
    k = F.floor((n * numerator + (denominator - 1)) / denominator).cast("bigint")
    return F.greatest(k, F.lit(1).cast("bigint"))
