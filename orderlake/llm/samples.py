"""Bounded samples of labelled rows, for models that are fitted in one process."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, by: str, limit: int, key: str) -> DataFrame:
    """About ``limit`` rows of each value of ``by``, or all where there are fewer.

    A row is chosen by the hash of its ``key``, so the sample is the same in each run
    and for any partitioning.  Classes with a null label are left out.
    """
    rows = rows.where(F.col(by).isNotNull())
    # One row for each class, so this table may be broadcast.
    share = F.broadcast(rows.groupBy(by).agg((F.lit(limit) / F.count(F.lit(1))).alias("_share")))
    place = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) / float(1 << 30)
    return rows.join(share, by).where(place < F.col("_share")).drop("_share")
