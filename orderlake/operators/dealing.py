"""Partitions whose number grows with the rows, so that their size does not."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that a task can sort, join and group at once within a few hundred MB.
ROWS = 250_000
#: Of a catalogue up to this size, every task can hold all entries.
SMALL_CATALOGUE = 50_000


def partitions(rows: int, each: int | None = None) -> int:
    """How many partitions hold ``rows`` if each holds up to about ``each`` (by default ``ROWS``)."""
    return max(1, -(-rows // (each or ROWS)))


@contextmanager
def sized_shuffles(*tables: DataFrame) -> Iterator[None]:
    """What runs inside shuffles into as many partitions as the rows of ``tables`` need.

    For jobs of many steps.  Adaptive execution still joins small partitions, up to a size
    that a task can sort within a few hundred MB.
    """
    conf = tables[0].sparkSession.conf
    shuffle, size = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = {name: conf.get(name) for name in (shuffle, size)}
    conf.set(shuffle, str(max(int(before[shuffle]), partitions(sum(table.count() for table in tables)))))
    conf.set(size, "8m")
    try:
        yield
    finally:
        for name, value in before.items():
            conf.set(name, value)


def deal(key: str | list[str], rows: DataFrame, *others: DataFrame) -> tuple[DataFrame, ...]:
    """Deal tables out by a common key, of one or more columns, over as many partitions as ``rows`` needs.

    Joins and groups that include the key then find their rows together, and a task's
    memory stays the same however long the tables are.  Tables that need no more
    partitions than there are cores are returned as they are.
    """
    n = partitions(rows.count())
    if n <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows, *others
    keys = [key] if isinstance(key, str) else key
    return tuple(df.repartition(n, *keys) for df in (rows, *others))


def look_up(key: str, rows: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Inner join of ``rows`` to a catalogue, some of whose entries may belong to a large share of them.

    A small catalogue goes to every task, and no row moves.  For a larger one, rows are
    dealt out by their key, those of a common key over several partitions.
    """
    if catalogue.count() <= SMALL_CATALOGUE:
        return rows.join(F.broadcast(catalogue), key)
    rows = rows.where(F.col(key).isNotNull())
    n = partitions(rows.count())
    if n <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows.join(catalogue, key)
    # Each common key stands for more than ROWS rows, so there are fewer of them than partitions.
    common = F.broadcast(rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / ROWS).alias("_shares")).where("_shares > 1"))
    shares = F.coalesce("_shares", F.lit(1))
    dealt = rows.withColumn("_row", F.xxhash64(*rows.columns)).join(common, key, "left").withColumn("_share", F.pmod("_row", shares))
    entries = catalogue.join(common, key, "left").withColumn("_share", F.explode(F.sequence(F.lit(0).cast("bigint"), shares - 1)))
    on = [key, "_share"]
    return (dealt.drop("_row", "_shares").repartition(n, *on)
            .join(entries.drop("_shares").repartition(n, *on).hint("merge"), on).drop("_share"))
