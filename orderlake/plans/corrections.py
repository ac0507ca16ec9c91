"""Replacing stored rows by the latest versions that the topics sent for them.

Merging a backlog never overwrites a stored row: rows that differ are quarantined for
review.  Once reviewed, :func:`apply_corrections` lets the latest valid message win and
keeps a log of every value that changed.

For each table it writes the rows that change, before and after, to a folder of the run.
Only then is the table replaced, so a run that breaks off is made good by the next one,
and one without news rewrites nothing.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake import schemas as S
from orderlake.operators import replication as R
from orderlake.sources import store


def latest(valid: DataFrame, spec: S.TableSpec) -> DataFrame:
    """The latest valid row per key by broker time, partition, offset and place in its message."""
    order = F.struct("timestamp", "partition", "offset", "line_pos")
    return valid.groupBy(spec.key).agg(F.max_by(F.struct(*spec.names), order).alias("w")).select("w.*")


def _changes(stored: DataFrame, sent: DataFrame, spec: S.TableSpec) -> DataFrame:
    """Stored rows that differ from the row sent for their key: both, as ``old`` and ``new``."""
    within = R.may_hold(sent, spec.key)
    touched = stored if within is None else stored.where(within)
    return (touched.alias("a").join(sent.alias("b"), F.col(f"a.{spec.key}") == F.col(f"b.{spec.key}"))
            .where(~R.same_row(spec.names))
            .select(*[F.struct(*[f"{side}.{c}" for c in spec.names]).alias(name) for side, name in (("a", "old"), ("b", "new"))]))


def _as_text(value: Column, dtype: T.DataType) -> Column:
    return F.date_format(value, "yyyy-MM-dd HH:mm:ss") if isinstance(dtype, T.TimestampType) else value.cast("string")


def changed_values(changes: DataFrame, spec: S.TableSpec) -> DataFrame:
    """One row for each value that differs between ``old`` and ``new``, both as text."""
    values = [F.struct(F.lit(c.name).alias("column_name"), _as_text(F.col(f"old.{c.name}"), c.dtype).alias("old_value"),
                       _as_text(F.col(f"new.{c.name}"), c.dtype).alias("new_value"),
                       F.col(f"old.{c.name}").eqNullSafe(F.col(f"new.{c.name}")).alias("same")) for c in spec.columns]
    return (changes.select(F.lit(spec.name).alias("table_name"), F.col(f"old.{spec.key}").alias("row_id"), F.inline(F.array(*values)))
            .where(~F.col("same")).drop("same"))


def apply_corrections(spark: SparkSession, messages: DataFrame, store_dir: str, out_root: str) -> DataFrame:
    """Store the five tables of ``store_dir`` with the latest valid rows of ``messages`` under ``out_root``.

    ``out_root`` becomes a store folder of its own.  If a run before this one made it, its
    tables are corrected in place and those without a change left alone.  Ids that aren't stored are ignored.  Returns one row for each
    value that changed: table_name, row_id, column_name, old_value, new_value.
    """
    run = f"{out_root.rstrip('/')}/_corrections/{uuid.uuid4().hex}"
    parsed = {topic: R.parsed_topic(messages, topic).persist() for topic in {spec.topic for spec in S.STORE_TABLES}}
    log = []
    for spec in S.STORE_TABLES:
        path = f"{out_root.rstrip('/')}/{spec.store_name}"
        copied = store.exists(spark, path)
        stored = store.read_table(spark, out_root if copied else store_dir, spec)
        sent = latest(R.decode(parsed[spec.topic], spec).valid, spec).checkpoint(eager=True)
        _changes(stored, sent, spec).write.parquet(f"{run}/{spec.name}")
        changes = spark.read.parquet(f"{run}/{spec.name}")
        if not copied or not changes.isEmpty():
            new = changes.select("new.*")
            # The changes' size is known from their files: few are broadcast, so that the table isn't moved.
            corrected = stored.join(new.select(spec.key), spec.key, "left_anti").unionByName(new)
            store.replace_folder(corrected, path, f"{out_root.rstrip('/')}/_replaced", spec.key)
        log.append(changed_values(changes, spec))
    for rows in parsed.values():
        rows.unpersist()
    return reduce(DataFrame.unionByName, log)
