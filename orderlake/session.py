"""Session settings and shared scratch locations.

Jobs interpret every timestamp as a UTC instant and truncate months in UTC, so
they pin the session time zone.  Intermediate tables and streaming checkpoints
go under the folder the cluster names in ``spark.checkpoint.dir``; a folder of
our own is chosen only when that setting is absent (local runs and tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on.  Dynamic partition overwrite lets a mart
#: replace single months; ANSI stays on so overflows fail loudly.  Lists of up to
#: 200 keys reach the Parquet reader one by one, where Bloom filters can rule them out.
#: A task holds the rows that it deals out to many partitions, so it reads 16 MB at most,
#: or one row group if that is larger.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.pushdown.inFilterThreshold": "200",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "orderlake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        **JOB_CONF,
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the job settings to an existing session (idempotent)."""
    for k, v in JOB_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).  Only
    when neither is set -- a local session -- a private folder is created.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            root = tempfile.mkdtemp(prefix="orderlake-ckpt-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    path = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[5:].lstrip("/") and "/" + path[5:].lstrip("/"), exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that outlive a lost executor, and steps that
    use the rows twice don't compute them twice.  The folder is new for each call;
    whoever owns the checkpoint folder removes it once the result has been saved.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
