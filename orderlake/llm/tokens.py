"""Token counts of documents in flat token files without an index.

Such a file holds token numbers of fixed width, with one number that ends each
document.  Blocks of it are searched for that number side by side.  A document can
reach over many blocks, so a block reports only how far from its start each document
ends in it; running totals over the blocks of a file then tell where the first of them
began and how many documents came before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20


def count_tokens(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2",
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``file, document, n_tokens`` for the files in ``folder`` that end in ``.bin``.

    ``document`` counts from 0 within its file.  The separator itself isn't counted, so
    two of them in a row enclose a document of 0 tokens.  What follows the last one is a
    document too, unless it is empty.  A last number that is cut short is ignored, and a
    file without a full number has no document.
    """
    width = np.dtype(dtype).itemsize
    block = max(1, block_bytes // width)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(folder)
             .select(F.col("path").alias("file"), F.floor(F.col("length") / width).alias("numbers")).where("numbers > 0"))
    blocks = files.select("file", "numbers", F.explode(F.sequence(F.lit(0).cast("long"), F.col("numbers") - 1, F.lit(block).cast("long"))).alias("start"))
    spread = blocks.repartition(F.col("file"), F.col("start"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for batch in batches:
            for row in batch.to_pylist():
                system, path = fs.FileSystem.from_uri(row["file"])
                count = min(block, row["numbers"] - row["start"])
                with system.open_input_file(path) as source:
                    data = source.read_at(count * width, row["start"] * width)
                ends = np.flatnonzero(np.frombuffer(data, dtype) == separator) + row["start"]
                yield pa.RecordBatch.from_pydict({
                    "file": [row["file"]], "start": [row["start"]], "numbers": [row["numbers"]], "ends": [ends],
                    "last": pa.array([int(ends[-1]) if len(ends) else None], pa.int64())})

    found = spread.mapInArrow(scan, "file string, start long, numbers long, ends array<long>, last long")
    # One row for each block, so the window of a file sorts few rows, however long the file is.
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    stitched = (found.withColumn("begin", F.coalesce(F.max("last").over(before) + 1, F.lit(0)))
                .withColumn("earlier", F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0))))
    # The end of the file closes a document that has no separator.
    tail = F.coalesce(F.col("last") + 1, F.col("begin")) < F.col("numbers")
    closing = F.when((F.col("start") + block >= F.col("numbers")) & tail, F.array("numbers")).otherwise(F.array().cast("array<long>"))
    return (stitched.withColumn("ends", F.concat("ends", closing))
            .select("file", "begin", "earlier", "ends", F.posexplode("ends").alias("n", "end"))
            .select("file", (F.col("earlier") + F.col("n")).alias("document"),
                    (F.col("end") - F.when(F.col("n") == 0, F.col("begin")).otherwise(F.get("ends", F.col("n") - 1) + 1)).alias("n_tokens")))
