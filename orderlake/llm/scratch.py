"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlake.session import stored

__all__ = ["stored", "text_bytes"]


def text_bytes(df: DataFrame, text: str) -> int:
    """Bytes of all texts, by which the number of groups is chosen."""
    from pyspark.sql import functions as F

    return df.agg(F.sum(F.octet_length(F.col(text).cast("string")))).first()[0] or 0
