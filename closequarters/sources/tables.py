"""Readers for the input tables and size-checked broadcasting of side tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table `<folder>/<name>.parquet` (a file or a folder of parts)."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark `df` for broadcast only when it provably holds at most `max_rows` rows.

    The check counts at most max_rows + 1 rows of the side table, a small job. A
    larger table is returned unmarked, so Spark plans a shuffle join (with adaptive
    skew handling) instead of shipping an unbounded table to every task.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
