"""Bounded samples of labelled rows for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 2**30


def fold(id: str, folds: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo `folds`. A null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col(id).cast("string"), F.lit("")).cast("binary")) % folds


def about(rows: DataFrame, id: str, bound: int) -> DataFrame:
    """All `rows`, or about `bound` of them chosen by a hash of their id, so that reruns fit on the same ones."""
    share = min(1.0, bound / max(1, rows.select(id).count()))
    return rows if share == 1.0 else rows.where(F.pmod(F.xxhash64(F.lit("sample"), id), F.lit(SCALE)) < int(share * SCALE))
