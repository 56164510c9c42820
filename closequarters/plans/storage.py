"""Shared output location and table writes that replace their previous contents."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SUBFOLDER = "closequarters"


def checkpoint_base(spark: SparkSession) -> str:
    """The session's shared checkpoint directory (`spark.checkpoint.dir`).

    Only a local session without one gets a fresh private folder, which is then
    set as its checkpoint directory; a cluster session without one is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="closequarters-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once into the shared checkpoint directory and cut its lineage.

    Used for small intermediate results that a plan reads several times (the
    chosen encounters), so the pairing join runs once, and survives executor loss.
    Written as a Parquet table in one job: an eager `checkpoint()` of a plan that
    is not cached would compute it twice (once to count, once to save).
    """
    spark = df.sparkSession
    path = shared_folder(spark, f"stage/materialized-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A folder for `name` under the cluster's shared checkpoint directory."""
    base = checkpoint_base(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, SUBFOLDER, name)


def output_folder(spark: SparkSession, output: str | None, name: str) -> str:
    """`output`, or else a new folder under the shared checkpoint directory, so that no run changes another's result."""
    return output or shared_folder(spark, f"{name}-{uuid.uuid4().hex}")


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` as Parquet at `path`, replacing what was there, and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_checked(df: DataFrame, path: str) -> DataFrame:
    """`replace_table`, failing unless as many rows can be read back as were written."""
    written = Observation()
    back = replace_table(df.observe(written, F.count(F.lit(1)).alias("rows")), path)
    if (found := back.count()) != written.get["rows"]:
        raise RuntimeError(f"{path}: {written.get['rows']} rows written, {found} read back")
    return back


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet in a fresh folder under the shared checkpoint directory; read it back.

    For typed inputs that a plan reads several times (track points feed the
    course-change pass, its slice summary and the excerpt lookup): the raw text
    is parsed once, the typed columns are compact, and the lineage is cut at a
    table every executor can reach.
    """
    spark = df.sparkSession
    path = shared_folder(spark, f"stage/{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
