"""Loading a folder of report files again and again, taking only files that are new.

A load writes its reports and its log, each as a folder of its own number, in this order. Only loads with a log count:
one that was stopped midway stays invisible, and the next load writes over it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from closequarters.config import DEFAULT, Settings
from closequarters.functions.geo import utc_day
from closequarters.plans.storage import materialize
from closequarters.sources.report_files import TIME_HEADERS, TYPE_HEADERS, VALUE_HEADERS, absent, file_headers, read_report_lines, scan_report_files
from closequarters.sources.tables import broadcast_if_small

# The columns a file must have, in the order in which missing ones are listed.
REQUIRED = {
    "time": TIME_HEADERS[1], **{key: VALUE_HEADERS[key] for key in ("lat", "lon", "mmsi", "name", "sog", "heading", "cog", "length", "nav_status")},
    "type": TYPE_HEADERS[0],
}
REPORTS = (
    "file_path string, file_name string, line_no long, ts timestamp, mmsi long, lat double, lon double, name string, sog double, "
    "heading_raw double, cog double, length_m double, nav_status string, vessel_type string"
)
LOG = "load long, file_path string, file_name string, modified timestamp, loaded boolean, missing_columns array<string>, loaded_rows long"


def load_log(spark: SparkSession, output: str) -> DataFrame:
    """One row for every file that a load took up: load, file_path, file_name, modified, loaded, missing_columns, loaded_rows."""
    try:
        return spark.read.schema(LOG).parquet(os.path.join(output, "log"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG)


def loaded_reports(spark: SparkSession, output: str) -> DataFrame:
    """The reports table: typed reports of all finished loads, partitioned by load and UTC day."""
    finished = [row.load for row in load_log(spark, output).where("loaded").select("load").distinct().collect()]
    stored = spark.read.schema(f"{REPORTS}, load long, day date").parquet(os.path.join(output, "reports"))
    return stored.where(F.col("load").isin(finished)).drop("load", "day")


def new_files(spark: SparkSession, folder: str, log: DataFrame) -> DataFrame:
    """file_path, file_name, path and modified of files to load: unknown ones, and held-back ones that were changed since.

    `path` is what a reader takes; `file_path` has special characters escaped, as rows read from the file will say.
    """
    # Only names and times are read, not the contents.
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select(
        F.col("_metadata.file_path").alias("file_path"), F.element_at(F.split("path", "/"), -1).alias("file_name"), "path",
        F.col("modificationTime").alias("modified"),
    )
    if found.isEmpty():
        raise FileNotFoundError(f"no report file found in {folder}")
    known = log.groupBy("file_path").agg(F.bool_or("loaded").alias("loaded"), F.max("modified").alias("seen"))
    return found.join(known, "file_path", "left").where("loaded is null or (not loaded and modified > seen)").drop("loaded", "seen")


def load_report_folder(
    spark: SparkSession, folder: str, output: str, overrides: DataFrame | None = None, settings: Settings = DEFAULT
) -> DataFrame:
    """Add the new report files of `folder` to the reports table in `output`, and return this load's rows of the log.

    A file whose header lacks a required column is held back: none of its lines is loaded, and `missing_columns` names
    what it lacks. It is tried again once it was changed. A loaded file is never read again. Files without any byte are
    left for a later load: they are still being delivered. A folder without any other file is an error; one without new files gives an empty result and leaves the tables as they are. Loads into one `output` must
    not overlap.
    """
    log = load_log(spark, output)
    files = materialize(new_files(spark, folder, log))
    paths = [row.path for row in files.select("path").collect()]
    if not paths:
        return log.limit(0)
    load = (log.agg(F.max("load")).first()[0] or 0) + 1
    lines = read_report_lines(spark, paths)
    headers = file_headers(lines).select("file_path", absent(REQUIRED).alias("missing_columns"))
    everything = F.array(*map(F.lit, REQUIRED.values()))
    judged = materialize(
        files.join(headers, "file_path", "left").select(
            "file_path", "file_name", "modified", F.coalesce("missing_columns", everything).alias("missing_columns")
        )
    )
    complete = broadcast_if_small(judged.where(F.size("missing_columns") == 0).select("file_path"), settings.broadcast_max_rows)
    typed = scan_report_files(lines.join(complete, "file_path", "left_semi"), overrides, settings)
    reports = os.path.join(output, "reports", f"load={load}")
    typed.withColumn("day", utc_day("ts")).write.mode("overwrite").partitionBy("day").parquet(reports)
    stored = spark.read.schema(typed.schema).parquet(reports).groupBy("file_path").agg(F.count("*").alias("loaded_rows"))
    entries = judged.join(stored, "file_path", "left").select(
        F.lit(load).cast("long").alias("load"), "file_path", "file_name", "modified", (F.size("missing_columns") == 0).alias("loaded"),
        "missing_columns", F.coalesce("loaded_rows", F.lit(0)).alias("loaded_rows"),
    )
    # A single file appears whole or not at all.
    entries.repartition(1).write.mode("append").parquet(os.path.join(output, "log"))
    return load_log(spark, output).where(F.col("load") == load)
