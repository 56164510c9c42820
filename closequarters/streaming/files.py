"""Report files that land in a folder, typed as they arrive.

The landing files hold raw text lines (file_name, line_no, line), one report
file per landing file, so every micro-batch sees whole report files and resolves
each file's header variant from its own first line. The stream source records
which files it has read in its checkpoint, so after a restart no file is read
twice and none is skipped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from closequarters.config import DEFAULT, Settings
from closequarters.sources.report_files import FILE_REPORT_COLUMNS, ReportFileScan
from closequarters.streaming.tables import read_appended, write_batch


class ReportFileStream:
    """Appends the typed reports of every landed file to `<out>/reports`."""

    def __init__(self, spark: SparkSession, lines_schema, overrides: DataFrame | None, out: str,
                 settings: Settings = DEFAULT):
        self.scan = ReportFileScan(overrides, settings)
        self.path = os.path.join(out, "reports")
        empty = spark.createDataFrame([], lines_schema)
        self.schema = self.scan(empty).select(*FILE_REPORT_COLUMNS).schema

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        write_batch(self.scan(lines).select(*FILE_REPORT_COLUMNS), self.path, batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        """The reports table: one row per data line of every file read so far."""
        return read_appended(spark, self.path, self.schema)
