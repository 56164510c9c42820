"""Per-report verdicts of the cleaning rules, for quarantine and data-quality summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closequarters.config import DEFAULT, Settings
from closequarters.operators.cleaning import in_area_box, in_area_circle, rejection_reason


def judge_reports(reports: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """`reports` with `reason`: the first cleaning rule that the report fails, or 'ok'."""
    area = settings.area
    test = in_area_circle(area) if settings.radius_geofence else in_area_box(area)
    return reports.withColumn("reason", rejection_reason(test))


def report_validation(reports: DataFrame, settings: Settings = DEFAULT, id_cols=("report_id",)) -> DataFrame:
    """One row per typed report: its id, parsed mmsi and the first failed rule, or 'ok'."""
    return judge_reports(reports, settings).select(*id_cols, "mmsi", "reason")


def rejected_report_counts(validation: DataFrame) -> DataFrame:
    """Per outcome: reports (repeats counted) and distinct non-NULL ids."""
    return validation.groupBy("reason").agg(
        F.count(F.lit(1)).alias("reports"), F.countDistinct("mmsi").alias("vessels")
    )
