"""Report validation, geofencing and course change: typed reports to track points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closequarters.config import DEFAULT, MMSI_MAX, MMSI_MIN, SOG_MAX, SOG_MIN, Settings, StudyArea
from closequarters.functions.geo import angle_diff, epoch_bucket, haversine_m
from closequarters.operators.sequence import previous_value

# Track point columns, in order.
TRACK_COLUMNS = [
    "report_id", "ts", "mmsi", "lat", "lon", "name", "sog", "heading_raw", "cog", "length_m", "nav_status",
    "vessel_type", "heading", "prev_cog", "cog_delta",
]
# Internal column: the time slice of a track point, kept so later lookups by
# (vessel, slice) reuse the partitioning of the course-change step.
SLICE = "track_slice"


def valid_mmsi(mmsi: Column | str = "mmsi") -> Column:
    c = F.col(mmsi) if isinstance(mmsi, str) else mmsi
    return c.between(MMSI_MIN, MMSI_MAX)


def valid_speed(sog: Column | str = "sog") -> Column:
    c = F.col(sog) if isinstance(sog, str) else sog
    return c.between(SOG_MIN, SOG_MAX)


def in_box(lat_min, lat_max, lon_min, lon_max) -> Column:
    """Position inside a lat/lon box, edges included; NULL positions fail."""
    return F.col("lat").between(lat_min, lat_max) & F.col("lon").between(lon_min, lon_max)


def in_area_box(area: StudyArea) -> Column:
    return in_box(*[F.lit(v) for v in area.box()])


def in_area_circle(area: StudyArea) -> Column:
    """Within the true radius: the box as a cheap prefilter, then the great-circle test."""
    return in_area_box(area) & (
        haversine_m(F.lit(area.center_lat), F.lit(area.center_lon), F.col("lat"), F.col("lon")) <= area.radius_m
    )


def rejection_reason(area_test: Column) -> Column:
    """First failed cleaning rule of a typed report, or 'ok'."""
    return (
        F.when(F.col("mmsi").isNull() | ~valid_mmsi(), F.lit("bad_mmsi"))
        .when(F.col("ts").isNull(), F.lit("bad_time"))
        .when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("bad_position"))
        .when(~area_test, F.lit("outside_area"))
        .when(F.col("sog").isNull() | ~valid_speed(), F.lit("bad_speed"))
        .otherwise(F.lit("ok"))
    )


def keep_valid(reports: DataFrame, area_test: Column) -> DataFrame:
    """Valid ship id, known time, position passing `area_test`, speed within range."""
    return reports.filter(valid_mmsi() & F.col("ts").isNotNull() & area_test & valid_speed())


def resolve_heading(df: DataFrame) -> DataFrame:
    """heading: the reported heading when present and at most 360, else COG, else 0."""
    h = F.col("heading_raw")
    return df.withColumn(
        "heading", F.when(h.isNotNull() & (h <= 360.0), h).otherwise(F.coalesce(F.col("cog"), F.lit(0.0)))
    )


def course_change(
    kept: DataFrame,
    settings: Settings = DEFAULT,
    order_keys: Sequence[str] = ("report_id",),
    scope: Sequence[str] = (),
    previous: Sequence[str] = (),
) -> DataFrame:
    """Add prev_cog (COG of the vessel's previous kept point) and cog_delta.

    Ordering is by ts, then `order_keys`. cog_delta is 0 without a previous COG,
    the smallest angle between the two COGs otherwise, and NULL when the current
    COG is NULL. Rows are sliced by time per vessel (see `previous_value`).

    The previous point's time and speed are kept as internal columns (prev_ts,
    prev_sog): speed changes inside any time window of the track follow from them
    without another ordered pass. `previous` names more columns to keep as prev_<name>.
    """
    sliced = kept.withColumn(SLICE, epoch_bucket("ts", settings.track_chunk_s)).withColumn(
        "_cur", F.struct("ts", "cog", "sog", *previous)
    )
    with_prev = previous_value(sliced, [*scope, "mmsi"], SLICE, ["ts", *order_keys], "_cur", "_prev")
    delta = F.when(F.col("prev_cog").isNull(), F.lit(0.0)).otherwise(angle_diff("cog", "prev_cog"))
    return (
        with_prev.withColumn("prev_cog", F.col("_prev")["cog"])
        .withColumn("cog_delta", delta)
        .withColumns({f"prev_{c}": F.col("_prev")[c] for c in ("ts", "sog", *previous)})
        .drop("_cur", "_prev")
    )


def track_points(reports: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Valid reports inside the study area (box, or circle if set) with resolved heading."""
    area = settings.area
    test = in_area_circle(area) if settings.radius_geofence else in_area_box(area)
    return resolve_heading(keep_valid(reports, test))


def clean_tracks(
    reports: DataFrame,
    settings: Settings = DEFAULT,
    order_keys: Sequence[str] = ("report_id",),
) -> DataFrame:
    """Typed reports to track points with course change.

    Keeps internal columns (time slice, previous time and speed); `public_tracks`
    drops them.
    """
    return course_change(track_points(reports, settings), settings, order_keys)


def public_tracks(tracks: DataFrame, id_cols: Sequence[str] = ("report_id",)) -> DataFrame:
    return tracks.select(*id_cols, *TRACK_COLUMNS[1:])


def downsample_tracks(tracks: DataFrame, seconds: int = 60, order_keys: Sequence[str] = ("report_id",)) -> DataFrame:
    """One point per vessel and time bucket: the earliest, ties to the smallest id.

    A grouped arg-min (partial aggregation on the map side), not a ranking window,
    so a vessel with very many reports is reduced before the shuffle.
    """
    payload = ["report_id", "ts", "lat", "lon", "sog", "cog", "heading", "cog_delta"]
    order = ["ts", *order_keys]
    best = F.min(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *payload)).alias("_best")
    out = tracks.withColumn("bucket", epoch_bucket("ts", seconds)).groupBy("mmsi", "bucket").agg(best)
    return out.select("mmsi", "bucket", *[F.col("_best")[c].alias(c) for c in payload])


def course_anomalies(tracks: DataFrame, threshold_deg: float = 15.0) -> DataFrame:
    """Track points whose course changed by at least the threshold; NULL deltas excluded."""
    return tracks.filter(F.col("cog_delta") >= threshold_deg).select(
        "report_id", "mmsi", "ts", "lat", "lon", "sog", "cog", "prev_cog", "cog_delta"
    )


def vessel_kinematics(tracks: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per vessel: reports, time span, top speed, strongest slow-down, course changes.

    Speed changes come from the previous point carried by `course_change`.
    """
    thr = settings.pairing.sharp_turn_deg
    return tracks.groupBy("mmsi").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max("sog").alias("max_sog"),
        F.min(F.col("sog") - F.col("prev_sog")).alias("min_sog_delta"),
        F.max("cog_delta").alias("max_cog_delta"),
        F.count(F.when(F.col("cog_delta") >= thr, F.lit(1))).alias("sharp_turns"),
    )


def vessel_roles(reports: DataFrame) -> DataFrame:
    """Pairing roles of every distinct resolved vessel type."""
    from closequarters.operators.pairing import role_flags

    types = reports.select("vessel_type").distinct()
    return types.select("vessel_type", *role_flags("vessel_type"))

