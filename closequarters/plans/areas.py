"""Several study areas at once: geofence boxes, area membership, traffic and incidents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closequarters.config import DEFAULT, EARTH_RADIUS_M, METRES_PER_DEGREE_LAT, METRES_PER_NM, Settings
from closequarters.functions.geo import haversine_m, utc_day
from closequarters.operators.cleaning import in_box, resolve_heading, valid_mmsi, valid_speed
from closequarters.operators.pairing import PairBox
from closequarters.plans.incidents import incident_report_from_points
from closequarters.plans.storage import stage
from closequarters.sources.tables import broadcast_if_small

# Size of the coarse cells that route reports to the areas overlapping them, degrees.
AREA_CELL_DEG = 0.5


def area_boxes(areas: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Each area's flat-earth box: centre ∓ radius / 111132 (lat) and / (111132·cos lat) (lon)."""
    m = F.col("radius_nm") * METRES_PER_NM
    lat_d = m / METRES_PER_DEGREE_LAT
    lon_d = m / (F.lit(METRES_PER_DEGREE_LAT) * F.cos(F.radians("center_lat")))
    return areas.select(
        "area_id", "area_name",
        (F.col("center_lat") - lat_d).alias("lat_min"), (F.col("center_lat") + lat_d).alias("lat_max"),
        (F.col("center_lon") - lon_d).alias("lon_min"), (F.col("center_lon") + lon_d).alias("lon_max"),
    )


def _circle_bounds(boxes: DataFrame) -> DataFrame:
    """Replace the flat-earth bounds by ones that enclose the whole circle; longitudes may pass 180 degrees.

    Away from the equator a circle reaches further east and west than the flat-earth box. Around a pole it covers
    all longitudes.
    """
    reach = F.col("radius_nm") * METRES_PER_NM / EARTH_RADIUS_M
    ratio = F.sin(reach) / F.cos(F.radians("center_lat"))
    whole = (F.abs(F.radians("center_lat")) + reach >= F.lit(math.pi / 2 - 1e-9)) | (ratio >= 1)
    lon = F.when(whole, 180.0).otherwise(F.degrees(F.asin(F.when(~whole, ratio)))) + 1e-6
    lat = F.degrees(reach) + 1e-6
    return boxes.withColumns({
        "lat_min": F.col("center_lat") - lat, "lat_max": F.col("center_lat") + lat,
        "lon_min": F.col("center_lon") - lon, "lon_max": F.col("center_lon") + lon,
    })


def _lon_cell(cell: Column) -> Column:
    return F.pmod(cell, F.lit(int(360 / AREA_CELL_DEG)))


def area_cells(areas: DataFrame, settings: Settings = DEFAULT, circle: bool = False) -> DataFrame:
    """Areas replicated to the coarse cells their box (or circle) overlaps, with their geometry."""
    boxes = area_boxes(areas, settings).join(
        areas.select("area_id", "center_lat", "center_lon", "radius_nm"), "area_id"
    )
    if circle:
        boxes = _circle_bounds(boxes)
    cell = F.lit(AREA_CELL_DEG)
    cy = F.explode(F.sequence(F.floor(F.col("lat_min") / cell), F.floor(F.col("lat_max") / cell)))
    return boxes.withColumn("_acy", cy).withColumn(
        "_acx",
        F.explode(F.array_distinct(F.transform(
            F.sequence(F.floor(F.col("lon_min") / cell), F.floor(F.col("lon_max") / cell)), _lon_cell
        ))),
    )


def assign_areas(reports: DataFrame, areas: DataFrame, settings: Settings = DEFAULT, circle: bool = False) -> DataFrame:
    """Reports joined to every area whose box (or circle) holds them; one row per pair.

    An equi-join on coarse cells followed by the exact test, not a nested loop
    over all areas; the area side is broadcast only within the row bound.
    """
    return assign_cells(reports, broadcast_if_small(area_cells(areas, settings, circle), settings.broadcast_max_rows), circle)


def assign_cells(reports: DataFrame, cells: DataFrame, circle: bool = False) -> DataFrame:
    """`assign_areas` for areas that `area_cells` has dealt to coarse cells, with the same `circle`."""
    cell = F.lit(AREA_CELL_DEG)
    r = reports.withColumn("_acy", F.floor(F.col("lat") / cell)).withColumn("_acx", _lon_cell(F.floor(F.col("lon") / cell)))
    j = r.join(cells, ["_acy", "_acx"], "inner")
    if not circle:
        j = j.filter(in_box(F.col("lat_min"), F.col("lat_max"), F.col("lon_min"), F.col("lon_max")))
    else:
        dist = haversine_m(F.col("center_lat"), F.col("center_lon"), F.col("lat"), F.col("lon"))
        j = j.filter(dist <= F.col("radius_nm") * METRES_PER_NM)
    return j.drop("_acy", "_acx")


def counted_reports(reports: DataFrame) -> DataFrame:
    """Reports that count as traffic: valid ship id, time, position and speed."""
    return reports.filter(
        valid_mmsi() & F.col("ts").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull() & valid_speed()
    )


def area_traffic(reports: DataFrame, areas: DataFrame, settings: Settings = DEFAULT, approximate: bool = False,
                 rsd: float = 0.01) -> DataFrame:
    """Per area and UTC day: counted reports (repeats included) and distinct ships in the circle.

    The exact distinct count is planned by Spark as a two-level aggregation that
    first reduces (area, day, ship) on the map side; the approximate one uses a
    HyperLogLog++ sketch per group instead.
    """
    inside = assign_areas(counted_reports(reports), areas, settings, circle=True)
    vessels: Column = (
        F.approx_count_distinct("mmsi", rsd) if approximate else F.countDistinct("mmsi")
    ).alias("vessels")
    out = inside.groupBy("area_id", utc_day("ts").alias("day")).agg(F.count(F.lit(1)).alias("reports"), vessels)
    return out.select("area_id", "day", "reports", F.col("vessels").cast("bigint").alias("vessels"))


def incident_report_by_area(reports: DataFrame, areas: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """incident_report for every area at once, each with its own box and pair box.

    Course change, pairing and reconstruction are keyed by area_id, so one plan
    serves all areas and a report in several areas is used in each.
    """
    valid = reports.filter(valid_mmsi() & F.col("ts").isNotNull() & valid_speed())
    inside = assign_areas(valid, areas, settings, circle=False)
    pair_m = settings.pairing.pair_box_m
    inside = inside.withColumn(
        "_pair_lon", F.lit(pair_m) / (F.lit(METRES_PER_DEGREE_LAT) * F.cos(F.radians("center_lat")))
    ).select(*reports.columns, "area_id", "_pair_lon")
    box = PairBox(F.lit(pair_m / METRES_PER_DEGREE_LAT), F.col("_pair_lon"))
    points = stage(resolve_heading(inside), "area_track_points")
    return incident_report_from_points(points, settings, k=None, scope=["area_id"], box=box)
