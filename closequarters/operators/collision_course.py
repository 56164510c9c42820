"""Warnings of ships that are about to pass each other too closely, predicted from their course and speed."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closequarters.config import DEFAULT, EARTH_RADIUS_M, METRES_PER_DEGREE_LAT, METRES_PER_NM, Settings
from closequarters.functions.geo import haversine_m

POINT = ["mmsi", "ts", "lat", "lon", "sog", "cog"]
# Cells are slightly larger than the search range, so that rounding cannot put a pair two cells apart.
CELL_FACTOR = 1.001


def cells(range_m: float, settings: Settings) -> tuple[float, float]:
    """Height and width of a cell in degrees that no two points of the study area within `range_m` can skip."""
    widest = math.radians(max(abs(lat) for lat in settings.area.box()[:2]))
    height = math.degrees(range_m / EARTH_RADIUS_M)
    width = math.degrees(2 * math.asin(math.sin(range_m / EARTH_RADIUS_M / 2) / math.cos(widest)))
    return height * CELL_FACTOR, width * CELL_FACTOR


def drift(side: str, since: Column, settings: Settings) -> tuple[Column, Column, Column, Column]:
    """East and north position at `since` (unix seconds) in metres, and east and north speed in m/s, of one side."""
    value = lambda name: F.col(f"{name}_{side}")
    speed, course = value("sog") * (METRES_PER_NM / 3600), F.radians(value("cog"))
    east, north = speed * F.sin(course), speed * F.cos(course)
    elapsed = since - F.unix_seconds(value("ts"))
    metres_lon = METRES_PER_DEGREE_LAT * math.cos(math.radians(settings.area.center_lat))
    return value("lon") * metres_lon + east * elapsed, value("lat") * METRES_PER_DEGREE_LAT + north * elapsed, east, north


def collision_warnings(
    points: DataFrame, settings: Settings = DEFAULT, range_m: float = 2 * METRES_PER_NM, ahead_s: int = 600
) -> DataFrame:
    """Pairs of vessels, lower id as side a, that come within the safety limit in the next `ahead_s` seconds.

    `points` holds one point per vessel and minute (`bucket`), inside the study area. Both vessels are taken to hold course and
    speed from their own point on, over a flat plane; the warning counts from the later of the two points. Vessels up to
    `range_m` apart are compared if their speeds add up to the pairing rules' minimum. At least one of them then has half of
    it: only such fast points are copied to the cells around them, so moored crowds are not multiplied.
    """
    height, width = cells(range_m, settings)
    least_speed = settings.pairing.min_combined_sog
    placed = points.where((F.col("cog") >= 0) & (F.col("cog") < 360)).select(
        "bucket", *POINT, F.floor(F.col("lat") / height).alias("_y"), F.floor(F.col("lon") / width).alias("_x"),
        (F.col("sog") >= least_speed / 2).alias("_fast"),
    )
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    fast = placed.where("_fast").withColumn("_dy", F.explode(steps)).withColumn("_dx", F.explode(steps))
    fast = fast.select("bucket", (F.col("_y") + F.col("_dy")).alias("_y"), (F.col("_x") + F.col("_dx")).alias("_x"), F.struct(*POINT).alias("_p"))
    met = fast.join(placed.select("bucket", "_y", "_x", "_fast", F.struct(*POINT).alias("_q")), ["bucket", "_y", "_x"])
    p, q = F.col("_p"), F.col("_q")
    # Two fast vessels find each other twice; the lower id's finding counts.
    once = (p["mmsi"] != q["mmsi"]) & (~F.col("_fast") | (p["mmsi"] < q["mmsi"]))
    first, second = F.when(p["mmsi"] < q["mmsi"], p).otherwise(q), F.when(p["mmsi"] < q["mmsi"], q).otherwise(p)
    pairs = met.where(once & (p["sog"] + q["sog"] >= least_speed)).select("bucket", first.alias("_a"), second.alias("_b")).select(
        "bucket", *[F.col(f"_{side}")[c].alias(f"{c}_{side}") for side in "ab" for c in POINT]
    )
    pairs = pairs.where(haversine_m("lat_a", "lon_a", "lat_b", "lon_b") <= range_m).withColumn("warn_ts", F.greatest("ts_a", "ts_b"))

    a, b = (drift(side, F.unix_seconds("warn_ts"), settings) for side in "ab")
    moving = pairs.select("bucket", "mmsi_a", "mmsi_b", "warn_ts", *[(x - y).alias(name) for x, y, name in zip(a, b, ("_x", "_y", "_vx", "_vy"))])
    speed2 = F.col("_vx") * F.col("_vx") + F.col("_vy") * F.col("_vy")
    closing = -(F.col("_x") * F.col("_vx") + F.col("_y") * F.col("_vy"))
    until = F.when((speed2 == 0) | (closing <= 0), F.lit(0.0)).otherwise(F.least(F.try_divide(closing, speed2), F.lit(float(ahead_s))))
    timed = moving.withColumn("seconds_to_cpa", until)
    apart = F.hypot(F.col("_x") + F.col("_vx") * F.col("seconds_to_cpa"), F.col("_y") + F.col("_vy") * F.col("seconds_to_cpa"))
    return timed.withColumn("predicted_sep_m", apart).where(F.col("predicted_sep_m") <= settings.reconstruction.safety_limit_m).select(
        "bucket", "mmsi_a", "mmsi_b", "warn_ts", "predicted_sep_m", "seconds_to_cpa"
    )
