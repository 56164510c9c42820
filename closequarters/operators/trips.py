"""Trips: from setting off to the next stop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closequarters.config import DEFAULT, Settings
from closequarters.functions.geo import haversine_m
from closequarters.operators.sequence import runs

# What a trip needs of a track, besides the speed.
TRIP_INPUT = ["report_id", "mmsi", "track_id", "ts", "lat", "lon"]


def vessel_trips(tracks: DataFrame, settings: Settings = DEFAULT, least_kn: float = 0.5, silence_s: int = 300) -> DataFrame:
    """One row per trip of the separated `tracks`: its start, end, reports and the distance sailed.

    A trip goes on as long as its reports under way (at least `least_kn`) are at most `silence_s` apart. It is named by its
    first report. Trips are totalled before the shuffle, so a ship that never stops is no hot key.
    """
    under_way = tracks.where(F.col("sog") >= least_kn).select(*TRIP_INPUT)
    moving = runs(under_way, ["track_id"], silence_s, "trip_id", settings)
    point = F.struct("ts", "report_id", "lat", "lon")
    step_m = F.coalesce(haversine_m("before.lat", "before.lon", "lat", "lon"), F.lit(0.0))
    totals = moving.groupBy("trip_id", "mmsi").agg(
        F.min(point).alias("start"), F.max(point).alias("end"), F.count(F.lit(1)).alias("reports"), F.sum(step_m).alias("distance_m")
    )
    ends = [F.col(f"{end}.{field}").alias(f"{end}_{field}") for end in ("start", "end") for field in ("ts", "lat", "lon")]
    return totals.select("trip_id", "mmsi", *ends, "reports", "distance_m")
