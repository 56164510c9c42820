"""Where ships meet more often than their traffic explains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closequarters.functions.geo import epoch_bucket


def cell(lat: str, lon: str) -> list[Column]:
    """Map cells of a twentieth of a degree of latitude and a tenth of longitude."""
    return [F.floor(F.col(lat) * 20).cast("bigint").alias("cell_y"), F.floor(F.col(lon) * 10).cast("bigint").alias("cell_x")]


def encounter_rate_map(tracks: DataFrame, encounters: DataFrame) -> DataFrame:
    """Per map cell with traffic: vessels, minutes that vessels spent there, pairs that met there, and pairs per 1000 vessel hours.

    A vessel counts once per minute and cell, however often it reports. Reports are reduced to that before any vessel's rows
    come together, so a vessel with very many reports is no hot key.
    """
    minutes = tracks.select(*cell("lat", "lon"), "mmsi", epoch_bucket("ts", 60).alias("minute")).distinct()
    per_vessel = minutes.groupBy("cell_y", "cell_x", "mmsi").agg(F.count("*").alias("minutes"))
    traffic = per_vessel.groupBy("cell_y", "cell_x").agg(F.count("*").alias("vessels"), F.sum("minutes").alias("vessel_minutes"))
    met = encounters.select(*cell("lat_a", "lon_a"), "mmsi_a", "mmsi_b").distinct().groupBy("cell_y", "cell_x").agg(F.count("*").alias("pairs"))
    rated = traffic.join(met, ["cell_y", "cell_x"], "left").fillna(0, ["pairs"])
    return rated.withColumn("pairs_per_1000_hours", F.col("pairs") * 60000 / F.col("vessel_minutes"))
