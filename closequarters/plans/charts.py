"""The data behind an incident's map and separation chart, as one record per encounter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closequarters.config import DEFAULT, Settings
from closequarters.functions.geo import vessel_label
from closequarters.operators.reconstruction import encounter_tracks, excerpt_profile, merge_same_time, reconstructed, track_extent
from closequarters.plans.storage import materialize


def ordered_points(side: str) -> Column:
    """One side's excerpt as a list in order of time, then report id; the window around the match bounds its length."""
    rows = F.sort_array(F.collect_list(F.when(F.col("side") == side, F.struct("ts", "report_id", "lat", "lon"))))
    return F.transform(rows, lambda row: F.struct(row["ts"].alias("ts"), row["lat"].alias("lat"), row["lon"].alias("lon")))


def chart_records(tracks: DataFrame, encounters: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Labels, closest approach, map frame, both tracks and the separation profile of every encounter.

    An encounter that cannot be interpolated has an empty profile, and the match as its closest approach.
    """
    excerpts = materialize(encounter_tracks(tracks, encounters, settings))
    merged = materialize(merge_same_time(excerpts))
    profile = materialize(excerpt_profile(merged, encounters, settings))
    drawn = excerpts.groupBy("encounter_id").agg(ordered_points("a").alias("track_a"), ordered_points("b").alias("track_b"))
    instants = F.sort_array(F.collect_list(F.struct("ts", F.round("sep_m", 2).alias("sep_m"))))
    charted = profile.groupBy("encounter_id").agg(instants.alias("profile"))
    records = reconstructed(merged, profile, encounters).join(track_extent(excerpts), "encounter_id").join(drawn, "encounter_id")
    return records.join(charted, "encounter_id", "left").select(
        "encounter_id", vessel_label("name_a", "mmsi_a").alias("label_a"), vessel_label("name_b", "mmsi_b").alias("label_b"),
        "sharp_turn", "cpa_ts", "cpa_sep_m", "cpa_lat", "cpa_lon", "lat_min", "lat_max", "lon_min", "lon_max", "track_a", "track_b",
        F.coalesce("profile", F.array().cast(charted.schema["profile"].dataType)).alias("profile"),
    )
