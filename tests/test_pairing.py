import os
import random

import pytest
from pyspark.sql import functions as F

from closequarters.config import DEFAULT, metres_to_lat_degrees, metres_to_lon_degrees
from closequarters.functions.geo import epoch_bucket
from closequarters.operators.cleaning import clean_tracks, track_points
from closequarters.operators.pairing import (
    closest_encounters, closest_per_pair, encounter_candidates, hull_clearance, proximity_pairs, verified_encounters,
)


def _brute_force_pairs(tracks):
    """Every pair of reports in one minute compared directly, without cells."""
    lat_thr = metres_to_lat_degrees(DEFAULT.pairing.pair_box_m)
    lon_thr = metres_to_lon_degrees(DEFAULT.pairing.pair_box_m, DEFAULT.area.center_lat)
    t = tracks.select("report_id", "mmsi", "lat", "lon", epoch_bucket("ts", 60).alias("bucket"))
    a, b = t.alias("a"), t.alias("b")
    j = a.join(b, F.col("a.bucket") == F.col("b.bucket")).filter(
        (F.col("a.mmsi") < F.col("b.mmsi"))
        & (F.abs(F.col("a.lat") - F.col("b.lat")) <= lat_thr)
        & (F.abs(F.col("a.lon") - F.col("b.lon")) <= lon_thr)
    )
    return j.select(F.col("a.report_id").alias("report_id_a"), F.col("b.report_id").alias("report_id_b"))


def test_hull_clearance_edge_and_nan_length(spark):
    pairs = spark.createDataFrame(
        [(55.2, 14.2, 55.2 + 60.0 / 111195.0, 14.2, 20.0, 0.0), (55.2, 14.2, 55.2, 14.2, float("nan"), 20.0)],
        "lat_a double, lon_a double, lat_b double, lon_b double, length_m_a double, length_m_b double",
    )
    kept = hull_clearance(pairs, 50.0).collect()
    assert len(kept) == 1 and kept[0]["sep_m"] == pytest.approx(60.0, abs=0.01)


def test_a_report_is_looked_for_in_at_most_four_cells(spark):
    """Positions all over a few cells, more than one of them on a border."""
    from closequarters.operators.pairing import _around

    place = spark.range(400).select(
        "id", (55 + F.floor(F.col("id") / 20) * 0.0007).alias("lat"), (14 + F.col("id") % 20 * 0.0013).alias("lon"),
        F.lit(0.0027).alias("_lat_thr"), F.lit(0.0047).alias("_lon_thr"), F.lit(7).alias("bucket"),
    )
    copies = [row["count"] for row in _around(place, 0).groupBy("id").count().collect()]
    assert len(copies) == 400 and max(copies) <= 4
