"""The separation profile and the true-circle geofence, with results worked out by hand."""

import datetime as dt

import pytest

from closequarters.config import ReconstructionRules, Settings
from closequarters.operators.cleaning import track_points
from closequarters.operators.reconstruction import closest_approach, excerpt_profile

MATCH = dt.datetime(2021, 12, 3, 12, 0, 0)
METRES_PER_DEGREE = 111194.93  # along a meridian of a sphere with R = 6371000 m


def test_distance_at_every_instant_of_the_grid(spark):
    """Ship a sails north from 55.0 to 55.02 in 20 s; ship b lies at 55.01 and is first heard of 5 s after the start."""
    points = [("a", -10, 55.0), ("a", 10, 55.02), ("b", -5, 55.01), ("b", 10, 55.01)]
    rows = [(e, side, MATCH + dt.timedelta(seconds=s), lat, 14.0, 1, None) for e, kept in (("e", points), ("lone", points[:3])) for side, s, lat in kept]
    merged = spark.createDataFrame(rows, "encounter_id string, side string, ts timestamp, lat double, lon double, reports long, min_sog_delta double")
    encounters = spark.createDataFrame([("e", MATCH), ("lone", MATCH)], "encounter_id string, ts_a timestamp")
    settings = Settings(reconstruction=ReconstructionRules(half_window_s=10, step_s=5))
    profile = excerpt_profile(merged, encounters, settings)
    got = profile.orderBy("ts").collect()
    assert [r.encounter_id for r in got] == ["e"] * 5  # a side with a single report gives no profile
    assert [(r.ts - MATCH).total_seconds() for r in got] == [-10, -5, 0, 5, 10]
    assert got[0].sep_m is None and got[0].lat_b is None
    assert [r.sep_m for r in got[1:]] == pytest.approx([0.005 * METRES_PER_DEGREE, 0, 0.005 * METRES_PER_DEGREE, 0.01 * METRES_PER_DEGREE], abs=0.01)
    (closest,) = closest_approach(profile).collect()
    assert closest.cpa_ts == MATCH and closest.cpa_lat == pytest.approx(55.01)
