import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from closequarters.operators.reconstruction import closest_approach, encounter_time_grid, resample_tracks

T0 = dt.datetime(2021, 12, 3, 12, 0, 0)


def _expected(points, instants):
    """Time-weighted linear interpolation; NULL before the first point, the last point held after it."""
    ts = np.array([p[0] for p in points], dtype=float)
    ys = np.array([p[1] for p in points], dtype=float)
    out = []
    for t in instants:
        out.append(None if t < ts[0] else float(np.interp(t, ts, ys)))
    return out


def test_grid_has_241_instants_centred_on_match(spark):
    enc = spark.createDataFrame([("e1", T0)], "encounter_id string, ts_a timestamp")
    grid = encounter_time_grid(enc).orderBy("step").collect()
    assert len(grid) == 241
    assert grid[0]["ts"] == T0 - dt.timedelta(seconds=600) and grid[-1]["ts"] == T0 + dt.timedelta(seconds=600)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_resample_matches_numpy_interpolation(spark, seed):
    rnd = random.Random(seed)
    offsets = sorted(rnd.sample(range(-400, 700), 25))
    points = [(float(o), 55.0 + rnd.random() / 100) for o in offsets]
    merged = spark.createDataFrame(
        [("e1", "a", T0 + dt.timedelta(seconds=o), y, y + 1.0) for o, y in points],
        "encounter_id string, side string, ts timestamp, lat double, lon double",
    )
    grid = encounter_time_grid(spark.createDataFrame([("e1", T0)], "encounter_id string, ts_a timestamp"))
    got = resample_tracks(merged, grid).filter(F.col("side") == "a").orderBy("ts").collect()
    instants = [(r["ts"] - T0).total_seconds() for r in got]
    want = _expected(points, instants)
    for row, w in zip(got, want):
        if w is None:
            assert row["lat"] is None
        else:
            assert row["lat"] == pytest.approx(w, abs=1e-9)
            assert row["lon"] == pytest.approx(w + 1.0, abs=1e-9)
    # side b has no points: no position anywhere
    assert resample_tracks(merged, grid).filter("side = 'b' AND lat IS NOT NULL").count() == 0


def test_closest_approach_skips_nulls_and_takes_earliest_tie(spark):
    rows = [("e1", T0, None, None, None, None, None), ("e1", T0 + dt.timedelta(seconds=5), 55.0, 14.0, 55.0, 14.0, 7.0),
            ("e1", T0 + dt.timedelta(seconds=10), 55.1, 14.1, 55.0, 14.0, 7.0),
            ("e1", T0 + dt.timedelta(seconds=15), 55.2, 14.2, 55.0, 14.0, 9.0)]
    profile = spark.createDataFrame(
        rows, "encounter_id string, ts timestamp, lat_a double, lon_a double, lat_b double, lon_b double, sep_m double"
    )
    best = closest_approach(profile).first()
    assert best["cpa_sep_m"] == 7.0 and best["cpa_ts"] == T0 + dt.timedelta(seconds=5)
    assert best["cpa_lat"] == 55.0
