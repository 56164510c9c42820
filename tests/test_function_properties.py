"""Generated inputs for the distance and angle expressions, checked against plain Python formulas."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from closequarters.functions.geo import angle_diff, haversine_m

LAT = st.floats(min_value=-89.0, max_value=89.0, allow_nan=False)
LON = st.floats(min_value=-179.0, max_value=179.0, allow_nan=False)
ANGLE = st.floats(min_value=0.0, max_value=360.0, allow_nan=False)


def _haversine(lat1, lon1, lat2, lon2, r=6371000.0):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(a, 1.0)))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(LAT, LON, LAT, LON), min_size=1, max_size=30))
def test_haversine_matches_formula_and_is_symmetric(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = df.select(haversine_m("a", "b", "c", "d").alias("x"), haversine_m("c", "d", "a", "b").alias("y")).collect()
    for (a, b, c, d), r in zip(rows, got):
        want = _haversine(a, b, c, d)
        assert abs(r["x"] - want) <= 1e-6 * max(1.0, want)
        assert abs(r["x"] - r["y"]) <= 1e-6 * max(1.0, want)
        assert 0.0 <= r["x"] <= math.pi * 6371000.0 + 1e-6


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(ANGLE, ANGLE), min_size=1, max_size=30))
def test_angle_diff_is_the_smallest_turn(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double")
    got = [r["v"] for r in df.select(angle_diff("a", "b").alias("v")).collect()]
    for (a, b), v in zip(rows, got):
        d = abs(a - b)
        assert 0.0 <= v <= 180.0
        assert math.isclose(v, min(d, 360.0 - d), abs_tol=1e-9)
