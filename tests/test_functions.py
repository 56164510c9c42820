import math

import pytest
from pyspark.sql import functions as F

from closequarters.config import StudyArea
from closequarters.functions.geo import angle_diff, epoch_bucket, haversine_m, vessel_label


def _one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


def test_haversine_known_distance_and_symmetry(spark):
    schema = "a double, b double, c double, d double"
    one_degree = _one(spark, haversine_m("a", "b", "c", "d"), schema, (55.0, 14.0, 56.0, 14.0))
    assert one_degree == pytest.approx(2 * 6371000.0 * math.asin(math.sin(math.radians(0.5))), rel=1e-12)
    there = _one(spark, haversine_m("a", "b", "c", "d"), schema, (55.1, 14.2, 55.3, 14.9))
    back = _one(spark, haversine_m("c", "d", "a", "b"), schema, (55.1, 14.2, 55.3, 14.9))
    assert there == pytest.approx(back, rel=1e-12)


def test_haversine_null_position_stays_null(spark):
    assert _one(spark, haversine_m("a", "b", "c", "d"), "a double, b double, c double, d double",
                (None, 14.0, 55.0, 14.0)) is None


def test_haversine_antipodes_clamped(spark):
    d = _one(spark, haversine_m("a", "b", "c", "d"), "a double, b double, c double, d double", (0.0, 0.0, 0.0, 180.0))
    assert d == pytest.approx(math.pi * 6371000.0)


@pytest.mark.parametrize("a,b,want", [(10.0, 350.0, 20.0), (350.0, 10.0, 20.0), (0.0, 180.0, 180.0),
                                      (90.0, 90.0, 0.0), (0.0, 181.0, 179.0)])
def test_angle_diff(spark, a, b, want):
    assert _one(spark, angle_diff("a", "b"), "a double, b double", (a, b)) == pytest.approx(want)


@pytest.mark.parametrize("name,want", [("ASTRA", "ASTRA"), ("", "MMSI 219000001"), (None, "MMSI 219000001"),
                                       ("  ", "  ")])
def test_vessel_label(spark, name, want):
    assert _one(spark, vessel_label("n", "m"), "n string, m bigint", (name, 219000001)) == want


def test_epoch_bucket_floor(spark):
    df = spark.createDataFrame([(59,), (60,), (-1,)], "s long").select(
        epoch_bucket(F.timestamp_seconds("s"), 60).alias("b")
    )
    assert [r["b"] for r in df.collect()] == [0, 1, -1]


def test_default_study_box():
    lat_min, lat_max, lon_min, lon_max = StudyArea().box()
    assert (lat_min, lat_max) == pytest.approx((54.391757, 56.058243), abs=1e-6)
    assert (lon_min, lon_max) == pytest.approx((12.784080, 15.705920), abs=1e-6)


def test_study_area_rejects_poles():
    with pytest.raises(ValueError):
        StudyArea(center_lat=85.0)
