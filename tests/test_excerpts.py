"""Track excerpts around an encounter, with results worked out by hand."""

import datetime as dt

import pytest

from closequarters.operators.pairing import flag_sharp_turn
from closequarters.operators.reconstruction import (
    deceleration, encounter_tracks, merge_same_time, ordered_tracks, separation_flags, speed_changes, time_below_limit,
    track_endpoints, track_extent, track_point_counts,
)

MATCH = dt.datetime(2021, 12, 3, 12, 0, 0)
POINTS = "report_id long, mmsi long, ts timestamp, lat double, lon double, sog double, cog double, heading double"


@pytest.fixture(scope="module")
def encounters(spark):
    return spark.createDataFrame([("e1", 1, 2, MATCH)], "encounter_id string, mmsi_a long, mmsi_b long, ts_a timestamp")


@pytest.fixture(scope="module")
def excerpts(spark, encounters):
    """Vessel 1 speeds up from 1 to 2 to 4 knots, with two reports at the last instant; vessel 2 reports once."""
    rows = [
        (7, 1, -601, 55.0, 9.0), (5, 1, -600, 55.0, 1.0), (9, 1, 0, 55.1, 2.0), (3, 1, 600, 55.2, 4.0), (4, 1, 600, 55.4, 4.0),
        (8, 1, 601, 55.0, 0.0), (1, 2, 30, 55.0, 6.0), (2, 3, 0, 55.0, 6.0),
    ]
    points = [(i, mmsi, MATCH + dt.timedelta(seconds=s), lat, 14.0, sog, 90.0, 90.0) for i, mmsi, s, lat, sog in rows]
    return encounter_tracks(spark.createDataFrame(points, POINTS), encounters)


def test_excerpt_has_both_vessels_within_ten_minutes_ends_included(excerpts):
    assert sorted((r.side, r.report_id) for r in excerpts.collect()) == [("a", 3), ("a", 4), ("a", 5), ("a", 9), ("b", 1)]


def test_reports_are_numbered_by_time_then_id(excerpts):
    got = ordered_tracks(excerpts).where("side = 'a'").collect()
    assert [r.report_id for r in sorted(got, key=lambda r: r.seq)] == [5, 9, 3, 4]


def test_speed_changes_start_inside_the_excerpt(excerpts):
    changes = {r.report_id: r.sog_delta for r in speed_changes(excerpts).collect()}
    assert changes == {5: None, 9: 1.0, 3: 2.0, 4: 0.0, 1: None}
    assert {r.side: (r.reports, r.min_sog_delta) for r in deceleration(excerpts).collect()} == {"a": (4, 0.0), "b": (1, None)}


def test_reports_of_one_instant_become_their_mean(excerpts, encounters):
    merged = merge_same_time(excerpts)
    last = merged.where("reports = 2").collect()
    assert len(last) == 1 and last[0].lat == pytest.approx(55.3) and last[0].ts == MATCH + dt.timedelta(seconds=600)
    counts = track_point_counts(merged, encounters).first()
    assert (counts.n_a, counts.n_b, counts.reconstructable) == (4, 1, False)


def test_turn_of_fifteen_degrees_on_either_side_is_sharp(spark):
    pairs = spark.createDataFrame([(14.9, 0.0), (15.0, 0.0), (None, 20.0), (None, None)], "cog_delta_a double, cog_delta_b double")
    assert [(r.sharp_turn, r.max_cog_delta) for r in flag_sharp_turn(pairs).collect()] == [(False, 14.9), (True, 15.0), (True, 20.0), (False, 0.0)]


def test_map_frame_is_padded_by_its_span_or_the_least_pad(excerpts):
    frame = track_extent(excerpts).first()
    assert (frame.lat_min, frame.lat_max) == (pytest.approx(55.0 - 0.14), pytest.approx(55.4 + 0.14))
    assert (frame.lon_min, frame.lon_max) == (pytest.approx(13.95), pytest.approx(14.05))


def test_endpoints_are_the_first_and_last_report(excerpts):
    ends = {r.side: (r.first_ts, r.first_lat, r.last_ts, r.last_lat) for r in track_endpoints(excerpts).collect()}
    seconds = lambda s: MATCH + dt.timedelta(seconds=s)
    assert ends == {"a": (seconds(-600), 55.0, seconds(600), 55.4), "b": (seconds(30), 55.0, seconds(30), 55.0)}


def test_time_within_the_safety_limit_counts_its_edge(spark):
    steps = [("e1", MATCH + dt.timedelta(seconds=5 * i), s) for i, s in enumerate([None, 60.1, 60.0, 10.0, 61.0])]
    flags = separation_flags(spark.createDataFrame(steps, "encounter_id string, ts timestamp, sep_m double"), 60.0)
    assert [r.below_limit for r in flags.orderBy("ts").collect()] == [None, False, True, True, False]
    got = time_below_limit(flags).first()
    assert (got.instants_below, got.seconds_below, got.first_below_ts) == (2, 10, MATCH + dt.timedelta(seconds=10))
