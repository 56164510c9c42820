"""Simplified tracks: what must stay, what must go, and the bound on the error."""

import math
import os
from itertools import groupby

import numpy as np
import pytest

from closequarters.operators.simplification import needed_rows
from closequarters.plans import jobs


def distance(lat1, lon1, lat2, lon2):
    lat1, lon1, lat2, lon2 = map(math.radians, (lat1, lon1, lat2, lon2))
    a = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(a))


def worst_error(rows, first, last):
    """Of the rows between two others, each (time, lat, lon)."""
    (t0, *start), (t1, *end) = rows[first], rows[last]
    worst = 0.0
    for t, lat, lon in rows[first + 1 : last]:
        share = (t - t0) / (t1 - t0) if t1 > t0 else 0.0
        worst = max(worst, distance(lat, lon, *(a + share * (b - a) for a, b in zip(start, end))))
    return worst


def check(rows, kept):
    assert kept[0] == 0 and kept[-1] == len(rows) - 1
    assert all(worst_error(rows, a, b) <= 50 + 1e-6 for a, b in zip(kept, kept[1:]))
    assert all(worst_error(rows, a, c) > 50 - 1e-6 for a, _, c in zip(kept, kept[1:], kept[2:]))


@pytest.mark.parametrize("north, kept", [
    ([0, 100, 200, 300, 400], [0, 4]),  # steady
    ([0, 100, 200, 200, 200], [0, 2, 4]),  # stops
    ([0, 40, 0, -40, 0], [0, 4]),  # within the bound
    ([0], [0]), ([0, 500], [0, 1]),
])
def test_turns_stay_and_straight_runs_shrink(north, kept):
    rows = np.array(north, float)
    assert needed_rows(np.arange(len(rows)) * 10.0, 55 + rows / 111195, np.full(len(rows), 14.0), 50.0) == kept


def test_rows_of_one_second_are_measured_from_the_row_before():
    lat = 55 + np.array([0, 40, 80, 0]) / 111195
    assert needed_rows(np.zeros(4), lat, np.full(4, 14.0), 50.0) == [0, 2, 3]


def test_random_walks_keep_the_rules():
    rng = np.random.default_rng(3)
    for size in (2, 3, 10, 300):
        time = np.sort(rng.integers(0, size * 5, size)).astype(float)
        lat, lon = 55 + rng.normal(0, 40, size).cumsum() / 111195, 14 + rng.normal(0, 40, size).cumsum() / 63000
        check([*zip(time, lat, lon)], needed_rows(time, lat, lon, 50.0))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_every_vessel_and_day_keeps_the_rules(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    columns = ["report_id", "mmsi", "ts", "lat", "lon", "sog", "cog"]
    tracks = jobs.clean_tracks_job(spark, folder).select(*columns).collect()
    simplified = jobs.simplify_tracks_job(spark, folder)
    got = simplified.collect()
    assert simplified.columns == columns and {*got} <= {*tracks}
    stayed = {r.report_id for r in got}
    day = lambda r: (r.mmsi, r.ts.date())
    for _, rows in groupby(sorted(tracks, key=lambda r: (*day(r), r.ts, r.report_id)), key=day):
        rows = [*rows]
        check([(r.ts.timestamp(), r.lat, r.lon) for r in rows], [i for i, r in enumerate(rows) if r.report_id in stayed])
    assert len(got) < len(tracks) / 2
