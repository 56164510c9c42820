"""Ships that share an id, and trips, against plain one-by-one versions."""

import math
import os
import random
from collections import defaultdict

import pytest

from closequarters.config import DEFAULT
from closequarters.operators.cleaning import track_points
from closequarters.operators.shared_ids import separate_tracks
from closequarters.operators.trips import vessel_trips
from closequarters.plans import jobs

KNOT = 1852 / 3600


def metres(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (a.lat, a.lon, b.lat, b.lon))
    x = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(x))


def seconds(a, b):
    return (b.ts - a.ts).total_seconds()


def one_by_one(points):
    """report_id to (track_id, cog_delta)."""
    tracks, got = defaultdict(list), {}
    for p in sorted(points, key=lambda p: (p.ts, p.report_id)):
        fits = [
            t for t in tracks[p.mmsi]
            if seconds(t[-1], p) <= 600 and not (metres(t[-1], p) > 300 and metres(t[-1], p) > seconds(t[-1], p) * 50 * KNOT)
        ]
        if fits:
            track = min(fits, key=lambda t: (metres(t[-1], p), -t[-1].ts.timestamp(), -t[-1].report_id))
        else:
            track = []
            tracks[p.mmsi].append(track)
        before = track[-1].cog if track else None
        turn = 0.0 if before is None else None if p.cog is None else abs(p.cog - before)
        track.append(p)
        got[p.report_id] = (track[0].report_id, turn if turn is None else round(min(turn, 360 - turn), 6))
    return got


def trips_one_by_one(rows):
    tracks, trips = defaultdict(list), []
    for r in sorted(rows, key=lambda r: (r.ts, r.report_id)):
        if r.sog >= 0.5:
            tracks[r.track_id].append(r)
    for track in tracks.values():
        trip = []
        for r in track:
            if trip and seconds(trip[-1], r) > 300:
                trips.append(trip)
                trip = []
            trip.append(r)
        trips.append(trip)
    return {
        (t[0].report_id, t[0].mmsi, t[0].ts, t[0].lat, t[0].lon, t[-1].ts, t[-1].lat, t[-1].lon, len(t),
         round(sum(map(metres, t, t[1:])), 3)) for t in trips
    }


def check(points, settings=DEFAULT):
    tracks = separate_tracks(points, settings).cache()
    rows = tracks.collect()
    assert {r.report_id: (r.track_id, None if r.cog_delta is None else round(r.cog_delta, 6)) for r in rows} == one_by_one(points.collect())
    assert len(rows) == points.count()
    trips = vessel_trips(tracks, settings).collect()
    assert len(trips) == len({t.trip_id for t in trips})
    assert {(*t[:9], round(t.distance_m, 3)) for t in trips} == trips_one_by_one(rows)
    return rows


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_tracks_and_trips_of_whole_tables(spark, data_root, name):
    check(track_points(jobs.parse_reports_job(spark, os.path.join(data_root, name))))
