"""Thin tracks with a bound on the error: turns and changes of speed stay, straight runs shrink to their ends."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from closequarters.config import EARTH_RADIUS_M
from closequarters.functions.geo import utc_day

COLUMNS = ["report_id", "mmsi", "ts", "lat", "lon", "sog", "cog"]


def errors(time: np.ndarray, lat: np.ndarray, lon: np.ndarray, first: int, last: int) -> np.ndarray:
    """Great-circle distance in metres of each row between two others from a ship that moves evenly from one to the other."""
    inner, span = slice(first + 1, last), time[last] - time[first]
    share = (time[inner] - time[first]) / span if span else np.zeros(last - first - 1)
    place_lat, place_lon = (c[first] + share * (c[last] - c[first]) for c in (lat, lon))
    s_lat, s_lon = (np.sin(np.radians(a - b) / 2) for a, b in ((lat[inner], place_lat), (lon[inner], place_lon)))
    a = s_lat**2 + np.cos(np.radians(lat[inner])) * np.cos(np.radians(place_lat)) * s_lon**2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(a, 1)))


def needed_rows(time: np.ndarray, lat: np.ndarray, lon: np.ndarray, error_m: float) -> list[int]:
    """Rows of an ordered track from which every other row can be placed within `error_m`, and of which none can be spared.

    Splits the track at the row with the largest error until all errors are within the bound. Rows kept early may have
    become needless by later ones, so each is then tried again whenever a row beside it goes.
    """
    kept, parts = {0, len(time) - 1}, [(0, len(time) - 1)]
    while parts:
        first, last = parts.pop()
        if last - first > 1 and (off := errors(time, lat, lon, first, last)).max() > error_m:
            worst = first + 1 + int(off.argmax())
            kept.add(worst)
            parts += [(first, worst), (worst, last)]
    rows = sorted(kept)
    before, after = dict(zip(rows[1:], rows)), dict(zip(rows, rows[1:]))
    to_try = rows[1:-1]
    while to_try:
        row = to_try.pop()
        if row in before and row in after and errors(time, lat, lon, before[row], after[row]).max() <= error_m:
            left, right = before.pop(row), after.pop(row)
            after[left], before[right] = right, left
            to_try += [left, right]
    return sorted({0} | {*before})


def simplify_tracks(tracks: DataFrame, error_m: float = 50.0) -> DataFrame:
    """The rows of each vessel and UTC day that its track needs, columns unchanged.

    Every dropped row lies within `error_m` of where a ship would be at its time that moves evenly between the kept rows
    around it. A day's first and last row stay. A task holds one vessel's day at a time.
    """
    schema = tracks.select(*COLUMNS).schema

    def thin(day: pa.Table) -> pa.Table:
        day = day.sort_by([("ts", "ascending"), ("report_id", "ascending")])
        time = day.column("ts").cast(pa.int64()).to_numpy() / 1e6
        rows = needed_rows(time, day.column("lat").to_numpy(), day.column("lon").to_numpy(), error_m)
        return day.select(COLUMNS).take(rows)

    return tracks.select(*COLUMNS, utc_day("ts").alias("day")).groupBy("mmsi", "day").applyInArrow(thin, schema)
