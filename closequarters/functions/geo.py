"""Column expressions for distances, angles and labels.

All are built from Spark's own math functions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from closequarters.config import EARTH_RADIUS_M, METRES_PER_NM


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1, lon1, lat2, lon2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres; NULL when any input is NULL.

    2R·asin(sqrt(sin²(Δφ/2) + cos φ1·cos φ2·sin²(Δλ/2))). The argument of asin is
    clamped at 1 with a NULL-preserving CASE, never with `least`, which would turn
    a missing position into half the globe.
    """
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    s_phi = F.sin(F.radians(lat2 - lat1) / 2)
    s_lam = F.sin(F.radians(lon2 - lon1) / 2)
    a = s_phi * s_phi + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * s_lam * s_lam
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(a))


def is_jump(distance_m, gap_s, least_m: float = 300.0, most_kn: float = 50.0):
    """Whether a ship can't have come so far in so short a time; for columns and for plain numbers."""
    return (distance_m > least_m) & (distance_m > gap_s * most_kn * METRES_PER_NM / 3600)


def angle_diff(a, b) -> Column:
    """Smallest difference of two angles in degrees, 0..180; NULL if either is NULL."""
    d = F.abs(_col(a) - _col(b))
    return F.when(d > 180.0, F.lit(360.0) - d).otherwise(d)


def vessel_label(name, mmsi) -> Column:
    """The reported name, or 'MMSI <id>' when the name is NULL or the empty string."""
    name = _col(name)
    return F.when(name.isNull() | (name == ""), F.concat(F.lit("MMSI "), _col(mmsi).cast("string"))).otherwise(name)


def contains_any(text, keywords) -> Column:
    """True when the lower-cased text contains any keyword; NULL text gives NULL."""
    low = F.lower(_col(text))
    cond = None
    for k in keywords:
        c = low.contains(k)
        cond = c if cond is None else (cond | c)
    return cond


def epoch_bucket(ts, seconds: int) -> Column:
    """Epoch-aligned bucket number of a timestamp: floor(unix seconds / seconds)."""
    return F.floor(F.unix_seconds(_col(ts)) / F.lit(seconds)).cast("bigint")


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))
