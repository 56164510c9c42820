"""End-to-end incident reports: raw reports in, one reconstructed incident per encounter out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from closequarters.config import DEFAULT, Settings
from closequarters.operators.cleaning import course_change, track_points
from closequarters.operators.pairing import PairBox, closest_encounters, closest_per_pair, verified_encounters
from closequarters.operators.reconstruction import reconstruct_encounters
from closequarters.plans.storage import materialize, stage

_TYPES = {
    "encounter_id": StringType(), "mmsi_a": LongType(), "mmsi_b": LongType(), "name_a": StringType(), "name_b": StringType(),
    "match_ts": TimestampType(), "match_sep_m": DoubleType(), "cpa_ts": TimestampType(), "cpa_sep_m": DoubleType(),
    "cpa_lat": DoubleType(), "cpa_lon": DoubleType(), "min_sog_delta_a": DoubleType(), "min_sog_delta_b": DoubleType(),
    "max_cog_delta": DoubleType(), "sharp_turn": BooleanType(), "interpolated": BooleanType(),
}
INCIDENT_SCHEMA = StructType([StructField(name, kind) for name, kind in _TYPES.items()])
INCIDENT_COLUMNS = INCIDENT_SCHEMA.names


def incidents(points: DataFrame, chosen: DataFrame, settings: Settings = DEFAULT, scope: Sequence[str] = (),
              order_keys: Sequence[str] = ("report_id",)) -> DataFrame:
    """Reconstruct the chosen encounters (one row each) and shape them as incidents."""
    rec = reconstruct_encounters(points, chosen, settings, scope, order_keys)
    renamed = {"match_ts": F.col("ts_a"), "match_sep_m": F.col("sep_m")}
    return rec.select(*scope, *[renamed.get(c, F.col(c)).alias(c) for c in INCIDENT_COLUMNS])


def choose_encounters(encounters: DataFrame, settings: Settings = DEFAULT, k: int | None = 1,
                      scope: Sequence[str] = ()) -> DataFrame:
    """The k closest verified encounters, or with k=None the closest of every vessel pair.

    The choice is checkpointed: the reconstruction reads it several times, and
    this keeps the pairing join to a single run. With k set the result has at most
    k rows, a proven bound, and is broadcast to the track lookup.
    """
    if k is None:
        return materialize(closest_per_pair(encounters, scope))
    if scope:
        raise ValueError("top-k incidents are defined over a single study area")
    chosen = materialize(closest_encounters(encounters, k))
    return F.broadcast(chosen) if k <= settings.broadcast_max_rows else chosen


def incident_report_from_points(
    points: DataFrame,
    settings: Settings = DEFAULT,
    k: int | None = 1,
    scope: Sequence[str] = (),
    box: PairBox | None = None,
    order_keys: Sequence[str] = ("report_id",),
) -> DataFrame:
    """Incidents from track points: course change, pairing, choice, reconstruction.

    The ordered pass over all points runs once: pairing and reconstruction read its written result.
    """
    tracks = stage(course_change(points, settings, order_keys, scope), "tracks")
    chosen = choose_encounters(verified_encounters(tracks, settings, scope, box), settings, k, scope)
    return incidents(tracks, chosen, settings, scope, order_keys)


def incident_report(
    reports: DataFrame,
    settings: Settings = DEFAULT,
    k: int | None = 1,
    order_keys: Sequence[str] = ("report_id",),
) -> DataFrame:
    """Typed reports to incidents: clean, pair, verify, choose and reconstruct.

    k=1 reconstructs the single closest encounter; k=None every vessel pair's
    closest encounter. No encounter gives an empty result with every column.
    The typed track points are written once (`stage`), as two passes read them.
    """
    points = stage(track_points(reports, settings), "track_points")
    return incident_report_from_points(points, settings, k, order_keys=order_keys)
