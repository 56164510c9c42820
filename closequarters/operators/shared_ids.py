"""Tell ships apart that send under one id, so that each has an unbroken track.

Reports are given to tracks one after the other, as a report can only continue a track that the ship could have sailed
on. Most ids never jump: their tracks end only where they fall silent, which needs no such pass. The others are cut into
time slices that run side by side. A slice has to know which tracks its predecessor left open; at first it assumes that
none were, and it runs again when that proves wrong. As the open tracks depend on the last minutes only, this settles
after a few rounds, and no id has to pass through a single task.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import asin, cos, radians, sin, sqrt

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closequarters.config import DEFAULT, EARTH_RADIUS_M, Settings
from closequarters.functions.geo import epoch_bucket, haversine_m, is_jump
from closequarters.operators.cleaning import course_change
from closequarters.operators.sequence import runs
from closequarters.plans.storage import materialize

PART = ["run", "slice"]
OPEN_TRACKS = "ids array<long>, seconds array<long>, lats array<double>, lons array<double>"


@dataclass
class Track:
    """An open track: its last report, and the first one that it has in this slice (none yet if null)."""

    report_id: int
    s: int
    lat: float
    lon: float
    piece: int | None = None
    after: int | None = None


def metres(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    a = sin(radians(lat2 - lat1) / 2) ** 2 + cos(radians(lat1)) * cos(radians(lat2)) * sin(radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * asin(sqrt(min(1.0, a)))


def follow(reports: pd.DataFrame, tracks: list[Track], silence_s: int) -> tuple[list[tuple[int, int | None]], list[Track]]:
    """Give each report to the nearest of the tracks that it can continue, or to a new one.

    Returns each report's piece (its track's first report in this slice) with the report that the piece continues, and
    the tracks open at the end. `reports` are in order.
    """
    pieces = []
    for report_id, s, lat, lon in zip(*(reports[c].tolist() for c in ("report_id", "s", "lat", "lon"))):
        tracks = [t for t in tracks if s - t.s <= silence_s]
        steps = [(metres(t.lat, t.lon, lat, lon), -t.s, -t.report_id, t) for t in tracks]
        within_reach = (step for step in steps if not is_jump(step[0], s + step[1]))
        track = min(within_reach, key=lambda step: step[:3], default=(None,))[-1]
        if track is None:
            track = Track(report_id, s, lat, lon, report_id)
            tracks.append(track)
        elif track.piece is None:
            track.piece, track.after = report_id, track.report_id
        track.report_id, track.s, track.lat, track.lon = report_id, s, lat, lon
        pieces.append((track.piece, track.after))
    return pieces, tracks


def run_slice(reports: pd.DataFrame, given: pd.DataFrame, silence_s: int):
    reports = reports.sort_values(["s", "report_id"])
    before = given.iloc[0]
    tracks = [Track(int(i), int(s), *place) for i, s, *place in zip(before.ids, before.seconds, before.lats, before.lons)]
    return reports, *follow(reports, tracks, silence_s)


def untangle(reports: DataFrame, silence_s: int) -> DataFrame:
    """report_id, track_id of `reports` (run, slice, report_id, s, lat, lon); no track goes from one run to another."""

    def left_open(rows: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or given.empty:
            return pd.DataFrame()
        _, _, tracks = run_slice(rows, given, silence_s)
        tracks.sort(key=lambda t: t.report_id)
        values = [[getattr(t, field) for t in tracks] for field in ("report_id", "s", "lat", "lon")]
        return pd.DataFrame([[*given.iloc[0][PART], *values]], columns=[*PART, "ids", "seconds", "lats", "lons"])

    def pieces(rows: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        rows, found, _ = run_slice(rows, given, silence_s)
        found = pd.DataFrame(found, columns=["piece", "after"], dtype="Int64")
        return found.assign(report_id=rows.report_id.to_numpy(), s=rows.s.to_numpy())

    none = F.struct(*[F.array().cast(kind).alias(field) for field, kind in (part.split() for part in OPEN_TRACKS.split(", "))])
    in_order = Window.partitionBy("run").orderBy("slice")
    slices = reports.select(*PART).distinct().withColumns({"given": F.when(F.lit(False), none), "left": none})
    while True:
        slices = slices.withColumn("now", F.coalesce(F.lag("left").over(in_order), none))
        slices = materialize(slices.withColumn("stale", ~F.col("now.ids").eqNullSafe(F.col("given.ids"))))
        stale = slices.where("stale")
        if stale.isEmpty():
            break
        again = reports.join(stale.select(*PART), PART, "left_semi").groupBy(*PART).cogroup(stale.select(*PART, "now.*").groupBy(*PART))
        redone = again.applyInPandas(left_open, f"run long, slice long, {OPEN_TRACKS}")
        redone = redone.select(*PART, F.struct("ids", "seconds", "lats", "lons").alias("redone"))
        slices = slices.join(redone, PART, "left").select(*PART, F.col("now").alias("given"), F.coalesce("redone", "left").alias("left"))
    settled = slices.select(*PART, "given.*").groupBy(*PART)
    found = materialize(
        reports.groupBy(*PART).cogroup(settled).applyInPandas(pieces, "piece long, after long, report_id long, s long")
    )
    ends = found.groupBy("piece").agg(F.first("after").alias("after"), F.max(F.struct("s", "report_id"))["report_id"].alias("last"))
    continued = ends.select(F.col("last").alias("after"), F.col("piece").alias("before"))
    return found.join(chain_starts(ends.join(continued, "after", "left")), "piece").select("report_id", F.col("start").alias("track_id"))


def chain_starts(links: DataFrame) -> DataFrame:
    """piece, start: the first piece of the chain that each piece is in; `before` is the one before it, null for the first.

    Every round doubles the distance that a piece looks back, so long chains take few rounds.
    """
    reached = materialize(links.select("piece", F.coalesce("before", "piece").alias("start"), F.lit(True).alias("moved")))
    while not reached.where("moved").isEmpty():
        further = reached.select(F.col("piece").alias("start"), F.col("start").alias("further"))
        reached = materialize(
            reached.join(further, "start").select("piece", F.col("further").alias("start"), (F.col("further") != F.col("start")).alias("moved"))
        )
    return reached.select("piece", "start")


def separate_tracks(points: DataFrame, settings: Settings = DEFAULT, silence_s: int = 600) -> DataFrame:
    """Track points with `track_id`, the first report of the ship's unbroken track, and the course change within it.

    A report continues the nearest track of its id that was heard of in the last `silence_s` seconds and from which it is
    no jump (ties: the one heard of last). If there is none, it starts a track.
    """
    # Written once, as cutting reads it twice: the points may come straight from raw text.
    seen = materialize(points.select("report_id", "mmsi", "ts", "lat", "lon", "sog", "cog"))
    cut = materialize(runs(seen, ["mmsi"], silence_s, "run", settings))
    jumps = is_jump(haversine_m("before.lat", "before.lon", "lat", "lon"), F.unix_seconds("ts") - F.col("before.s"))
    tangled = cut.where(jumps).select("run").distinct()
    slices = cut.join(tangled, "run", "left_semi").select(
        "run", epoch_bucket("ts", settings.track_chunk_s).alias("slice"), "report_id", F.unix_seconds("ts").alias("s"), "lat", "lon"
    )
    tracks = cut.join(untangle(slices, silence_s), "report_id", "left").select(*seen.columns, F.coalesce("track_id", "run").alias("track_id"))
    return course_change(materialize(tracks), settings, scope=["track_id"]).select(
        "report_id", "mmsi", "track_id", "ts", "lat", "lon", "sog", "cog", "cog_delta"
    )
