"""Reconstruction of both tracks around each encounter and its closest approach.

For every encounter (one per vessel pair) both vessels' track points within the
half window around the match time are fetched, merged per instant, interpolated
onto a fixed time grid and compared instant by instant. All encounters are done
in one plan: the work is keyed by encounter id, never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closequarters.config import DEFAULT, Settings
from closequarters.functions.geo import epoch_bucket, haversine_m
from closequarters.operators.cleaning import SLICE
from closequarters.plans.storage import materialize

EXCERPT_COLUMNS = ["encounter_id", "side", "report_id", "mmsi", "ts", "lat", "lon", "sog", "cog", "heading"]


def _seconds(ts: str | Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(c)


def encounter_sides(encounters: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Two rows per encounter: ('a', mmsi_a) and ('b', mmsi_b), with the match time ts_a."""
    sides = F.array(
        F.struct(F.lit("a").alias("side"), F.col("mmsi_a").alias("mmsi")),
        F.struct(F.lit("b").alias("side"), F.col("mmsi_b").alias("mmsi")),
    )
    return encounters.select(*scope, "encounter_id", "ts_a", F.inline(sides))


def encounter_tracks(
    points: DataFrame,
    encounters: DataFrame,
    settings: Settings = DEFAULT,
    scope: Sequence[str] = (),
    order_keys: Sequence[str] = ("report_id",),
) -> DataFrame:
    """Each encounter side's track points with ts within ts_a ± half window, ends included.

    An interval join: each side row is replicated to the time slices its window
    touches (one or two) and equi-joined on (vessel, slice), then the exact window
    is applied, so a vessel with very many reports is spread over its slices.
    sog_delta is the speed change from the previous point of the same excerpt,
    ordered by ts and `order_keys`. Points with course change know that point
    already; for others, each excerpt is sorted.
    """
    half = settings.reconstruction.half_window_s
    chunk = settings.track_chunk_s
    if SLICE not in points.columns:
        points = points.withColumn(SLICE, epoch_bucket("ts", chunk))
    lo = _seconds("ts_a") - half
    hi = _seconds("ts_a") + half
    sides = encounter_sides(encounters, scope).withColumn(
        SLICE, F.explode(F.sequence(F.floor(lo / chunk), F.floor(hi / chunk)))
    ).select(
        *scope, "encounter_id", "side", "mmsi", SLICE,
        F.timestamp_seconds(lo).alias("_lo"), F.timestamp_seconds(hi).alias("_hi"),
    )
    t = points.alias("t")
    s = sides.alias("s")
    keys = [*scope, "mmsi", SLICE]
    cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys] + [
        F.col("t.ts") >= F.col("s._lo"), F.col("t.ts") <= F.col("s._hi")
    ]
    on = cond[0]
    for c in cond[1:]:
        on = on & c
    joined = t.join(s, on, "inner")
    cols = [c for c in EXCERPT_COLUMNS if c not in ("encounter_id", "side")]
    extra = [k for k in order_keys if k not in cols]
    known = {"prev_ts", "prev_sog"} <= {*points.columns}
    change = F.when(F.col("t.prev_ts") >= F.col("s._lo"), F.col("t.sog") - F.col("t.prev_sog")).alias("sog_delta") if known else None
    excerpts = joined.select(
        *[F.col(f"s.{c}") for c in scope],
        F.col("s.encounter_id"), F.col("s.side"),
        *[F.col(f"t.{c}") for c in [*cols, *extra]],
        *([change] if known else []),
    )
    if known:
        return excerpts
    w = Window.partitionBy(*scope, "encounter_id", "side").orderBy("ts", *order_keys)
    return excerpts.withColumn("sog_delta", F.col("sog") - F.lag("sog").over(w))


def ordered_tracks(excerpts: DataFrame, order_keys: Sequence[str] = ("report_id",), scope: Sequence[str] = ()) -> DataFrame:
    """Add seq: 1, 2, 3 ... per (encounter, side) in order of ts, then the row id."""
    w = Window.partitionBy(*scope, "encounter_id", "side").orderBy("ts", *order_keys)
    return excerpts.withColumn("seq", F.row_number().over(w).cast("bigint"))


def speed_changes(excerpts: DataFrame) -> DataFrame:
    """Speed change from the previous report of the same excerpt; NULL for the first."""
    return excerpts.select(*EXCERPT_COLUMNS, "sog_delta")


def deceleration(excerpts: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per encounter side: report count and least speed change (NULL with one report)."""
    return excerpts.groupBy(*scope, "encounter_id", "side").agg(
        F.count(F.lit(1)).alias("reports"), F.min("sog_delta").alias("min_sog_delta")
    )


def merge_same_time(excerpts: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One row per (encounter, side, ts): mean lat and lon, report count, least speed change.

    Grouped with map-side partial aggregation, so the merged points of a side are
    bounded by the seconds in the window however many reports the vessel sends.
    """
    return excerpts.groupBy(*scope, "encounter_id", "side", "ts").agg(
        F.avg("lat").alias("lat"),
        F.avg("lon").alias("lon"),
        F.count(F.lit(1)).alias("reports"),
        F.min("sog_delta").alias("min_sog_delta"),
    )


def track_point_counts(merged: DataFrame, encounters: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """n_a, n_b: excerpt reports per side before merging; reconstructable when both exceed 1."""
    keys = [*scope, "encounter_id"]
    per = merged.groupBy(*keys).agg(
        F.sum(F.when(F.col("side") == "a", F.col("reports")).otherwise(F.lit(0))).alias("n_a"),
        F.sum(F.when(F.col("side") == "b", F.col("reports")).otherwise(F.lit(0))).alias("n_b"),
    )
    out = encounters.select(*keys).join(per, keys, "left").select(
        *keys,
        F.coalesce(F.col("n_a"), F.lit(0)).cast("bigint").alias("n_a"),
        F.coalesce(F.col("n_b"), F.lit(0)).cast("bigint").alias("n_b"),
    )
    return out.withColumn("reconstructable", (F.col("n_a") > 1) & (F.col("n_b") > 1))


def encounter_time_grid(encounters: DataFrame, settings: Settings = DEFAULT, scope: Sequence[str] = ()) -> DataFrame:
    """The grid instants ts_a − half window + step·i, i = 0..(2·half/step), per encounter."""
    r = settings.reconstruction
    step = F.explode(F.sequence(F.lit(0), F.lit(r.grid_steps - 1))).alias("step")
    g = encounters.select(*scope, "encounter_id", "ts_a", step)
    return g.select(
        *scope, "encounter_id", F.col("step").cast("bigint").alias("step"),
        F.timestamp_seconds(_seconds("ts_a") - r.half_window_s + F.col("step") * r.step_s).alias("ts"),
    )


def resample_tracks(merged: DataFrame, grid: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Both sides of every encounter on the grid, by time-weighted linear interpolation.

    Merged points and grid instants are unioned per (encounter, side). For each
    grid row the nearest point at or before it (t0) and at or after it (t1) come
    from two running `last(ignorenulls)` windows, ascending and descending in time,
    so no frame runs to the unbounded end. NULL before the first point; the last
    point is held after it. Work is repartitioned by encounter only, so the later
    per-instant and per-encounter steps need no further shuffle.
    """
    keys = [*scope, "encounter_id"]
    pts = merged.select(
        *keys, "side", "ts", F.lit(0).alias("_g"),
        F.struct(_seconds("ts").cast("double").alias("t"), F.col("lat"), F.col("lon")).alias("_pt"),
    )
    sides = F.explode(F.array(F.lit("a"), F.lit("b"))).alias("side")
    pt_type = "struct<t:double,lat:double,lon:double>"
    g = grid.select(*keys, sides, "ts", F.lit(1).alias("_g"), F.lit(None).cast(pt_type).alias("_pt"))
    u = pts.unionByName(g).repartition(*keys)
    part = [*keys, "side"]
    back = Window.partitionBy(*part).orderBy(F.col("ts").asc(), F.col("_g").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    fwd = Window.partitionBy(*part).orderBy(F.col("ts").desc(), F.col("_g").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    u = u.withColumn("_p0", F.last("_pt", ignorenulls=True).over(back)).withColumn(
        "_p1", F.last("_pt", ignorenulls=True).over(fwd)
    )
    u = u.filter(F.col("_g") == 1)
    t = _seconds("ts").cast("double")
    p0, p1 = F.col("_p0"), F.col("_p1")

    def interp(field: str) -> Column:
        y0, y1 = p0[field], p1[field]
        frac = (t - p0["t"]) / (p1["t"] - p0["t"])
        return (
            F.when(p0.isNull(), F.lit(None).cast("double"))
            .when(p1.isNull() | (p1["t"] == p0["t"]), y0)
            .otherwise(y0 + (y1 - y0) * frac)
        )

    return u.select(*keys, "side", "ts", interp("lat").alias("lat"), interp("lon").alias("lon"))


def separation_profile(resampled: DataFrame, counts: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Great-circle distance between the two resampled vessels at every grid instant.

    Only encounters whose both sides have more than one report; NULL distance when
    either position is missing.
    """
    keys = [*scope, "encounter_id"]

    def pick(side: str, c: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(c))).alias(f"{c}_{side}")

    prof = resampled.groupBy(*keys, "ts").agg(pick("a", "lat"), pick("a", "lon"), pick("b", "lat"), pick("b", "lon"))
    ok = counts.filter(F.col("reconstructable")).select(*keys)
    prof = prof.join(ok, keys, "left_semi")
    return prof.withColumn("sep_m", haversine_m("lat_a", "lon_a", "lat_b", "lon_b"))


def separation_flags(profile: DataFrame, limit_m: float = 60.0) -> DataFrame:
    """below_limit: sep_m within the safety limit; NULL when the distance is unknown."""
    return profile.withColumn("below_limit", F.col("sep_m") <= F.lit(limit_m))


def time_below_limit(flags: DataFrame, step_s: int = 5, scope: Sequence[str] = ()) -> DataFrame:
    """Grid instants and seconds within the limit, with the first and last such instant."""
    below = F.col("below_limit") == F.lit(True)
    out = flags.groupBy(*scope, "encounter_id").agg(
        F.count(F.when(below, F.lit(1))).alias("instants_below"),
        F.min(F.when(below, F.col("ts"))).alias("first_below_ts"),
        F.max(F.when(below, F.col("ts"))).alias("last_below_ts"),
    )
    return out.select(
        *scope, "encounter_id", "instants_below", (F.col("instants_below") * step_s).cast("bigint").alias("seconds_below"),
        "first_below_ts", "last_below_ts",
    )


def closest_approach(profile: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Instant of least non-NULL separation (ties within 1e-6 m: earliest) and side a's position."""
    best = F.min(
        F.struct(F.round("sep_m", 6).alias("_r"), F.col("ts"), F.col("sep_m"), F.col("lat_a"), F.col("lon_a"))
    ).alias("_best")
    out = profile.filter(F.col("sep_m").isNotNull()).groupBy(*scope, "encounter_id").agg(best)
    return out.select(
        *scope, "encounter_id",
        F.col("_best")["ts"].alias("cpa_ts"), F.col("_best")["sep_m"].alias("cpa_sep_m"),
        F.col("_best")["lat_a"].alias("cpa_lat"), F.col("_best")["lon_a"].alias("cpa_lon"),
    )


def track_extent(excerpts: DataFrame, pad_fraction: float = 0.35, min_lat_pad: float = 0.03,
                 min_lon_pad: float = 0.05, scope: Sequence[str] = ()) -> DataFrame:
    """Bounding box of both excerpts, padded by a share of its span with a floor."""
    ext = excerpts.groupBy(*scope, "encounter_id").agg(
        F.min("lat").alias("_lat0"), F.max("lat").alias("_lat1"), F.min("lon").alias("_lon0"), F.max("lon").alias("_lon1")
    )
    lat_pad = F.greatest((F.col("_lat1") - F.col("_lat0")) * pad_fraction, F.lit(min_lat_pad))
    lon_pad = F.greatest((F.col("_lon1") - F.col("_lon0")) * pad_fraction, F.lit(min_lon_pad))
    return ext.select(
        *scope, "encounter_id",
        (F.col("_lat0") - lat_pad).alias("lat_min"), (F.col("_lat1") + lat_pad).alias("lat_max"),
        (F.col("_lon0") - lon_pad).alias("lon_min"), (F.col("_lon1") + lon_pad).alias("lon_max"),
    )


def track_endpoints(excerpts: DataFrame, order_keys: Sequence[str] = ("report_id",), scope: Sequence[str] = ()) -> DataFrame:
    """First (earliest, smallest id) and last (latest, largest id) point of each side."""
    order = [F.col("ts").alias("_t"), *[F.col(k).alias(f"_k{i}") for i, k in enumerate(order_keys)]]
    point = [F.col("ts"), F.col("lat"), F.col("lon")]
    out = excerpts.groupBy(*scope, "encounter_id", "side").agg(
        F.min(F.struct(*order, *point)).alias("_first"), F.max(F.struct(*order, *point)).alias("_last")
    )
    return out.select(
        *scope, "encounter_id", "side",
        F.col("_first")["ts"].alias("first_ts"), F.col("_first")["lat"].alias("first_lat"),
        F.col("_first")["lon"].alias("first_lon"),
        F.col("_last")["ts"].alias("last_ts"), F.col("_last")["lat"].alias("last_lat"),
        F.col("_last")["lon"].alias("last_lon"),
    )


RECONSTRUCTION_COLUMNS = [
    "encounter_id", "mmsi_a", "mmsi_b", "n_a", "n_b", "cpa_ts", "cpa_sep_m", "cpa_lat", "cpa_lon", "interpolated",
    "min_sog_delta_a", "min_sog_delta_b",
]


def reconstruct_encounters(
    points: DataFrame,
    encounters: DataFrame,
    settings: Settings = DEFAULT,
    scope: Sequence[str] = (),
    order_keys: Sequence[str] = ("report_id",),
) -> DataFrame:
    """Per encounter: excerpt sizes, closest point of approach and each side's deceleration.

    Encounters whose sides do not both have more than one report keep the match
    itself as their closest approach (interpolated false). Keeps every column of
    `encounters` so callers can project what they report.
    """
    excerpts = encounter_tracks(points, encounters, settings, scope, order_keys)
    # Everything below derives from these few rows: written once, the track points are read once.
    merged = materialize(merge_same_time(excerpts, scope))
    return reconstructed(merged, excerpt_profile(merged, encounters, settings, scope), encounters, scope)


def excerpt_profile(merged: DataFrame, encounters: DataFrame, settings: Settings = DEFAULT, scope: Sequence[str] = ()) -> DataFrame:
    """Separation profile of every encounter from its merged excerpts."""
    resampled = resample_tracks(merged, encounter_time_grid(encounters, settings, scope), scope)
    return separation_profile(resampled, track_point_counts(merged, encounters, scope), scope)


def reconstructed(merged: DataFrame, profile: DataFrame, encounters: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """`encounters` with excerpt sizes, closest approach and decelerations, from merged excerpts and their profile."""
    keys = [*scope, "encounter_id"]
    per_side = merged.groupBy(*keys).agg(
        F.sum(F.when(F.col("side") == "a", F.col("reports")).otherwise(F.lit(0))).alias("n_a"),
        F.sum(F.when(F.col("side") == "b", F.col("reports")).otherwise(F.lit(0))).alias("n_b"),
        F.min(F.when(F.col("side") == "a", F.col("min_sog_delta"))).alias("min_sog_delta_a"),
        F.min(F.when(F.col("side") == "b", F.col("min_sog_delta"))).alias("min_sog_delta_b"),
    )
    cpa = closest_approach(profile, scope)
    out = encounters.join(per_side, keys, "left").join(cpa, keys, "left")
    interpolated = F.col("cpa_ts").isNotNull()
    return out.select(
        *encounters.columns,
        F.coalesce(F.col("n_a"), F.lit(0)).cast("bigint").alias("n_a"),
        F.coalesce(F.col("n_b"), F.lit(0)).cast("bigint").alias("n_b"),
        F.when(interpolated, F.col("cpa_ts")).otherwise(F.col("ts_a")).alias("cpa_ts"),
        F.when(interpolated, F.col("cpa_sep_m")).otherwise(F.col("sep_m")).alias("cpa_sep_m"),
        F.when(interpolated, F.col("cpa_lat")).otherwise(F.col("lat_a")).alias("cpa_lat"),
        F.when(interpolated, F.col("cpa_lon")).otherwise(F.col("lon_a")).alias("cpa_lon"),
        interpolated.alias("interpolated"),
        "min_sog_delta_a", "min_sog_delta_b",
    )
