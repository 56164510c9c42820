"""Pairing of track points into encounter candidates and their verification.

The core is a spatial self-join. Every report gets a grid cell as wide as the pair
box; one side is replicated to the cells that the box around it touches, at most
four (and to adjacent minutes when a time tolerance is set), and joined on (minute,
cell), so a matching pair meets in exactly one cell and is emitted once, with no `distinct`.
The minute alone would make the join quadratic in the reports of each minute.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closequarters.config import (
    CARGO_KEYWORDS, DEFAULT, TUG_KEYWORDS, WORKBOAT_KEYWORDS, PairingRules, Settings, metres_to_lat_degrees,
    metres_to_lon_degrees,
)
from closequarters.functions.geo import contains_any, epoch_bucket, haversine_m, utc_day

# Columns each side of a pair carries, in order.
SIDE_COLUMNS = ["report_id", "mmsi", "name", "ts", "lat", "lon", "sog", "heading", "length_m", "cog_delta"]
ENCOUNTER_SIDE = SIDE_COLUMNS[:-1]
# Reach of a report as a multiple of the pair box, so rounding cannot keep a pair from meeting.
CELL_FACTOR = 1.001


def side_names(cols: Sequence[str], suffix: str) -> list[str]:
    return [f"{c}_{suffix}" for c in cols]


CANDIDATE_COLUMNS = side_names(SIDE_COLUMNS, "a") + side_names(SIDE_COLUMNS, "b")
ENCOUNTER_COLUMNS = side_names(ENCOUNTER_SIDE, "a") + side_names(ENCOUNTER_SIDE, "b") + [
    "sep_m", "sharp_turn", "max_cog_delta",
]


def role_flags(vessel_type: str = "vessel_type") -> list[Column]:
    """is_cargo, is_tug, is_workboat by case-insensitive substring of the type."""
    return [
        contains_any(vessel_type, CARGO_KEYWORDS).alias("is_cargo"),
        contains_any(vessel_type, TUG_KEYWORDS).alias("is_tug"),
        contains_any(vessel_type, WORKBOAT_KEYWORDS).alias("is_workboat"),
    ]


@dataclass(frozen=True)
class PairBox:
    """Pair box half-widths in degrees; columns so each study area can have its own."""

    lat_deg: Column
    lon_deg: Column

    @staticmethod
    def around(settings: Settings) -> "PairBox":
        m = settings.pairing.pair_box_m
        return PairBox(F.lit(metres_to_lat_degrees(m)), F.lit(metres_to_lon_degrees(m, settings.area.center_lat)))


def _prepare(tracks: DataFrame, box: PairBox, rules: PairingRules, extra: Sequence[str]) -> DataFrame:
    cols = [*SIDE_COLUMNS, *extra]
    df = tracks.select(
        *cols,
        *role_flags(),
        epoch_bucket("ts", rules.bucket_s).alias("bucket"),
        box.lat_deg.alias("_lat_thr"),
        box.lon_deg.alias("_lon_thr"),
    )
    return df.withColumns({"_cy": _cell("lat"), "_cx": _cell("lon")})


def _cell(axis: str, step: int = 0) -> Column:
    """The cell along `axis` of a report (step 0) or of the lower (-1) or upper (1) edge of the box around it."""
    reach = F.col(f"_{axis}_thr") * CELL_FACTOR
    return F.floor((F.col(axis) + step * reach) / (2 * reach))


def encounter_sides(tracks: DataFrame, settings: Settings = DEFAULT, keep: Sequence[str] = ()) -> DataFrame:
    """The track points that can be a side of an encounter by their vessel type, with the columns that pairing reads and `keep`."""
    sides = tracks.select(*SIDE_COLUMNS, "vessel_type", *keep)
    fits = contains_any("vessel_type", CARGO_KEYWORDS) | contains_any("vessel_type", WORKBOAT_KEYWORDS)
    return sides.filter(fits) if settings.pairing.roles else sides


def _roles(if_cargo: str, if_workboat: str) -> Column:
    """One row per role of the vessel, with the name given for it."""
    return F.explode(F.array_compact(F.array(F.when(F.col("is_cargo"), if_cargo), F.when(F.col("is_workboat"), if_workboat))))


def _renamed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])


def _around(df: DataFrame, minutes: int) -> DataFrame:
    """Each row in every cell that its pair box touches (_ky, _kx), in its minute and `minutes` more each way (_kb)."""
    return (
        df.withColumn("_ky", F.explode(F.sequence(_cell("lat", -1), _cell("lat", 1))))
        .withColumn("_kx", F.explode(F.sequence(_cell("lon", -1), _cell("lon", 1))))
        .withColumn("_kb", F.explode(F.sequence(F.col("bucket") - minutes, F.col("bucket") + minutes)) if minutes else F.col("bucket"))
    )


def _same_cell() -> Column:
    return (F.col("p__kb") == F.col("q_bucket")) & (F.col("p__ky") == F.col("q__cy")) & (F.col("p__kx") == F.col("q__cx"))


def _in_box() -> Column:
    near = F.abs(F.col("p_lat") - F.col("q_lat")) <= F.col("p__lat_thr")
    return near & (F.abs(F.col("p_lon") - F.col("q_lon")) <= F.col("p__lon_thr"))


def _ahead(vessels: DataFrame, lat_m: float, lon_m: float, minutes: int) -> DataFrame:
    """Each row in its own cell and in those cells north and east of it, up to the north-west, that its reports reach."""
    north = F.floor((F.col("_north") + lat_m) / (2 * lat_m)) - F.col("_cy")
    east = F.floor((F.col("_east") + lon_m) / (2 * lon_m)) - F.col("_cx")
    west = F.floor((F.col("_west") - lon_m) / (2 * lon_m)) - F.col("_cx")
    cells = vessels.withColumn("_dy", F.explode(F.sequence(F.lit(0), north)))
    cells = cells.withColumn("_dx", F.explode(F.sequence(F.when(F.col("_dy") == 0, 0).otherwise(west), east)))
    return cells.withColumn("_db", F.explode(F.sequence(F.lit(-minutes), F.lit(minutes)))).select(
        "bucket", "mmsi", "reports", ((F.col("_dy") == 0) & (F.col("_dx") == 0)).alias("_own"), (F.col("bucket") + F.col("_db")).alias("_kb"),
        (F.col("_cy") + F.col("_dy")).alias("_ky"), (F.col("_cx") + F.col("_dx")).alias("_kx"),
    )


def nearby_reports(tracks: DataFrame, settings: Settings = DEFAULT, columns: Sequence[str] = SIDE_COLUMNS) -> DataFrame:
    """All pairs of track points of two vessels in one minute within the pair box, lower id as side a, with `bucket`.

    Vessels meet, with all reports that they sent in one minute and cell; the pairs of their reports are formed where
    they meet, so that only reports are shuffled, never pairs, however crowded the sea is. A vessel's own reports are
    never compared, however many it sends. Both sides have `columns`. `tracks` is read twice: write it first.
    """
    rules = settings.pairing
    lat_thr, lon_thr = metres_to_lat_degrees(rules.pair_box_m), metres_to_lon_degrees(rules.pair_box_m, settings.area.center_lat)
    # Cells are twice as wide as the pair box reaches, so that most reports are near few borders.
    lat_m, lon_m = lat_thr * CELL_FACTOR, lon_thr * CELL_FACTOR
    place = [epoch_bucket("ts", rules.bucket_s).alias("bucket"), F.floor(F.col("lat") / (2 * lat_m)).alias("_cy"), F.floor(F.col("lon") / (2 * lon_m)).alias("_cx")]
    carried = dict.fromkeys([*columns, "lat", "lon"])
    vessels = tracks.groupBy(*place, "mmsi").agg(
        F.collect_list(F.struct(*[c for c in carried if c != "mmsi"])).alias("reports"),
        F.max("lat").alias("_north"), F.max("lon").alias("_east"), F.min("lon").alias("_west"),
    )
    p, q = _renamed(_ahead(vessels, lat_m, lon_m, rules.bucket_tolerance), "p_"), _renamed(vessels, "q_")
    # Vessels of one cell meet twice, those of two cells once.
    met = p.join(q, _same_cell() & (F.col("p_mmsi") != F.col("q_mmsi")) & (~F.col("p__own") | (F.col("p_mmsi") < F.col("q_mmsi"))))
    swap = F.col("p_mmsi") > F.col("q_mmsi")
    sides = [F.when(swap, F.col(f"q_{c}")).otherwise(F.col(f"p_{c}")).alias(f"{c}_a") for c in ("mmsi", "reports", "bucket")]
    sides += [F.when(swap, F.col(f"p_{c}")).otherwise(F.col(f"q_{c}")).alias(f"{c}_b") for c in ("mmsi", "reports")]
    pairs = met.select(*sides).withColumn("a", F.explode("reports_a")).withColumn("b", F.explode("reports_b"))
    near = (F.abs(F.col("a.lat") - F.col("b.lat")) <= lat_thr) & (F.abs(F.col("a.lon") - F.col("b.lon")) <= lon_thr)
    return pairs.where(near).select(
        *[F.col(f"mmsi_{s}" if c == "mmsi" else f"{s}.{c}").alias(f"{c}_{s}") for s in ("a", "b") for c in columns],
        F.col("bucket_a").alias("bucket"),
    )


def report_pairs(
    tracks: DataFrame,
    settings: Settings = DEFAULT,
    scope: Sequence[str] = (),
    box: PairBox | None = None,
) -> DataFrame:
    """Pairs of track points that pass the encounter rules, lower id as side a, with `bucket`.

    Same minute bucket (or within `bucket_tolerance`), a.mmsi < b.mmsi, both coordinate
    differences within the pair box, same `scope` values, and the heading band, the
    combined speed and the role test as far as the settings ask for them.

    With a speed rule, only reports fast enough to reach the combined minimum
    alone or with a partner (sog >= minimum / 2, at least one side must be) are
    replicated to neighbour cells; moored crowds in port cells stay unreplicated
    on the build side. Pairs of two fast reports are kept once, from the side
    with the lower id.
    """
    rules = settings.pairing
    box = box or PairBox.around(settings)
    df = _prepare(tracks, box, rules, scope)
    use_speed = rules.min_combined_sog > 0
    use_roles = rules.roles
    if use_roles:
        df = df.filter(F.col("is_cargo") | F.col("is_workboat"))
    fast = F.col("sog") >= F.lit(rules.min_combined_sog / 2.0)

    probe = df.filter(fast) if use_speed else df
    if use_speed:
        probe = probe.withColumn("_fast", F.lit(True))
        build = df.withColumn("_fast", fast)
    else:
        build = df
    if use_roles:
        # A pair has a cargo ship and a workboat: meeting by the role that the other side needs,
        # a vessel's own reports, and vessels of the same role, are never compared.
        build = build.withColumn("_role", _roles("cargo", "workboat"))
        probe = probe.withColumn("_role", _roles("workboat", "cargo"))
    p = _renamed(_around(probe, rules.bucket_tolerance), "p_")
    q = _renamed(build, "q_")
    cond = [_same_cell(), *[F.col(f"p_{s}") == F.col(f"q_{s}") for s in scope], _in_box()]
    if use_roles:
        cond.append(F.col("p__role") == F.col("q__role"))
        # Two vessels that both fit both roles meet twice; the first role decides.
        cond.append((F.col("q__role") == "workboat") | ~(F.col("p_is_cargo") & F.col("q_is_workboat")))
    if use_speed:
        cond.append(F.col("p_mmsi") != F.col("q_mmsi"))
        cond.append(~F.col("q__fast") | (F.col("p_mmsi") < F.col("q_mmsi")))
        cond.append(F.col("p_sog") + F.col("q_sog") >= F.lit(rules.min_combined_sog))
    else:
        cond.append(F.col("p_mmsi") < F.col("q_mmsi"))
    if rules.heading_band:
        d = F.abs(F.col("p_heading") - F.col("q_heading"))
        cond.append((d > F.lit(rules.min_heading_diff)) & (d < F.lit(360.0 - rules.min_heading_diff)))
    cond_all = cond[0]
    for c in cond[1:]:
        cond_all = cond_all & c
    joined = p.join(q, cond_all, "inner")

    carried = [*SIDE_COLUMNS, "bucket", "is_cargo", "is_tug", "is_workboat"]
    ps = F.struct(*[F.col(f"p_{c}").alias(c) for c in carried])
    qs = F.struct(*[F.col(f"q_{c}").alias(c) for c in carried])
    swap = F.col("p_mmsi") > F.col("q_mmsi")
    oriented = joined.select(
        *[F.col(f"p_{s}").alias(s) for s in scope],
        F.when(swap, qs).otherwise(ps).alias("_a"),
        F.when(swap, ps).otherwise(qs).alias("_b"),
    )
    if use_roles:
        a, b = F.col("_a"), F.col("_b")
        a_side = a["is_workboat"] if rules.symmetric_roles else a["is_tug"]
        role_ok = (a["is_cargo"] & b["is_workboat"]) | (a_side & b["is_cargo"])
        oriented = oriented.filter(role_ok)
    return oriented.select(
        *scope,
        *[F.col("_a")[c].alias(f"{c}_a") for c in SIDE_COLUMNS],
        *[F.col("_b")[c].alias(f"{c}_b") for c in SIDE_COLUMNS],
        F.col("_a")["bucket"].alias("bucket"),
    )


def proximity_pairs(tracks: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """All pairs of reports of two vessels in one minute within the pair box."""
    pairs = nearby_reports(tracks, settings, ["report_id", "mmsi"])
    return pairs.select("report_id_a", "report_id_b", "mmsi_a", "mmsi_b", "bucket")


def encounter_candidates(tracks: DataFrame, settings: Settings = DEFAULT, scope: Sequence[str] = (),
                         box: PairBox | None = None) -> DataFrame:
    """Pairs passing box, minute, heading band, combined speed and role tests."""
    return report_pairs(tracks, settings, scope, box).select(*scope, *CANDIDATE_COLUMNS)


def hull_clearance(pairs: DataFrame, margin_m: float = 50.0) -> DataFrame:
    """Add sep_m and keep pairs within half the summed hull lengths plus the margin.

    A NaN length fails, as it would in a plain comparison outside SQL.
    """
    sep = haversine_m("lat_a", "lon_a", "lat_b", "lon_b")
    la, lb = F.col("length_m_a"), F.col("length_m_b")
    ok = ~F.isnan(la) & ~F.isnan(lb) & (F.col("sep_m") <= (la + lb) / 2.0 + F.lit(margin_m))
    return pairs.withColumn("sep_m", sep).filter(ok)


def flag_sharp_turn(pairs: DataFrame, threshold_deg: float = 15.0) -> DataFrame:
    """sharp_turn when either side turned at least the threshold; NULL deltas count as 0."""
    da = F.coalesce(F.col("cog_delta_a"), F.lit(0.0))
    db = F.coalesce(F.col("cog_delta_b"), F.lit(0.0))
    return pairs.withColumn("sharp_turn", (da >= threshold_deg) | (db >= threshold_deg)).withColumn(
        "max_cog_delta", F.greatest(da, db)
    )


def verify_candidates(candidates: DataFrame, settings: Settings = DEFAULT, scope: Sequence[str] = ()) -> DataFrame:
    rules = settings.pairing
    verified = flag_sharp_turn(hull_clearance(candidates, rules.hull_margin_m), rules.sharp_turn_deg)
    return verified.select(*scope, *ENCOUNTER_COLUMNS)


def verified_encounters(tracks: DataFrame, settings: Settings = DEFAULT, scope: Sequence[str] = (),
                        box: PairBox | None = None) -> DataFrame:
    """Candidates within hull clearance, with the sharp-turn flag; one row per report pair."""
    return verify_candidates(encounter_candidates(tracks, settings, scope, box), settings, scope)


def close_contacts(tracks: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Any two vessels' reports in one minute within hull clearance, whatever their type or motion."""
    pairs = nearby_reports(tracks, settings, ["report_id", "mmsi", "ts", "lat", "lon", "length_m"])
    kept = hull_clearance(pairs, settings.pairing.hull_margin_m)
    return kept.select("report_id_a", "report_id_b", "mmsi_a", "mmsi_b", "ts_a", "ts_b", "sep_m")


def encounter_id(mmsi_a: Column | str = "mmsi_a", mmsi_b: Column | str = "mmsi_b", ts_a: Column | str = "ts_a") -> Column:
    """'<mmsi_a>-<mmsi_b>-<unix seconds of ts_a>'."""
    cols = [F.col(c) if isinstance(c, str) else c for c in (mmsi_a, mmsi_b, ts_a)]
    return F.concat_ws("-", cols[0].cast("string"), cols[1].cast("string"), F.unix_seconds(cols[2]).cast("string"))


def _rounded_sep() -> Column:
    # separations equal to 1e-6 m are ties, so last-bit differences of the
    # trigonometry do not decide the choice
    return F.round(F.col("sep_m"), 6)


def closest_row() -> Column:
    """Aggregate of encounter rows: the one of least separation, then earliest ts_a, ts_b, then ids.

    The struct can be reduced further with `min`; `unpack_closest` takes it apart.
    """
    order = [_rounded_sep().alias("_o0"), F.col("ts_a").alias("_o1"), F.col("ts_b").alias("_o2"),
             F.col("report_id_a").alias("_o3"), F.col("report_id_b").alias("_o4")]
    return F.min(F.struct(*order, *[c for c in ENCOUNTER_COLUMNS if c not in ("mmsi_a", "mmsi_b")]))


def unpack_closest(rows: DataFrame, best: str, keep: Sequence[str] = ()) -> DataFrame:
    """`keep`, encounter_id and the encounter columns of rows with mmsi_a, mmsi_b and a struct from `closest_row`."""
    row = F.col(best)
    return rows.select(
        *keep, encounter_id("mmsi_a", "mmsi_b", row["ts_a"]).alias("encounter_id"),
        *[F.col(c) if c in ("mmsi_a", "mmsi_b") else row[c].alias(c) for c in ENCOUNTER_COLUMNS],
    )


def closest_per_pair(encounters: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One row per vessel pair: its least separation, then earliest ts_a, ts_b, then ids.

    A grouped arg-min over a struct (partial aggregation before the shuffle), so a
    pair with very many report pairs is reduced on the map side.
    """
    return unpack_closest(encounters.groupBy(*scope, "mmsi_a", "mmsi_b").agg(closest_row().alias("_best")), "_best", scope)


def encounter_meetings(encounters: DataFrame, silence_s: int = 600) -> DataFrame:
    """Split each pair's encounter rows into meetings, parted by more than `silence_s` without a row; the closest row of each.

    Adds start_ts, end_ts and encounter_rows. Rows in one time slot of that length always belong together, so they are
    reduced to one row per slot before a pair's slots are put in order: however often two vessels report, the ordered
    part grows only with the time that they spend near each other.
    """
    pair = ["mmsi_a", "mmsi_b"]
    slots = encounters.groupBy(*pair, epoch_bucket("ts_a", silence_s).alias("_slot")).agg(
        F.min("ts_a").alias("start_ts"), F.max("ts_a").alias("end_ts"), F.count(F.lit(1)).alias("encounter_rows"), closest_row().alias("_best")
    )
    in_order = Window.partitionBy(*pair).orderBy("_slot")
    silence = F.unix_seconds("start_ts") - F.unix_seconds(F.lag("end_ts").over(in_order))
    numbered = slots.withColumn("_new", F.when(silence <= silence_s, 0).otherwise(1)).withColumn("_meeting", F.sum("_new").over(in_order))
    meetings = numbered.groupBy(*pair, "_meeting").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("encounter_rows").alias("encounter_rows"),
        F.min("_best").alias("_best"),
    )
    return unpack_closest(meetings, "_best", ["start_ts", "end_ts", "encounter_rows"])


def closest_encounters(encounters: DataFrame, k: int | None = 1) -> DataFrame:
    """The k verified rows of least separation (ties: ids, times, report ids); all when k is None."""
    ordered = encounters.orderBy(
        _rounded_sep(), "mmsi_a", "mmsi_b", "ts_a", "ts_b", "report_id_a", "report_id_b"
    )
    top = ordered.limit(k) if k is not None else ordered
    return top.select(encounter_id().alias("encounter_id"), *ENCOUNTER_COLUMNS)


def vessel_encounter_summary(encounters: DataFrame) -> DataFrame:
    """Per vessel on either side: encounter rows, distinct partners, least separation, sharp turns."""
    sides = F.array(
        F.struct(F.col("mmsi_a").alias("mmsi"), F.col("mmsi_b").alias("partner")),
        F.struct(F.col("mmsi_b").alias("mmsi"), F.col("mmsi_a").alias("partner")),
    )
    both = encounters.select(F.inline(sides), "sep_m", "sharp_turn")
    return both.groupBy("mmsi").agg(
        F.count(F.lit(1)).alias("encounter_rows"),
        F.countDistinct("partner").alias("partners"),
        F.min("sep_m").alias("min_sep_m"),
        F.count(F.when(F.col("sharp_turn"), F.lit(1))).alias("sharp_turn_rows"),
    )


def encounter_summary_by_day(tracks: DataFrame, encounters: DataFrame) -> DataFrame:
    """Per UTC day with track points: encounter rows, distinct vessel pairs and least separation.

    A day with traffic but no encounter has counts of 0 and no separation.
    """
    days = tracks.select(utc_day("ts").alias("day")).distinct()
    met = encounters.groupBy(utc_day("ts_a").alias("day")).agg(
        F.count(F.lit(1)).alias("encounters"), F.countDistinct("mmsi_a", "mmsi_b").alias("pairs"), F.min("sep_m").alias("min_sep_m")
    )
    return days.join(met, "day", "left").fillna(0, ["encounters", "pairs"])
