"""Facts about single vessels: who they are, how long they lie in port, and positions they can't have reached."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closequarters.config import DEFAULT, METRES_PER_NM, Settings
from closequarters.functions.geo import epoch_bucket, haversine_m, is_jump
from closequarters.functions.parsing import parse_decimal, parse_id, strip
from closequarters.operators.cleaning import SLICE, valid_mmsi
from closequarters.operators.sequence import previous_value
from closequarters.plans.areas import assign_areas, counted_reports
from closequarters.sources.reports import resolve_vessel_type

DAY_S = 86400
# Transmitters fill short names up with blanks or '@'.
NAME_PADDING = " \t\n\r\x0b\x0c@"


def with_previous(reports: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """`reports` with `prev`, a struct of the vessel's report before it by ts, then report_id; null for its first."""
    sliced = reports.withColumn("_here", F.struct(*reports.columns)).withColumn(SLICE, epoch_bucket("ts", settings.track_chunk_s))
    return previous_value(sliced, ["mmsi"], SLICE, ["ts", "report_id"], "_here", "prev").drop("_here", SLICE)


def port_dwell(reports: DataFrame, areas: DataFrame, settings: Settings = DEFAULT, below_kn: float = 0.5,
               longest_silence_s: int = 600) -> DataFrame:
    """Seconds that each vessel spent moored in each area's circle, per UTC day.

    The time between two successive reports counts when both are moored and inside, unless the silence was longer
    than `longest_silence_s`. Time across midnight is split between the days.
    """
    moored = (F.lower(strip(F.col("nav_status"))) == "moored") & (F.col("sog") < below_kn)
    seen = counted_reports(reports).select("report_id", "mmsi", "ts", "lat", "lon", F.coalesce(moored, F.lit(False)).alias("moored"))
    start, end, day = F.unix_seconds("prev.ts"), F.unix_seconds("ts"), F.col("_day")
    stays = with_previous(seen, settings).where(F.col("moored") & F.col("prev.moored") & (end - start).between(1, longest_silence_s))
    inside = assign_areas(stays, areas, settings, circle=True).where(
        haversine_m("center_lat", "center_lon", "prev.lat", "prev.lon") <= F.col("radius_nm") * METRES_PER_NM
    )
    split = inside.withColumn("_day", F.explode(F.sequence(F.floor(start / DAY_S), F.floor(end / DAY_S)))).withColumn(
        "_seconds", F.least(end, (day + 1) * DAY_S) - F.greatest(start, day * DAY_S)
    )
    return split.where("_seconds > 0").groupBy("area_id", "mmsi", F.date_from_unix_date(day.cast("int")).alias("day")).agg(
        F.sum("_seconds").alias("moored_s")
    )


def position_jumps(points: DataFrame, settings: Settings = DEFAULT, least_m: float = 300.0, most_kn: float = 50.0) -> DataFrame:
    """Track points further than `least_m` from the vessel's point before, and too far for a speed of `most_kn`.

    They point to an id that two ships share, or to a false position.
    """
    compared = with_previous(points.select("report_id", "mmsi", "ts", "lat", "lon"), settings).where("prev is not null")
    return (
        compared.withColumn("gap_s", F.unix_seconds("ts") - F.unix_seconds("prev.ts"))
        .withColumn("distance_m", haversine_m("prev.lat", "prev.lon", "lat", "lon"))
        .where(is_jump(F.col("distance_m"), F.col("gap_s"), least_m, most_kn))
        .select(
            "report_id", "mmsi", "ts", F.col("prev.report_id").alias("prev_report_id"), F.col("prev.ts").alias("prev_ts"),
            "gap_s", "distance_m", (F.try_divide("distance_m", "gap_s") * 3600 / METRES_PER_NM).alias("implied_kn"),
        )
    )


def vessel_register(raw: DataFrame, overrides: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per valid ship id: its commonest name, type and length over all raw reports, whatever their position.

    Ties go to the first name or type in code point order and to the greatest length. `names` above 1 hints at an id
    that is shared or was reused. Equal reports are counted before anything is regrouped, so a vessel with very many
    reports is no hot key.
    """
    length = parse_decimal("length")
    seen = raw.select(
        parse_id("mmsi").alias("mmsi"), F.nullif(F.btrim("name", F.lit(NAME_PADDING)), F.lit("")).alias("name"),
        F.nullif(strip(F.col("ship_type")), F.lit("")).alias("type"), F.when(length > 0, length).alias("length"),
    )
    alike = seen.where(valid_mmsi()).groupBy("mmsi", "name", "type", "length").agg(F.count(F.lit(1)).alias("n"))

    def value(kind: str, text: Column, number: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), text.cast("string").alias("text"), number.cast("double").alias("number"))

    none = F.lit(None)
    values = F.array(value("name", F.col("name"), none), value("type", F.col("type"), none), value("length", none, F.col("length")))
    counted = alike.select("mmsi", "n", F.inline(values)).groupBy("mmsi", "kind", "text", "number").agg(F.sum("n").alias("n"))

    def commonest(kind: str, column: str, tie: Column) -> Column:
        known = (F.col("kind") == kind) & F.col(column).isNotNull()
        ranked = F.struct((-F.col("n")).alias("rank"), tie.alias("tie"), F.col(column).alias("value"))
        return F.min(F.when(known, ranked))["value"]

    is_name = F.col("kind") == "name"
    register = counted.groupBy("mmsi").agg(
        commonest("name", "text", F.col("text")).alias("name"),
        F.count(F.when(is_name, F.col("text"))).alias("names"),
        commonest("type", "text", F.col("text")).alias("vessel_type"),
        commonest("length", "number", -F.col("number")).alias("length_m"),
        F.sum(F.when(is_name, F.col("n")).otherwise(0)).alias("reports"),
    )
    return resolve_vessel_type(register, overrides, settings)
