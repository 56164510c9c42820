"""Ships that sail side by side: tows, escorts and convoys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closequarters.config import DEFAULT, Settings, metres_to_lat_degrees, metres_to_lon_degrees
from closequarters.functions.geo import epoch_bucket, haversine_m
from closequarters.operators.sequence import previous_value
from closequarters.plans.storage import materialize

MINUTE, HOUR = 60, 3600


def minute_places(points: DataFrame, settings: Settings = DEFAULT, most_apart_s: int = 180, least_kn: float = 0.5) -> DataFrame:
    """mmsi, minute (unix seconds), lat, lon of every ship under way at each full minute, interpolated in time.

    The points around the minute must be at most `most_apart_s` apart. Points of one second are merged first: their mean
    place and least speed.
    """
    merged = points.groupBy("mmsi", "ts").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"), F.min("sog").alias("sog"))
    merged = merged.withColumn("_slice", epoch_bucket("ts", settings.track_chunk_s)).withColumn("s", F.unix_seconds("ts"))
    merged = materialize(merged.withColumn("_here", F.struct("s", "lat", "lon", "sog")))
    steps = previous_value(merged, ["mmsi"], "_slice", ["ts"], "_here", "before").where(F.col("sog") >= least_kn)
    s, before = F.col("s"), F.col("before.s")
    first, last = (F.floor(before / MINUTE) + 1) * MINUTE, (F.ceil(s / MINUTE) - 1) * MINUTE
    linked = (s - before <= most_apart_s) & (F.col("before.sog") >= least_kn) & (first <= last)
    none = F.array().cast("array<bigint>")
    between = F.when(linked, F.sequence(first, F.when(linked, last), F.lit(MINUTE).cast("bigint"))).otherwise(none)
    minutes = F.concat(between, F.when(s % MINUTE == 0, F.array(s)).otherwise(none))
    share = (F.col("minute") - before) / (s - before)
    return steps.withColumn("minute", F.explode(minutes)).select("mmsi", "minute", *[
        F.when(F.col("minute") == s, F.col(c)).otherwise(F.col(f"before.{c}") + (F.col(c) - F.col(f"before.{c}")) * share).alias(c)
        for c in ("lat", "lon")
    ])


def close_minutes(places: DataFrame, settings: Settings = DEFAULT, most_m: float = 300.0) -> DataFrame:
    """mmsi_a < mmsi_b, minute and sep_m of ships at most `most_m` apart, by a join on minute and cell."""
    south, north, _, _ = settings.area.box()
    height = 1.01 * metres_to_lat_degrees(most_m)
    width = 1.01 * metres_to_lon_degrees(most_m, max(abs(south), abs(north)))
    cells = places.withColumn("_y", F.floor(F.col("lat") / height)).withColumn("_x", F.floor(F.col("lon") / width))
    around = F.array(*[F.struct((F.col("_y") + y).alias("_y"), (F.col("_x") + x).alias("_x")) for y in (-1, 0, 1) for x in (-1, 0, 1)])
    a = cells.select("minute", F.col("mmsi").alias("mmsi_a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"), F.inline(around))
    b = cells.withColumnsRenamed({"mmsi": "mmsi_b", "lat": "lat_b", "lon": "lon_b"})
    pairs = a.join(b, ["minute", "_y", "_x"]).where("mmsi_a < mmsi_b")
    return pairs.select("mmsi_a", "mmsi_b", "minute", haversine_m("lat_a", "lon_a", "lat_b", "lon_b").alias("sep_m")).where(F.col("sep_m") <= most_m)


def joined_runs(stretches: DataFrame, part: list[str]) -> DataFrame:
    """Join stretches (start_s, end_s, minutes, sep_sum) of the same `part` that follow each other minute by minute."""
    in_order = Window.partitionBy(*part).orderBy("start_s")
    breaks = F.coalesce(F.col("start_s") - F.lag("end_s").over(in_order) > MINUTE, F.lit(True)).cast("int")
    numbered = stretches.withColumn("_break", breaks).withColumn("_run", F.sum("_break").over(in_order))
    return numbered.groupBy(*part, "_run").agg(
        F.min("start_s").alias("start_s"), F.max("end_s").alias("end_s"), F.sum("minutes").alias("minutes"), F.sum("sep_sum").alias("sep_sum")
    ).drop("_run")


def sailing_together(points: DataFrame, encounters: DataFrame, settings: Settings = DEFAULT, least_s: int = 600) -> DataFrame:
    """Every unbroken run of at least `least_s` that two ships sail side by side, and how many encounter rows fall into it.

    Minutes are joined within each hour first, so a pair that is always together is put in order hour by hour.
    """
    pair = ["mmsi_a", "mmsi_b"]
    minutes = close_minutes(minute_places(points, settings), settings).select(
        *pair, F.floor(F.col("minute") / HOUR).alias("hour"), F.col("minute").alias("start_s"), F.col("minute").alias("end_s"),
        F.lit(1).alias("minutes"), F.col("sep_m").alias("sep_sum"),
    )
    runs = materialize(joined_runs(joined_runs(minutes, [*pair, "hour"]), pair).where(F.col("end_s") - F.col("start_s") >= least_s))
    rows = encounters.groupBy(*pair, F.unix_seconds("ts_a").alias("s")).agg(F.count(F.lit(1)).alias("rows"))
    hours = F.explode(F.sequence(F.floor(F.col("start_s") / HOUR), F.floor(F.col("end_s") / HOUR)))
    inside = runs.withColumn("hour", hours).join(rows.withColumn("hour", F.floor(F.col("s") / HOUR)), [*pair, "hour"])
    counted = inside.where("s between start_s and end_s").groupBy(*pair, "start_s").agg(F.sum("rows").alias("encounter_rows"))
    return runs.join(counted, [*pair, "start_s"], "left").select(
        *pair, F.timestamp_seconds("start_s").alias("start_ts"), F.timestamp_seconds("end_s").alias("end_ts"),
        (F.col("sep_sum") / F.col("minutes")).alias("mean_sep_m"), F.coalesce("encounter_rows", F.lit(0)).alias("encounter_rows"),
    )
