"""What ships did after an encounter: sail on, slow down, stop or fall silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closequarters.config import DEFAULT, Settings
from closequarters.functions.geo import epoch_bucket, haversine_m
from closequarters.plans.areas import counted_reports


def collision_aftermath(encounters: DataFrame, reports: DataFrame, settings: Settings = DEFAULT, within_s: int = 3600,
                        silence_s: int = 600, stopped_kn: float = 0.5) -> DataFrame:
    """Both sides of each encounter with the ship's least speed, distance made, first stop and silence after its match report.

    The aftermath lasts `within_s`, or until the ship is not heard of for `silence_s`. `silent_s` is set where it ended in
    silence although reports of other ships go on; at the end of the data it stays null. `reports` are typed reports
    from anywhere: a ship may leave the study area. They are looked up by ship and time slice.
    """
    valid = counted_reports(reports).select("report_id", "mmsi", F.unix_seconds("ts").alias("s"), "lat", "lon", "sog", "ts")
    valid = valid.withColumn("_slice", epoch_bucket("ts", settings.track_chunk_s)).drop("ts")
    sides = F.array(*[
        F.struct(F.lit(side).alias("side"), F.col(f"mmsi_{side}").alias("mmsi"), F.col(f"report_id_{side}").alias("match_id"),
                 F.unix_seconds(f"ts_{side}").alias("match_s"))
        for side in ("a", "b")
    ])
    first, last = (F.floor(s / settings.track_chunk_s) for s in (F.col("match_s"), F.col("match_s") + within_s + silence_s))
    wanted = encounters.select("encounter_id", F.inline(sides)).withColumn("_slice", F.explode(F.sequence(first, last)))
    since = F.col("s") - F.col("match_s")
    after = wanted.join(valid, ["mmsi", "_slice"]).where(
        since.between(0, within_s + silence_s) & ((since > 0) | (F.col("report_id") >= F.col("match_id")))
    )
    key = ["encounter_id", "side", "mmsi"]
    in_order = Window.partitionBy(*key).orderBy("s", "report_id")
    gap = F.coalesce(F.col("s") - F.lag("s").over(in_order), F.lit(0))
    heard = after.withColumn("_gap", gap).withColumn("_longest", F.max("_gap").over(in_order)).where(F.col("_longest") <= silence_s)
    counts = since <= within_s
    at = F.struct("s", "report_id", "lat", "lon")
    totals = heard.groupBy(*key, "match_s").agg(
        F.count(F.when(counts, 1)).alias("reports"), F.min(F.when(counts, F.col("sog"))).alias("min_sog"),
        (F.min(F.when(counts & (F.col("sog") < stopped_kn), F.col("s"))) - F.col("match_s")).alias("stop_s"),
        F.min(at).alias("_first"), F.max(F.when(counts, at)).alias("_last"),
        F.count(F.when(~counts, 1)).alias("_later"),
    )
    end_s = valid.agg(F.max("s")).first()[0]
    silent = (F.col("_later") == 0) & (F.lit(end_s) > F.col("_last.s") + silence_s)
    return totals.select(
        *key, "reports", "min_sog", "stop_s",
        haversine_m("_first.lat", "_first.lon", "_last.lat", "_last.lon").alias("distance_m"),
        F.when(silent, F.col("_last.s") - F.col("match_s")).alias("silent_s"),
    )
