"""Previous-row lookups over long, possibly very hot, ordered sequences.

A plain `lag` over `partitionBy(vessel)` puts a whole vessel in one task, and a
single transmitter can send a large share of all reports. Here each sequence is
cut into time slices: `lag` runs inside a slice, and the first row of a slice
takes the last value of the previous non-empty slice of the same sequence, found
on a small per-slice summary. The result equals the unsliced `lag`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closequarters.config import DEFAULT, Settings
from closequarters.functions.geo import epoch_bucket
from closequarters.plans.storage import materialize


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    slice_col: str,
    order: Sequence[str],
    value: str,
    out: str,
) -> DataFrame:
    """Add `out`: `value` of the previous row of the same `keys` in `order`.

    `slice_col` must be a non-decreasing function of `order` within `keys` (a time
    slice of the first order column). NULL for the first row of a sequence.
    """
    parts = [*keys, slice_col]
    w = Window.partitionBy(*parts).orderBy(*order)
    within = (
        df.withColumn("_prev_in_slice", F.lag(value).over(w))
        .withColumn("_first_in_slice", F.lag(F.lit(1)).over(w).isNull())
    )
    # grouped directly, so each map task reduces its rows to one per slice before
    # the shuffle; only the summary is exchanged
    last_per_slice = df.groupBy(*parts).agg(F.max_by(value, F.struct(*order)).alias("_last_value"))
    carried = last_per_slice.select(
        *parts, F.lag("_last_value").over(Window.partitionBy(*keys).orderBy(slice_col)).alias("_carried")
    )
    joined = within.join(carried, parts, "left")
    result: Column = F.when(F.col("_first_in_slice"), F.col("_carried")).otherwise(F.col("_prev_in_slice"))
    return joined.withColumn(out, result).drop("_prev_in_slice", "_first_in_slice", "_carried").select(
        *df.columns, out
    )


def latest_start(df: DataFrame, keys: Sequence[str], slice_col: str, order: Sequence[str], starts: str, value: str, out: str) -> DataFrame:
    """Add `out`: `value` of the latest row up to this one, of the same `keys` in `order`, where `starts` is true.

    NULL before the first such row. Slices are used as in `previous_value`.
    """
    parts = [*keys, slice_col]
    so_far = Window.partitionBy(*parts).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max(F.when(F.col(starts), F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], F.col(value).alias("value"))))
    carried = df.groupBy(*parts).agg(latest["value"].alias("_latest")).select(
        *parts, F.last("_latest", ignorenulls=True).over(earlier).alias("_carried")
    )
    within = df.withColumn("_within", F.last(F.when(F.col(starts), F.col(value)), ignorenulls=True).over(so_far))
    return within.join(carried, parts, "left").select(*df.columns, F.coalesce("_within", "_carried").alias(out))


def runs(points: DataFrame, keys: Sequence[str], silence_s: int, out: str, settings: Settings = DEFAULT) -> DataFrame:
    """Cut the points of the same `keys`, ordered by ts, then report_id, wherever they are more than `silence_s` apart.

    Adds `out`, the report_id of the run's first point, and `before`, the time (unix seconds) and place of the point
    before in the same run; null for the first.
    """
    order = ["ts", "report_id"]
    sliced = points.withColumn("_slice", epoch_bucket("ts", settings.track_chunk_s)).withColumn(
        "_here", F.struct(F.unix_seconds("ts").alias("s"), "lat", "lon")
    )
    follows = F.coalesce(F.col("_here.s") - F.col("before.s") <= silence_s, F.lit(False))
    steps = previous_value(sliced, keys, "_slice", order, "_here", "before").withColumn("_starts", ~follows)
    steps = materialize(steps.withColumn("before", F.when(~F.col("_starts"), F.col("before"))).drop("_here"))
    return latest_start(steps, keys, "_slice", order, "_starts", "report_id", out).drop("_slice", "_starts")
