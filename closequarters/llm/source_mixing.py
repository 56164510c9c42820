"""Mix the documents of several sources to target shares of the words, by entropy balancing.

Every source gets a number of words by its weight, but at most `MAX_COPIES` times what it has; the excess goes to the
others. Within a source, each document gets a rate (an expected number of copies) such that the rates stay as close
as possible, in relative entropy, to one copy each while the words add up to the target. The solution is an
exponential tilt, rate = min(MAX_COPIES, exp(tilt * size)), whose one unknown per source is the root of the convex
dual's gradient and is found by Newton's method. Sources below their target thus repeat long documents first, and
sources above it drop long documents first.

Rates depend only on source and size, so the iterations run on a table of distinct sizes, not on the documents. The
rates are then rounded to whole copies so that the words of a source miss its target by less than a short document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closequarters.plans.storage import materialize

MAX_COPIES = 3
WEIGHTS = (5, 2, 1)
TOLERANCE = 1e-9
STEPS_PER_JOB, MAX_STEPS = 4, 80
RANK_PARTS = 256


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """source, source_no, source_size, target from `sizes` (source, size, n): one row per source.

    The weights repeat over the sources in code point order, null last. The targets add up to the size of all.
    """
    everywhere = Window.partitionBy()
    repeated = F.array(*[F.lit(float(w)) for w in weights])
    df = (
        sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
        .withColumn("source_no", F.row_number().over(everywhere.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", F.get(repeated, F.col("source_no") % len(weights)))
        .withColumn("most", F.col("source_size") * float(MAX_COPIES))
    )
    # Filling up by weight, the sources with least room per weight stop first.
    by_room = everywhere.orderBy(F.col("most") / F.col("weight"), "source_no")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        df.withColumn("level", left / weight_left)
        .withColumn("full", F.col("level") * F.col("weight") >= F.col("most"))
        .withColumn("final", F.min(F.when(~F.col("full"), F.struct((F.col("most") / F.col("weight")).alias("room"), "source_no", "level"))).over(everywhere))
        .select("source", "source_no", "source_size", F.when(F.col("full"), F.col("most")).otherwise(F.col("final.level") * F.col("weight")).alias("target"))
    )


def rate() -> Column:
    """Expected copies of a document, from its size and its source's tilt, target and size."""
    tilted = F.least(F.lit(float(MAX_COPIES)), F.exp(F.col("tilt") * F.col("size") / F.col("unit")))
    full = F.col("target") >= F.col("source_size") * (MAX_COPIES * (1 - TOLERANCE))
    return F.when(F.col("size") == 0, 1.0).when(full, float(MAX_COPIES)).otherwise(tilted)


def solve_tilts(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """`sources` with unit and tilt: Newton steps on the logarithm of the dual's gradient, kept inside a bracket.

    `sizes` holds source_no, size and n.
    """
    unit = sizes.groupBy("source_no").agg((F.sum(F.col("n") * F.col("size") * F.col("size").cast("double")) / F.sum(F.col("n") * F.col("size"))).alias("unit"))
    state = sources.join(unit, "source_no").where("source_size > 0").select(
        "source_no", "source_size", "target", "unit",
        F.log(F.col("target") / F.col("source_size")).alias("tilt"),
        F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high"), F.lit(1.0).alias("miss"),
    )
    for step in range(MAX_STEPS):
        state = newton_step(sizes, state)
        if (step + 1) % STEPS_PER_JOB == 0:
            state = materialize(state)
            if (state.agg(F.max("miss")).first()[0] or 0.0) < TOLERANCE:
                break
    return state.select("source_no", "unit", "tilt")


def newton_step(sizes: DataFrame, state: DataFrame) -> DataFrame:
    words = F.col("n") * F.col("size") * rate()
    slope = F.when(rate() < MAX_COPIES, words * F.col("size") / F.col("unit")).otherwise(0.0)
    sums = sizes.where("size > 0").join(state, "source_no").groupBy(*state.columns).agg(F.sum(words).alias("words"), F.sum(slope).alias("slope"))
    low = F.when(F.col("words") < F.col("target"), F.col("tilt")).otherwise(F.col("low"))
    high = F.when(F.col("words") >= F.col("target"), F.col("tilt")).otherwise(F.col("high"))
    newton = F.col("tilt") - F.try_divide(F.col("words"), F.col("slope")) * F.log(F.col("words") / F.col("target"))
    inside = F.coalesce((newton > F.coalesce("low", F.lit(float("-inf")))) & (newton < F.coalesce("high", F.lit(float("inf")))), F.lit(False))
    halved = F.coalesce((F.col("low") + F.col("high")) / 2, 2 * F.col("high") - 1, 2 * F.col("low") + 1)
    full = F.col("target") >= F.col("source_size") * (MAX_COPIES * (1 - TOLERANCE))
    miss = F.when(full, 0.0).otherwise(F.abs(F.col("words") / F.col("target") - 1))
    return (
        sums.withColumn("low", low).withColumn("high", high).withColumn("miss", miss)
        .withColumn("tilt", F.when(F.col("miss") < TOLERANCE, F.col("tilt")).when(inside, newton).otherwise(halved))
        .select(*state.columns)
    )


def whole_copies(rates: DataFrame) -> DataFrame:
    """`rates` (source_no, size, n, target, rate) with copies, and n_more: how many of the n get one copy more.

    From long to short documents, extra copies follow the running sum of the fractions. The few words by which a
    source then misses its target are made up with its shortest documents.
    """
    in_source = Window.partitionBy("source_no")
    falling = in_source.orderBy(F.col("size").desc()).rowsBetween(Window.unboundedPreceding, 0)
    rising = in_source.orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    df = (
        rates.withColumn("copies", F.floor("rate"))
        .withColumn("part", F.col("n") * (F.col("rate") - F.col("copies")))
        .withColumn("parts", F.sum("part").over(falling))
        .withColumn("n_more", F.greatest(F.lit(0), F.least(F.col("n"), F.round("parts") - F.round(F.col("parts") - F.col("part")))).cast("long"))
        .withColumn("missing", F.col("target") - F.sum(F.col("size") * (F.col("n") * F.col("copies") + F.col("n_more"))).over(in_source))
        .withColumn("spare", F.when(F.col("size") == 0, 0).when(F.col("missing") < 0, F.col("n_more")).when(F.col("copies") < MAX_COPIES, F.col("n") - F.col("n_more")).otherwise(0))
        .withColumn("spare_before", F.coalesce(F.sum(F.col("spare") * F.col("size")).over(rising), F.lit(0)))
    )
    fitting = F.floor((F.abs("missing") - F.col("spare_before")) / F.greatest("size", F.lit(1)))
    changed = F.greatest(F.lit(0), F.least(F.col("spare"), fitting)) * F.signum("missing")
    return df.withColumn("n_more", (F.col("n_more") + changed).cast("long")).select("source_no", "size", "copies", "n_more")


def mix_sources(docs: DataFrame, key: list[str], size: str, source: str = "source", weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """`docs` with source_size, target (both of its source), copies (0 to 3) and taken (copies * size).

    `size` names a column of whole numbers, the words of the document. `key` names the columns whose hash decides
    which of several documents of the same source and size get a further copy; a rerun decides alike. A null source
    is a source of its own. Documents of size 0 get one copy, which adds no words. Temporary columns start with
    `_m_`; existing columns with the names of the results are replaced.
    """
    docs = docs.drop("source_size", "target", "copies", "taken")
    sizes = materialize(docs.groupBy(F.col(source).alias("source"), F.col(size).alias("size")).agg(F.count("*").alias("n")))
    sources = materialize(source_targets(sizes, weights))
    numbered = materialize(
        sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).select("source_no", "size", "n")
    )
    tilts = solve_tilts(numbered, sources)
    rates = numbered.join(sources, "source_no").join(tilts, "source_no", "left").withColumn("rate", rate())
    decided = whole_copies(rates.select("source_no", "size", "n", "target", "rate"))

    # Documents of one source and size are ranked in parts, so that no task gets them all.
    lookup = sources.select(F.col("source").alias("_m_source"), F.col("source_no").alias("_m_no"), "source_size", "target")
    parted = (
        docs.join(lookup, docs[source].eqNullSafe(lookup["_m_source"]))
        .drop("_m_source")
        .withColumn("_m_size", F.col(size))
        .withColumn("_m_pick", F.xxhash64(*key))
        .withColumn("_m_part", F.pmod("_m_pick", F.lit(RANK_PARTS)))
    )
    part_key = ["_m_no", "_m_size", "_m_part"]
    counts = parted.groupBy(*part_key).agg(F.count("*").alias("_m_n"))
    earlier = Window.partitionBy("_m_no", "_m_size").orderBy("_m_part").rowsBetween(Window.unboundedPreceding, -1)
    choice = (
        counts.withColumn("_m_before", F.coalesce(F.sum("_m_n").over(earlier), F.lit(0)))
        .join(decided.select(F.col("source_no").alias("_m_no"), F.col("size").alias("_m_size"), F.col("copies").alias("_m_copies"), "n_more"), ["_m_no", "_m_size"])
        .select(*part_key, "_m_copies", (F.col("n_more") - F.col("_m_before")).alias("_m_more"))
    )
    rank = F.row_number().over(Window.partitionBy(*part_key).orderBy("_m_pick"))
    return (
        parted.withColumn("_m_rank", rank)
        .join(choice, part_key)
        .withColumn("copies", (F.col("_m_copies") + F.when(F.col("_m_rank") <= F.col("_m_more"), 1).otherwise(0)).cast("int"))
        .withColumn("taken", (F.col("copies") * F.col(size)).cast("long"))
        .drop(*part_key, "_m_pick", "_m_rank", "_m_copies", "_m_more")
    )
