"""Quality rules whose cutoffs are learned from labelled documents with a guaranteed false-rejection rate.

A rule rejects a document when one of its signals (share of symbols, of repeated words, ...) exceeds a cutoff. Each
stratum (by default a language) gets its own cutoffs. A part of its labelled documents only plans the order in which
cutoffs are added: signal by signal, from the loosest cutoff to the tightest worth having. On the others, an exact
binomial test of all rules together follows that order until it can no longer rule out that they reject more than the
allowed share of good documents. As the order is fixed beforehand and the first failure ends it, the error probability
is divided among the strata only: with probability `confidence` no stratum loses more than `max_false_rejection` of its
good documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closequarters.llm.words import WHITE_SPACE, split_words, text_or_empty, with_window_hashes, word_hashes
from closequarters.plans.storage import materialize

REPEAT_WINDOW = 8
SHARES = (0.01, 0.02, 0.03, 0.05, 0.07, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
# Candidate cutoffs of each signal, rising.
CUTOFFS = {
    "symbol_share": SHARES,
    "repeat_share": SHARES,
    "dup_line_share": SHARES,
    "upper_share": SHARES,
    "mark_share": SHARES,
    "mean_word_chars": (6.0, 7.0, 8.0, 9.0, 10.0, 12.0, 14.0, 17.0, 20.0, 30.0, 50.0, 100.0),
}
PLANNING = 4  # one in so many labelled documents plans the order of the tests
STRIDE = 1 + max(map(len, CUTOFFS.values()))


@dataclass(frozen=True)
class RiskControl:
    """Limits of the learned rules; `cost` is how many bad documents a rule must catch per good one it rejects."""

    max_false_rejection: float = 0.02
    confidence: float = 0.95
    cost: float = 20.0


def text_signals(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with counts and shares that describe the whole text; a null text counts as empty.

    Counts: n_words, word_chars, n_symbols, n_dup_lines (lines with a word that repeat an earlier line) and
    n_repeat_words (words inside 8-word windows that occur more than once in the text). Columns of `docs` with
    the same names as the signals are replaced; temporary columns start with `_q_`.
    """
    df = (
        docs.withColumn("_q_text", text_or_empty(text))
        .withColumn("_q_words", split_words(F.col("_q_text"), WHITE_SPACE))
        .withColumn("n_words", F.size("_q_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_q_words", "")).cast("long"))
        .withColumn("n_symbols", occurrences(F.col("_q_text"), r"[#*$%&|<>]+"))
        .withColumn("_q_upper", occurrences(F.col("_q_text"), r"[A-Z]+"))
        .withColumn("_q_marks", occurrences(F.col("_q_text"), r"[!?]+"))
        .withColumn("_q_lines", F.filter(F.split("_q_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
        .withColumn("_q_n_lines", F.size("_q_lines"))
        .withColumn("n_dup_lines", (F.size("_q_lines") - F.size(F.array_distinct("_q_lines"))).cast("long"))
        .withColumn("_q_hashes", word_hashes(F.col("_q_words")))
        .drop("_q_text", "_q_words", "_q_lines")
    )
    df = with_repeat_words(df, "_q_hashes")
    for name, value in {
        "symbol_share": share(F.col("n_symbols"), F.col("word_chars")),
        "repeat_share": share(F.col("n_repeat_words"), F.col("n_words")),
        "dup_line_share": share(F.col("n_dup_lines"), F.col("_q_n_lines")),
        "upper_share": share(F.col("_q_upper"), F.col("word_chars")),
        "mark_share": share(F.col("_q_marks"), F.col("word_chars")),
        "mean_word_chars": share(F.col("word_chars"), F.col("n_words")),
    }.items():
        df = df.withColumn(name, value)
    return df.drop("_q_upper", "_q_marks", "_q_n_lines")


def occurrences(text: Column, pattern: str) -> Column:
    """Characters of `text` that `pattern` (runs of ASCII characters) matches."""
    return (F.octet_length(text) - F.octet_length(F.regexp_replace(text, pattern, ""))).cast("long")


def share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def with_repeat_words(df: DataFrame, hashes: str) -> DataFrame:
    """Replace the word hashes by n_repeat_words.

    Most texts repeat no window, which a set of the window hashes shows at once; only the others pay for sorting
    their windows to find the positions that repeated ones cover.
    """
    df = with_window_hashes(df, hashes, REPEAT_WINDOW, "_q_windows").drop(hashes)
    by_hash = F.array_sort(F.transform("_q_windows", lambda value, at: F.struct(value.alias("h"), at.alias("at"))))
    df = df.withColumn(
        "_q_sorted", F.when(F.size(F.array_distinct("_q_windows")) < F.size("_q_windows"), by_hash)
    ).drop("_q_windows")
    twin = lambda entry, at: F.coalesce(entry["h"] == F.get("_q_sorted", at - 1)["h"], F.lit(False)) | F.coalesce(
        entry["h"] == F.get("_q_sorted", at + 1)["h"], F.lit(False)
    )
    df = df.withColumn(
        "_q_at", F.sort_array(F.transform(F.filter("_q_sorted", twin), lambda entry: entry["at"]))
    ).drop("_q_sorted")
    covered = F.zip_with(
        F.col("_q_at"),
        F.slice("_q_at", F.lit(2), F.greatest(F.size("_q_at") - 1, F.lit(0))),
        lambda at, following: F.least(F.coalesce(following - at, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW)),
    )
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda total, words: total + words)
    return df.withColumn("n_repeat_words", F.when(F.size("_q_at") > 0, total).otherwise(F.lit(0).cast("long"))).drop("_q_at")


def learn_cutoffs(
    signals: DataFrame, quality: str, stratum: str, control: RiskControl = RiskControl(), key: list[str] | None = None
) -> DataFrame:
    """The cutoffs of each stratum: stratum, signal, cutoff, and the tested documents behind all its rules together.

    `signals` holds labelled documents; `quality` is 1 for good ones, 0 for bad ones (others are left out). The hash
    of the columns `key` (by default all) decides which documents plan and which test. A stratum whose labels can't
    certify any cutoff gets no row, and so no rule.
    """
    above = [x for name, steps in CUTOFFS.items() for x in (F.lit(name), F.size(F.filter(F.array(*map(F.lit, steps)), lambda c: c < F.col(name))))]
    labelled = signals.where(F.col(quality).isin(0, 1)).select(
        stratum_key(stratum).alias("stratum"), F.col(quality).alias("good"), F.create_map(*above).alias("above"),
        (F.pmod(F.xxhash64(F.lit("plan"), *(key or signals.columns)), F.lit(PLANNING)) == 0).alias("plans"),
    )
    plan = materialize(plan_order(labelled.where("plans"), control.cost))

    # A document's place is that of the first cutoff in the order that rejects it.
    place = lambda rule, at: F.when(
        F.col("above")[rule["signal"]] >= rule["last"], at * STRIDE + F.size(limits()[rule["signal"]]) - F.col("above")[rule["signal"]]
    )
    counts = (
        labelled.where("not plans").join(plan, "stratum")
        .groupBy("stratum", F.array_min(F.transform("rules", place)).alias("place"))
        .agg(F.count_if(F.col("good") == 1).alias("good"), F.count_if(F.col("good") == 0).alias("bad"))
    )
    whole = Window.partitionBy("stratum")
    so_far = whole.orderBy(F.col("place").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    tested = (
        counts.withColumn("n_good", F.sum("good").over(whole))
        .withColumn("rejected_good", F.sum("good").over(so_far))
        .withColumn("rejected_bad", F.sum("bad").over(so_far))
        .withColumn("strata", F.size(F.collect_set("stratum").over(Window.partitionBy())))
        .where("place is not null")
    )
    # Rejections only grow along the order, so no place after the first failure is certified.
    certified = binomial_cdf_log(F.col("rejected_good"), F.col("n_good"), control.max_false_rejection) <= F.log((1 - control.confidence) / F.col("strata"))
    gain = F.col("rejected_bad") - control.cost * F.col("rejected_good")
    chosen = tested.where(certified & (gain > 0)).withColumn("rank", F.row_number().over(whole.orderBy(gain.desc(), "place"))).where("rank = 1")
    steps = limits()[F.col("rule.signal")]
    reached = F.when(F.col("at") < F.floor(F.col("place") / STRIDE), F.col("rule.last")).otherwise(F.size(steps) - F.col("place") % STRIDE)
    return (
        chosen.join(plan, "stratum")
        .select("*", F.posexplode("rules").alias("at", "rule"))
        .where(F.col("at") <= F.floor(F.col("place") / STRIDE))
        .select("stratum", "rule.signal", F.element_at(steps, reached.cast("int")).alias("cutoff"), "n_good", "rejected_good", "rejected_bad")
    )


def limits() -> Column:
    return F.create_map(*[x for name, steps in CUTOFFS.items() for x in (F.lit(name), F.array(*map(F.lit, steps)))])


def plan_order(labelled: DataFrame, cost: float) -> DataFrame:
    """stratum and rules: its useful signals, the one that gains most first, each with the number of its last cutoff.

    `labelled` holds stratum, good, and above: how many cutoffs of each signal the document exceeds.
    """
    counts = (
        labelled.select("stratum", "good", F.explode("above").alias("signal", "above"))
        .groupBy("stratum", "signal", "above")
        .agg(F.count_if(F.col("good") == 1).alias("good"), F.count_if(F.col("good") == 0).alias("bad"))
    )
    # A document above the j lowest cutoffs is rejected by each of them.
    tighter = Window.partitionBy("stratum", "signal").orderBy(F.col("above").desc()).rowsBetween(Window.unboundedPreceding, 0)
    gain = F.sum(F.col("bad") - cost * F.col("good")).over(tighter)
    return (
        counts.withColumn("gain", gain)
        .where("above > 0 and gain > 0")
        .groupBy("stratum", "signal")
        .agg(F.max(F.struct("gain", "above")).alias("best"))
        .groupBy("stratum")
        .agg(F.array_sort(F.collect_list(F.struct((-F.col("best.gain")).alias("loss"), "signal", F.col("best.above").alias("last")))).alias("rules"))
    )


def stratum_key(stratum: str) -> Column:
    return F.coalesce(F.col(stratum).cast("string"), F.lit(""))


def binomial_cdf_log(hits: Column, trials: Column, rate: float) -> Column:
    """log P(X <= hits) for X ~ Binomial(trials, rate), summed exactly in log space; 0 where hits exceed the mean."""
    first = trials * F.log1p(F.lit(-rate))
    odds = F.log(F.lit(rate)) - F.log1p(F.lit(-rate))

    def add(state, j):
        term = state["term"] + F.log((trials - j + 1) / j) + odds
        top = F.greatest(state["total"], term)
        return F.struct(term.alias("term"), (top + F.log1p(F.exp(F.least(state["total"], term) - top))).alias("total"))

    steps = F.when(hits > 0, F.sequence(F.lit(1).cast("long"), hits)).otherwise(F.array().cast("array<long>"))
    summed = F.aggregate(steps, F.struct(first.alias("term"), first.alias("total")), add, lambda state: state["total"])
    return F.when(hits < trials * rate, summed).otherwise(F.lit(0.0))


def apply_cutoffs(signals: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """`signals` with `failed_rules`: the signals whose learned cutoff the document exceeds, in name order."""
    rules = (
        cutoffs.groupBy(F.col("stratum").alias("_q_stratum"))
        .agg(F.map_from_entries(F.collect_list(F.struct("signal", "cutoff"))).alias("_q_cutoffs"))
    )
    failed = F.array_compact(
        F.array(*[F.when(F.col(name) > F.col("_q_cutoffs")[name], F.lit(name)) for name in sorted(CUTOFFS)])
    )
    return (
        signals.withColumn("_q_stratum", stratum_key(stratum))
        .join(rules, "_q_stratum", "left")
        .withColumn("failed_rules", failed)
        .drop("_q_stratum", "_q_cutoffs")
    )


def base_failed() -> Column:
    """Too short, or mostly repeated passages: rejected without any learned rule."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
