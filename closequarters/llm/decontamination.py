"""Find passages of benchmark items inside documents by winnowing.

Both sides are reduced to fingerprints: of the hashes of all `GRAM`-word grams, the least one in every run of `RUN`
consecutive grams. Texts that share a window of `GRAM + RUN - 1` (13) words share such a run, hence a fingerprint inside the
window, so none is missed. Around each shared fingerprint, the hit is extended window by window: those that an item has too
are hits. Items shorter than a window are one window of their own length.

Documents are read once and never shuffled: a small bit array of the benchmark's fingerprints discards nearly all
windows in place. What is left per document is written as positions and hashes, without any words, so a long
document that quotes a long item, or texts that repeat a word, cost no more than their length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closequarters.llm.words import NOT_ALPHANUMERIC, lower_ascii, split_words, text_or_empty, with_window_hashes, word_hashes
from closequarters.plans.storage import materialize
from closequarters.sources.tables import broadcast_if_small

WINDOW = 13
GRAM, RUN = 6, 8
# Longs in a bit array: 16 bits for each fingerprint, within these bounds.
LEAST_FILTER, MOST_FILTER = 16_384, 262_144
BROADCAST_ROWS = 500_000


def with_words(df: DataFrame, text: str) -> DataFrame:
    """Add `_d_words`, the hashes of the lower-cased alphanumeric words of the whole text; drop the text."""
    return df.withColumn("_d_words", word_hashes(split_words(lower_ascii(text_or_empty(text)), NOT_ALPHANUMERIC))).drop(text)


def with_fingerprints(df: DataFrame, gram: int, run: int) -> DataFrame:
    """Add `_d_grams`, the hash at each word position, and `_d_least`, the distinct least hashes of all runs."""
    df = with_window_hashes(df, "_d_words", gram, "_d_grams").withColumn("_d_least", F.col("_d_grams"))
    width = 1
    while width < run:
        step = min(width, run - width)
        shifted = F.slice("_d_least", F.lit(step + 1), F.greatest(F.size("_d_least") - step, F.lit(0)))
        # Runs at the end of the text may be shorter: `least` skips the padding. They only add fingerprints.
        df = df.withColumn("_d_least", F.zip_with("_d_least", shifted, lambda a, b: F.least(a, b)))
        width += step
    return df.withColumn("_d_least", F.array_distinct("_d_least"))


def probes(value: Column, size: int) -> tuple[Column, Column]:
    """Two bit positions of a hash in a bit array of `size` longs."""
    return F.pmod(value, F.lit(size * 64)), F.pmod(F.shiftrightunsigned(value, 32), F.lit(size * 64))


def bit(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(position, F.lit(64)).cast("int"))


def membership(hashes: DataFrame) -> Callable[[Column], Column]:
    """A test that holds for every value of the single column of `hashes`, and for few others.

    It looks up a constant array of longs in which each value has set two bits. The size of the array is bounded: with
    very many values, more others pass.
    """
    values = hashes.toDF("value")
    size, count = LEAST_FILTER, values.count()
    while size < min(count // 4, MOST_FILTER):
        size *= 2
    at = values.select(F.explode(F.array(*probes(F.col("value"), size))).alias("at"))
    rows = at.groupBy(F.floor(F.col("at") / 64).cast("int").alias("word")).agg(F.bit_or(bit(F.col("at"))).alias("bits")).collect()
    words = dict(map(tuple, rows))
    stored = F.split(F.lit(",".join(str(words.get(i, 0)) for i in range(size))), ",").cast("array<long>")

    def test(value: Column) -> Column:
        first, second = (F.get(stored, F.floor(at / 64).cast("int")).bitwiseAND(bit(at)) != 0 for at in probes(value, size))
        return first & second

    return test


def item_windows(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """length, hash, item of all windows of the items, and `print`: whether the hash is a fingerprint instead of a window."""
    items = with_words(benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(text).alias("_d_text")), "_d_text")
    items = materialize(items.withColumn("length", F.least(F.size("_d_words"), F.lit(WINDOW))).where("length > 0"))
    prints = with_fingerprints(items.where(F.col("length") == WINDOW), GRAM, RUN)
    found = prints.select("length", F.explode("_d_least").alias("hash"), F.lit("").alias("item"), F.lit(True).alias("print"))
    for length in range(1, WINDOW + 1):
        windows = with_window_hashes(items.where(F.col("length") == length), "_d_words", length, "_d_windows")
        found = found.unionByName(windows.select("length", F.explode("_d_windows").alias("hash"), "item", F.lit(False).alias("print")))
    return materialize(found.distinct())


def places(hashes: Column, length: int) -> Column:
    """length, start, hash of the elements of an array of window hashes that are not null."""
    placed = F.transform(hashes, lambda value, at: F.struct(F.lit(length).alias("length"), at.alias("start"), value.alias("hash")))
    return F.filter(placed, lambda place: place["hash"].isNotNull())


def with_long_windows(docs: DataFrame, shared: Callable[[Column], Column], out: str) -> DataFrame:
    """Add `out`: the places of 13-word windows that hold a fingerprint which passes `shared`; null if there is none."""
    docs = with_fingerprints(docs, GRAM, RUN).withColumn("_d_maybe", F.filter("_d_least", shared))
    # Without a shared fingerprint, the arrays from here on are null and cost nothing.
    found = lambda name: F.when(F.size("_d_maybe") > 0, F.col(name))
    near = F.transform(found("_d_grams"), lambda value: shared(value) & F.array_contains("_d_maybe", value))
    docs = docs.withColumn("_d_near", near).withColumn("_d_found", found("_d_words"))
    width = 1
    while width < RUN:
        shifted = F.slice("_d_near", F.lit(width + 1), F.greatest(F.size("_d_near") - width, F.lit(0)))
        docs = docs.withColumn("_d_near", F.zip_with("_d_near", shifted, lambda a, b: a | F.coalesce(b, F.lit(False))))
        width *= 2
    docs = with_window_hashes(docs, "_d_found", WINDOW, "_d_windows")
    marked = F.zip_with("_d_near", "_d_windows", lambda near, value: F.when(near, value))
    return docs.withColumn(out, places(marked, WINDOW)).drop("_d_grams", "_d_least", "_d_maybe", "_d_near", "_d_found", "_d_windows")


def merged_spans(hits: DataFrame) -> DataFrame:
    """_d_no, n_hit and spans: the word ranges that the hits (_d_no, length, start) of a document cover together."""
    spans = hits.select("_d_no", F.col("start").alias("from"), (F.col("start") + F.col("length")).alias("to"))
    before = Window.partitionBy("_d_no").orderBy("from", "to")
    reach = F.max("to").over(before.rowsBetween(Window.unboundedPreceding, -1))
    parted = spans.withColumn("_d_new", F.when(F.col("from") <= reach, 0).otherwise(1)).withColumn("_d_span", F.sum("_d_new").over(before))
    whole = parted.groupBy("_d_no", "_d_span").agg(F.min("from").alias("from"), F.max("to").alias("to"))
    return whole.groupBy("_d_no").agg(
        F.sum(F.col("to") - F.col("from")).alias("n_hit"), F.sort_array(F.collect_list(F.struct("from", "to"))).alias("spans")
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row per row of `docs`: the columns `keep`, n_words, n_hit, items and spans.

    `n_hit` counts the document's words inside any occurrence of a 13-word window of an item (of the whole item,
    if that is shorter); `items` lists the ids of such items as sorted strings, `spans` the word ranges covered
    (from, to). Null and empty texts have no words and no hits; items without words match nothing,
    items without an id count as ''. Repeated rows are judged one by one.
    """
    known = item_windows(benchmark, item, item_text)
    windows = known.where("not print").drop("print")
    narrow = with_words(docs.select(F.struct(*keep).alias("_d_row"), F.col(text).alias("_d_text")), "_d_text")
    narrow = with_long_windows(narrow, membership(known.where("print").select("hash")), "_d_places")
    for length in sorted(row.length for row in windows.where(F.col("length") < WINDOW).select("length").distinct().collect()):
        shared = membership(windows.where(F.col("length") == length).select("hash"))
        narrow = with_window_hashes(narrow, "_d_words", length, "_d_short")
        short = places(F.transform("_d_short", lambda value: F.when(shared(value), value)), length)
        narrow = narrow.withColumn("_d_places", F.concat(F.coalesce("_d_places", F.slice(short, 1, 0)), short)).drop("_d_short")
    scanned = materialize(narrow.select("_d_row", F.monotonically_increasing_id().alias("_d_no"), F.size("_d_words").cast("long").alias("n_words"), "_d_places"))

    candidates = scanned.select("_d_no", F.inline("_d_places"))
    hits = materialize(candidates.join(broadcast_if_small(windows.drop("item").distinct(), BROADCAST_ROWS), ["length", "hash"]))
    of_items = hits.drop("start").distinct().join(broadcast_if_small(windows, BROADCAST_ROWS), ["length", "hash"])
    items = of_items.groupBy("_d_no").agg(F.sort_array(F.collect_set("item")).alias("items"))
    found = scanned.drop("_d_places").join(merged_spans(hits).join(items, "_d_no"), "_d_no", "left")
    nothing = lambda name: F.coalesce(name, F.array().cast(found.schema[name].dataType)).alias(name)
    return found.select(
        *[F.col("_d_row")[c].alias(c) for c in keep], "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), nothing("items"), nothing("spans")
    )


def contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the document's words are benchmark text."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
