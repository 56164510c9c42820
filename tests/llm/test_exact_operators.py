"""Operators with an exact result, compared with plain Python versions. All texts are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from closequarters.llm import decontamination, near_duplicates, quality_rules, sharding, source_mixing
from closequarters.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, shard string, copies string"


def words(rng, n, vocabulary=2000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Near copies, exact copies, null, empty, blank, very short and very long texts."""
    rng = random.Random(5)
    base = words(rng, 200)
    near = [base[:i] + ["new"] + base[i + 1 :] for i in (3, 60, 150)]
    long = words(rng, 30_000, 50_000)
    plain = [base, *near, base, words(rng, 40), ["a", "B"], ["A", "b"], ["x"] * 90, long, long[:-5]]
    return [" ".join(t) for t in plain] + [None, "", " \t\n"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns that operators use themselves, and one row without id."""
    rows = [(i, t, "en", f"s{i % 3}" if i % 4 else None, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[0], None, None, None, None, None)], SCHEMA)


def shingles(text, n):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i : i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


@pytest.mark.parametrize("n, per_cent", [(3, 90), (5, 80)])
def test_near_duplicates_equal_all_pairs(docs, texts, n, per_cent, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TASK_ELEMENTS", 500)  # large groups are cut into blocks
    sets = [shingles(t, n) for t in texts]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= per_cent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = near_duplicates.near_duplicate_groups(docs, words=n, per_cent=per_cent).collect()
    assert len(got) == len(texts) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_near_duplicates_of_nothing(docs):
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 300), (300, 300)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(201), 0), 300: 300, 500: 300}


def test_benchmark_passages_are_found_whole(spark):
    rng = random.Random(7)
    item, short = words(rng, 40), ["only", "four", "words", "here"]
    filler = lambda n: [f"f{rng.randrange(10**6)}" for _ in range(n)]
    rows = [
        (0, filler(50) + item[5:25] + filler(30)),
        (1, filler(9) + item[5:17] + filler(9)),  # 12 words are no window
        (2, filler(3) + short + filler(3) + item + item),
        (3, item[:13]),
        (4, filler(3000) + [w.upper() for w in item[20:33]]),
        (5, []),
        (5, short[:3]),
    ]
    docs = spark.createDataFrame([(i, ", ".join(w), "x") for i, w in rows] + [(6, None, "x")], "doc_id long, text string, n_hit string")
    bench = spark.createDataFrame([(1, " ".join(item)), (2, "Only four WORDS here!"), (3, None), (4, "?")], "item_id long, text string")
    got = decontamination.find_contamination(docs, bench, ["doc_id"]).collect()
    found = sorted((r.doc_id, r.n_words, r.n_hit, ",".join(r["items"])) for r in got)
    assert found == [(0, 100, 20, "1"), (1, 30, 0, ""), (2, 90, 84, "1,2"), (3, 13, 13, "1"), (4, 3013, 13, "1"), (5, 0, 0, ""), (5, 3, 0, ""), (6, 0, 0, "")]
    assert decontamination.find_contamination(docs, bench.limit(0), ["doc_id"]).agg(F.sum("n_hit")).first()[0] == 0


def test_shards_are_level_and_stable(spark):
    docs = spark.range(5000).select("id", F.lit("old").alias("shard"))
    before = {r.id: (r.shard, r.slot) for r in sharding.assign_shards(docs, 7, ["id"]).collect()}
    slots = [sorted(slot for shard, slot in before.values() if shard == s) for s in range(7)]
    assert len(before) == 5000 and all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} == {714, 715}
    after = {r.id: r.shard for r in sharding.assign_shards(docs, 8, ["id"]).collect()}
    assert sum(after[i] != before[i][0] for i in after) < 0.3 * 5000  # an eighth has to move
    assert sharding.assign_shards(docs.limit(0), 7, ["id"]).count() == 0


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b", "b", "b", None]), int(rng.expovariate(1 / 300))) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = source_mixing.mix_sources(docs, ["doc_id"], "size")
    got = mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken"), F.max("copies").alias("most")).collect()
    total = sum(size for *_, size in rows)
    assert abs(sum(r.target for r in got) - total) < 1e-3 * total
    assert all(abs(r.taken - r.target) < 50 and r.most <= 3 for r in got)
    assert sorted(mixed.select("doc_id", "copies").collect()) == sorted(source_mixing.mix_sources(docs.repartition(5), ["doc_id"], "size").select("doc_id", "copies").collect())
    assert source_mixing.mix_sources(docs.limit(0), ["doc_id"], "size").count() == 0


def test_documents_without_own_id_are_mixed_one_by_one(spark):
    """No ids in one source, a shared one in the other: both still meet their targets, 5 to 2."""
    rows = [(None if i % 2 else 7, f"t{i} " * 10, "b" if i % 2 else "a", "x") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and {r.source: r["count"] for r in mixed.groupBy("source").count().collect()} == {"a": 57, "b": 23}


def test_text_signals(spark):
    repeated = " ".join(f"w{i}" for i in range(9))
    rows = [(f"{repeated} x {repeated}",), ("a #b\na #b\n\n\na #b",), (None,), ("",)]
    got = quality_rules.text_signals(spark.createDataFrame(rows, "text string")).collect()
    assert [(r.n_words, r.n_repeat_words, r.n_symbols, r.n_dup_lines) for r in got] == [(19, 18, 0, 0), (6, 0, 3, 2), (0, 0, 0, 0), (0, 0, 0, 0)]


def test_exact_binomial_bound(spark):
    from math import comb, log

    cases = [(0, 500, 0.01), (2, 900, 0.01), (30, 900, 0.05)]
    for hits, trials, rate in cases:
        exact = sum(comb(trials, k) * rate**k * (1 - rate) ** (trials - k) for k in range(hits + 1))
        got = spark.range(1).select(quality_rules.binomial_cdf_log(F.lit(hits).cast("long"), F.lit(trials).cast("long"), rate)).first()[0]
        assert abs(got - log(exact)) < 1e-9


def test_learned_rules_spare_good_documents(spark):
    signals = spark.range(6000).select("id", F.lit("en").alias("lang"), F.when(F.col("id") % 10 == 0, 0).otherwise(1).alias("quality"))
    for name in quality_rules.CUTOFFS:
        signals = signals.withColumn(name, F.lit(0.0))
    signals = signals.withColumn("symbol_share", F.when(F.col("quality") == 0, 0.5).when(F.col("id") % 500 == 1, 0.3).otherwise(0.0))
    cutoffs = quality_rules.learn_cutoffs(signals, "quality", "lang")
    failed = quality_rules.apply_cutoffs(signals, cutoffs, "lang").where(F.size("failed_rules") > 0)
    assert [r.quality for r in failed.select("quality").distinct().collect()] == [0] and failed.count() == 600
    few = quality_rules.learn_cutoffs(signals.limit(200), "quality", "lang")
    assert few.count() == 0  # too few labels to guarantee anything


def test_few_labels_per_language_suffice(spark):
    """A signal that separates well gives a rule in each of four languages; one that doesn't leaves it alone."""
    signals = spark.range(1600).select("id", F.concat(F.lit("l"), F.col("id") % 4).alias("lang"), F.when(F.col("id") % 9 == 0, 0).otherwise(1).alias("quality"))
    for name in quality_rules.CUTOFFS:
        signals = signals.withColumn(name, F.lit(0.0))
    signals = signals.withColumn("symbol_share", F.when(F.col("quality") == 0, 0.12).otherwise(0.0)).withColumn("mean_word_chars", 5 + F.col("id") % 7)
    cutoffs = quality_rules.learn_cutoffs(signals, "quality", "lang")
    assert sorted((r.stratum, r.signal, r.cutoff) for r in cutoffs.collect()) == [(f"l{i}", "symbol_share", 0.1) for i in range(4)]
    kept = quality_rules.apply_cutoffs(signals, cutoffs, "lang").where(F.size("failed_rules") == 0)
    assert kept.where("quality = 0").count() == 0 and kept.count() == signals.where("quality = 1").count()
