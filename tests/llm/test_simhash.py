"""SimHash groups, against all pairs. All texts are made up for the tests."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from closequarters.llm import simhash

ODD = [None, "", " \t\n", "one", "One two", "ONE two", "É É É", "é é é", "x " * 70_000]


def fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(prints, bits):
    """The smallest row linked with each row, from all pairs."""
    prints, least = np.array(prints, np.uint64), list(range(len(prints)))
    for i in range(len(prints)):
        for j in np.flatnonzero(np.bitwise_count(prints[:i] ^ prints[i]) <= bits):
            low, high = sorted((least[i], least[j]))
            if low != high:
                least = [low if g == high else g for g in least]
    return least


def test_documents_equal_all_pairs(spark):
    rng = random.Random(4)
    base = [f"w{rng.randrange(3000)}" for _ in range(600)]
    near = [" ".join(base[:i] + ["new"] + base[i + 1 :]) for i in range(0, 600, 20)]
    others = [" ".join(f"w{rng.randrange(3000)}" for _ in range(40)) for _ in range(30)]
    texts = [*others, *near, near[0], *ODD]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[0], "x"), (0, texts[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    prints = [fingerprint(t) for t in texts]
    want = {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, groups(prints, 3)))}
    got = simhash.simhash_groups(docs).collect()
    assert len(got) == len(rows) and {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {**want, None: (want[0][0], None)}
    assert len(set(g for _, g in want.values())) < len(texts) - 25  # near copies do link
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("task_rows", [5_000, 100])
def test_links_inside_a_crowded_group(spark, task_rows, monkeypatch):
    """Many fingerprints around one centre: most agree in some parts, not all are linked."""
    monkeypatch.setattr(simhash, "TASK_ROWS", task_rows)
    rng = random.Random(6)
    prints = sorted({sum(1 << b for b in rng.sample(range(64), rng.randrange(9))) for _ in range(500)})
    nodes = spark.createDataFrame([(i, p - 2**64 if p >= 2**63 else p) for i, p in enumerate(prints)], "node long, print long")
    links = simhash.close_fingerprints(nodes)
    linked = simhash.connected_components(links).where(F.col("node") != F.col("component")).collect()
    assert {r.node: r.component for r in linked} == {i: g for i, g in enumerate(groups(prints, 3)) if g != i}
