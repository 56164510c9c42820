"""The ready-made corpus jobs over whole tables, odd ones included, against plain versions of their rules."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

from closequarters.llm import queries
from closequarters.sources.tables import read_table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def documents(spark, folder):
    return {row.doc_id: row for row in read_table(spark, folder, "documents").collect()}


def by_id(found, documents):
    rows = found.collect()
    assert len(rows) == len(documents)
    return {row.doc_id: row for row in rows}


def windows(words, n):
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def test_contamination(spark, folder, documents):
    got = by_id(queries.benchmark_contamination(spark, folder), documents)
    items = defaultdict(set)
    for item in read_table(spark, folder, "benchmark").collect():
        words = ALPHANUMERIC.findall((item.text or "").translate(LOWER))
        for window in windows(words, min(13, len(words))) if words else []:
            items[window].add(str(item.item_id))
    lengths = {len(window) for window in items}
    for id, document in documents.items():
        words = ALPHANUMERIC.findall((document.text or "").translate(LOWER))
        hit, found = set(), set()
        for n in lengths:
            for i, window in enumerate(windows(words, n)):
                if window in items:
                    hit.update(range(i, i + n))
                    found |= items[window]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        contaminated = len(hit) > 0 and 20 * len(hit) >= len(words)
        assert tuple(got[id]) == (id, len(words), len(hit), len(found), digest, contaminated)


def test_quality_signals(spark, folder, documents):
    got = by_id(queries.document_quality(spark, folder), documents)
    for id, document in documents.items():
        text = document.text or ""
        words = SPACED.findall(text)
        lines = Counter(line for line in text.split("\n") if SPACED.search(line))
        seen = Counter(windows(words, 8))
        repeated = {i + k for i, window in enumerate(windows(words, 8)) if seen[window] > 1 for k in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        signals = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(n - 1 for n in lines.values()), len(repeated))
        assert tuple(got[id])[:7] == (id, *signals, failed)
        assert not (failed and got[id].kept)


def test_shards(spark, folder, documents):
    got = by_id(queries.document_shards(spark, folder), documents)
    slots = defaultdict(list)
    for id, document in documents.items():
        text = (document.text or "").encode()
        assert (got[id].size, got[id].text_crc32) == (len(text) + 8, zlib.crc32(text))
        slots[got[id].shard].append(got[id].slot)
    assert set(slots) <= set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(slots[shard]) for shard in range(24)]
    assert max(counts) - min(counts) <= 1


def test_source_mix(spark, folder, documents):
    got = by_id(queries.source_mix(spark, folder), documents)
    sizes, taken, longest = Counter(), Counter(), Counter()
    for id, document in documents.items():
        size = len(SPACED.findall(document.text or ""))
        assert got[id].size == size and 0 <= got[id].taken <= 3 * size
        sizes[document.source] += size
        taken[document.source] += got[id].taken
        longest[document.source] = max(longest[document.source], size)
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(order)}
    targets, free = {}, set(order)
    while True:
        left = sum(sizes.values()) - sum(targets.values())
        shares = {source: left * weights[source] / sum(weights[s] for s in free) for source in free}
        full = {source for source in free if shares[source] > 3 * sizes[source]}
        if not full:
            break
        targets |= {source: 3 * sizes[source] for source in full}
        free -= full
    targets |= shares
    for id, document in documents.items():
        assert got[id].source_size == sizes[document.source] and got[id].target == pytest.approx(targets[document.source])
    for source in order:
        assert abs(taken[source] - targets[source]) <= max(longest[source], 0.02 * targets[source])


def test_near_duplicates(spark, folder, documents):
    got = by_id(queries.near_duplicate_documents(spark, folder), documents)
    sets = {}
    for id, document in documents.items():
        words = SPACED.findall((document.text or "").translate(LOWER))
        sets[id] = set(windows(words, min(3, len(words)))) if words else set()
    component = {id: id for id in sets}

    def top(id):
        while component[id] != id:
            id = component[id]
        return id

    ids = sorted(sets, key=lambda id: len(sets[id]))
    for at, a in enumerate(ids):
        for b in ids[at + 1 :]:
            if 100 * len(sets[a]) < 90 * len(sets[b]):
                break
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                component[high] = low
    assert {id: (row.n_shingles, row.component_id) for id, row in got.items()} == {id: (len(sets[id]), top(id)) for id in sets}


def test_held_out_documents_and_ranges(spark, folder, documents):
    for find, folds, remainder in ((queries.document_toxicity, 3, 1), (queries.document_languages, 5, 0)):
        for id, row in by_id(find(spark, folder), documents).items():
            assert row.held_out == (zlib.crc32(str(id).encode()) % folds == remainder) and 0 <= row.score <= 1
