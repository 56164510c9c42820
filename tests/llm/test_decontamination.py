"""Benchmark passages in documents, against a plain version. All texts are made up for the tests."""

import random
import re

from closequarters.llm.decontamination import find_contamination


def expected(text, items):
    """n_words, n_hit and the items found, by looking at every window."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    found, hit, have = split(text), set(), set()
    for item, item_text in items:
        wanted = split(item_text)
        length = min(13, len(wanted))
        windows = {tuple(wanted[i : i + length]) for i in range(len(wanted) - length + 1)} if length else set()
        starts = [i for i in range(len(found) - length + 1) if tuple(found[i : i + length]) in windows] if windows else []
        hit |= {i + k for i in starts for k in range(length)}
        have |= {item} if starts else set()
    return len(found), len(hit), sorted(have)


def test_windows_of_all_lengths(spark):
    """Few different words, so that short and long windows meet often, in places that overlap."""
    rng = random.Random(8)
    words = lambda n, of=4: " ".join(rng.choices(["ab", "Cd", "É", "7"][:of], k=n))
    items = [(str(n), words(n)) for n in (4, 5, 7, 12, 13, 14, 30)] + [("x", None), ("y", "?"), ("zeros", "0 " * 60), ("eleven", "0 " * 11)]
    texts = [words(n) for n in (0, 3, 12, 13, 40, 200)] + [words(900, 2) for _ in range(10)]
    texts += [f"{words(5)} {items[6][1]}, {words(4)}", "0 " * 500, f"1 {'0 ' * 12} 1 {'0 ' * 10} 1 {'0 ' * 13}", None, " ... ", texts[4]]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "no long, text string, start int")
    got = find_contamination(docs, spark.createDataFrame(items, "item_id string, text string"), ["no", "start"])
    rows = {r.no: r for r in got.collect()}
    assert {i: (r.n_words, r.n_hit, r["items"]) for i, r in rows.items()} == {i: expected(t, items) for i, t in enumerate(texts)}
    assert all(r.start == 5 and sum(s.to - s["from"] for s in r.spans) == r.n_hit for r in rows.values())


def test_long_documents_that_quote_long_items(spark):
    """Once as a quotation, once as a single word repeated on both sides."""
    rng = random.Random(9)
    item = [f"q{rng.randrange(10**6)}" for _ in range(5000)]
    filler = [f"f{rng.randrange(10**6)}" for _ in range(500_000)]
    rows = [(0, " ".join(filler[:250_000] + item + filler[250_000:])), (1, "0 " * 300_000), (2, " ".join(filler))]
    items = spark.createDataFrame([("a", " ".join(item)), ("b", "0 " * 5000)], "item_id string, text string")
    got = find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), items, ["doc_id"]).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got) == [
        (0, 505_000, 5000, ["a"]), (1, 300_000, 300_000, ["b"]), (2, 500_000, 0, []),
    ]
