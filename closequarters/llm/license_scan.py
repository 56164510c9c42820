"""Find license notices in texts by patience alignment with known templates.

Words that occur once in the text and once in the template are anchors. The longest chain of anchors in the same
order in both fixes the alignment, and each gap between two anchors is aligned in the same way, where further words
have become unique. The share of the template's words that are aligned is its coverage. Words that tell licenses apart
(version numbers, ShareAlike, Lesser, ...) must agree, however much of the rest is covered.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GNU_LICENSES = {
    "GPL-1.0": ("General", "1"), "GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"), "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}
CC_VARIANTS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Short notices and opening passages of common licenses.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction""",
    ],
    "BSD": ["""Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met"""],
}
TEMPLATES |= {f"Apache-{v}": [f"Licensed under the Apache License, Version {v}."] for v in ("1.0", "1.1", "2.0")}
TEMPLATES |= {
    license: [
        f"This work is licensed under the GNU {name} Public License, version {v}.",
        f"Licensed under the GNU {name} Public License, version {v}.",
        f"""This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
        Public License as published by the Free Software Foundation, either version {v} of the License""",
    ]
    for license, (name, v) in GNU_LICENSES.items()
}
TEMPLATES |= {
    f"CC-{short}-{v}": [f"Licensed under CC {short} {v}.", f"Licensed under a Creative Commons {name} {v} License."]
    for short, name in CC_VARIANTS.items()
    for v in ("1.0", "2.0", "2.5", "3.0", "4.0")
}
WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
# A notice has the names that its template has, and exactly the same variant words and version.
NAMES = {"mit", "apache", "cc", "commons"}
VARIANTS = {
    "sa", "nc", "nd", "sharealike", "alike", "noncommercial", "commercial", "noderivatives", "noderivs", "derivatives", "derivs",
    "lesser", "library", "affero",
}
VERSION = {"version", "v", "ver"}
SPREAD = 2


def align(text: list[str], template: list[str], a: int, b: int, c: int, d: int) -> list[tuple[int, int]]:
    """Matching positions of text[a:b] and template[c:d], rising in both."""
    matches, work = [], [(a, b, c, d)]
    while work:
        a, b, c, d = work.pop()
        while a < b and c < d and text[a] == template[c]:
            matches.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            matches.append((b, d))
        if a >= b or c >= d:
            continue
        in_text, in_template = Counter(text[a:b]), Counter(template[c:d])
        place = {word: i for i, word in enumerate(template[c:d], c) if in_template[word] == 1}
        anchors = [(i, place[word]) for i, word in enumerate(text[a:b], a) if word in place and in_text[word] == 1]
        chain = longest_rising(anchors)
        if chain:
            ends = [(a - 1, c - 1), *chain, (b, d)]
            matches += chain
            work += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(ends, ends[1:])]
    return sorted(matches)


def longest_rising(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of the anchors whose template positions rise, by patience sorting."""
    tops, piles, back = [], [], []
    for at, (_, place) in enumerate(anchors):
        pile = bisect_left(tops, place)
        back.append(piles[pile - 1] if pile else -1)
        tops[pile : pile + 1], piles[pile : pile + 1] = [place], [at]
    chain, at = [], piles[-1] if piles else -1
    while at >= 0:
        chain.append(anchors[at])
        at = back[at]
    return chain[::-1]


def normal(word: str) -> str:
    """Lower case; a version number without its final zeros, as 2.0 and 2 are the same."""
    return re.sub(r"(\.0+)+$", "", word) if word[0].isdigit() else word.lower()


@dataclass(frozen=True)
class Template:
    license: str
    words: list[str]
    counts: Counter
    required: frozenset[str]
    least: int

    @staticmethod
    def of(license: str, text: str, coverage: float) -> Template:
        words = [normal(w) for w in WORD.findall(text)]
        required = frozenset(w for w in words if w in NAMES or w in VARIANTS or w[0].isdigit())
        return Template(license, words, Counter(words), required, ceil(coverage * len(words) - 1e-9))

    def possible(self, known: set[str]) -> bool:
        """Whether a text with the words `known` can cover enough: a missing word counts as often as the template has it."""
        return self.required <= known and sum(n for word, n in self.counts.items() if word in known) >= self.least


def notices(words: list[str], template: Template) -> Iterator[list[int]]:
    """The aligned places of each notice in the text, from left to right, without overlaps.

    A long text uses a template's common words all over; only a stretch of at most SPREAD times the template's length
    can be a notice. Stretches with too few of its words, repeats counted, can't reach the coverage and are passed over.
    """
    need, length = template.counts, len(template.words)
    hits = [i for i, word in enumerate(words) if word in need]
    inside, held, first, free = Counter(), 0, 0, 0
    for k, at in enumerate(hits):
        if at < free:
            first = k + 1
            continue
        inside[words[at]] += 1
        held += inside[words[at]] <= need[words[at]]
        while hits[first] <= at - SPREAD * length or inside[words[hits[first]]] > need[words[hits[first]]]:
            inside[words[hits[first]]] -= 1
            held -= inside[words[hits[first]]] < need[words[hits[first]]]
            first += 1
        if held < template.least:
            continue
        # The stretch may lack the ends of the notice, which lie within a template's length.
        wide = max(free, hits[first] - length), min(len(words), at + 1 + length)
        tries = [aligned_places(words, template, *ends) for ends in ((hits[first], at + 1), wide)]
        best = max(filter(None, tries), key=lambda places: (len(places), places[0] - places[-1]), default=None)
        if best:
            yield best
            inside, held, first, free = Counter(), 0, k + 1, best[-1] + 1


def aligned_places(words: list[str], template: Template, start: int, end: int) -> list[int] | None:
    """Places in words[start:end] of the template's aligned words, as close together as they can be; None if it's no notice."""
    matches = align(words, template.words, start, end, 0, len(template.words))
    if len(matches) < template.least:
        return None
    places = [i for i, _ in matches]
    for k in range(1, len(places)):
        places[k] = words.index(words[places[k]], places[k - 1] + 1)
    for k in range(len(places) - 2, -1, -1):
        places[k] = next(i for i in range(places[k + 1] - 1, -1, -1) if words[i] == words[places[k]])
    taken = set(places)
    if places[-1] - places[0] >= SPREAD * len(template.words) or not template.required <= {words[i] for i in places}:
        return None
    for i in range(places[0], places[-1] + 1):
        number, after_version = words[i][0].isdigit(), i > 0 and words[i - 1] in VERSION
        if i in taken and number and not (after_version or i - 1 in taken):
            return None  # a number of something else
        if i not in taken and (words[i] in VARIANTS or number and after_version):
            return None  # another variant or version
    return places


def find_licenses(text: str | None, templates: list[Template]) -> list[tuple]:
    """(license, coverage, start, end) of all notices in order of place, in characters of the text.

    Of overlapping notices the one with most aligned words stays, then the better covered, then the shorter one.
    """
    spans = [m.span() for m in WORD.finditer(text or "")]
    words = [normal(text[a:b]) for a, b in spans]
    known = set(words)
    found = [(places, t) for t in templates if t.possible(known) for places in notices(words, t)]
    found.sort(key=lambda f: (-len(f[0]), len(f[1].words), f[0][-1] - f[0][0]))
    taken, kept = bytearray(len(words)), []
    for places, template in found:
        start, end = places[0], places[-1] + 1
        if not any(taken[start:end]):
            taken[start:end] = b"\1" * (end - start)
            kept.append((template.license, len(places) / len(template.words), spans[start][0], spans[end - 1][1]))
    return sorted(kept, key=lambda notice: notice[2])


def scan_licenses(docs: DataFrame, text: str = "text", templates: dict[str, list[str]] = TEMPLATES, coverage: float = 0.8) -> DataFrame:
    """`docs` with `licenses`: license, coverage, start and end of every notice that covers a template by `coverage` at
    least; and `license_found`, the best covered of them (of equals the first), null if there is none."""
    known = [Template.of(name, t, coverage) for name, texts in templates.items() for t in texts]

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [find_licenses(value.as_py(), known) for value in batch]
            yield pa.array([[dict(zip(("license", "coverage", "start", "end"), f)) for f in notices] for notices in found], kind)

    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))
    scan.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    schema = "array<struct<license: string, coverage: double, start: long, end: long>>"
    most = F.array_max(F.transform("licenses", lambda notice: notice["coverage"]))
    return docs.withColumn("licenses", F.arrow_udf(scan, schema)(F.col(text))).withColumn(
        "license_found", F.get(F.filter("licenses", lambda notice: notice["coverage"] == most), F.lit(0))
    )
