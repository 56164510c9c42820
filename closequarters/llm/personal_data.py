"""Find personal data: emails, IP addresses, card and phone numbers.

Strict patterns find the plain cases. A skip-chain conditional random field then adds mentions that the patterns miss,
such as a phone number repeated without its country code: every number or address in the text is a node, neighbouring
nodes share a potential, and so do nodes that repeat or resemble each other, however far apart. Loopy message passing
carries the labels of the plain cases over these links, which makes the labels of one document consistent.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closequarters.llm.sampling import about

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match never starts inside a run of digits: an earlier start in the run would have matched too.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER = re.compile(r"\+?\(?[0-9](?:[\x20().-]{0,2}[0-9])*+")
ADDRESS = re.compile(r"\S++")
LEAST_DIGITS = 7
NEAR = 40
SWEEPS = 8

Span = tuple[int, int, int]  # start, end, place in KINDS


@dataclass(frozen=True)
class Fit:
    """Settings of the fit; `max_rows` bounds the sample of documents."""

    max_rows: int = 6_000
    steps: int = 300
    certainty: float = 0.9


def digits(text: str) -> str:
    return re.sub(r"[^0-9]+", "", text)


def passes_luhn(number: str) -> bool:
    doubled = [int(d) * 2 for d in number[-2::-2]]
    return (sum(map(int, number[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local part, @ and dotted domain; found from the @, so long runs of letters cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            end = match.end()
            yield start, end
        # Characters before a failed @ can't belong to a later address either.
        at = text.find("@", max(at + 1, end))


def plain_spans(text: str) -> list[Span]:
    """All matches of the strict patterns, by start, then kind."""
    found = [(a, b, 0) for a, b in emails(text)] if "@" in text else []
    found += [(*m.span(), 1) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(number := digits(m[0])) <= 19 and passes_luhn(number):
            found.append((*m.span(), 2))
    if "+" in text:
        found += [(*m.span(), 3) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


@dataclass
class Nodes:
    """Candidates of one text: spans, features, observed labels (0: none known), and pairs of linked nodes."""

    spans: list[tuple[int, int]]
    features: np.ndarray
    observed: np.ndarray
    chain: list[tuple[int, int]]
    skip: list[tuple[int, int]]


def nodes_of(text: str, plain: list[Span]) -> Nodes:
    spans = {(a, b): kind + 1 for a, b, kind in plain}
    taken = sorted((a, b) for a, b, _ in plain)
    starts = np.array([a for a, _ in taken], np.int64)
    ends = np.maximum.accumulate(np.array([b for _, b in taken], np.int64)) if taken else starts

    def free(a: int, b: int) -> bool:
        before = np.searchsorted(starts, b) - 1
        return before < 0 or ends[before] <= a

    for m in NUMBER.finditer(text):
        if m.end() - m.start() >= LEAST_DIGITS and len(digits(m[0])) >= LEAST_DIGITS and free(*m.span()):
            spans[m.span()] = 0
    if "@" in text:
        for m in ADDRESS.finditer(text):
            if "@" in m[0] and free(*m.span()):
                spans.setdefault(m.span(), 0)
    ordered = sorted(spans)
    features = np.array([shape(text, a, b) for a, b in ordered], float).reshape(len(ordered), WIDTH)
    chain = [(i, i + 1) for i in range(len(ordered) - 1) if ordered[i + 1][0] - ordered[i][1] <= NEAR]
    # Each repetition is linked with the one before it, so a value mentioned n times costs n links.
    last: dict[str, int] = {}
    skip = []
    for i, (a, b) in enumerate(ordered):
        value = text[a:b]
        number = digits(value)
        keys = {value.strip(".,;:!?()<>").lower()} if "@" in value else {number, number[-10:]} if len(number) >= LEAST_DIGITS else set()
        skip += sorted({(last[k], i) for k in keys if k in last})
        last.update(dict.fromkeys(keys, i))
    return Nodes(ordered, features, np.array([spans[s] for s in ordered], np.int64), chain, skip)


WIDTH = 15


def shape(text: str, a: int, b: int) -> list[float]:
    value, number = text[a:b], digits(text[a:b])
    n = len(number)
    inside = (a > 0 and (text[a - 1].isalnum() or text[a - 1] in "=_\"'/")) or (b < len(text) and (text[b].isalnum() or text[b] in "_/"))
    return [
        1.0, "@" in value, n < 9, n in (9, 10), n == 11, 12 <= n <= 15, n == 16, n > 16, value.startswith("+"), "(" in value,
        value.count(".") == 3, value.isdigit(), " " in value, 12 <= n <= 19 and passes_luhn(number), inside,
    ]


@dataclass(frozen=True)
class Field:
    """Log potentials: features to labels, neighbour to neighbour, and agreement of similar mentions."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def label(self, nodes: Nodes, certainty: float) -> np.ndarray:
        """Each node's label, 0 if no other one is certain enough, by loopy belief propagation."""
        scores = nodes.features @ self.unary
        known = np.flatnonzero(nodes.observed)
        scores[known] = -30.0
        scores[known, nodes.observed[known]] = 0.0
        edges = [(i, j, self.chain) for i, j in nodes.chain] + [(i, j, self.skip) for i, j in nodes.skip]
        edges += [(j, i, potential.T) for i, j, potential in edges]
        source, target = (np.array([e[k] for e in edges], np.int64) for k in (0, 1))
        potentials = np.array([e[2] for e in edges]).reshape(len(edges), len(KINDS) + 1, len(KINDS) + 1)
        back = (np.arange(len(edges)) + len(edges) // 2) % max(1, len(edges))
        messages = np.zeros((len(edges), len(KINDS) + 1))
        for _ in range(SWEEPS if len(edges) else 0):
            beliefs = scores.copy()
            np.add.at(beliefs, target, messages)
            sent = (beliefs[source] - messages[back])[:, :, None] + potentials
            top = sent.max(axis=1)
            new = top + np.log(np.exp(sent - top[:, None, :]).sum(axis=1))
            messages = 0.5 * messages + 0.5 * (new - new.max(axis=1, keepdims=True))
        np.add.at(scores, target, messages)
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        best = chances.argmax(axis=1)
        return np.where(chances.max(axis=1) >= certainty, best, 0)


def fit_field(docs: DataFrame, id: str = "doc_id", text: str = "text", settings: Fit = Fit()) -> Field:
    """Learn the potentials piece by piece from the plain cases in a bounded sample of `docs` that hold a digit or @."""
    rows = about(docs.where(F.col(text).rlike("[0-9@]")), id, settings.max_rows).select(id, text).orderBy(F.xxhash64(F.lit("order"), id))
    labels = len(KINDS) + 1
    features, truth = [np.zeros((0, WIDTH))], [np.zeros(0, np.int64)]
    chain, same = np.ones((labels, labels)), np.ones((labels, labels)) + np.eye(labels)
    for row in rows.toLocalIterator():
        nodes = nodes_of(row[text], plain_spans(row[text]))
        features.append(nodes.features)
        truth.append(nodes.observed)
        for pairs, counts in ((nodes.chain, chain), (nodes.skip, same)):
            for i, j in pairs:
                counts[nodes.observed[i], nodes.observed[j]] += 1
                counts[nodes.observed[j], nodes.observed[i]] += 1
    x, y = np.concatenate(features), np.concatenate(truth)
    weights, squares = np.zeros((WIDTH, labels)), np.full((WIDTH, labels), 1e-8)
    for _ in range(settings.steps if len(y) else 0):
        scores = x @ weights
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        chances[np.arange(len(y)), y] -= 1
        gradient = x.T @ chances / len(y) + 1e-3 * weights
        squares += gradient**2
        weights -= 0.3 * gradient / np.sqrt(squares)
    share = lambda counts: np.log(counts * counts.sum() / counts.sum(0) / counts.sum(1)[:, None])
    # A missed mention carries no label in the sample, so disagreement with "none" says nothing about similar mentions.
    agreement = share(same)
    agreement[0, :] = agreement[:, 0] = 0.0
    agreement[np.arange(1, labels), np.arange(1, labels)] = np.maximum(agreement.diagonal()[1:], 3.0) + 3.0
    return Field(weights, np.clip(share(chain), -1, 1), agreement)


def find_spans(text: str, field: Field, certainty: float) -> tuple[list[Span], list[Span]]:
    """The plain spans, and all spans with the field's additions, which never overlap plain ones."""
    plain = plain_spans(text)
    if not plain:
        return plain, plain  # Nothing to carry over.
    nodes = nodes_of(text, plain)
    if not nodes.skip or nodes.observed.all():
        return plain, plain
    labels = field.label(nodes, certainty)
    linked = {i for pair in nodes.skip for i in pair}
    added = [(*nodes.spans[i], int(labels[i]) - 1) for i in linked if labels[i] and not nodes.observed[i]]
    return plain, sorted(plain + added, key=lambda s: (s[0], s[2]))


def find_personal_data(docs: DataFrame, field: Field, text: str = "text", settings: Fit = Fit()) -> DataFrame:
    """`docs` with `plain_spans` and `all_spans`: arrays of kind, start and end (exclusive), in code points of the
    whole text, by start, then kind. A null text has none. Existing columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(field))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    kind = pa.struct([("plain", pa.list_(span)), ("all", pa.list_(span))])
    named = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for a, b, k in spans]

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        field = Field(**shared.value)
        for batch in batches:
            found = [find_spans(value.as_py() or "", field, settings.certainty) for value in batch]
            yield pa.array([{"plain": named(plain), "all": named(every)} for plain, every in found], kind)

    find.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    spans = "array<struct<kind:string,start:long,end:long>>"
    found = docs.withColumn("_p_found", F.arrow_udf(find, f"struct<plain:{spans},all:{spans}>")(F.col(text)))
    return found.withColumn("plain_spans", F.col("_p_found.plain")).withColumn("all_spans", F.col("_p_found.all")).drop("_p_found")
