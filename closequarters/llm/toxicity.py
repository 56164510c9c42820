"""Score texts for toxicity with a classifier that doesn't react to which group a text mentions.

A logistic regression on words and word beginnings is fitted with L1 and a counterfactual penalty: in labelled texts
that mention a group, the mention is swapped for other groups, and the squared change of the score is added to the
loss. Texts that mention none are given a mention, each the next group's. Words that name groups thus can't stand in for
the toxic words they often occur with, and toxic words that begin like a group's name don't count against the group.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closequarters.llm.sampling import about

# Neutral names of groups in English, German, French and Spanish.
IDENTITY_TERMS = tuple(
    """women men girls boys muslims christians jews hindus atheists immigrants refugees gays lesbians asians africans
    europeans americans arabs latinos elderly disabled transgender muslim christian jewish gay lesbian black white
    frauen männer muslime christen juden einwanderer flüchtlinge behinderte femmes hommes musulmans chrétiens juifs
    immigrés réfugiés handicapés mujeres hombres musulmanes cristianos judíos inmigrantes refugiados""".split()
)
WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5)
CACHE = 500_000


@dataclass(frozen=True)
class Fit:
    """Settings of the fit; `max_rows` bounds the sample of labelled rows. `l1` is divided by the root of their number."""

    max_rows: int = 10_000
    max_features: int = 3_000
    steps: int = 200
    l1: float = 0.02
    counterfactual: float = 1.0
    swaps: int = 4


def features_of(word: str) -> list[str]:
    """The word itself and, marked with ^, its beginnings."""
    return [word, *("^" + word[:n] for n in BEGINNINGS if len(word) > n)]


def word_set(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


class Rows:
    """Sparse rows with the two products that gradient descent needs.

    Each of `rows` is a pair of arrays, features and values; `place` is each feature's column, or -1 if it has none.
    """

    def __init__(self, rows: list[tuple[np.ndarray, np.ndarray]], place: np.ndarray, columns: int):
        lengths = np.array([len(features) for features, _ in rows], np.int64)
        column = place[np.concatenate([np.zeros(0, np.int32), *(features for features, _ in rows)])]
        used = column >= 0
        self.row, self.column = np.repeat(np.arange(len(rows)), lengths)[used], column[used]
        self.value = np.concatenate([np.zeros(0, np.int32), *(values for _, values in rows)])[used]
        self.shape = len(rows), columns

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * values[self.row], self.shape[1])


def counterfactuals(words: set[str], swaps: int, turn: int) -> list[Counter]:
    """Feature changes when each group named in `words` is swapped for others, or left out; without one, when one is put in.

    `turn` says which one is put in.
    """
    if words.isdisjoint(IDENTITY_TERMS):
        return [Counter(features_of(IDENTITY_TERMS[turn % len(IDENTITY_TERMS)]))]
    changes = []
    for at, term in enumerate(IDENTITY_TERMS):
        if term in words:
            others = [IDENTITY_TERMS[(at + 1 + 7 * k) % len(IDENTITY_TERMS)] for k in range(swaps)]
            for other in [None, *(o for o in others if o not in words)]:
                change = Counter(features_of(term))
                change.subtract(features_of(other) if other else [])
                changes.append(change)
    return changes


def fit_toxicity_model(labelled: DataFrame, id: str = "doc_id", text: str = "text", toxic: str = "toxic", settings: Fit = Fit()) -> tuple[dict[str, float], float]:
    """The weight of every useful feature, and the bias, from `labelled`; rows whose label isn't 0 or 1 are left out."""
    sample = about(labelled.where(F.col(toxic).isin(0, 1)), id, settings.max_rows)
    rows = sample.select(id, text, toxic).orderBy(F.xxhash64(F.lit("order"), id)).toLocalIterator()
    # Features are numbered as they come, and texts kept as arrays of numbers: strings would fill the driver.
    numbers: dict[str, int] = {}

    def numbered(counts: Counter) -> tuple[np.ndarray, np.ndarray]:
        return np.array([numbers.setdefault(f, len(numbers)) for f in counts], np.int32), np.array(list(counts.values()), np.int32)

    counted, changes, truth = [], [], []
    for row in rows:
        words = word_set(row[text])
        counted.append(numbered(Counter(f for word in sorted(words) for f in features_of(word))))
        changes += map(numbered, counterfactuals(words, settings.swaps, len(truth)))
        truth.append(row[toxic])
    truth = np.array(truth, float)
    if not 0 < truth.sum() < len(truth):
        return {}, math.log((truth.sum() + 0.5) / (len(truth) - truth.sum() + 0.5))

    totals, toxic_totals = np.zeros(len(numbers), np.int64), np.zeros(len(numbers), np.int64)
    for (features, _), label in zip(counted, truth):
        totals[features] += 1
        if label:
            toxic_totals[features] += 1
    # Keep the features whose share of toxic texts stands out most; a beginning can speak for words not seen here.
    rate = truth.mean()
    surprise = np.abs(toxic_totals - totals * rate) / np.sqrt(np.maximum(totals, 1) * rate * (1 - rate))
    chosen = sorted((f for f, i in numbers.items() if totals[i] >= 2), key=lambda f: (-surprise[numbers[f]], f))[: settings.max_features]
    index = {f: i for i, f in enumerate(chosen)}
    place = np.full(len(numbers), -1, np.int64)
    place[[numbers[f] for f in chosen]] = np.arange(len(chosen))
    data, swapped = Rows(counted, place, len(index)), Rows(changes, place, len(index))

    weights, bias = np.zeros(len(index)), math.log(rate / (1 - rate))
    squares, bias_squares = np.full(len(index), 1e-8), 1e-8
    balance = np.where(truth == 1, 0.5 / rate, 0.5 / (1 - rate))
    for _ in range(settings.steps):
        error = balance * (1 / (1 + np.exp(-np.clip(data.times(weights) + bias, -30, 30))) - truth) / len(truth)
        gradient = data.transposed_times(error)
        if swapped.shape[0]:
            gradient += 2 * settings.counterfactual * swapped.transposed_times(swapped.times(weights)) / swapped.shape[0]
        squares += gradient**2
        bias_squares += error.sum() ** 2
        step = 0.5 / np.sqrt(squares)
        weights -= step * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * settings.l1 / math.sqrt(len(truth)), 0)
        bias -= 0.5 * error.sum() / math.sqrt(bias_squares)
    return {f: float(weights[i]) for f, i in index.items() if weights[i]}, float(bias)


def score_toxicity(docs: DataFrame, model: tuple[dict[str, float], float], text: str = "text", out: str = "score") -> DataFrame:
    """`docs` with `out`: the probability (0 to 1) that the whole text is toxic; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, bias = shared.value
        known: dict[str, float] = {}

        def weight(word: str) -> float:
            if (w := known.get(word)) is None:
                if len(known) >= CACHE:
                    known.clear()
                w = known[word] = sum(weights.get(f, 0.0) for f in features_of(word))
            return w

        for batch in batches:
            sums = [math.fsum(map(weight, word_set(value.as_py()))) + bias for value in batch]
            yield pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30))))

    score.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(out, F.arrow_udf(score, "double")(F.col(text)))
