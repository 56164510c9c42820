"""Identify the language of texts: sparse multinomial logistic regression on TF-IDF weighted character n-grams.

The inverse document frequencies come from all training documents. The classifier is fitted on a bounded sample of
them by follow-the-regularised-leader with elastic-net penalties, which leaves most weights at zero, and its scores
are calibrated with a temperature on sample rows that the fit didn't see.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closequarters.llm.sampling import about

FEATURES = 1 << 15
ORDERS = 3
UNKNOWN = "und"


@dataclass(frozen=True)
class Fit:
    """Settings of the fit; `max_rows` bounds the sample of labelled rows."""

    max_rows: int = 6000
    passes: int = 3
    rate: float = 0.5
    smoothing: float = 1.0
    l1: float = 0.02
    l2: float = 0.001


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; `und` and 0 for a text without letters."""
        features = gram_counts(text)
        if features is None:
            return UNKNOWN, 0.0
        at, values = weighted(*features, self.idf)
        scores = softmax((values @ self.weights[at] + self.bias) / self.temperature)
        return self.languages[int(scores.argmax())], float(scores.max())


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
    """Hashed 1- to 3-grams of the lower-cased letters of the whole text, with counts; other runs become one space."""
    if not text:
        return None
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    distinct, place = np.unique(codes, return_inverse=True) if len(codes) < 64 else (None, None)
    if distinct is None:
        present = np.flatnonzero(np.bincount(np.minimum(codes, 0x2FFFF)))
        letter = np.zeros(0x30000, bool)
        letter[[c for c in present.tolist() if chr(c).isalpha()]] = True
        is_letter = letter[np.minimum(codes, 0x2FFFF)]
    else:
        is_letter = np.array([chr(c).isalpha() for c in distinct.tolist()])[place]
    if not is_letter.any():
        return None
    codes = np.where(is_letter, codes, np.uint32(32))
    codes = codes[np.concatenate([[True], is_letter[1:] | is_letter[:-1]])].astype(np.uint64)
    counts, grams = np.zeros(FEATURES, np.int64), codes
    for order in range(ORDERS):
        if order:
            grams = grams[:-1] * np.uint64(0x9E3779B1) + codes[order:]
        mixed = (grams * np.uint64(0xFF51AFD7ED558CCD) + np.uint64(order)) >> np.uint64(49)
        counts += np.bincount(mixed.astype(np.int64), minlength=FEATURES)
        if len(grams) < 2:
            break
    at = np.flatnonzero(counts)
    return at, counts[at]


def weighted(at: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = np.log1p(counts) * idf[at]
    return at, values / max(np.linalg.norm(values), 1e-12)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def inverse_document_frequencies(texts: DataFrame, text: str) -> np.ndarray:
    """log of documents per document that has the n-gram, over all `texts`; one row per task and n-gram is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for value in batch.column(0):
                features = gram_counts(value.as_py())
                if features is not None:
                    found[features[0]] += 1
                    rows += 1
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *at.tolist()], pa.int32()), pa.array([rows, *found[at].tolist()], pa.int64())], ["gram", "n"])

    counts = dict(map(tuple, texts.select(text).mapInArrow(count, "gram int, n long").groupBy("gram").agg(F.sum("n")).collect()))
    rows = counts.pop(-1, 0)
    found = np.zeros(FEATURES)
    found[list(counts)] = list(counts.values())
    return np.log((1 + rows) / (1 + found)) + 1


def fit_language_model(labelled: DataFrame, id: str = "doc_id", text: str = "text", language: str = "lang", settings: Fit = Fit()) -> LanguageModel:
    """Fit on `labelled`; rows without a language or without letters teach nothing."""
    labelled = labelled.where(F.col(language).isNotNull())
    idf = inverse_document_frequencies(labelled, text)
    rows = about(labelled.select(id, text, language), id, settings.max_rows).orderBy(F.xxhash64(F.lit("order"), id)).collect()
    examples = [(weighted(*f, idf), r[language]) for r in rows if (f := gram_counts(r[text])) is not None]
    languages = sorted({name for _, name in examples}) or [UNKNOWN]
    index = {name: i for i, name in enumerate(languages)}
    kept = [x for i, x in enumerate(examples) if i % 5]
    tuning = examples[::5]

    gradient_sum = np.zeros((FEATURES + 1, len(languages)))
    square_sum = np.zeros_like(gradient_sum)

    def weights_at(at: np.ndarray) -> np.ndarray:
        z, n = gradient_sum[at], square_sum[at]
        penalty = np.where(at == FEATURES, 0.0, settings.l1)[:, None]
        return np.where(np.abs(z) <= penalty, 0.0, -(z - np.sign(z) * penalty) / ((settings.smoothing + np.sqrt(n)) / settings.rate + settings.l2))

    for _ in range(settings.passes):
        for (at, values), name in kept:
            at, values = np.append(at, FEATURES), np.append(values, 1.0)
            weights = weights_at(at)
            error = softmax(values @ weights)
            error[index[name]] -= 1
            gradient = values[:, None] * error
            n = square_sum[at]
            gradient_sum[at] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / settings.rate * weights
            square_sum[at] = n + gradient**2
    weights = weights_at(np.arange(FEATURES + 1))
    scores = np.array([values @ weights[at] + weights[-1] for (at, values), _ in tuning]).reshape(len(tuning), len(languages))
    truth = np.array([index[name] for _, name in tuning], np.int64)
    loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean() if len(truth) else abs(t - 1)
    temperature = min(np.geomspace(0.05, 20, 60), key=loss)
    return LanguageModel(languages, idf.astype(np.float32), weights[:-1].astype(np.float32), weights[-1], float(temperature))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """`docs` with lang_pred and score (0 to 1), replacing columns of these names."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = LanguageModel(**shared.value)
        for batch in batches:
            found = [model.predict(value.as_py()) for value in batch]
            yield pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.string()), pa.array([y for _, y in found], pa.float64())], ["lang_pred", "score"])

    predict.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    predicted = docs.withColumn("_l_found", F.arrow_udf(predict, "lang_pred string, score double")(F.col(text)))
    return predicted.withColumn("lang_pred", F.col("_l_found.lang_pred")).withColumn("score", F.col("_l_found.score")).drop("_l_found")
