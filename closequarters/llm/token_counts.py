"""Count the tokens of texts with a byte-level BPE tokenizer, mostly by looking up pre-tokens.

A text's tokens are those of its pre-tokens (words with their leading space, numbers, punctuation), which follow
Zipf's law. The token counts of those frequent in a small sample are broadcast as a table of bounded size. Every worker
looks pre-tokens up there, then in a cache that it keeps from task to task, and runs the tokenizer for the rest. So texts
are read once and nothing is shuffled; the sample decides how soon the workers are fast, never a count.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT = 50_000
SAMPLE_TEXTS, SAMPLE_LENGTH = 2_000, 20_000
WORKER_CACHE = 400_000
# How byte-level BPE tokenizers cut a text into pre-tokens.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Outside these blocks, regex engines may disagree on what is a letter, number or space: the tokenizer itself decides.
FAMILIAR = r"[\x00-\x1B\x20-\x84\x86-ɀЀ-ҁ‐-‧ぁ-ゖ一-龥]*+"


def load(definition: str):
    """The tokenizer and its special strings, which count as one token each wherever they stand in a text."""
    from tokenizers import Tokenizer

    settings = json.loads(definition)
    if settings["pre_tokenizer"] != {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True} or settings["normalizer"]:
        raise ValueError("only byte-level BPE tokenizers without normalisation can be counted by pre-token")
    return Tokenizer.from_str(definition), [token["content"] for token in settings["added_tokens"]]


def frequent_pre_tokens(texts: DataFrame, text: str) -> list[str]:
    """The most frequent pre-tokens of a bounded sample: the first SAMPLE_TEXTS of at most SAMPLE_LENGTH characters."""
    find, seen = regex.compile(PRE_TOKENS).findall, Counter()
    for row in texts.select(F.col(text).alias("text")).where(F.length("text") <= SAMPLE_LENGTH).take(SAMPLE_TEXTS):
        seen.update(find(row.text))
    return [token for token, n in seen.most_common(FREQUENT) if n > 1 and len(token) < 100]


def token_counter(definition: str, frequent: dict[str, int]) -> Callable[[str], int]:
    tokenizer, special = load(definition)
    find, familiar, cache = regex.compile(PRE_TOKENS).findall, regex.compile(FAMILIAR), {}
    cut = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def length(token: str) -> int:
        n = cache.get(token)
        if n is None:
            n = len(tokenizer.encode(token, add_special_tokens=False).ids)
            if len(cache) >= WORKER_CACHE:
                cache.clear()
            if len(token) < 100:
                cache[token] = n
        return n

    def count(text: str) -> int:
        if not familiar.fullmatch(text):
            return len(tokenizer.encode(text, add_special_tokens=False).ids)
        parts = cut.split(text) if cut and any(s in text for s in special) else [text]
        known, total = frequent.get, len(parts) - 1
        for part in parts:
            for token in find(part):
                n = known(token)
                total += n if n is not None else length(token)
        return total

    return count


COUNTERS: dict[str, Callable[[str], int]] = {}  # by tokenizer definition, for all tasks of this worker


def worker_counter(definition: str, frequent: dict[str, int]) -> Callable[[str], int]:
    if definition not in COUNTERS:
        COUNTERS.clear()
        COUNTERS[definition] = token_counter(definition, frequent)
    return COUNTERS[definition]


def count_tokens(docs: DataFrame, definition: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """`docs` with `out`, the tokens of the whole text, without added special tokens; a null text has none.

    `definition` is the tokenizer's JSON. An existing column `out` is replaced.
    """
    tokenizer, _ = load(definition)
    frequent = {t: len(tokenizer.encode(t, add_special_tokens=False).ids) for t in frequent_pre_tokens(docs, text)}
    shared = docs.sparkSession.sparkContext.broadcast((definition, frequent))

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = worker_counter(*shared.value)
        for batch in batches:
            yield pa.array([tokens(value.as_py() or "") for value in batch], pa.int64())

    count.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(out, F.arrow_udf(count, "long")(F.col(text)))
