"""Words and word-window hashes of a text as array columns, built from SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter alone; `lower` does that by itself for pure ASCII texts."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def split_words(text: Column, separators: str) -> Column:
    """The words between runs of `separators`; an empty array for a text without words."""
    return F.array_remove(F.split(text, separators), "")


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def join_neighbours(left: Column, right: Column, offset: int) -> Column:
    """Element i hashes left[i] with right[i + offset]; the last `offset` elements are padding."""
    shifted = F.slice(right, F.lit(offset + 1), F.greatest(F.size(right) - offset, F.lit(0)))
    return F.zip_with(left, shifted, lambda a, b: F.xxhash64(a, b))


def with_window_hashes(df, hashes: str, length: int, out: str):
    """Add `out`: the hash of every window of `length` consecutive elements of the array column `hashes`.

    Windows are put together from halves, so a window costs about log2(length) hashes. Each step is its own
    projection because it reads the previous array twice. Arrays shorter than `length` give an empty array.
    """
    steps: list[str] = []
    done, span = None, 0
    power, width = hashes, 1
    rest = length
    while rest:
        if rest & 1:
            if done is None:
                done, span = power, width
            else:
                name = f"{out}_part{span + width}"
                df = df.withColumn(name, join_neighbours(F.col(done), F.col(power), span))
                steps.append(name)
                done, span = name, span + width
        rest >>= 1
        if rest:
            name = f"{out}_power{width * 2}"
            df = df.withColumn(name, join_neighbours(F.col(power), F.col(power), width))
            steps.append(name)
            power, width = name, width * 2
    count = F.greatest(F.size(hashes) - (length - 1), F.lit(0))
    return df.withColumn(out, F.slice(F.col(done), F.lit(1), count)).drop(*steps)
