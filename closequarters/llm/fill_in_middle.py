"""Rearrange texts for fill-in-the-middle training: a model sees prefix and suffix first and then writes the middle.

Cuts fall between units (runs of ASCII letters, or any other single character), so no English word is torn. The cut
numbers are known before the text is read, so a text is counted once in blocks of fixed size. A Fenwick tree over the
blocks holds their units and characters; a descent by halving steps finds a cut's block, and only that block is looked
at again for the exact place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closequarters.llm.words import text_or_empty

BLOCK = 4096
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
RESULT = "struct<n: long, form: string, output: string, prefix_chars: long, middle_chars: long>"


def unit_starts(block: str, after_letter: bool) -> np.ndarray:
    """Which characters start a unit; a run of letters that began in the block before does not."""
    codes = np.frombuffer(block.encode("utf-32-le"), np.uint32)
    letter = (codes | 32) - np.uint32(97) < 26
    return ~(letter & np.concatenate(([after_letter], letter[:-1])))


class UnitIndex:
    """Finds the character offset of any unit of a text."""

    def __init__(self, text: str, block: int = BLOCK):
        self.text, self.block = text, block
        self.units, self.chars = [0], [0]
        for start in range(0, len(text), block):
            self.units.append(int(self.starts(start).sum()))
            self.chars.append(min(block, len(text) - start))
        self.total = sum(self.units)
        for tree in (self.units, self.chars):
            for i in range(1, len(tree)):
                if (parent := i + (i & -i)) < len(tree):
                    tree[parent] += tree[i]

    def starts(self, at: int) -> np.ndarray:
        before = self.text[at - 1] if at else " "
        return unit_starts(self.text[at : at + self.block], before.isascii() and before.isalpha())

    def offset(self, units: int) -> int:
        """The length in characters of the first `units` units."""
        if units >= self.total:
            return len(self.text)
        at = chars = 0
        for step in (1 << i for i in reversed(range(len(self.units).bit_length()))):
            if at + step < len(self.units) and self.units[at + step] <= units:
                at += step
                units -= self.units[at]
                chars += self.chars[at]
        return chars + int(np.flatnonzero(self.starts(chars))[units])


def rearrange(text: str, draws: tuple[int, int, int, int], plain_share: int, suffix_first_share: int) -> tuple:
    """The fields of RESULT for one text."""
    index = UnitIndex(text)
    first, second, plain, order = draws
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or plain % 100 >= 100 - plain_share:
        return index.total, "plain", text, None, None
    low, high = sorted((index.offset(first % (index.total + 1)), index.offset(second % (index.total + 1))))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if order % 100 < suffix_first_share:
        return index.total, "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", low, high - low
    return index.total, "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", low, high - low


def fill_in_middle(
    docs: DataFrame, key: str = "doc_id", text: str = "text", out: str = "filled", seed: int = 1, plain_share: int = 10,
    suffix_first_share: int = 20,
) -> DataFrame:
    """`docs` with `out`: n (units), form, output, and the characters of prefix and middle (null in plain form).

    The form is `psm` (prefix, suffix, middle), `spm` (suffix, prefix, middle) for `suffix_first_share` per cent of the
    rearranged texts, or `plain`, the text as it is, for `plain_share` per cent of all. Texts that are null (taken as
    empty), empty, or hold one of the marks stay plain too. Cuts and forms depend only on `seed`, the key and the text, so reruns
    agree; rows with equal keys and texts are treated alike, a null key like an empty one. An existing column `out` is replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]

    def rearranged(texts: pa.Array, *draws: pa.Array) -> pa.Array:
        rows = [
            rearrange(value.as_py(), four, plain_share, suffix_first_share)
            for value, *four in zip(texts, *[column.to_pylist() for column in draws])
        ]
        columns = zip(*rows) if rows else [[]] * 5
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
        names = ["n", "form", "output", "prefix_chars", "middle_chars"]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.withColumn(out, F.arrow_udf(rearranged, RESULT)(text_or_empty(text), *draws))


def restored(output: Column, form: Column) -> Column:
    """The original text, from `output` and `form` alone."""
    after = lambda mark: F.split_part(output, F.lit(mark), F.lit(2))
    before = lambda part, mark: F.split_part(part, F.lit(mark), F.lit(1))
    psm = F.concat(before(after(PREFIX), SUFFIX), after(MIDDLE), before(after(SUFFIX), MIDDLE))
    spm = F.concat(before(after(PREFIX), MIDDLE), after(MIDDLE), before(after(SUFFIX), PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
