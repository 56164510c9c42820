"""Group documents whose SimHash fingerprints differ in a few bits.

1. A fingerprint is the bitwise majority over the hashes of all word shingles of the whole text. Documents with equal
   fingerprints become one node, so exact copies cost nothing further.
2. Two fingerprints that differ in at most `bits` places agree in at least two of `bits` + 2 parts of their bits. Each
   fingerprint is dealt once for every pair of parts, so linked ones always meet, and others rarely do.
3. Where fingerprints meet, a pivot table holds their Hamming distances to fixed reference fingerprints. By the triangle
   inequality, the largest difference of two rows of the table bounds the distance from below: it discards most pairs,
   and the exact distance decides the rest. Tasks return only links that connect something new.
4. The connected components of these links are the result.

Fingerprints that agree in a pair of parts and are too many for one task are cut into blocks, each pair of which is a
task. Nothing is capped, and all steps but the comparison inside a task are joins and grouped aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closequarters.llm.components import connected_components
from closequarters.llm.words import text_or_empty
from closequarters.plans.storage import materialize

SEED = 42
SHINGLE_CHUNK = 65_536
PIVOTS = 12
TASK_ROWS = 5_000
ALL_BITS = 2**64 - 1


def majority(text: bytes, words: int) -> int:
    """The fingerprint of a text: bit i is set if it is set in over half of the shingles' hashes; 0 without words."""
    found = text.lower().split()  # bytes: only ASCII letters and ASCII white space count
    if not found:
        return 0
    joined, length = b" ".join(found), np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(length + 1) - 1
    span = min(words, len(found))
    starts, ends = (ends - length)[: len(found) - span + 1].tolist(), ends[span - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLE_CHUNK):
        places = zip(starts[at : at + SHINGLE_CHUNK], ends[at : at + SHINGLE_CHUNK])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in places], np.dtype("<u8"))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def simhash(text: Column | str, words: int = 3) -> Column:
    """The 64-bit fingerprint of a text, as a signed long; null texts have no words."""

    def fingerprints(texts: pa.Array) -> pa.Array:
        binary = texts.cast(pa.large_binary())
        return pa.array(np.array([majority(value.as_py(), words) for value in binary], np.uint64).view(np.int64))

    return F.arrow_udf(fingerprints, "long")(text_or_empty(text))


def part_masks(bits: int) -> list[int]:
    """Masks of every pair of `bits` + 2 equal parts of a fingerprint, as signed longs."""
    bounds = [64 * i // (bits + 2) for i in range(bits + 3)]
    parts = [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])]
    return [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(parts, 2)]


def pivot_table(prints: np.ndarray) -> np.ndarray:
    """Hamming distances to PIVOTS fixed references (rows) of each fingerprint (columns)."""
    references = np.random.default_rng(13).integers(0, ALL_BITS, PIVOTS, dtype=np.uint64, endpoint=True)
    return np.bitwise_count(references[:, None] ^ prints).astype(np.int8)


def spanning_links(group: np.ndarray, prints: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Pairs of rows of one group at most `bits` apart that join all rows which such pairs connect.

    Rows are sorted by their distance to the first reference, so a row's partners lie next to it. Step k compares every
    row with the k-th one after it, as long as group and first distance allow.
    """
    table = pivot_table(prints)
    order = np.lexsort((table[0], group))
    group, prints, table = group[order], prints[order], table[:, order]
    label, links = np.arange(len(order)), []
    left, step = np.arange(len(order) - 1), 1
    while len(left):
        right = left + step
        near = (group[left] == group[right]) & (table[0, right] - table[0, left] <= bits)
        left, right = left[near], right[near]
        maybe = label[left] != label[right]
        a, b = left[maybe], right[maybe]
        for distances in table[1:]:
            maybe = np.abs(distances[a] - distances[b]) <= bits
            a, b = a[maybe], b[maybe]
        close = np.bitwise_count(prints[a] ^ prints[b]) <= bits
        for i, j in zip(a[close].tolist(), b[close].tolist()):
            low, high = sorted((root(label, i), root(label, j)))
            if low != high:
                label[high] = low
                links.append((int(order[i]), int(order[j])))
        while len(links) and (label != (shorter := label[label])).any():
            label = shorter
        step += 1
        left = left[left < len(order) - step]
    return links


def root(label: np.ndarray, row: int) -> int:
    while label[row] != row:
        row = label[row]
    return row


def meetings(nodes: DataFrame, bits: int) -> DataFrame:
    """task, meeting, node, print: the fingerprints to compare; those of one task and meeting agree in two parts."""
    keys = [F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(mask))) for i, mask in enumerate(part_masks(bits))]
    dealt = nodes.select("node", "print", F.explode(F.array(*keys)).alias("meeting"))
    sizes = materialize(dealt.groupBy("meeting").agg(F.count("*").alias("rows")).where("rows > 1"))
    tasks = (sizes.agg(F.sum("rows")).first()[0] or 0) // TASK_ROWS + 1
    met = dealt.join(sizes, "meeting").withColumn("blocks", F.ceil(2 * F.col("rows") / TASK_ROWS).cast("int"))
    own, other = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"), F.col("other")
    small = met.where("blocks = 1").select(F.pmod("meeting", F.lit(tasks)).cast("string").alias("task"), "meeting", "node", "print")
    large = (
        met.where("blocks > 1").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("own <> other")
        .select(F.concat_ws("/", "meeting", F.least("own", other), F.greatest("own", other)).alias("task"), "meeting", "node", "print")
    )
    return small.unionByName(large)


def close_fingerprints(nodes: DataFrame, bits: int = 3) -> DataFrame:
    """a, b: links between the nodes (node, print) whose fingerprints differ in at most `bits` places.

    They connect all nodes that such pairs connect, but leave out pairs that connect nothing new inside their task.
    """

    def compare(task: pa.Table) -> pa.Table:
        node = task.column("node").to_numpy()
        links = spanning_links(task.column("meeting").to_numpy(), task.column("print").to_numpy().view(np.uint64), bits)
        return pa.table({"a": pa.array([node[i] for i, _ in links], pa.int64()), "b": pa.array([node[j] for _, j in links], pa.int64())})

    return meetings(nodes, bits).groupBy("task").applyInArrow(compare, "a long, b long")


def simhash_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 3, bits: int = 3) -> DataFrame:
    """One row per row of `docs`: id, fingerprint (16 hex digits) and component_id, the smallest id that links lead to.

    Documents are linked if their fingerprints differ in at most `bits` places. Ids are whole numbers. A text with fewer
    words than a shingle is one shingle; texts without words, null ones too, all have the fingerprint 0 and are linked
    with each other. A row without an id is not compared and has no component. Rows that share an id count as one
    document with the links of all of them.
    """
    prints = materialize(docs.select(F.col(id).cast("long").alias("doc"), simhash(text, words).alias("print")))
    nodes = materialize(prints.where("doc is not null").groupBy("print").agg(F.min("doc").alias("node")))
    copies = prints.join(nodes, "print").where("doc <> node").select(F.col("doc").alias("a"), F.col("node").alias("b"))
    groups = connected_components(close_fingerprints(nodes, bits).unionByName(copies)).withColumnRenamed("node", "doc")
    return prints.join(groups, "doc", "left").select(
        F.col("doc").alias(id), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.coalesce("component", "doc").alias("component_id")
    )
