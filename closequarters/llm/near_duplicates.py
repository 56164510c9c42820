"""Group documents whose sets of word n-grams (shingles) have a Jaccard similarity above a threshold.

1. Documents with equal sets become one node, so copies cost nothing further.
2. MinHash bands bring together nodes that may be similar. A pair at the threshold shares no band with probability
   `MISS` at most (one in a billion); more similar pairs are missed even less often.
3. The components of that candidate graph are compared with signature trees (`signature_tree`) on their exact sets.
   Small components share a task; a component that is too large for one is cut into blocks, and each pair of blocks
   is a task. Tasks return only links that connect something new, never all pairs of a group.
4. The components of these links are the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closequarters.llm.components import connected_components
from closequarters.llm.signature_tree import spanning_links
from closequarters.llm.words import WHITE_SPACE, lower_ascii, split_words, text_or_empty, with_window_hashes, word_hashes
from closequarters.plans.storage import materialize

MISS = 1e-9
BAND_ROWS = 5
TASK_ELEMENTS = 1_000_000


def with_shingles(df: DataFrame, text: str, words: int) -> DataFrame:
    """Replace `text` by `_n_set`: the sorted distinct hashes of all runs of `words` words.

    A shorter text is one shingle as a whole; one without words has an empty set.
    """
    df = df.withColumn("_n_words", word_hashes(split_words(lower_ascii(text_or_empty(text)), WHITE_SPACE))).drop(text)
    df = with_window_hashes(df, "_n_words", words, "_n_set")
    whole = F.when(F.size("_n_words") > 0, F.array(F.xxhash64("_n_words"))).otherwise(F.array().cast("array<long>"))
    shingles = F.when(F.size("_n_words") < words, whole).otherwise(F.array_distinct("_n_set"))
    return df.withColumn("_n_set", F.sort_array(shingles)).drop("_n_words")


def band_keys(sets: DataFrame, threshold: float) -> DataFrame:
    """doc, n, digest_a, digest_b, bands: one MinHash key per band for each non-empty set."""
    bands = math.ceil(math.log(MISS) / math.log(1 - threshold**BAND_ROWS))
    random = np.random.default_rng(20)
    factors = random.integers(0, 2**63, bands * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    mixers = random.integers(0, 2**63, (bands, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("_n_set")
            values, ends = lists.values.to_numpy(zero_copy_only=False).view(np.uint64), lists.offsets.to_numpy()
            out = np.zeros((len(batch), bands), np.uint64)
            for row in range(len(batch)):
                least = np.full(len(factors), 2**64 - 1, np.uint64)
                for start in range(ends[row], ends[row + 1], 2048):
                    part = values[start : min(start + 2048, ends[row + 1])]
                    np.minimum(least, np.multiply.outer(factors, part).min(axis=1), out=least)
                mixed = (least.reshape(bands, BAND_ROWS) * mixers).sum(axis=1, dtype=np.uint64)
                out[row] = mixed ^ (mixed >> np.uint64(29))
            offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * bands)
            bands_column = pa.ListArray.from_arrays(offsets, pa.array(out.ravel().view(np.int64)))
            kept = [batch.column(c) for c in ("doc", "n", "digest_a", "digest_b")]
            yield pa.RecordBatch.from_arrays([*kept, bands_column], ["doc", "n", "digest_a", "digest_b", "bands"])

    return sets.select(
        "doc", F.size("_n_set").cast("long").alias("n"), F.xxhash64("_n_set").alias("digest_a"),
        F.xxhash64(F.lit(1), "_n_set").alias("digest_b"), "_n_set",
    ).mapInArrow(keys, "doc long, n long, digest_a long, digest_b long, bands array<long>")


def candidate_clusters(nodes: DataFrame) -> DataFrame:
    """node, component of the nodes that share a band with another one, linked through the least node of each band."""
    banded = nodes.select("node", F.explode("bands").alias("band"))
    least = banded.groupBy("band").agg(F.min("node").alias("b"), F.count("*").alias("members")).where("members > 1")
    edges = banded.join(least, "band").select(F.col("node").alias("a"), "b")
    return connected_components(edges)


def deal_to_tasks(members: DataFrame) -> DataFrame:
    """node, component, task, right: which tasks compare a node; `right` marks the second block of a pair."""
    sizes = materialize(members.groupBy("component").agg(F.sum("n").alias("elements")))
    everything = sizes.agg(F.sum("elements")).first()[0] or 0
    shared = math.ceil(everything / TASK_ELEMENTS) or 1
    blocks = F.ceil(2 * F.col("elements") / TASK_ELEMENTS).cast("int")
    dealt = members.join(sizes, "component").withColumn("blocks", F.when(F.col("elements") > TASK_ELEMENTS, blocks).otherwise(1))
    together = dealt.where("blocks = 1").select(
        "node", "component", F.concat_ws("/", F.pmod(F.xxhash64("component"), F.lit(shared))).alias("task"), F.lit(False).alias("right")
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    apart = (
        dealt.where("blocks > 1").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "node", "component",
            F.concat_ws("/", F.lit("pair"), "component", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
            (F.col("own") > F.col("other")).alias("right"),
        )
    )
    return together.unionByName(apart)


def near_duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, per_cent: int = 80) -> DataFrame:
    """One row per row of `docs`: id, n_shingles and component_id, the smallest id that links lead to.

    Two documents are linked if 100 * common shingles >= per_cent * all their shingles. Ids are whole numbers. A text
    without words links with nothing. A row without an id is not compared and has no component. Rows that share an
    id count as one document with the links of all of them.
    """
    sets = with_shingles(docs.select(F.col(id).cast("long").alias("doc"), F.col(text).alias("_n_text")), "_n_text", words)
    keyed = materialize(band_keys(sets, per_cent / 100))
    nodes = materialize(
        keyed.where("n > 0 and doc is not null").groupBy("digest_a", "digest_b")
        .agg(F.min("doc").alias("node"), F.first("n").alias("n"), F.first("bands").alias("bands"))
    )
    clusters = materialize(candidate_clusters(nodes))
    tasks = deal_to_tasks(clusters.join(nodes.select("node", "n"), "node"))

    texts = docs.select(F.col(id).cast("long").alias("node"), F.col(text).alias("_n_text"))
    # Candidates grow with the documents, so this join always shuffles.
    compared = with_shingles(texts.join(clusters.select("node").distinct().hint("merge"), "node"), "_n_text", words)

    def compare(task: pa.Table) -> pa.Table:
        node = task.column("node").to_numpy()
        sets = [x.values.to_numpy() for x in task.column("_n_set").combine_chunks()]
        right = task.column("right").to_numpy(zero_copy_only=False)
        links = spanning_links(sets, right, per_cent, task.column("component").to_numpy())
        return pa.table({"a": pa.array([node[i] for i, _ in links], pa.int64()), "b": pa.array([node[j] for _, j in links], pa.int64())})

    links = tasks.join(compared, "node").groupBy("task").applyInArrow(compare, "a long, b long")
    same_set = nodes.select("digest_a", "digest_b", "node")
    copies = keyed.where("n > 0").join(same_set, ["digest_a", "digest_b"]).where("doc <> node").select(F.col("doc").alias("a"), F.col("node").alias("b"))
    groups = connected_components(links.unionByName(copies))
    return (
        keyed.join(groups.withColumnRenamed("node", "doc"), "doc", "left")
        .select(F.col("doc").alias(id), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))
    )
