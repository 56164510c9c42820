"""Connected components of a graph given as a table of edges, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closequarters.plans.storage import materialize

MAX_ROUNDS = 60


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component for every node of `edges` (a, b: whole numbers); the component is its smallest node.

    Each round hangs every node's neighbours onto the least of them, first the larger neighbours, then the smaller
    ones, until each component is a star around its smallest node. A round is a grouped minimum and a join, so no
    component has to fit into a task. Edges of a node with itself and null nodes are ignored.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = fingerprint(edges)
    for _ in range(MAX_ROUNDS):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        hung = with_least(larger)
        edges = materialize(
            hung.select("a", F.col("least").alias("b"))
            .unionByName(hung.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct()
        )
        now = fingerprint(edges)
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components did not settle within {MAX_ROUNDS} rounds")
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)


def with_least(edges: DataFrame) -> DataFrame:
    """`edges` with `least`: the smallest of a and its neighbours b."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return edges.join(least, "a")


def fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
