"""Deal documents to shards on a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into `RING_CELLS` equal cells. Every shard places `virtual_nodes` nodes on it by hash, and a cell
belongs to the next node clockwise. A document hashes to a cell and goes to that cell's shard, unless the shard is
full: shards hold equal numbers of documents (at most one apart), and what exceeds a shard's share moves on
clockwise to the next free places. A further shard takes over cells only before its own nodes, so most documents
stay where they are.

All of that is decided on the table of cells, whose size doesn't depend on the data. Documents are counted per cell
and numbered within their cell; cells are small parts of the data, and copies of a text with different ids spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closequarters.plans.storage import materialize

RING_CELLS = 16_384


def ring(spark: SparkSession, shards: int, virtual_nodes: int) -> DataFrame:
    """cell, shard: the owner of every cell."""
    nodes = (
        spark.range(shards * virtual_nodes)
        .select((F.col("id") % shards).cast("int").alias("shard"), F.floor(F.col("id") / shards).alias("node"))
        .withColumn("place", F.xxhash64("shard", "node"))
        .groupBy(ring_cell(F.col("place")).alias("cell"))
        .agg(F.min_by("shard", "place").alias("node_shard"))
    )
    # Walking anticlockwise, the node last seen is the next one clockwise; past the last node comes the first.
    anticlockwise = Window.partitionBy().orderBy(F.col("cell").desc()).rowsBetween(Window.unboundedPreceding, 0)
    first = F.min(F.when(F.col("node_shard").isNotNull(), F.struct("cell", "node_shard"))).over(Window.partitionBy())
    owner = F.coalesce(F.last("node_shard", True).over(anticlockwise), first["node_shard"])
    cells = spark.range(RING_CELLS).select(F.col("id").cast("int").alias("cell"))
    return cells.join(nodes, "cell", "left").select("cell", owner.alias("shard"))


def ring_cell(place: Column) -> Column:
    return F.pmod(place, F.lit(RING_CELLS)).cast("int")


def total(column: str, window) -> Column:
    return F.coalesce(F.sum(column).over(window), F.lit(0).cast("long"))


def placements(cells: DataFrame, shards: int) -> DataFrame:
    """Where the documents of each cell go: cell, rank_from, rank_to (exclusive), shard, first_slot.

    `cells` holds cell, shard and n, the documents that hash to the cell.
    """
    everywhere = Window.partitionBy()
    in_shard = Window.partitionBy("shard")
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    df = (
        cells.withColumn("load", F.sum("n").over(in_shard))
        .withColumn("all", F.sum("n").over(everywhere))
        .withColumn("by_load", F.dense_rank().over(everywhere.orderBy(F.col("load").desc(), "shard")))
        # The fullest shards get the odd documents. Shares add up to the number of documents.
        .withColumn("room_for", F.floor(F.col("all") / shards) + F.when(F.col("by_load") <= F.col("all") % shards, 1).otherwise(0))
        .withColumn("before", total("n", earlier(in_shard.orderBy("cell"))))
        .withColumn("own", F.greatest(F.lit(0), F.least(F.col("n"), F.col("room_for") - F.col("before"))))
        .withColumn("over", F.col("n") - F.col("own"))
        .withColumn("free", F.greatest(F.lit(0), F.col("room_for") - F.col("load")))
        .withColumn("node_no", F.row_number().over(in_shard.orderBy("cell")))
        .withColumn("nodes", F.count("*").over(in_shard))
        # A shard's free places are spread over its cells.
        .withColumn("free_before", F.floor(F.col("free") * (F.col("node_no") - 1) / F.col("nodes")))
        .withColumn("places", F.floor(F.col("free") * F.col("node_no") / F.col("nodes")) - F.col("free_before"))
        .withColumn("net", F.col("over") - F.col("places"))
        .withColumn("level", F.sum("net").over(everywhere.orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)))
        # Starting behind the lowest level, every free place comes after enough documents that look for one.
        .withColumn("start", F.min_by("cell", "level").over(everywhere))
        .withColumn("turn", F.pmod(F.col("cell") - F.col("start") - 1, F.lit(RING_CELLS)))
        .withColumn("over_before", total("over", earlier(everywhere.orderBy("turn"))))
        .withColumn("places_before", total("places", earlier(everywhere.orderBy("turn"))))
    )
    df = materialize(df)
    home = df.where("own > 0").select(
        "cell", F.lit(0).cast("long").alias("rank_from"), F.col("own").alias("rank_to"), "shard", F.col("before").alias("first_slot")
    )
    # The i-th displaced document takes the i-th free place: cut both sequences at the ends of either's parts.
    leaving = df.where("over > 0").select(
        F.col("over_before").alias("at"), F.struct("over_before", "cell", "own").alias("source"), F.lit(None).alias("goal")
    )
    taking = df.where("places > 0").select(
        F.col("places_before").alias("at"),
        F.lit(None).alias("source"),
        F.struct("places_before", "shard", (F.col("load") + F.col("free_before")).alias("slot")).alias("goal"),
    )
    so_far = everywhere.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    parts = (
        leaving.unionByName(taking)
        .groupBy("at")
        .agg(F.first("source", True).alias("source"), F.first("goal", True).alias("goal"))
        .select(
            "at",
            F.last("source", True).over(so_far).alias("source"),
            F.last("goal", True).over(so_far).alias("goal"),
            F.lead("at").over(everywhere.orderBy("at")).alias("until"),
        )
    )
    first = F.col("source.own") + F.col("at") - F.col("source.over_before")
    moved = parts.select(
        F.col("source.cell").alias("cell"),
        first.alias("rank_from"),
        F.when(F.col("until").isNull(), F.lit(2**62)).otherwise(first + F.col("until") - F.col("at")).alias("rank_to"),
        F.col("goal.shard").alias("shard"),
        (F.col("goal.slot") + F.col("at") - F.col("goal.places_before")).alias("first_slot"),
    )
    return home.unionByName(moved)


def assign_shards(docs: DataFrame, shards: int, key: list[str], virtual_nodes: int = 128) -> DataFrame:
    """`docs` with `shard` (0 to shards - 1) and `slot`, its gapless number within the shard, from 0.

    `key` names the columns that place a document on the ring; nulls are allowed. Rows that are equal in them sit
    at the same place, in no set order. Existing columns named shard or slot are replaced; temporary ones start
    with `_s_`.
    """
    spark = docs.sparkSession
    placed = docs.drop("shard", "slot").withColumn("_s_place", F.xxhash64(*key)).withColumn("_s_cell", ring_cell(F.col("_s_place")))
    counts = placed.groupBy(F.col("_s_cell").alias("cell")).agg(F.count("*").alias("n"))
    cells = ring(spark, shards, virtual_nodes).join(counts, "cell", "left").fillna(0, ["n"])
    where = placements(cells, shards).select(
        F.col("cell").alias("_s_cell"), F.col("rank_from").alias("_s_from"), F.col("rank_to").alias("_s_to"), "shard", F.col("first_slot").alias("_s_slot")
    )
    ranked = placed.withColumn("_s_rank", F.row_number().over(Window.partitionBy("_s_cell").orderBy("_s_place")) - 1)
    rank_fits = (F.col("_s_rank") >= F.col("_s_from")) & (F.col("_s_rank") < F.col("_s_to"))
    # Three rows for a cell of the ring at most: its size is fixed.
    return (
        ranked.join(F.broadcast(where), "_s_cell")
        .where(rank_fits)
        .withColumn("slot", (F.col("_s_slot") + F.col("_s_rank") - F.col("_s_from")).cast("long"))
        .drop("_s_place", "_s_cell", "_s_rank", "_s_from", "_s_to", "_s_slot")
    )
