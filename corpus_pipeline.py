"""Prepare a training corpus from raw documents, stage by stage.

Each stage takes the documents that the previous one kept and the folder of companion tables. All stages but the last
return the columns of `documents`; the last one adds each document's shard and its place there.

Documents are rejected by `doc_id`: rows that share an id share its fate, and rows without an id are never rejected. The
source mix decides on each row by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closequarters.llm import decontamination, near_duplicates, quality_rules, sharding, source_mixing
from closequarters.llm.words import WHITE_SPACE, split_words, text_or_empty
from closequarters.plans.storage import materialize
from closequarters.sources.tables import read_table

SHARDS = 24


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the base rules or a rule learned from the quality labels."""
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("_label_id"), F.col("quality").alias("_quality"))
    narrow = docs.select("doc_id", "lang", "text")
    signals = materialize(quality_rules.text_signals(narrow).drop("text"))
    labelled = signals.join(labels, F.col("doc_id") == F.col("_label_id"))
    cutoffs = materialize(quality_rules.learn_cutoffs(labelled, "_quality", "lang", key=["doc_id"]))
    judged = quality_rules.apply_cutoffs(signals, cutoffs, "lang")
    rejected = judged.where(quality_rules.base_failed() | (F.size("failed_rules") > 0)).select("doc_id")
    return docs.join(materialize(rejected.distinct()), "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs)
    surplus = materialize(groups.where("doc_id <> component_id").select("doc_id").distinct())
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    found = decontamination.find_contamination(docs, read_table(spark, folder, "benchmark"), ["doc_id"])
    hit = found.where(decontamination.contaminated(F.col("n_hit"), F.col("n_words"))).select("doc_id")
    return docs.join(materialize(hit.distinct()), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until each source's words meet its target."""
    words = F.size(split_words(text_or_empty("text"), WHITE_SPACE)).cast("long")
    # Under names of their own, the columns of the documents can't meet those that the mix adds.
    sized = docs.select(F.struct(*docs.columns).alias("doc"), "source", words.alias("_size"))
    mixed = source_mixing.mix_sources(materialize(sized), ["doc.doc_id", "doc.text"], "_size").where("copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def deal_to_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add `shard` and `slot`: shards of equal numbers of documents."""
    return sharding.assign_shards(docs, SHARDS, ["doc_id", "text"])


STAGES = [
    ("quality rules", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the `documents` table, each on the written result of the one before."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
