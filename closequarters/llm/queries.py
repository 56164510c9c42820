"""Ready-made corpus jobs: each takes a session and the folder of tables, and returns its whole result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closequarters.llm import (
    decontamination, fill_in_middle, language_id, license_scan, near_duplicates, personal_data, quality_rules, sharding,
    simhash, source_mixing, token_counts, toxicity,
)
from closequarters.llm.sampling import about, fold
from closequarters.llm.words import WHITE_SPACE, split_words, text_or_empty
from closequarters.plans.storage import materialize
from closequarters.sources.tables import read_table


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the base rules and by rules learned from the quality labels."""
    documents = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    signals = materialize(quality_rules.text_signals(documents).drop("text"))
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    cutoffs = materialize(quality_rules.learn_cutoffs(signals.join(labels, "doc_id"), "quality", "lang", key=["doc_id"]))
    return (
        quality_rules.apply_cutoffs(signals, cutoffs, "lang")
        .withColumn("base_failed", quality_rules.base_failed())
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules",
        )
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is text of benchmark items, and of which."""
    documents = read_table(spark, folder, "documents")
    found = decontamination.find_contamination(documents, read_table(spark, folder, "benchmark"), ["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents to 24 shards of equal row counts."""
    text = text_or_empty("text")
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return sharding.assign_shards(materialize(rows), 24, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents so that each source's words meet its weighted target."""
    words = F.size(split_words(text_or_empty("text"), WHITE_SPACE)).cast("long")
    rows = materialize(read_table(spark, folder, "documents").select("doc_id", "source", words.alias("size")))
    return source_mixing.mix_sources(rows, ["doc_id"], "size").select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share nine tenths of their three-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"), words=3, per_cent=90)


def document_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Count every document's tokens with the byte-level tokenizer in `tokenizer_folder` (default: $TOKENIZER_DIR)."""
    definition = Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(documents, definition).select(
        "doc_id", F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model that hasn't seen a fifth of them."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", fold("doc_id", 5) == 0)
    model = language_id.fit_language_model(documents.where("not held_out"))
    return language_id.identify_languages(documents.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a model that hasn't seen a third of them."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", fold("doc_id", 3) == 1)
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(fold("doc_id", 3) != 1)
    chosen = materialize(about(labels.where("toxic in (0, 1)"), "doc_id", toxicity.Fit().max_rows))
    # The chosen labels are bounded, so the documents need no shuffle to meet them.
    model = toxicity.fit_toxicity_model(documents.where("not held_out").join(F.broadcast(chosen), "doc_id"))
    return toxicity.score_toxicity(documents, model).select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """All license notices of every document with their places, and the best covered one in columns of its own."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return license_scan.scan_licenses(documents).select("doc_id", "license_found.*", "licenses")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count the plain personal data of every document, and list it with the mentions that the model adds."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(documents, personal_data.fit_field(documents))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("plain_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("plain_spans"), 256).alias("base_sha256"), listed("all_spans").alias("spans"))


def filled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange every document for fill-in-the-middle training, and rebuild it from the result."""
    documents = fill_in_middle.fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    back = fill_in_middle.restored(F.col("filled.output"), F.col("filled.form"))
    return documents.select(
        "doc_id", "filled.n", "filled.form", "filled.prefix_chars", "filled.middle_chars",
        F.sha2("filled.output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"),
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose fingerprints over three-word shingles differ in at most three bits."""
    return simhash.simhash_groups(read_table(spark, folder, "documents"))
