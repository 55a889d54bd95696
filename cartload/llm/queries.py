"""Queries that run each operator with its production settings on a table in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.llm.chosen_path import SimilarityConfig
from cartload.llm.corpus import read_table
from cartload.llm.decontamination import find_leaks
from cartload.llm.language_model import score_texts
from cartload.llm.licenses import scan_licenses
from cartload.llm.line_dedup import dedup_lines
from cartload.llm.near_duplicates import group_near_duplicates
from cartload.llm.quality import BASE_THRESHOLDS, evaluate_quality
from cartload.llm.secrets import SECRET_PATTERNS, scan_secrets

TOKENIZER_FILE = "word_bpe_49k.json"


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions or quotes, and the positions of the mentions.

    ``score`` is the highest fraction of any license template that the document quotes.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    mentions = F.col("mentions")
    spans = F.col("spans")
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["start"]).alias("first_word"),
        F.array_max(mentions["start"]).alias("last_word"),
        format_labels(mentions["label"]).alias("base_labels"),
        format_labels(F.concat(mentions["label"], spans["label"])).alias("labels"),
        F.coalesce(F.array_max(spans["coverage"]), F.lit(0.0)).alias("score"),
        F.to_json(spans).alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, whether it is kept and the quality checks it fails.

    ``base_failed`` flags documents that are too short or highly repetitive.
    """
    base_measures = F.lit([threshold.measure for threshold in BASE_THRESHOLDS])
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed", base_measures).alias("base_failed"),
        "kept",
        F.array_join("failed", ",").alias("failed"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with a count per known pattern."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    pattern_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_spans_by_kind(*pattern_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and matched word count."""
    docs = read_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(leaks, "doc_id", "left")
        .groupBy("doc_id")
        .agg(
            (F.count("matched_words") > 0).alias("contaminated"),
            F.count("matched_words").alias("n_items"),
            F.coalesce(F.sum("matched_words"), F.lit(0)).alias("matched_words"),
            F.coalesce(F.sum("changed_slots"), F.lit(0)).alias("changed_slots"),
            F.array_join(F.sort_array(F.collect_list("item_id")), ",").alias("items"),
        )
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated runs of lines, keeping the first, and report deletions per document."""
    deleted_lines = F.aggregate(
        F.col("deleted")["n_lines"], F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return dedup_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "text",
        deleted_lines.alias("deleted_lines"),
        F.col("deleted").alias("deleted_runs"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on an 80% split."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(read_table(spark, data_dir, "documents"), is_held_out)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with a shingle similarity of at least 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, SimilarityConfig(threshold=0.85))
