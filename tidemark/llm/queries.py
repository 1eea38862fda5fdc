"""Training-data queries over the tables of one folder.

Each takes ``(spark, tables)``, runs its operator over a whole table with the
settings used in production, and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    class_model,
    decontamination,
    language,
    mixing,
    quality_model,
    quality_rules,
    search,
    secrets,
    sharding,
    simhash,
    token_files,
    warc,
)
from tidemark.session import scratch_path
from tidemark.sources.tables import read_table


def _fold(folds: int, chosen: int) -> Column:
    """Whether a document's id falls in fold ``chosen``; null ids do not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == chosen, F.lit(False)).alias("held_out")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learnt from the labelled ones of two folds."""
    return language.identify(read_table(spark, tables, "documents"), held_out=_fold(3, 1))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.contaminated(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of every document under word counts and under a class
    model, both learnt from four folds."""
    return class_model.score_documents(read_table(spark, tables, "documents"), held_out=_fold(5, 1))


def token_file_digests(spark: SparkSession, tables: str, end_id: int = 2) -> DataFrame:
    """Place, length and checksum of every document's token ids, as read back
    from token files. The vocabulary file lies in ``TOKENIZER_DIR``."""
    folder = scratch_path(spark, "token-files")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(read_table(spark, tables, "documents"), folder, vocabulary, end_id)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_captures(spark: SparkSession, tables: str) -> DataFrame:
    """Payload size, digest and kind of record of every page, as read back from
    WARC files."""
    folder = scratch_path(spark, "warc")
    warc.write_captures(read_table(spark, tables, "pages"), folder, least_shared=1000)
    return warc.read_captures(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("refers_to.page_id").alias("refers_to")
    )


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.scan_documents(read_table(spark, tables, "documents"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables, "documents"), shingle=3, radius=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Text counts of every document, and whether the quality rules keep it."""
    judged = quality_rules.judge(read_table(spark, tables, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "distance")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from every document."""
    return mixing.mix(read_table(spark, tables, "documents")).drop("source")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones of four folds."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    return quality_model.score_documents(docs, labels, held_out=_fold(5, 0))


def curve_shards(spark: SparkSession, tables: str, shards: int = 24) -> DataFrame:
    """Shard of every document: runs of equally many documents along a curve
    through their languages, sources and sizes."""
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size")
    docs = read_table(spark, tables, "documents").select("doc_id", "lang", "source", size, F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = sharding.shard(docs, ["lang", "source", "size"], shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "lang", "source",
    )


def best_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.best_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), top=50)
