"""From a document table to training tokens, in five stages.

Each stage takes ``(spark, docs, tables)``, works on all rows that the stage
before it kept, and returns documents with the same columns; the last one writes
token files and returns where each document's ids are. ``tables`` is the folder
with the tables ``documents`` and ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import without_benchmark
from tidemark.llm.mixing import mixed_documents
from tidemark.llm.quality_rules import kept_documents
from tidemark.llm.scratch import Scratch
from tidemark.llm.simhash import one_of_each_group
from tidemark.llm.token_files import read_token_files, write_token_files
from tidemark.session import scratch_path
from tidemark.sources.tables import read_table

END_ID = 2


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return kept_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return one_of_each_group(docs, shingle=3, radius=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark(docs, read_table(spark, tables, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token files of the mix: place, length and checksum of each document's ids."""
    folder = scratch_path(spark, "corpus-tokens")
    write_token_files(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), END_ID)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table; each one's rows are written before the next reads them."""
    docs = read_table(spark, tables, "documents")
    with Scratch(spark) as scratch:
        for name, stage in STAGES[:-1]:
            docs = scratch.write(stage(spark, docs, tables), name.replace(" ", "-"))
        return scratch.keep(STAGES[-1][1](spark, docs, tables))
