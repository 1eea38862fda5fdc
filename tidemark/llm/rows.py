"""Carrying decisions back to the rows of a document table.

``doc_id`` alone doesn't name a row where ids are null or repeated, so decisions
travel with ``text_key``, a hash of the text, beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_key() -> Column:
    return F.xxhash64("text").alias("text_key")


def select_rows(docs: DataFrame, decided: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` that are (``left_semi``) or aren't (``left_anti``) among
    the ``doc_id`` and ``text_key`` of ``decided``; columns as given."""
    named = decided.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__key"))
    return docs.join(named, same, how)
