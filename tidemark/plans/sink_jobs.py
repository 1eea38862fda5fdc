"""Payloads of the page-view and sensor sinks.

Each job returns exactly the rows its sink writes, so the payload can be
checked before any external system is involved; the writers in
:mod:`tidemark.sinks` then send them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.records import event_line
from tidemark.operators.layout import distribute_by, distribute_evenly
from tidemark.operators.metrics import latest_per_key
from tidemark.sources.tables import read_table


def _views(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "page_views")


def _line():
    return event_line(F.col("user"), F.col("url"), F.col("ts"))


def render_view_lines(df: DataFrame) -> DataFrame:
    """``(seq, line)`` of any page-view frame, batch or stream."""
    return df.select("seq", _line().alias("line"))


def latest_temperature_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Latest temperature per sensor by arrival, for update-else-insert on ``id``.

    ``max`` of ``(seq, temperature)`` aggregates partially before the shuffle,
    so a hot sensor sends one row per task.
    """
    rows = read_table(spark, tables, "sensor_readings").where(F.col("temperature").isNotNull())
    latest = latest_per_key(rows, ["sensor_id"], "seq", ["temperature"])
    return latest.select(F.col("sensor_id").alias("id"), F.col("temperature").alias("temp"))


def view_rows_append(spark: SparkSession, tables: str) -> DataFrame:
    """Rows appended to the clicks table, keyed by ``seq`` for idempotent retries."""
    return _views(spark, tables).select("seq", "user", "url")


def view_text_files(spark: SparkSession, tables: str) -> DataFrame:
    """One text line per view in the event record format."""
    return _views(spark, tables).select("seq", _line().alias("line"))


def view_messages_out(spark: SparkSession, tables: str) -> DataFrame:
    """Outbound topic messages keyed by the decimal ``seq``."""
    return _views(spark, tables).select(F.col("seq").cast("string").alias("key"), _line().alias("value"))


def last_url_per_user(spark: SparkSession, tables: str, hash_name: str = "clicks") -> DataFrame:
    """Hash fields user -> last viewed url (by arrival)."""
    rows = _views(spark, tables).where(F.col("user").isNotNull())
    last = latest_per_key(rows, ["user"], "seq", ["url"])
    return last.select(F.lit(hash_name).alias("hash_name"), F.col("user").alias("field"), F.col("url").alias("value"))


def view_search_documents(spark: SparkSession, tables: str, index_name: str = "my-index") -> DataFrame:
    """Search documents ``{"data": line}`` with the decimal ``seq`` as id."""
    return _views(spark, tables).select(
        F.col("seq").cast("string").alias("doc_id"),
        F.lit(index_name).alias("index_name"),
        F.to_json(F.struct(_line().alias("data"))).alias("source"),
    )


def view_wide_cells(spark: SparkSession, tables: str, family: str = "info") -> DataFrame:
    """Wide-column cells: row key the user, one qualifier per distinct event
    line, value ``1``; equal events collapse into one cell."""
    return (
        _views(spark, tables)
        .select(
            F.coalesce(F.col("user"), F.lit("null")).alias("row_key"),
            F.lit(family).alias("family"),
            _line().alias("qualifier"),
            F.lit("1").alias("value"),
        )
        .distinct()
    )


def layout_views_by_user(spark: SparkSession, tables: str, n_files: int = 16) -> DataFrame:
    """Views laid out so that each user's rows share one of ``n_files`` partitions."""
    return distribute_by(_views(spark, tables), n_files, "user")


def compact_view_files(spark: SparkSession, tables: str, n_files: int = 8) -> DataFrame:
    """Views spread round-robin over ``n_files`` partitions of near-equal size."""
    return distribute_evenly(_views(spark, tables), n_files)
