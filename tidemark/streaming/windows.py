"""Windowed counts on streams, emitted once the watermark passes each window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_event_time(df: DataFrame, ts_ms: str, delay_ms: int, col: str = "event_time") -> DataFrame:
    """Add ``col`` as a timestamp from epoch milliseconds and declare a
    watermark allowing ``delay_ms`` of disorder."""
    return df.withColumn(col, F.timestamp_millis(F.col(ts_ms))).withWatermark(col, f"{delay_ms} milliseconds")


def window_counts(
    df: DataFrame, keys: Sequence[str], ts_ms: str, size_ms: int, slide_ms: int | None = None, delay_ms: int = 0
) -> DataFrame:
    """Rows per key and window as ``(*keys, count, window_start, window_end)``
    with bounds in epoch milliseconds. In append mode each window is emitted
    once, when the watermark passes its end; rows later than the watermark
    are dropped by the engine."""
    slide_ms = slide_ms or size_ms
    timed = with_event_time(df, ts_ms, delay_ms)
    w = F.window("event_time", f"{size_ms} milliseconds", f"{slide_ms} milliseconds")
    counted = timed.groupBy(w.alias("w"), *keys).agg(F.count(F.lit(1)).alias("count"))
    return counted.select(
        *keys,
        "count",
        F.unix_millis(F.col("w.start")).alias("window_start"),
        F.unix_millis(F.col("w.end")).alias("window_end"),
    )


def window_unique(df: DataFrame, user: str, ts_ms: str, size_ms: int, delay_ms: int = 0) -> DataFrame:
    """Distinct non-null ``user`` per tumbling window on a stream: rows are
    deduplicated on ``(window, user)``, whose state the watermark on the
    window column releases, then counted; each window is emitted once in
    append mode."""
    timed = with_event_time(df.where(F.col(user).isNotNull()), ts_ms, delay_ms)
    w = F.window("event_time", f"{size_ms} milliseconds")
    firsts = timed.select(w.alias("w"), user).dropDuplicates(["w", user])
    counted = firsts.groupBy("w").agg(F.count(F.lit(1)).alias("visitors"))
    return counted.select(
        F.unix_millis(F.col("w.start")).alias("window_start"), F.unix_millis(F.col("w.end")).alias("window_end"), "visitors"
    )


def views_per_visitor(df: DataFrame, user: str, ts_ms: str, size_ms: int, slide_ms: int, delay_ms: int = 0) -> DataFrame:
    """Views, distinct users and views per user per sliding window on a
    stream, as two chained aggregates in append mode: per (window, user),
    then per window."""
    timed = with_event_time(df.where(F.col(user).isNotNull()), ts_ms, delay_ms)
    w = F.window("event_time", f"{size_ms} milliseconds", f"{slide_ms} milliseconds")
    per_user = timed.groupBy(w.alias("w"), user).agg(F.count(F.lit(1)).alias("n"))
    per_window = per_user.groupBy(F.col("w").alias("w2")).agg(
        F.sum("n").cast("long").alias("views"), F.count(F.lit(1)).cast("long").alias("visitors")
    )
    return per_window.select(
        F.unix_millis(F.col("w2.start")).alias("window_start"),
        F.unix_millis(F.col("w2.end")).alias("window_end"),
        "views",
        "visitors",
        (F.col("views").cast("double") / F.col("visitors")).alias("views_per_visitor"),
    )
