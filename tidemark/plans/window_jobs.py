"""Event-time window jobs over page views and tick lines, with late-data
accounting.

Window aggregates are plain grouped aggregates on ``(key, window)`` with
map-side partial aggregation. The late-data jobs first compute, for every row,
the largest event time seen before it in arrival order (the global two-level
scan), then classify rows against their window's end; the tiers are exact and
do not depend on how the input is cut into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.asof import as_of_join
from tidemark.operators.lateness import ON_TIME, TOO_LATE, classify, window_revisions, with_watermark
from tidemark.operators.scan import Measure, prefix_scan
from tidemark.operators.windows import (
    cumulative_window,
    early_and_final,
    views_per_visitor as _views_per_visitor,
    window_count,
    window_distinct,
    window_start,
)
from tidemark.plans.line_jobs import parse_tick_lines
from tidemark.sources.tables import read_table


def _views(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "page_views")


def tumbling_user_counts(spark: SparkSession, tables: str, size: int = 10_000) -> DataFrame:
    """Views per user in tumbling event-time windows."""
    rows = _views(spark, tables).where(F.col("user").isNotNull())
    return window_count(rows, ["user"], "ts", size, out="views").select("user", "window_start", "window_end", "views")


def sliding_url_counts(spark: SparkSession, tables: str, size: int = 10_000, slide: int = 5_000) -> DataFrame:
    """Views per url in sliding windows, with the window bounds."""
    rows = _views(spark, tables).where(F.col("url").isNotNull())
    return window_count(rows, ["url"], "ts", size, slide).select("url", "count", "window_start", "window_end")


def window_unique_visitors(spark: SparkSession, tables: str, size: int = 10_000) -> DataFrame:
    """Exact distinct users per tumbling window."""
    return window_distinct(_views(spark, tables), "user", "ts", size, out="visitors")


def views_per_visitor(spark: SparkSession, tables: str, size: int = 10_000, slide: int = 2_000) -> DataFrame:
    """Views, distinct users and views per user in sliding windows."""
    rows = _views(spark, tables).where(F.col("user").isNotNull())
    return _views_per_visitor(rows, "user", "ts", size, slide)


def cumulative_url_counts(spark: SparkSession, tables: str, size: int = 10_000, step: int = 1_000) -> DataFrame:
    """Count so far per url at every step of each window, without purging."""
    rows = _views(spark, tables).where(F.col("url").isNotNull())
    return cumulative_window(rows, "url", "ts", size, step)


def early_and_final_url_counts(spark: SparkSession, tables: str, size: int = 5_000, step: int = 1_000) -> DataFrame:
    """Early counts at most once per step while a window fills, then a final count."""
    rows = _views(spark, tables).where(F.col("url").isNotNull())
    return early_and_final(rows, "url", "ts", size, step)


def watermark_audit(spark: SparkSession, tables: str, delay: int = 5_000) -> DataFrame:
    """The watermark each view meets on arrival, and how far behind it it is."""
    rows = _views(spark, tables).select("seq", "ts")
    return with_watermark(rows, "ts", "seq", delay).select("seq", "ts", "watermark", "late_by")


def split_late_views(spark: SparkSession, tables: str) -> DataFrame:
    """Views flagged late against a watermark of strictly increasing event
    time (the largest earlier ``ts`` less 1 ms)."""
    rows = _views(spark, tables).select("seq", "user", "url", "ts")
    marked = with_watermark(rows, "ts", "seq", 0)
    return marked.select(
        "seq", "user", "url", "ts", "watermark", F.coalesce(F.col("ts") < F.col("watermark"), F.lit(False)).alias("is_late")
    )


def late_view_side_output(spark: SparkSession, tables: str) -> DataFrame:
    """The side output of :func:`split_late_views`: the late rows themselves."""
    return split_late_views(spark, tables).where("is_late").drop("is_late")


def _classified_ticks(spark: SparkSession, tables: str, size: int, delay: int, lateness: int) -> DataFrame:
    return classify(parse_tick_lines(spark, tables), "ts", "seq", size, delay, lateness)


def window_late_side_output(spark: SparkSession, tables: str, size: int = 5_000) -> DataFrame:
    """Counts per key and window from ticks; rows of windows already closed
    when they arrive go to :func:`closed_window_tick_side_output`."""
    rows = _classified_ticks(spark, tables, size, 0, 0).where(F.col("tier") == ON_TIME)
    return rows.groupBy("key", "window_start", "window_end").agg(F.count(F.lit(1)).alias("count"))


def closed_window_tick_side_output(spark: SparkSession, tables: str, size: int = 5_000) -> DataFrame:
    """Tick rows whose window had closed when they arrived."""
    return _classified_ticks(spark, tables, size, 0, 0).where(F.col("tier") != ON_TIME).select("seq", "key", "ts")


def window_late_revisions(
    spark: SparkSession, tables: str, size: int = 5_000, delay: int = 5_000, lateness: int = 5_000
) -> DataFrame:
    """First results and one update per accepted late row, per key and window."""
    classified = _classified_ticks(spark, tables, size, delay, lateness)
    return window_revisions(classified, ["key"], "seq").select("key", "window_start", "window_end", "count", "is_update")


def _classified_views(spark: SparkSession, tables: str, size: int, delay: int, lateness: int) -> DataFrame:
    rows = _views(spark, tables).where(F.col("url").isNotNull()).select("seq", "url", "ts")
    return classify(rows, "ts", "seq", size, delay, lateness)


def url_window_late_tiers(
    spark: SparkSession, tables: str, size: int = 10_000, delay: int = 2_000, lateness: int = 60_000
) -> DataFrame:
    """Url counts per window: first results, late updates; too-late rows go to
    :func:`too_late_url_views`. The three tiers partition the input."""
    classified = _classified_views(spark, tables, size, delay, lateness)
    return window_revisions(classified, ["url"], "seq").select("url", "window_start", "window_end", "count", "is_update")


def too_late_url_views(
    spark: SparkSession, tables: str, size: int = 10_000, delay: int = 2_000, lateness: int = 60_000
) -> DataFrame:
    """Views too late for any result of their url window (the side output)."""
    return (
        _classified_views(spark, tables, size, delay, lateness)
        .where(F.col("tier") == TOO_LATE)
        .select("seq", "url", "ts", "window_start", "window_end")
    )


def _views_with_markers(spark: SparkSession, tables: str, marker: str, size: int) -> DataFrame:
    """Views with their window and ``seen``, the largest ``ts`` of the earlier
    rows of user ``marker``, which alone move the watermark."""
    views = _views(spark, tables).where(F.col("user").isNotNull()).select("seq", "user", "url", "ts")
    seen = prefix_scan(views, [Measure("seen", "max", F.when(F.col("user") == marker, F.col("ts")))], ["seq"], inclusive=False)
    start = window_start(F.col("ts"), size)
    return seen.withColumn("window_start", start).withColumn("window_end", start + size)


def marker_window_counts(spark: SparkSession, tables: str, marker: str = "tavi_hot", size: int = 10_000) -> DataFrame:
    """Views per user in windows that only a marker row can close, with the
    watermark that closed them; null where the end of the input does. Views of
    windows closed before go to :func:`marker_window_side_output`."""
    rows = _views_with_markers(spark, tables, marker, size)
    in_time = rows.where(F.col("seen").isNull() | (F.col("seen") < F.col("window_end")))
    counts = in_time.groupBy("user", "window_start", "window_end").agg(F.count(F.lit(1)).alias("views"))
    # Markers that raise the watermark come in order of time, so the first to
    # close a window is the earliest of them from its end on: with times negated,
    # the latest version up to it.
    raising = rows.where((F.col("user") == marker) & (F.col("seen").isNull() | (F.col("ts") > F.col("seen"))))
    closing = raising.select((-F.col("ts")).alias("back"), (F.col("ts") - 1).alias("closing_watermark"))
    ends = counts.withColumn("back", -F.col("window_end"))
    closed = as_of_join(ends, closing.withColumnRenamed("back", "marker_back"), [], "back", "marker_back", "marker_back", ["closing_watermark"], materialize=True)
    return closed.select("user", "window_start", "window_end", "views", "closing_watermark")


def marker_window_side_output(spark: SparkSession, tables: str, marker: str = "tavi_hot", size: int = 10_000) -> DataFrame:
    """Views whose window a marker row had closed when they arrived."""
    rows = _views_with_markers(spark, tables, marker, size)
    return rows.where(F.col("seen") >= F.col("window_end")).select("seq", "user", "url", "ts", "window_start", "window_end")
