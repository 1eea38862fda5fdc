"""Event-time windows on epoch-millisecond columns.

Windows are ``[start, start + size)`` with starts aligned to multiples of the
slide from epoch 0, as ``F.window`` aligns them; an empty window emits nothing.
Working on ``BIGINT`` milliseconds keeps the bounds exact and the expressions
inside whole-stage code generation. Every aggregate here is a plain
``groupBy`` with map-side partial aggregation, so a hot key costs one partial
row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def window_start(ts: Column, size: int) -> Column:
    """Start of the tumbling window of ``size`` ms holding ``ts``."""
    return (ts - F.pmod(ts, F.lit(size))).cast("long")


def with_windows(df: DataFrame, ts: str, size: int, slide: int | None = None) -> DataFrame:
    """One row per (input row, window holding it), with ``window_start`` and
    ``window_end``. Tumbling when ``slide`` is None or equals ``size``."""
    slide = slide or size
    if slide == size:
        start = window_start(F.col(ts), size)
        return df.withColumn("window_start", start).withColumn("window_end", start + F.lit(size))
    last = window_start(F.col(ts), slide)
    count = -(-size // slide)
    starts = F.array(*[last - F.lit(i * slide) for i in range(count)])
    exploded = df.withColumn("window_start", F.explode(starts))
    return exploded.where(F.col("window_start") + F.lit(size) > F.col(ts)).withColumn(
        "window_end", F.col("window_start") + F.lit(size)
    )


def window_count(df: DataFrame, keys: Sequence[str], ts: str, size: int, slide: int | None = None, out: str = "count") -> DataFrame:
    """Rows per key and window."""
    return (
        with_windows(df, ts, size, slide)
        .groupBy(*keys, "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias(out))
    )


def window_distinct(df: DataFrame, id_col: str, ts: str, size: int, slide: int | None = None, out: str = "distinct") -> DataFrame:
    """Exact distinct non-null ``id_col`` per window. The distinct aggregate is
    planned as a shuffle on ``(window, id)`` first, so one busy window does not
    funnel every row into one task."""
    return (
        with_windows(df.where(F.col(id_col).isNotNull()), ts, size, slide)
        .groupBy("window_start", "window_end")
        .agg(F.count_distinct(id_col).alias(out))
    )


def views_per_visitor(df: DataFrame, user: str, ts: str, size: int, slide: int) -> DataFrame:
    """Rows, distinct users and rows per distinct user per window."""
    per_user = (
        with_windows(df, ts, size, slide)
        .groupBy("window_start", "window_end", user)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_user.groupBy("window_start", "window_end")
        .agg(F.sum("n").cast("long").alias("views"), F.count(F.lit(1)).cast("long").alias("visitors"))
        .withColumn("views_per_visitor", F.col("views").cast("double") / F.col("visitors"))
    )


def cumulative_window(df: DataFrame, key: str, ts: str, size: int, step: int) -> DataFrame:
    """Count so far per key at the end of every ``step`` of each tumbling
    window, from the first step end after the key's earliest row in it.

    One aggregate per ``(key, window)`` computes every step's count with
    conditional counts, then the steps are exploded.
    """
    steps = size // step
    ws = window_start(F.col(ts), size)
    agg = (
        df.withColumn("window_start", ws)
        .groupBy(key, "window_start")
        .agg(
            F.min(ts).alias("__min_ts"),
            *[F.count(F.when(F.col(ts) < F.col("window_start") + F.lit(step * j), 1)).alias(f"__c{j}") for j in range(1, steps + 1)],
        )
    )
    cells = F.array(
        *[F.struct((F.col("window_start") + F.lit(step * j)).alias("step_end"), F.col(f"__c{j}").alias("count")) for j in range(1, steps + 1)]
    )
    return (
        agg.select(key, "window_start", "__min_ts", F.explode(cells).alias("cell"))
        .where(F.col("cell.step_end") > F.col("__min_ts"))
        .select(
            key,
            "window_start",
            (F.col("window_start") + F.lit(size)).alias("window_end"),
            F.col("cell.step_end").alias("step_end"),
            F.col("cell.count").cast("long").alias("count"),
        )
    )


def early_and_final(df: DataFrame, key: str, ts: str, size: int, step: int) -> DataFrame:
    """Early counts at the end of each step that received rows, then a final
    count at the window end flagged ``is_final``."""
    steps = size // step
    ws = window_start(F.col(ts), size)
    rel = F.col(ts) - F.col("window_start")
    agg = (
        df.withColumn("window_start", ws)
        .groupBy(key, "window_start")
        .agg(
            F.count(F.lit(1)).alias("__total"),
            *[F.max(F.when((rel >= step * (j - 1)) & (rel < step * j), True)).alias(f"__h{j}") for j in range(1, steps)],
            *[F.count(F.when(rel < step * j, 1)).alias(f"__c{j}") for j in range(1, steps)],
        )
    )
    early = [
        F.when(
            F.col(f"__h{j}"),
            F.struct(
                (F.col("window_start") + F.lit(step * j)).alias("step_end"),
                F.col(f"__c{j}").alias("count"),
                F.lit(False).alias("is_final"),
            ),
        )
        for j in range(1, steps)
    ]
    final = F.struct(
        (F.col("window_start") + F.lit(size)).alias("step_end"),
        F.col("__total").alias("count"),
        F.lit(True).alias("is_final"),
    )
    cells = F.filter(F.array(*early, final), lambda c: c.isNotNull())
    return agg.select(key, "window_start", F.explode(cells).alias("cell")).select(
        key,
        "window_start",
        (F.col("window_start") + F.lit(size)).alias("window_end"),
        F.col("cell.step_end").alias("step_end"),
        F.col("cell.count").cast("long").alias("count"),
        F.col("cell.is_final").alias("is_final"),
    )


def count_by_period(df: DataFrame, ts: str, unit_ms: int, out_start: str, out: str) -> DataFrame:
    """Rows per period of ``unit_ms`` milliseconds."""
    return (
        df.select(window_start(F.col(ts), unit_ms).alias(out_start))
        .groupBy(out_start)
        .agg(F.count(F.lit(1)).alias(out))
    )
