"""Watermarks and late data, computed exactly in arrival order.

The watermark a row meets is derived from ``M``, the largest event time among
rows that arrived before it (any key). ``M`` is an exclusive prefix maximum
over the whole input in arrival order, computed by the global two-level scan,
so no single task sees every row. A row whose window ends at ``end`` is

* on time when ``M`` is null or ``M < end + delay``;
* late but accepted when ``end + delay <= M < end + delay + lateness``;
* too late otherwise.

Results are repeatable: they do not depend on micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.scan import Measure, prefix_scan
from tidemark.operators.windows import window_start

ON_TIME, LATE, TOO_LATE = "on_time", "late", "too_late"


def with_max_seen(df: DataFrame, ts: str, seq: str, out: str = "max_seen") -> DataFrame:
    """Add ``out``: the largest ``ts`` among rows with a smaller ``seq``."""
    return prefix_scan(df, [Measure(out, "max", F.col(ts))], [seq], inclusive=False)


def with_watermark(df: DataFrame, ts: str, seq: str, delay: int) -> DataFrame:
    """Add ``watermark = M - delay - 1`` and ``late_by`` (0 unless ``ts`` is behind it)."""
    seen = with_max_seen(df, ts, seq, "__m")
    wm = F.col("__m") - F.lit(delay + 1)
    return seen.withColumn("watermark", wm.cast("long")).withColumn(
        "late_by", F.when(F.col(ts) < F.col("watermark"), F.col("watermark") - F.col(ts)).otherwise(F.lit(0)).cast("long")
    ).drop("__m")


def classify(df: DataFrame, ts: str, seq: str, size: int, delay: int, lateness: int) -> DataFrame:
    """Add ``window_start``, ``window_end`` and ``tier`` (on_time, late, too_late)."""
    seen = with_max_seen(df, ts, seq, "__m")
    start = window_start(F.col(ts), size)
    seen = seen.withColumn("window_start", start).withColumn("window_end", start + F.lit(size))
    end = F.col("window_end")
    tier = (
        F.when(F.col("__m").isNull() | (F.col("__m") < end + F.lit(delay)), F.lit(ON_TIME))
        .when(F.col("__m") < end + F.lit(delay + lateness), F.lit(LATE))
        .otherwise(F.lit(TOO_LATE))
    )
    return seen.withColumn("tier", tier).drop("__m")


def window_revisions(classified: DataFrame, keys: Sequence[str], seq: str) -> DataFrame:
    """First results and late updates per (key, window) from classified rows.

    A window with on-time rows gives one row counting them (``is_update``
    false), then one row per accepted late row, in arrival order, with the
    count so far (``is_update`` true). A window with only late rows reports its
    first late row as the first result.
    """
    window = F.struct(*keys, "window_start", "window_end").alias("__window")
    on_time = classified.where(F.col("tier") == ON_TIME).groupBy(window).agg(F.count(F.lit(1)).alias("__on_time"))
    # Only late rows need an order; the on-time ones are counted before they are shuffled.
    late = classified.where(F.col("tier") == LATE).select(window, seq)
    ranked = late.withColumn("__rank", F.row_number().over(Window.partitionBy("__window").orderBy(seq)))
    before = F.coalesce("__on_time", F.lit(0))
    updates = ranked.join(on_time, "__window", "left").select(
        "__window.*", (before + F.col("__rank")).alias("count"), ((before > 0) | (F.col("__rank") > 1)).alias("is_update")
    )
    first = on_time.select("__window.*", F.col("__on_time").alias("count"), F.lit(False).alias("is_update"))
    return first.unionByName(updates)
