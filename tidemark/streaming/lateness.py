"""Exact watermarks on a stream, carried across micro-batches.

The watermark a row meets depends on the largest event time among all rows
that arrived before it. Within a micro-batch that is the exclusive prefix
maximum in ``seq`` order (the two-level scan); across batches it is carried
as one number, stored per batch id next to the outputs, so a retried batch
reads the same starting value and writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.scan import Measure, prefix_scan
from tidemark.streaming.outputs import append_batch, batch_before


def _max_before(spark: SparkSession, state_path: str, batch_id: int):
    state = batch_before(spark, state_path, batch_id)
    return None if state is None else state.agg(F.max("max_ts")).first()[0]


def start_late_split(
    views: DataFrame,
    main_path: str,
    late_path: str,
    state_path: str,
    checkpoint: str,
    delay: int = 0,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Flag rows of a ``(seq, ts, ...)`` stream against the watermark
    ``M - delay - 1``; on-time rows go to ``main_path``, late rows to
    ``late_path``, both with ``watermark``."""
    spark = views.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        carried = _max_before(spark, state_path, batch_id)
        batch = batch.persist()
        try:
            scanned = prefix_scan(batch, [Measure("__m", "max", F.col("ts"))], ["seq"], inclusive=False)
            m = F.greatest(F.col("__m"), F.lit(carried).cast("long")) if carried is not None else F.col("__m")
            marked = scanned.withColumn("watermark", (m - F.lit(delay + 1)).cast("long")).drop("__m")
            late = F.coalesce(F.col("ts") < F.col("watermark"), F.lit(False))
            append_batch(marked.where(~late), main_path, batch_id)
            append_batch(marked.where(late), late_path, batch_id)
            newest = batch.agg(F.max("ts").alias("m")).first()["m"]
            top = max(v for v in (carried, newest) if v is not None)
            append_batch(spark.createDataFrame([(int(top),)], "max_ts long"), state_path, batch_id)
        finally:
            batch.unpersist()

    return (
        views.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .start()
    )


_WINDOW_STATE = "k STRING, window_start LONG, window_end LONG, on_time LONG, late_seen LONG, first_sent BOOLEAN"


def _state_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The window state written by the latest batch before ``batch_id``."""
    state = batch_before(spark, path, batch_id)
    return spark.createDataFrame([], _WINDOW_STATE) if state is None else state


def start_window_revisions(
    rows: DataFrame,
    key: str,
    size: int,
    delay: int,
    lateness: int,
    out_path: str,
    too_late_path: str,
    state_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per ``(key, window)`` counts of a ``(seq, key, ts)`` stream: a first
    result when the window closes (the largest earlier event time reaches its
    end plus ``delay``), then one update per accepted late row, and too-late
    rows to ``too_late_path``. Tiers are exact in arrival order, as in
    :func:`tidemark.operators.lateness.classify`.

    Between micro-batches the job carries the largest event time and, per
    open window, its on-time count, late rows so far and whether its first
    result was sent; both are stored per batch id under ``state_path``, so a
    retried batch starts from the same state. A window leaves the state once
    no accepted row can reach it any more.
    """
    spark = rows.sparkSession
    m_path, w_path = f"{state_path.rstrip('/')}/max_ts", f"{state_path.rstrip('/')}/windows"

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        carried = _max_before(spark, m_path, batch_id)
        state = _state_before(spark, w_path, batch_id)
        batch = batch.select("seq", F.col(key).cast("string").alias("k"), "ts").persist()
        try:
            scanned = prefix_scan(batch, [Measure("__m", "max", F.col("ts"))], ["seq"], inclusive=False)
            m = F.greatest(F.col("__m"), F.lit(carried).cast("long")) if carried is not None else F.col("__m")
            start = F.col("ts") - F.pmod(F.col("ts"), F.lit(size))
            classified = (
                scanned.withColumn("__M", m)
                .withColumn("window_start", start.cast("long"))
                .withColumn("window_end", (start + F.lit(size)).cast("long"))
                .withColumn(
                    "tier",
                    F.when(F.col("__M").isNull() | (F.col("__M") < F.col("window_end") + delay), F.lit("on_time"))
                    .when(F.col("__M") < F.col("window_end") + delay + lateness, F.lit("late"))
                    .otherwise(F.lit("too_late")),
                )
                .persist()
            )
            newest = batch.agg(F.max("ts")).first()[0]
            top = max(v for v in (carried, newest) if v is not None)

            on_time = classified.where("tier = 'on_time'").groupBy("k", "window_start", "window_end").agg(
                F.count(F.lit(1)).alias("__new_on_time")
            )
            late_new = classified.where("tier = 'late'").groupBy("k", "window_start", "window_end").agg(
                F.count(F.lit(1)).alias("__new_late")
            )
            merged = (
                state.join(on_time, ["k", "window_start", "window_end"], "full")
                .join(late_new, ["k", "window_start", "window_end"], "full")
                .select(
                    "k",
                    "window_start",
                    "window_end",
                    (F.coalesce("on_time", F.lit(0)) + F.coalesce("__new_on_time", F.lit(0))).alias("on_time"),
                    F.coalesce("late_seen", F.lit(0)).alias("__late_before"),
                    F.coalesce("__new_late", F.lit(0)).alias("__new_late"),
                    F.coalesce("first_sent", F.lit(False)).alias("first_sent"),
                )
                .persist()
            )
            per_window = F.struct("k", "window_start")
            ranked = (
                classified.where("tier = 'late'")
                .join(merged.select("k", "window_start", "on_time", "__late_before"), ["k", "window_start"], "left")
                .withColumn(
                    "__rank",
                    F.col("__late_before") + F.row_number().over(Window.partitionBy(per_window).orderBy("seq")),
                )
            )
            updates = ranked.select(
                F.col("k").alias(key),
                "window_start",
                "window_end",
                (F.col("on_time") + F.col("__rank")).cast("long").alias("count"),
                ((F.col("on_time") > 0) | (F.col("__rank") > 1)).alias("is_update"),
            )
            closing = merged.where(
                ~F.col("first_sent") & (F.col("on_time") > 0) & (F.lit(top) >= F.col("window_end") + delay)
            )
            firsts = closing.select(
                F.col("k").alias(key), "window_start", "window_end", F.col("on_time").cast("long").alias("count"), F.lit(False).alias("is_update")
            )
            append_batch(firsts.unionByName(updates), out_path, batch_id)
            append_batch(classified.where("tier = 'too_late'").select("seq", F.col("k").alias(key), "ts"), too_late_path, batch_id)

            sent = F.col("first_sent") | ((F.col("on_time") > 0) & (F.lit(top) >= F.col("window_end") + delay)) | (
                F.col("__late_before") + F.col("__new_late") > 0
            )
            open_windows = merged.select(
                "k",
                "window_start",
                "window_end",
                F.col("on_time").cast("long").alias("on_time"),
                (F.col("__late_before") + F.col("__new_late")).cast("long").alias("late_seen"),
                sent.alias("first_sent"),
            ).where(F.lit(top) < F.col("window_end") + delay + lateness)
            append_batch(open_windows, w_path, batch_id)
            append_batch(spark.createDataFrame([(int(top),)], "max_ts long"), m_path, batch_id)
            merged.unpersist()
            classified.unpersist()
        finally:
            batch.unpersist()

    return (
        rows.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .start()
    )
