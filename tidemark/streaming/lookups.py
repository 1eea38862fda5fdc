"""Micro-batch lookups against dimensions that live outside the stream."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.alerts import alert_on_signal
from tidemark.streaming.outputs import append_batch


class RefreshingDimension:
    """A dimension loaded by ``load()`` and kept persisted until it is older
    than ``ttl_ms``, then reloaded at the next batch: the set-based form of a
    lookup cache whose entries expire a fixed time after they were loaded."""

    def __init__(self, load: Callable[[], DataFrame], ttl_ms: int, clock: Callable[[], float] = time.time):
        self.load, self.ttl_ms, self.clock = load, ttl_ms, clock
        self.loaded_at: float | None = None
        self.current: DataFrame | None = None
        self.loads = 0

    def get(self) -> DataFrame:
        now = self.clock() * 1000
        if self.current is None or now - self.loaded_at >= self.ttl_ms:
            if self.current is not None:
                self.current.unpersist()
            self.current = self.load().persist()
            self.loaded_at = now
            self.loads += 1
        return self.current


def start_refreshing_lookup(
    facts: DataFrame,
    dimension: RefreshingDimension,
    on: str,
    value_col: str,
    out_path: str,
    checkpoint: str,
    default: str = "",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Left-join each micro-batch of ``facts`` to the current dimension on
    ``on``; a miss gives ``default``. Rows are appended per batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        dim = dimension.get()
        joined = batch.join(dim, [on], "left").withColumn(value_col, F.coalesce(F.col(value_col), F.lit(default)))
        append_batch(joined, out_path, batch_id)

    return (
        facts.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .start()
    )


def start_signal_alerts(
    readings: DataFrame,
    read_signals: Callable[[], DataFrame],
    out_path: str,
    checkpoint: str,
    threshold: float = 100.0,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Alert on streamed readings above ``threshold`` while the latest global
    signal at the reading's time is ``HIGH``. The signal table is read afresh
    each micro-batch (``read_signals``), so levels that have arrived by then
    apply; the as-of match itself is the global two-level scan."""

    def write(batch: DataFrame, batch_id: int) -> None:
        signals = read_signals().where(F.col("level").isin("LOW", "HIGH")).select("ts", "seq", "level")
        alerts = alert_on_signal(
            batch.select("seq", "sensor_id", "ts", "temperature"),
            signals,
            "ts",
            "seq",
            "level",
            alert_level="HIGH",
            default_level="LOW",
            reading_predicate=F.col("temperature") > F.lit(threshold),
        )
        append_batch(alerts, out_path, batch_id)

    return (
        readings.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .start()
    )


def start_latest_lookup(
    lines: DataFrame,
    parse_facts: Callable[[DataFrame], DataFrame],
    parse_versions: Callable[[DataFrame], DataFrame],
    out_path: str,
    state_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Enrich each fact line with the latest version that arrived before it,
    over one stream carrying both kinds of lines (``seq`` order).

    Per micro-batch the facts ``(seq, name, city_id)`` are matched against
    the versions ``(seq, city_id, city_name)`` of the batch plus the latest
    version per key carried from earlier batches, with the parallel as-of
    scan, so a hot key is spread over tasks; a miss gives ''. The carried
    state holds one row per key, stored per batch id under ``state_path``.
    """
    from pyspark.errors import AnalysisException

    from tidemark.operators.asof import as_of_join

    spark = lines.sparkSession

    def carried(batch_id: int) -> DataFrame | None:
        try:
            written = spark.read.parquet(state_path)
        except AnalysisException:
            return None
        last = written.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
        return None if last is None else written.where(F.col("batch_id") == last).drop("batch_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            facts = parse_facts(batch).select("seq", "name", "city_id")
            versions = parse_versions(batch).select(F.col("seq").alias("v_seq"), "city_id", "city_name")
            before = carried(batch_id)
            if before is not None:
                versions = before.select("v_seq", "city_id", "city_name").unionByName(versions)
            matched = as_of_join(facts, versions, ["city_id"], "seq", "v_seq", "v_seq", ["city_name"], strict=True)
            append_batch(matched.withColumn("city_name", F.coalesce("city_name", F.lit(""))), out_path, batch_id)
            latest = versions.groupBy("city_id").agg(F.max(F.struct("v_seq", "city_name")).alias("__l"))
            append_batch(latest.select("city_id", "__l.v_seq", "__l.city_name"), state_path, batch_id)
        finally:
            batch.unpersist()

    return (
        lines.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .start()
    )
