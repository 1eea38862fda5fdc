"""Keyed stateful processors for streams (``transformWithStateInPandas``).

Each processor keeps per-key state in the state store (RocksDB), so it
survives micro-batches and restarts from the checkpoint. A key's rows may
arrive in several pandas frames within a batch; the processors gather them
and apply them in arrival (``seq``) order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Stateful processors need the RocksDB state store; set it unless the
    session already names a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(key, ROCKSDB)


def _text(values) -> pd.Series:
    # Plain object dtype: Arrow-backed string columns do not convert back.
    return pd.Series(list(values), dtype=object)


def _ordered(rows: Iterator[pd.DataFrame], by: str) -> pd.DataFrame:
    frames = list(rows)
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).sort_values(by, kind="stable")


class SustainedRiseProcessor(StatefulProcessor):
    """Per sensor: a strict rise with no pending timer sets one ``hold`` ms
    later; a fall cancels it; a reading at or after the due time fires it
    first. A pending timer also fires when the event-time watermark passes it.

    Input ``(sensor_id, seq, ts, temperature)``; output ``(sensor_id, alert_ts)``.
    """

    def __init__(self, hold: int):
        self.hold = int(hold)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("rise", "prev DOUBLE, due LONG")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        df = _ordered(rows, "seq")
        prev, due = (None, None)
        if self.state.exists():
            prev, due = self.state.get()
            prev = None if prev is None or pd.isna(prev) else float(prev)
            due = None if due is None or pd.isna(due) else int(due)
        old_due = due
        alerts = []
        for ts, temp in zip(df.get("ts", []), df.get("temperature", [])):
            if temp is None or pd.isna(temp):
                continue
            ts = int(ts)
            if due is not None and ts >= due:
                alerts.append(due)
                due = None
            if prev is not None:
                if temp > prev and due is None:
                    due = ts + self.hold
                elif temp < prev:
                    due = None
            prev = float(temp)
        self.state.update((prev, due))
        if old_due is not None and old_due != due:
            self.handle.deleteTimer(old_due)
        if due is not None and due != old_due:
            self.handle.registerTimer(due)
        yield pd.DataFrame({"sensor_id": _text([key[0]] * len(alerts)), "alert_ts": pd.Series(alerts, dtype="int64")})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        fired = expiredTimerInfo.getExpiryTimeInMs()
        prev, due = self.state.get() if self.state.exists() else (None, None)
        if due is not None and not pd.isna(due) and int(due) == fired:
            self.state.update((prev, None))
            yield pd.DataFrame({"sensor_id": _text([key[0]]), "alert_ts": pd.Series([fired], dtype="int64")})
        else:
            yield pd.DataFrame({"sensor_id": _text([]), "alert_ts": pd.Series([], dtype="int64")})

    def close(self) -> None:
        pass


def sustained_rise_stream(readings: DataFrame, hold: int = 1_000, delay_ms: int = 0) -> DataFrame:
    """Stream form of :func:`tidemark.operators.alerts.sustained_rise_alerts`."""
    use_rocksdb_state(readings.sparkSession)
    timed = (
        readings.where(F.col("temperature").isNotNull())
        .select("sensor_id", "seq", "ts", "temperature", F.timestamp_millis("ts").alias("event_time"))
        .withWatermark("event_time", f"{delay_ms} milliseconds")
    )
    return timed.groupBy("sensor_id").transformWithStateInPandas(
        SustainedRiseProcessor(hold), "sensor_id STRING, alert_ts LONG", "append", "EventTime"
    )


class LatestValueProcessor(StatefulProcessor):
    """Per key: remember the latest version value by ``seq``; each fact row
    is answered with the value known when it arrived ('' when none, or no row
    with ``drop_misses``) and never revised. Input ``(key, seq, is_version,
    fact_name, value)``."""

    def __init__(self, drop_misses: bool = False):
        self.drop_misses = drop_misses

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("latest", "seq LONG, value STRING")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        df = _ordered(rows, "seq")
        seq, value = self.state.get() if self.state.exists() else (None, None)
        out_seq, out_name, out_value = [], [], []
        for r_seq, is_version, name, v in zip(df.get("seq", []), df.get("is_version", []), df.get("fact_name", []), df.get("value", [])):
            if is_version:
                if seq is None or r_seq > seq:
                    seq, value = int(r_seq), v
            elif value is not None or not self.drop_misses:
                out_seq.append(int(r_seq))
                out_name.append(name)
                out_value.append(value if value is not None else "")
        if seq is not None:
            self.state.update((seq, value))
        yield pd.DataFrame(
            {
                "seq": pd.Series(out_seq, dtype="int64"),
                "name": _text(out_name),
                "city_id": pd.Series([key[0]] * len(out_seq), dtype="int32"),
                "city_name": _text(out_value),
            }
        )

    def close(self) -> None:
        pass


def latest_lookup_stream(facts: DataFrame, versions: DataFrame, drop_misses: bool = False) -> DataFrame:
    """Stream form of ``city_lookup_latest``: ``facts (seq, name, city_id)``
    and ``versions (seq, city_id, city_name)`` tagged and keyed by city. With
    ``drop_misses`` it is the arrival-time join (``city_join_arrival_time``):
    facts with no version yet are dropped."""
    use_rocksdb_state(facts.sparkSession)
    no_text = F.lit(None).cast("string")
    tagged = facts.select(
        "city_id", "seq", F.lit(False).alias("is_version"), F.col("name").alias("fact_name"), no_text.alias("value")
    ).unionByName(
        versions.select(
            "city_id", "seq", F.lit(True).alias("is_version"), no_text.alias("fact_name"), F.col("city_name").alias("value")
        )
    )
    return tagged.groupBy("city_id").transformWithStateInPandas(
        LatestValueProcessor(drop_misses), "seq LONG, name STRING, city_id INT, city_name STRING", "append", "None"
    )


def transaction_alert_stream(txns: DataFrame, predicate=None) -> DataFrame:
    """Stream form of ``transaction_alerts``: one alert per transaction that
    matches ``predicate`` (every one by default). The alert needs no state,
    so it is a filter and a hot account spreads over all tasks; the
    per-account state lives in :func:`account_state_stream`."""
    if predicate is not None:
        txns = txns.where(predicate)
    return txns.select("txn_id", "account_id")


def account_state_stream(txns: DataFrame) -> DataFrame:
    """Per-account state kept across micro-batches and restarts in the
    checkpoint: transactions seen and the latest event time, as a streaming
    aggregate for update mode. Partial aggregation before the shuffle keeps a
    hot account to one row per task."""
    return txns.groupBy("account_id").agg(F.count(F.lit(1)).alias("transactions"), F.max("ts").alias("last_ts"))


class FollowupProcessor(StatefulProcessor):
    """Per user: report each row on arrival and register a timer ``after`` ms
    past its time; equal timers merge, and each fires once as a follow-up when
    the event-time watermark passes it.

    Input ``(user, seq, at)``; output ``(kind, seq, user, at)``.
    """

    def __init__(self, after: int):
        self.after = int(after)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def _frame(self, kinds, seqs, users, ats) -> pd.DataFrame:
        return pd.DataFrame(
            {"kind": _text(kinds), "seq": pd.Series(seqs, dtype="Int64"), "user": _text(users), "at": pd.Series(ats, dtype="int64")}
        )

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        df = _ordered(rows, "seq")
        seqs = [int(s) for s in df.get("seq", [])]
        ats = [int(a) for a in df.get("at", [])]
        for at in set(ats):
            self.handle.registerTimer(at + self.after)
        yield self._frame(["arrival"] * len(seqs), seqs, [key[0]] * len(seqs), ats)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield self._frame(["timer"], [None], [key[0]], [expiredTimerInfo.getExpiryTimeInMs()])

    def close(self) -> None:
        pass


def followup_stream(views: DataFrame, at: str = "ts", after: int = 10_000, delay_ms: int = 0) -> DataFrame:
    """Stream form of the follow-up jobs: ``at`` is the event-time column in
    ms (``ts``, or the arrival time in ms for arrival-time follow-ups)."""
    use_rocksdb_state(views.sparkSession)
    timed = (
        views.where(F.col("user").isNotNull())
        .select("user", "seq", F.col(at).cast("long").alias("at"), F.timestamp_millis(F.col(at)).alias("event_time"))
        .withWatermark("event_time", f"{delay_ms} milliseconds")
    )
    return timed.groupBy("user").transformWithStateInPandas(
        FollowupProcessor(after), "kind STRING, seq LONG, user STRING, at LONG", "append", "EventTime"
    )


class GateProcessor(StatefulProcessor):
    """Per sensor: keep the open and close events of the commands and buffer
    readings until the event-time watermark passes them; a reading then
    passes when the latest event at or before it (opens before closes at equal
    times) is an open. Events older than the latest one at or before the
    watermark are evicted.

    Input ``(sensor_id, kind, seq, ts, duration_ms, temperature)`` with kind
    ``command`` or ``reading``.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.events = handle.getListState("events", "t LONG, kind INT")
        self.readings = handle.getListState("readings", "seq LONG, ts LONG, temperature DOUBLE")

    def _load(self, state):
        return list(state.get()) if state.exists() else []

    def _store(self, state, items):
        state.clear()
        if items:
            state.put(items)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        df = _ordered(rows, "seq")
        events = self._load(self.events)
        readings = self._load(self.readings)
        for kind, seq, ts, dur, temp in zip(df["kind"], df["seq"], df["ts"], df["duration_ms"], df["temperature"]):
            if kind == "command":
                if dur is None or pd.isna(dur):
                    continue
                events.append((int(ts), 0))
                events.append((int(ts) + int(dur), 1))
            else:
                readings.append((int(seq), int(ts), None if temp is None or pd.isna(temp) else float(temp)))
                self.handle.registerTimer(int(ts))
        self._store(self.events, events)
        self._store(self.readings, readings)
        yield self._out([])

    def _out(self, rows) -> pd.DataFrame:
        return pd.DataFrame(
            {
                "seq": pd.Series([r[0] for r in rows], dtype="int64"),
                "sensor_id": _text([r[1] for r in rows]),
                "ts": pd.Series([r[2] for r in rows], dtype="int64"),
                "temperature": pd.Series([r[3] for r in rows], dtype="float64"),
            }
        )

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs()
        events = sorted(self._load(self.events))
        readings = self._load(self.readings)
        passed, waiting = [], []
        for seq, ts, temp in readings:
            if ts > watermark:
                waiting.append((seq, ts, temp))
                continue
            last = None
            for e in events:
                if e[0] <= ts:
                    last = e
                else:
                    break
            if last is not None and last[1] == 0:
                passed.append((seq, key[0], ts, temp))
        settled = [e for e in events if e[0] <= watermark]
        self._store(self.events, ([settled[-1]] if settled else []) + [e for e in events if e[0] > watermark])
        self._store(self.readings, waiting)
        yield self._out(passed)

    def close(self) -> None:
        pass


def gate_stream(readings: DataFrame, commands: DataFrame, delay_ms: int = 0) -> DataFrame:
    """Stream form of :func:`tidemark.operators.alerts.gate_by_control` over
    ``readings (seq, sensor_id, ts, temperature)`` and ``commands (seq,
    sensor_id, ts, duration_ms)``."""
    use_rocksdb_state(readings.sparkSession)
    r = readings.select("sensor_id", F.lit("reading").alias("kind"), "seq", "ts", F.lit(None).cast("long").alias("duration_ms"), "temperature")
    c = commands.select("sensor_id", F.lit("command").alias("kind"), "seq", "ts", "duration_ms", F.lit(None).cast("double").alias("temperature"))
    both = r.unionByName(c).withColumn("event_time", F.timestamp_millis("ts")).withWatermark("event_time", f"{delay_ms} milliseconds")
    return both.groupBy("sensor_id").transformWithStateInPandas(
        GateProcessor(), "seq LONG, sensor_id STRING, ts LONG, temperature DOUBLE", "append", "EventTime"
    )
