"""Joins of two streams by event time: pairs within an interval or a window, and
each fact with the version of its key that was valid at the fact's event time."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidemark.streaming.stateful import _ordered, _text, use_rocksdb_state



def _timed(stream: DataFrame, ts: str, name: str, delay: int) -> DataFrame:
    return stream.withColumn(name, F.timestamp_millis(ts)).withWatermark(name, f"{delay} milliseconds")


def interval_join_stream(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str, right_ts: str, lower: int, upper: int, delay: int
) -> DataFrame:
    """Stream form of :func:`tidemark.operators.joins.join_interval`, with both
    sides at most ``delay`` ms out of order.

    Each side's rows are kept until the other side's time is past all that they could
    pair with. As in a table join, a busy key is spread over buckets of time. The key
    columns of the left side stay; other clashing names have to be renamed first.
    """
    width = max(upper - lower + 1, 1)
    bucket = lambda ts, by: F.floor((F.col(ts) + by) / width)
    probes = _timed(left, left_ts, "__left_time", delay).withColumn("__probe", F.explode(F.sequence(bucket(left_ts, lower), bucket(left_ts, upper))))
    stored = _timed(right, right_ts, "__right_time", delay).withColumn("__bucket", bucket(right_ts, 0))
    stored = stored.withColumnsRenamed({k: f"__right_{k}" for k in keys})
    same = " AND ".join([f"`{k}` = `__right_{k}`" for k in keys] + ["__probe = __bucket"])
    near = f"__right_time BETWEEN __left_time + INTERVAL {lower / 1000:.3f} SECOND AND __left_time + INTERVAL {upper / 1000:.3f} SECOND"
    return probes.join(stored, F.expr(f"{same} AND {near}")).drop("__left_time", "__right_time", "__probe", "__bucket", *(f"__right_{k}" for k in keys))


def window_join_stream(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str, right_ts: str, size: int, delay: int) -> DataFrame:
    """Stream form of :func:`tidemark.operators.joins.join_window`, with both sides at
    most ``delay`` ms out of order. A window's rows are dropped once time has passed it."""
    window = lambda name: F.window(name, f"{size} milliseconds")
    l = _timed(left, left_ts, "__left_time", delay).withColumn("__window", window("__left_time")).drop("__left_time")
    r = _timed(right, right_ts, "__right_time", delay).withColumn("__window", window("__right_time")).drop("__right_time")
    joined = l.join(r, [*keys, "__window"])
    return joined.withColumns({"window_start": F.unix_millis("__window.start"), "window_end": F.unix_millis("__window.end")}).drop("__window")


_OUT = "seq LONG, user_name STRING, city_id INT, ts LONG, city_name STRING"


def _empty_output() -> pd.DataFrame:
    return pd.DataFrame(
        {
            "seq": pd.Series([], dtype="int64"),
            "user_name": _text([]),
            "city_id": pd.Series([], dtype="int32"),
            "ts": pd.Series([], dtype="int64"),
            "city_name": _text([]),
        }
    )


class TemporalJoinProcessor(StatefulProcessor):
    """Per key: keep versions ``(ts, seq, name)`` and buffer facts until the
    event-time watermark passes them; then answer each fact with the version
    of largest ``(ts, seq)`` not after the fact's ``ts`` (facts without one are
    dropped, as in an inner join). Versions older than the newest one at or
    before the watermark can no longer be chosen and are evicted.

    Input rows ``(city_id, is_version, seq, ts, user_name, city_name)``.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.versions = handle.getListState("versions", "ts LONG, seq LONG, name STRING")
        self.facts = handle.getListState("facts", "seq LONG, ts LONG, user_name STRING")

    def _load(self, state):
        return list(state.get()) if state.exists() else []

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        df = _ordered(rows, "seq")
        versions = self._load(self.versions)
        facts = self._load(self.facts)
        for is_version, seq, ts, user, city in zip(df["is_version"], df["seq"], df["ts"], df["user_name"], df["city_name"]):
            if is_version:
                versions.append((int(ts), int(seq), city))
            else:
                facts.append((int(seq), int(ts), user))
                self.handle.registerTimer(int(ts))
        self.versions.clear()
        if versions:
            self.versions.put(versions)
        self.facts.clear()
        if facts:
            self.facts.put(facts)
        yield _empty_output()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs()
        versions = sorted(self._load(self.versions), key=lambda v: (v[0], v[1]))
        facts = self._load(self.facts)
        due = [f for f in facts if f[1] <= watermark]
        keep = [f for f in facts if f[1] > watermark]
        out = {"seq": [], "user_name": [], "city_id": [], "ts": [], "city_name": []}
        for seq, ts, user in due:
            match = None
            for v in versions:
                if v[0] <= ts:
                    match = v
                else:
                    break
            if match is not None:
                out["seq"].append(seq)
                out["user_name"].append(user)
                out["city_id"].append(key[0])
                out["ts"].append(ts)
                out["city_name"].append(match[2])
        settled = [v for v in versions if v[0] <= watermark]
        kept = ([settled[-1]] if settled else []) + [v for v in versions if v[0] > watermark]
        self.versions.clear()
        if kept:
            self.versions.put(kept)
        self.facts.clear()
        if keep:
            self.facts.put(keep)
        yield pd.DataFrame(
            {
                "seq": pd.Series(out["seq"], dtype="int64"),
                "user_name": _text(out["user_name"]),
                "city_id": pd.Series(out["city_id"], dtype="int32"),
                "ts": pd.Series(out["ts"], dtype="int64"),
                "city_name": _text(out["city_name"]),
            }
        )

    def close(self) -> None:
        pass


def temporal_join_stream(facts: DataFrame, versions: DataFrame, delay_ms: int) -> DataFrame:
    """Stream form of ``user_city_enrichment``: ``facts (seq, user_name,
    city_id, ts)`` and ``versions (seq, city_id, city_name, ts)``, both with
    event time ``ts`` in ms and ``delay_ms`` of allowed disorder.

    Facts are answered once the watermark passes them; a version must arrive
    before the watermark passes the facts it applies to.
    """
    use_rocksdb_state(facts.sparkSession)
    f = facts.select("city_id", F.lit(False).alias("is_version"), "seq", "ts", "user_name", F.lit(None).cast("string").alias("city_name"))
    v = versions.select("city_id", F.lit(True).alias("is_version"), "seq", "ts", F.lit(None).cast("string").alias("user_name"), "city_name")
    both = f.unionByName(v).withColumn("event_time", F.timestamp_millis("ts")).withWatermark("event_time", f"{delay_ms} milliseconds")
    return both.groupBy("city_id").transformWithStateInPandas(TemporalJoinProcessor(), _OUT, "append", "EventTime")
