"""Reports on a window while it fills, raised by event-time timers.

Rows are first counted per key and step, which is spread over tasks however busy a
key is. A processor then gets at most one row for each step of a window. It reports
when the watermark has passed the end of a step, and forgets the window with its
last report, so every report is given once and never revised.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidemark.streaming.stateful import use_rocksdb_state
from tidemark.streaming.windows import with_event_time


class StepReports(StatefulProcessor):
    """Count so far of one ``(key, window_start)`` at the ends of its steps.

    Reports at every step from the first one with rows, or, with ``only_new``, at
    those that have rows and at the end of the window.
    """

    def __init__(self, key: str, size: int, step: int, only_new: bool):
        self.key, self.size, self.step, self.only_new = key, size, step, only_new

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.steps = handle.getMapState("steps", "step_end LONG", "n LONG")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        end = int(key[1]) + self.size
        due = set(self.handle.listTimers())
        for frame in rows:
            for step_end, n in zip(frame["step_end"].tolist(), frame["n"].tolist()):
                self.steps.updateValue((step_end,), (n,))
                wanted = {step_end, end} if self.only_new else set(range(step_end, end, self.step)) | {end}
                for at in wanted - due:
                    self.handle.registerTimer(at)
                due |= wanted
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        at = expiredTimerInfo.getExpiryTimeInMs()
        end = int(key[1]) + self.size
        count = sum(n for (step_end,), (n,) in self.steps.iterator() if step_end <= at)
        if at == end:
            self.steps.clear()
        yield pd.DataFrame(
            {self.key: pd.Series([key[0]], dtype=object), "window_start": [end - self.size], "window_end": [end], "step_end": [at], "count": [count], "is_final": [at == end]}
        )

    def close(self) -> None:
        pass


def _step_reports(df: DataFrame, key: str, ts: str, size: int, step: int, delay_ms: int, only_new: bool) -> DataFrame:
    if size % step:
        raise ValueError(f"a window of {size} ms can't be cut into steps of {step} ms")
    use_rocksdb_state(df.sparkSession)
    counted = with_event_time(df, ts, delay_ms).groupBy(F.window("event_time", f"{step} milliseconds").alias("w"), key).agg(F.count(F.lit(1)).alias("n"))
    step_start = F.unix_millis("w.start")
    steps = counted.select(
        key, (step_start - F.pmod(step_start, F.lit(size))).alias("window_start"), (step_start + step).alias("step_end"), "n", F.window_time("w").alias("event_time")
    )
    kind = df.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, window_start long, window_end long, step_end long, count long, is_final boolean"
    return steps.groupBy(key, "window_start").transformWithStateInPandas(StepReports(key, size, step, only_new), schema, "append", "EventTime")


def cumulative_reports(df: DataFrame, key: str, ts: str, size: int, step: int, delay_ms: int = 0) -> DataFrame:
    """Stream form of :func:`tidemark.operators.windows.cumulative_window`, in append mode.

    Rows later than ``delay_ms`` are dropped, as in every windowed stream."""
    return _step_reports(df, key, ts, size, step, delay_ms, only_new=False).drop("is_final")


def early_and_final_reports(df: DataFrame, key: str, ts: str, size: int, step: int, delay_ms: int = 0) -> DataFrame:
    """Stream form of :func:`tidemark.operators.windows.early_and_final`, in append
    mode: each window has exactly one row with ``is_final``, its last.

    Rows later than ``delay_ms`` are dropped, as in every windowed stream."""
    return _step_reports(df, key, ts, size, step, delay_ms, only_new=True)
