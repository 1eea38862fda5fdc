"""Running aggregates over a whole stream, computed micro-batch by micro-batch.

Each micro-batch is scanned like a table, so a hot key is spread over tasks, and
each key's result is combined with what its earlier batches add up to. These totals
are kept in files. A batch writes those of its own keys only, under its own number, so
a repeated batch starts from the same totals and replaces what it wrote before.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.scan import Measure, aggregate, combine, prefix_scan
from tidemark.streaming.outputs import append_batch, batch_before


@dataclass(frozen=True)
class KeyedTable:
    """The newest row of each key, in files.

    Each batch adds the rows that it changes; every ``full_every``-th one writes all
    keys anew, so that reading takes no more than so many batches.
    """

    path: str
    keys: Sequence[str]
    full_every: int = 50

    def before(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """The rows as they were before ``batch_id``; None if there were none."""
        spark = batch.sparkSession
        try:
            written = spark.read.parquet(self.path).where(F.col("batch_id") < batch_id)
        except AnalysisException:
            # No batch has completed yet.
            return None
        start = written.where("whole = 1").agg(F.max("batch_id")).first()[0]
        if start is not None:
            written = written.where((F.col("batch_id") > start) | ((F.col("batch_id") == start) & (F.col("whole") == 1)))
        rest = [c for c in written.columns if c not in (*self.keys, "batch_id", "whole")]
        newest = written.groupBy(*self.keys).agg(F.max_by(F.struct(*rest), "batch_id").alias("__row"))
        return newest.select(*self.keys, *(F.col(f"__row.{c}").alias(c) for c in rest))

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Put the rows of ``changed`` in place of those with the same keys."""
        append_batch(changed, f"{self.path}/whole=0", batch_id)
        if batch_id and batch_id % self.full_every == 0:
            append_batch(self.before(changed, batch_id + 1), f"{self.path}/whole=1", batch_id)


    def of(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """:meth:`before` for the keys that occur in ``batch``."""
        rows = self.before(batch, batch_id)
        return None if rows is None else with_same_keys(rows, batch.select(*self.keys).distinct(), self.keys, "left_semi")


def with_same_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys``, of which the left side's stay. Null keys are equal."""
    renamed = right.withColumnsRenamed({k: f"__right_{k}" for k in keys})
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"__right_{k}")) for k in keys))
    return left.join(renamed, same, how).drop(*(f"__right_{k}" for k in keys))


def scan_from(
    batch: DataFrame, totals: DataFrame | None, measures: Sequence[Measure], order_by: Sequence[str], keys: Sequence[str], inclusive: bool = True
) -> tuple[DataFrame, DataFrame]:
    """``batch`` with its measures counted on from ``totals``, and the new totals of
    its keys. ``totals`` has the keys and a column for each measure."""
    names = [m.name for m in measures]
    rows = prefix_scan(batch, measures, order_by, keys, inclusive)
    sums = batch.groupBy(*keys).agg(*(aggregate(m.kind, m.expr).alias(m.name) for m in measures))
    if totals is None:
        return rows, sums
    earlier = totals.select(*keys, *(F.col(n).alias(f"__before_{n}") for n in names))

    def counted_on(df: DataFrame) -> DataFrame:
        joined = with_same_keys(df, earlier, keys, "left")
        return joined.withColumns({m.name: combine(m.kind, F.col(f"__before_{m.name}"), F.col(m.name)) for m in measures}).select(df.columns)

    return counted_on(rows), counted_on(sums)


@dataclass(frozen=True)
class EventTimeBuffer:
    """Holds rows back until no earlier ones are expected.

    Rows are released once the largest ``ts`` seen is more than ``delay`` ms ahead
    of them. Those that come even later go to ``late_path``. What waits, and how far
    time has come, is kept under ``path`` for each batch.
    """

    path: str
    late_path: str
    ts: str
    delay: int

    def release(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The waiting and new rows whose time has come."""
        spark, ts = batch.sparkSession, F.col(self.ts)
        waiting, clock = (batch_before(spark, f"{self.path}/{part}", batch_id) for part in ("waiting", "clock"))
        passed = None if clock is None else clock.first()["passed"]
        latest = batch.agg(F.max(ts)).first()[0]
        now = max(x for x in (passed, latest - self.delay - 1) if x is not None)
        if passed is not None:
            append_batch(batch.where(ts <= passed), self.late_path, batch_id)
            batch = batch.where(ts > passed)
        rows = batch if waiting is None else batch.unionByName(waiting)
        append_batch(rows.where(ts > now), f"{self.path}/waiting", batch_id)
        append_batch(spark.createDataFrame([(now,)], "passed long"), f"{self.path}/clock", batch_id)
        return rows.where(ts <= now)


def run_batches(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Hand each micro-batch that has rows to ``write``, read once."""

    def read_once(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                write(batch, batch_id)
        finally:
            batch.unpersist()

    query = stream.writeStream.foreachBatch(read_once).option("checkpointLocation", checkpoint)
    return query.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def start_running(
    stream: DataFrame,
    measures: Sequence[Measure],
    order_by: Sequence[str],
    keys: Sequence[str],
    path: str,
    state_path: str,
    checkpoint: str,
    inclusive: bool = True,
    buffer: EventTimeBuffer | None = None,
    finish: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Write each row of ``stream`` to ``path`` with its key's running ``measures``.

    Rows count in the order of ``order_by`` within a micro-batch, and batch after
    batch. With a ``buffer`` they count in the order of event time over the whole
    stream, once it releases them. ``finish`` makes the output from the rows. A
    restarted query carries on from ``state_path`` and repeats or loses nothing that
    :func:`tidemark.streaming.outputs.read_batches` reads.
    """
    state = KeyedTable(state_path, keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = buffer.release(batch, batch_id).persist() if buffer else batch
        scanned, totals = scan_from(rows, state.of(rows, batch_id), measures, order_by, keys, inclusive)
        append_batch(finish(scanned), path, batch_id)
        state.write(totals, batch_id)
        if buffer:
            rows.unpersist()

    return run_batches(stream, write, checkpoint, trigger)


def start_running_distinct(
    stream: DataFrame, keys: Sequence[str], id_col: str, seq: str, path: str, state_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write each row of ``stream`` to ``path`` with ``distinct_so_far``, the number
    of different non-null ``id_col`` values of its key up to it.

    The ids seen so far are kept exactly, one row each.
    """
    seen, counted = KeyedTable(f"{state_path}/ids", [*keys, id_col]), KeyedTable(f"{state_path}/counts", keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows, ids = scan_from(batch, seen.of(batch, batch_id), [Measure("__times", "count", F.col(id_col))], [seq], seen.keys)
        new = Measure("distinct_so_far", "count", F.when(F.col("__times") == 1, 1))
        marked = rows.persist()
        scanned, totals = scan_from(marked, counted.of(marked, batch_id), [new], [seq], keys)
        append_batch(scanned.drop("__times"), path, batch_id)
        seen.write(ids, batch_id)
        counted.write(totals, batch_id)
        marked.unpersist()

    return run_batches(stream, write, checkpoint, trigger)
