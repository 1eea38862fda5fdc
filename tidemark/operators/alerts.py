"""Keyed stateful alerts, evaluated in arrival order over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.asof import as_of_join
from tidemark.operators.scan import Measure, order_splits, prefix_scan

# Folds one run of non-falling readings, in arrival order, into the times of
# the alerts its timers raise. Readings that repeat a value come as one, with the
# latest of their times: it alone decides whether the timer fires there. State: the pending timer's due time (or null)
# and the alerts so far. A timer due at or before a reading fires before the
# reading is handled; a rise with no pending timer sets one at ts + hold.
_RUN_FOLD = """
aggregate(
  events,
  named_struct('due', CAST(NULL AS BIGINT), 'alerts', CAST(array() AS ARRAY<BIGINT>)),
  (acc, e) -> named_struct(
    'due', CASE
             WHEN acc.due IS NOT NULL AND e.ts >= acc.due THEN
               CASE WHEN e.rise THEN e.ts + {hold} ELSE CAST(NULL AS BIGINT) END
             WHEN acc.due IS NULL AND e.rise THEN e.ts + {hold}
             ELSE acc.due END,
    'alerts', CASE WHEN acc.due IS NOT NULL AND e.ts >= acc.due
                   THEN concat(acc.alerts, array(acc.due)) ELSE acc.alerts END),
  acc -> CASE WHEN acc.due IS NOT NULL AND (next_ts IS NULL OR next_ts >= acc.due)
              THEN concat(acc.alerts, array(acc.due)) ELSE acc.alerts END
)
"""


def sustained_rise_alerts(df: DataFrame, key: str, value: str, time: str, seq: str, hold: int) -> DataFrame:
    """Alert when ``value`` keeps rising, with no fall, for ``hold`` ms.

    Per key in ``seq`` order: a strict rise with no pending timer sets one due
    at ``time + hold``; a fall cancels it; an equal value changes nothing. A
    timer due at or before a reading's time fires first; pending timers fire at
    end of input. Returns ``(key, alert_ts)``.

    A fall clears all state, so the readings split into runs that start at a
    fall and are independent of each other. The previous value and the run
    number come from two keyed two-level scans; each run is then folded in
    order, together with the time of the fall that ends it (the only reading
    of the next run that can still fire the last timer). What is held per run
    grows with its rises only: a sensor stuck at one value adds nothing.
    """
    rows = df.where(F.col(value).isNotNull()).select(key, value, time, seq)
    splits = order_splits(rows, seq)
    prev = prefix_scan(
        rows,
        [Measure("__prev", "max", F.struct(F.col(seq).alias("s"), F.col(value).alias("v")))],
        [seq],
        [key],
        inclusive=False,
        splits=splits,
    )
    flagged = prev.withColumn("__rise", F.coalesce(F.col(value) > F.col("__prev.v"), F.lit(False))).withColumn(
        "__fall", F.coalesce(F.col(value) < F.col("__prev.v"), F.lit(False))
    )
    runs = prefix_scan(
        flagged,
        [Measure("__run", "sum", F.col("__fall").cast("int")), Measure("__rises", "sum", F.col("__rise").cast("int"))],
        [seq],
        [key],
        materialize=True,
        splits=splits,
    )
    steps = runs.groupBy(key, "__run", "__rises", "__rise").agg(
        F.max(F.col(time).cast("long")).alias("ts"), F.min(F.struct(F.col(seq).alias("s"), F.col(time).cast("long").alias("ts"))).alias("first")
    )
    per_run = steps.groupBy(key, "__run").agg(
        F.array_sort(F.collect_list(F.struct("__rises", (~F.col("__rise")).alias("after"), "ts", F.col("__rise").alias("rise")))).alias("events"),
        F.min("first").alias("first"),
    )
    starts = per_run.select(F.col(key).alias("__k"), (F.col("__run") - 1).alias("__prev_run"), F.col("first.ts").alias("next_ts"))
    joined = per_run.join(
        starts, (F.col(key).eqNullSafe(F.col("__k"))) & (F.col("__run") == F.col("__prev_run")), "left"
    )
    alerts = joined.select(key, F.explode(F.expr(_RUN_FOLD.format(hold=int(hold)))).alias("alert_ts"))
    return alerts


def gate_by_control(
    readings: DataFrame, commands: DataFrame, key: str, ts: str, duration: str, seq: str
) -> DataFrame:
    """Readings that fall while their key's gate is open.

    Each command opens the gate at ``ts`` and closes it at ``ts + duration``;
    any close shuts it, also one from an earlier command. At equal times opens
    come first, then closes, then readings. The last open or close at or before
    a reading decides: the running maximum of ``(time, kind)`` over the control
    events, computed per key by the two-level scan.
    """
    cmds = commands.where(F.col(duration).isNotNull())
    opens = cmds.select(key, F.col(ts).alias("__t"), F.lit(0).alias("__kind"))
    closes = cmds.select(key, (F.col(ts) + F.col(duration)).alias("__t"), F.lit(1).alias("__kind"))
    control = opens.unionByName(closes).select(
        key,
        "__t",
        "__kind",
        F.lit(None).cast("long").alias("__seq"),
        F.lit(None).cast(readings.select(F.struct(*readings.columns)).schema[0].dataType).alias("__row"),
    )
    reads = readings.select(
        key, F.col(ts).alias("__t"), F.lit(2).alias("__kind"), F.col(seq).alias("__seq"), F.struct(*readings.columns).alias("__row")
    )
    both = control.unionByName(reads)
    last = F.when(F.col("__kind") < 2, F.struct(F.col("__t").alias("t"), F.col("__kind").alias("kind")))
    scanned = prefix_scan(both, [Measure("__last", "max", last)], ["__t", "__kind", "__seq"], [key])
    passed = scanned.where((F.col("__kind") == 2) & (F.col("__last.kind") == 0))
    return passed.select(*[F.col(f"__row.{c}").alias(c) for c in readings.columns])


def alert_on_signal(
    readings: DataFrame,
    signals: DataFrame,
    ts: str,
    seq: str,
    level: str,
    alert_level: str,
    default_level: str,
    reading_predicate,
) -> DataFrame:
    """Readings matching ``reading_predicate`` while the latest global signal
    (largest ``(ts, seq)`` at or before the reading) equals ``alert_level``;
    before any signal the level is ``default_level``.

    The signal is global, so this is an as-of join with no key: a global
    two-level scan, with only the filtered readings taking part.
    """
    hits = readings.where(reading_predicate)
    joined = as_of_join(
        hits,
        signals.select(F.col(ts).alias("__sig_ts"), F.col(seq).alias("__sig_seq"), F.col(level).alias("__level")),
        [],
        fact_time=ts,
        version_time="__sig_ts",
        version_tiebreak="__sig_seq",
        payload=["__level"],
    )
    return joined.where(F.coalesce(F.col("__level"), F.lit(default_level)) == F.lit(alert_level)).select(*readings.columns)
