"""Histories of what each key held, from changes in log order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import Measure, prefix_scan


def turning_points(changes: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The changes that give a key another ``value`` than it held, or any while it
    held none, and those with ``op`` ``d``, after which it holds none."""
    last = Measure("__held", "max", F.struct("seq", "op", F.col(value).alias("value")))
    known = prefix_scan(changes, [last], ["seq"], keys, inclusive=False, materialize=True)
    nothing = F.col("__held").isNull() | (F.col("__held.op") == "d")
    same = ~nothing & F.col(value).eqNullSafe(F.col("__held.value"))
    return known.where((F.col("op") == "d") | ~same).drop("__held")


def periods_between(turns: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The period that each turning point starts, up to the key's next one."""
    backwards = turns.withColumn("__back", -F.col("seq"))
    following = Measure("__next", "min", F.struct("seq", "broker_ts"))
    return prefix_scan(backwards, [following], ["__back"], keys, inclusive=False, materialize=True).where("op <> 'd'").select(
        *keys, value, F.col("seq").alias("from_seq"), F.col("broker_ts").alias("valid_from"),
        F.col("__next.seq").alias("to_seq"), F.col("__next.broker_ts").alias("valid_to"),
    )


def validity_periods(changes: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Periods in which each key held one ``value``, from changes with ``seq``,
    ``broker_ts`` and ``op`` (``d`` ends what the key holds).

    Null is a value like any other, and repeated values change nothing. The last
    period of a key that still exists has no end. A key with very many changes is
    spread over tasks.
    """
    return periods_between(turning_points(changes, keys, value), keys, value)
