"""Lookup, interval and window joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.windows import window_start


def lookup_static(
    facts: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    default=None,
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Left join of ``facts`` to a dimension with one row per key; a miss gives
    ``default`` in each of ``value_cols``. Spark broadcasts the dimension if its
    measured size allows."""
    joined = facts.join(dim, list(on), "left")
    if default is None:
        return joined
    for c in value_cols:
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.lit(default)))
    return joined


def join_interval(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_ts: str,
    right_ts: str,
    lower: int,
    upper: int,
) -> DataFrame:
    """Pairs with equal keys and ``left_ts + lower <= right_ts <= left_ts + upper``.

    The range becomes an equi-join on ``(keys, time bucket)``: a right row sits
    in one bucket of width ``upper - lower + 1`` and a left row probes the (at
    most two) buckets its range touches. A hot key is thus spread over its time
    buckets instead of one join partition, and each pair is found once.
    Columns of both sides are kept; callers rename clashing names first.
    """
    width = max(upper - lower + 1, 1)
    keys = list(keys)
    r = right.withColumn("__bucket", F.floor(F.col(right_ts) / F.lit(width)).cast("long"))
    first = F.floor((F.col(left_ts) + F.lit(lower)) / F.lit(width)).cast("long")
    last = F.floor((F.col(left_ts) + F.lit(upper)) / F.lit(width)).cast("long")
    l = left.withColumn("__bucket", F.explode(F.sequence(first, last)))
    cond = [l[k] == r[k] for k in keys] + [l["__bucket"] == r["__bucket"]]
    cond.append(r[right_ts].between(l[left_ts] + F.lit(lower), l[left_ts] + F.lit(upper)))
    return l.join(r, cond, "inner").drop(l["__bucket"]).drop(r["__bucket"])


def join_window(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str, right_ts: str, size: int) -> DataFrame:
    """Pairs with equal keys whose times fall in the same tumbling window of
    ``size`` ms; adds ``window_start`` and ``window_end``."""
    l = left.withColumn("window_start", window_start(F.col(left_ts), size))
    r = right.withColumn("__ws", window_start(F.col(right_ts), size))
    cond = [l[k] == r[k] for k in keys] + [l["window_start"] == r["__ws"]]
    return l.join(r, cond, "inner").drop(r["__ws"]).withColumn("window_end", F.col("window_start") + F.lit(size))
