"""Prefix aggregates in a fixed order, safe for hot keys and global orders.

A running aggregate ``agg(x) OVER (PARTITION BY key ORDER BY o ROWS UNBOUNDED
PRECEDING)`` puts every row of a key into one task, and with no key, every row
of the table. When one key holds a large share of the rows, that task is the
whole job. The scan here splits the order into ``buckets`` ranges instead:

1. rows are shuffled once by ``(key, bucket)``, so a hot key spreads over many
   tasks, and the aggregate is computed inside each bucket;
2. each bucket's total is aggregated map-side before its own shuffle, which
   then carries one partial row per task and bucket;
3. an exclusive prefix over the bucket totals runs on that small table, one row
   per non-empty ``(key, bucket)``;
4. the prefix is joined back on ``(key, bucket)`` and combined with the
   in-bucket value.

The supported aggregates are associative (sum, count, min, max, including min
and max of structs), so the result equals the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_dir

_BUCKET = "__bucket"
_KEY = "__key"


@dataclass(frozen=True)
class Measure:
    """One running aggregate: ``kind`` is sum, count, min or max of ``expr``."""

    name: str
    kind: str
    expr: Column


def aggregate(kind: str, expr: Column) -> Column:
    """The total of a measure over a group of rows."""
    if kind == "sum":
        return F.sum(expr)
    if kind == "count":
        return F.count(expr)
    if kind == "max":
        return F.max(expr)
    if kind == "min":
        return F.min(expr)
    raise ValueError(f"unsupported running aggregate: {kind}")


def combine(kind: str, before: Column, inside: Column) -> Column:
    """The total of a measure over rows from the totals of both halves."""
    if kind == "count":
        return F.coalesce(before, F.lit(0)) + F.coalesce(inside, F.lit(0))
    if kind == "sum":
        return F.when(before.isNull(), inside).when(inside.isNull(), before).otherwise(before + inside)
    if kind == "max":
        return F.greatest(before, inside)
    return F.least(before, inside)


def _default_buckets(df: DataFrame) -> int:
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(64, 4 * partitions)


def _bucket_splits(df: DataFrame, col: str, buckets: int, bounds: tuple | None) -> list[float] | None:
    """Increasing split points for ``buckets`` ranges of ``col``.

    From ``bounds`` the ranges are equal-width; otherwise they are
    approximate quantiles, so each range holds about the same number of rows
    however the values are spread (an outlier far from the rest cannot pull
    every row into one range). Returns None when ``col`` has no values.
    """
    if buckets <= 1:
        return [float("-inf"), float("inf")]
    if bounds is not None:
        lo, hi = bounds
        if lo is None:
            return None
        width = (float(hi) - float(lo) + 1.0) / buckets
        inner = [float(lo) + width * i for i in range(1, buckets)]
    else:
        probs = [i / buckets for i in range(1, buckets)]
        inner = df.approxQuantile(col, probs, 1.0 / (4 * buckets))
        if not inner and df.where(F.col(col).isNotNull()).limit(1).count() == 0:
            return None
    return [float("-inf"), *sorted(set(inner)), float("inf")]


def order_splits(df: DataFrame, col: str, buckets: int | None = None) -> list[float] | None:
    """Quantile split points of ``col`` for :func:`prefix_scan`, to share
    between scans over the same order."""
    return _bucket_splits(df, col, buckets or _default_buckets(df), None)


def prefix_scan(
    df: DataFrame,
    measures: Sequence[Measure],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    inclusive: bool = True,
    buckets: int | None = None,
    bounds: tuple | None = None,
    materialize: bool = False,
    splits: list[float] | None = None,
) -> DataFrame:
    """Add one column per measure: its aggregate over the rows of the same
    ``partition_by`` key that come before the row in ``order_by`` order, the
    row itself included when ``inclusive``.

    ``order_by[0]`` must be numeric; it defines the bucket ranges. Rows that
    tie on the whole ``order_by`` list are ordered arbitrarily, so callers pass
    a unique tiebreak (usually an arrival sequence number). Keys compare null
    equal to null. A count over an empty prefix is 0; other measures are null.

    Ranges of ``order_by[0]`` come from approximate quantiles (one pass over
    that column), so they hold similar row counts. ``bounds=(lo, hi)`` uses
    equal-width ranges instead, with no pass.
    ``materialize`` checkpoints ``df`` first (to ``spark.checkpoint.dir``), so a
    costly input is computed once rather than once per branch. ``splits``
    (from :func:`order_splits`) reuses ranges computed for an earlier scan
    over the same order column.
    """
    if materialize:
        checkpoint_dir(df.sparkSession)
        df = df.checkpoint(eager=True)
    buckets = buckets or _default_buckets(df)
    first = order_by[0]
    if splits is None:
        splits = _bucket_splits(df, first, buckets, bounds)
    if splits is None:
        # No rows to order: keep the columns and the measures' result types.
        typed = [F.lit(None).cast(df.select(aggregate(m.kind, m.expr)).schema[0].dataType).alias(m.name) for m in measures]
        return df.select("*", *typed)
    if len(splits) < 3:
        bucketed = df.withColumn(_BUCKET, F.lit(0).cast("long"))
    else:
        bucketed = (
            Bucketizer(splits=splits, inputCol="__order_value", outputCol=_BUCKET, handleInvalid="keep")
            .transform(df.withColumn("__order_value", F.col(first).cast("double")))
            .withColumn(_BUCKET, F.col(_BUCKET).cast("long"))
            .drop("__order_value")
        )
    # Keys travel as one struct: struct equality treats null fields as equal,
    # and joining on the same struct keeps the shuffle's partitioning.
    keys = [_KEY] if partition_by else []
    base = bucketed
    if keys:
        base = base.withColumn(_KEY, F.struct(*[F.col(k) for k in partition_by]))
    spread = base.repartition(*keys, _BUCKET)

    upto = Window.unboundedPreceding, (Window.currentRow if inclusive else -1)
    inner = Window.partitionBy(*keys, _BUCKET).orderBy(*order_by).rowsBetween(*upto)
    inside_cols = [aggregate(m.kind, m.expr).over(inner).alias(f"__in_{m.name}") for m in measures]
    with_inside = spread.select("*", *inside_cols)

    totals = base.groupBy(*keys, _BUCKET).agg(
        *[aggregate(m.kind, m.expr).alias(f"__tot_{m.name}") for m in measures]
    )
    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        *[F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)],
        F.col(_BUCKET).alias("__pre_bucket"),
        *[
            aggregate("sum" if m.kind == "count" else m.kind, F.col(f"__tot_{m.name}"))
            .over(earlier)
            .alias(f"__pre_{m.name}")
            for m in measures
        ],
    )
    if not keys:
        # One row per bucket: the table is bounded by ``buckets``.
        before = F.broadcast(before)
    cond = [F.col(k) == F.col(f"__key{i}") for i, k in enumerate(keys)] + [
        F.col(_BUCKET) == F.col("__pre_bucket")
    ]
    joined = with_inside.join(before, cond, "left")
    out_cols = [F.col(c) for c in df.columns]
    for m in measures:
        combined = combine(m.kind, F.col(f"__pre_{m.name}"), F.col(f"__in_{m.name}"))
        out_cols.append(combined.alias(m.name))
    return joined.select(*out_cols)
