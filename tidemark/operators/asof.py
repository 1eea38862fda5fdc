"""As-of joins: each fact row takes the latest version of its key at or before
its own position in time.

Plan: the facts and versions are unioned with a side tag and ordered by
``(time, side, tiebreak)``, versions before facts at equal times. The version a
fact sees is then the running maximum of ``(time, tiebreak, payload)`` over the
version rows before it, which the two-level scan computes with one shuffle and
no row multiplication. A version that sets a field to null is respected,
because the payload travels as one struct.

Keys compare null equal to null; drop null keys first when they must not match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import Measure, prefix_scan

_SIDE = "__side"
_T = "__t"
_TIE = "__tie"


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    fact_time: str,
    version_time: str,
    version_tiebreak: str,
    payload: Sequence[str],
    fact_tiebreak: str | None = None,
    how: str = "left",
    strict: bool = False,
    tie_first: bool = False,
    materialize: bool = False,
) -> DataFrame:
    """Add ``payload`` columns of the latest version with ``version_time <=
    fact_time`` (``<`` when ``strict``); among equal times the largest
    ``version_tiebreak`` wins.

    ``how='inner'`` drops facts with no version; ``'left'`` keeps them with
    null payload. Times must be numeric. With ``tie_first`` rows order by
    ``(time, tiebreak)`` across both sides, so a version matches a fact only if
    it precedes it in that order (both tiebreaks must then be comparable, such
    as one arrival sequence). ``materialize`` checkpoints the combined input
    first, for inputs that are costly to recompute (parsed messages).
    """
    keys = list(keys)
    fact_cols = facts.columns
    # Facts sort after versions at equal times unless the match is strict.
    fact_side, version_side = (0, 1) if strict else (1, 0)
    f = facts.select(
        *[F.col(k) for k in keys],
        F.col(fact_time).cast("long").alias(_T),
        F.lit(fact_side).alias(_SIDE),
        (F.col(fact_tiebreak) if fact_tiebreak else F.lit(None)).cast("long").alias(_TIE),
        F.struct(*[F.col(c) for c in fact_cols]).alias("__fact"),
        F.lit(None).cast(versions.select(F.struct(*payload)).schema[0].dataType).alias("__ver"),
    )
    v = versions.select(
        *[F.col(k) for k in keys],
        F.col(version_time).cast("long").alias(_T),
        F.lit(version_side).alias(_SIDE),
        F.col(version_tiebreak).cast("long").alias(_TIE),
        F.lit(None).cast(f.schema["__fact"].dataType).alias("__fact"),
        F.struct(*payload).alias("__ver"),
    )
    both = f.unionByName(v)
    latest = F.when(
        F.col(_SIDE) == version_side,
        F.struct(F.col(_T).alias("t"), F.col(_TIE).alias("tie"), F.col("__ver").alias("p")),
    )
    order = [_T, _TIE, _SIDE] if tie_first else [_T, _SIDE, _TIE]
    scanned = prefix_scan(both, [Measure("__latest", "max", latest)], order, keys, materialize=materialize)
    out = scanned.where(F.col(_SIDE) == fact_side)
    if how == "inner":
        out = out.where(F.col("__latest").isNotNull())
    return out.select(*[F.col(f"__fact.{c}").alias(c) for c in fact_cols], *[F.col(f"__latest.p.{c}").alias(c) for c in payload])
