"""Quality rules: fixed limits, then robust multivariate outliers.

Documents whose statistics lie far from those of their language and source are
rejected. What is usual there is the minimum-covariance-determinant estimate:
the mean and covariance of the three quarters of the group's documents that lie
closest together. Concentration steps find them from several starts, and the estimate
with the smallest determinant counts. Junk in the group therefore can't widen the
limits that should catch it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.rows import select_rows, text_key
from tidemark.llm.scratch import Scratch
from tidemark.llm.statistics import (
    VECTOR_SPREAD,
    covariance,
    moments,
    squared_distance,
    text_vector,
    whitening,
    with_text_counts,
)

_SIZE = len(VECTOR_SPREAD)
_NAMES = [f"v{k}" for k in range(_SIZE)]
_GROUP = "struct<lang:string,source:string,start:int>"
_ESTIMATE = f"group {_GROUP}, mean array<double>, factor array<double>"
#: The kept share's covariance is smaller than that of the whole group by about this.
_TRIMMED = 1.6
#: The first start is from the medians of all documents, each other one from those of an eighth.
STARTS = 4


def base_failed(least_words: int = 10, most_repeated: int = 20) -> Column:
    """Under ``least_words`` words, or over ``most_repeated`` percent of them in
    passages that occur twice."""
    return (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))


def _distance() -> Column:
    """Squared distance of a row from the estimate joined to it."""
    factor = [[F.get("factor", F.lit(i * _SIZE + j)) for j in range(_SIZE)] for i in range(_SIZE)]
    return squared_distance([F.col(v) for v in _NAMES], [F.get("mean", F.lit(k)) for k in range(_SIZE)], factor)


def _from_medians(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in groups:
        part["mean"] = [[q[1] for q in row] for row in part["quartiles"]]
        part["factor"] = [
            np.diag([1 / max((q[2] - q[0]) / 1.349, least) for q, least in zip(row, VECTOR_SPREAD)]).ravel()
            for row in part["quartiles"]
        ]
        yield part[["group", "mean", "factor"]]


def _from_moments(means: list[float], products: list[float], weight: int):
    """Estimates from each group's moments, drawn to those of all documents as if
    ``weight`` of these were in the group."""
    overall, around = np.array(means), covariance(np.array(means), np.array(products))

    def estimate(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in groups:
            mean, factor = [], []
            for rows, own, own_products in zip(part["rows"], part["means"], part["products"]):
                share = rows / (rows + weight)
                mean.append(share * own + (1 - share) * overall)
                cov = _TRIMMED * (share * covariance(own, own_products) + (1 - share) * around)
                factor.append(whitening(cov + np.diag(np.square(VECTOR_SPREAD))).ravel())
            yield pd.DataFrame({"group": part["group"], "mean": mean, "factor": factor})

    return estimate


def robust_estimates(rows: DataFrame, scratch: Scratch, steps: int, share: float, weight: int) -> DataFrame:
    """``(group, mean, factor)`` for each group of ``rows``: of the estimates that
    concentration steps reach from ``STARTS`` starts, the one with the smallest determinant."""
    every = F.explode(F.sequence(F.lit(0), F.lit(STARTS - 1))).alias("start")
    rows = rows.select("group", "text_key", *_NAMES, every).withColumn("group", F.struct("group.lang", "group.source", "start"))
    chosen = (F.col("start") == 0) | (F.pmod("text_key", F.lit(8)) == F.col("start"))
    vector = [F.col(v) for v in _NAMES]
    quartiles = F.array(*[F.percentile_approx(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.lit(1000)) for v in vector])
    start = rows.where(chosen).groupBy("group").agg(quartiles.alias("quartiles"))
    current = scratch.write(start.mapInPandas(_from_medians, _ESTIMATE), "estimates")
    for _ in range(steps):
        near = rows.join(current, "group").withColumn("distance", _distance())
        limits = near.groupBy("group").agg(F.percentile_approx("distance", F.lit(share), F.lit(1000)).alias("limit"))
        limited = scratch.write(current.join(limits, "group"), "limits")
        closest = rows.join(limited, "group").where(_distance() <= F.col("limit"))
        groups = scratch.write(closest.groupBy("group").agg(*moments(vector)), "moments")
        whole = [F.sum(F.col("rows") * F.get(c, F.lit(k))) / F.sum("rows") for c, n in (("means", _SIZE), ("products", _SIZE**2)) for k in range(n)]
        overall = list(groups.agg(*whole).first())
        if overall[0] is None:
            break
        current = scratch.write(groups.mapInPandas(_from_moments(overall[:_SIZE], overall[_SIZE:], weight), _ESTIMATE), "estimates")
    # The factor is that of the inverse: the larger its diagonal, the smaller the determinant.
    inverse = sum(F.log(F.get("factor", F.lit(k * (_SIZE + 1)))) for k in range(_SIZE))
    best = F.max_by(F.struct("mean", "factor"), F.struct(inverse, -F.col("group.start"))).alias("best")
    return current.groupBy(F.struct("group.lang", "group.source").alias("group")).agg(best).select("group", "best.*")


def judge(docs: DataFrame, most_distance: float = 40.0, steps: int = 3, share: float = 0.75, weight: int = 100) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``, ``lang``,
    ``source``): its counts, ``base_failed``, ``distance`` and ``kept``.

    A document is kept if it passes the fixed limits and its squared robust
    distance is at most ``most_distance``. Null languages or sources form groups
    like any other value; groups of few documents lean on all documents
    (``weight``). A null or empty text has no words and fails; equal rows get
    equal verdicts; an empty table gives none. Other columns are not read.
    """
    with Scratch(docs.sparkSession) as scratch:
        keyed = docs.select("doc_id", text_key(), F.struct("lang", "source").alias("group"), "text")
        counted = with_text_counts(keyed, "doc_id", "text_key", "group")
        counted = counted.withColumns(dict(zip(_NAMES, text_vector()))).withColumn("base_failed", base_failed())
        rows = scratch.write(counted, "statistics")
        estimates = robust_estimates(rows.where(~F.col("base_failed")), scratch, steps, share, weight)
        judged = rows.join(estimates, "group", "left").withColumn("distance", _distance())
        kept = ~F.col("base_failed") & (F.col("distance") <= most_distance)
        return scratch.keep(judged.withColumn("kept", kept).drop("group", "mean", "factor", *_NAMES))


def kept_documents(docs: DataFrame, **limits: float) -> DataFrame:
    """``docs`` without the rows that :func:`judge` rejects; columns as given."""
    return select_rows(docs, judge(docs, **limits).where(~F.col("kept")), "left_anti")
