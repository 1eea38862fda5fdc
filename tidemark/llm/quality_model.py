"""Quality classifier: regularised quadratic discriminant analysis.

Each of the two labels has a normal density over a document's transformed
statistics. Its covariance is shrunk towards its own diagonal, and its Cholesky
factor is inverted once, so that a score is a difference of two squared lengths.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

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


@dataclass(frozen=True)
class Density:
    """A label's share of the rows, and its normal density."""

    share: float
    mean: np.ndarray
    factor: np.ndarray

    def log(self, vector: list[Column]) -> Column:
        factor = [[F.lit(float(x)) for x in row] for row in self.factor]
        distance = squared_distance(vector, [F.lit(float(x)) for x in self.mean], factor)
        return F.lit(math.log(self.share) + float(np.log(np.diag(self.factor)).sum())) - distance / 2


def fit(labelled: DataFrame, shrinkage: float = 0.05) -> dict[int, Density]:
    """A density for each value 0 or 1 of ``quality``, from all rows."""
    groups = labelled.where("quality in (0, 1)").groupBy("quality").agg(*moments(text_vector())).collect()
    total, found = sum(g["rows"] for g in groups), {}
    for g in groups:
        mean = np.array(g["means"])
        cov = covariance(mean, np.array(g["products"]))
        cov = (1 - shrinkage) * cov + shrinkage * np.diag(np.diag(cov)) + np.diag(np.square(VECTOR_SPREAD)) * 0.1
        found[int(g["quality"])] = Density(g["rows"] / total, mean, whitening(cov))
    return found


def score(densities: dict[int, Density]) -> Column:
    """Probability of label 1; if only one label was seen, that label is certain,
    and without any label it is one half."""
    if len(densities) < 2:
        return F.lit(float(next(iter(densities), 0.5)))
    odds = densities[1].log(text_vector()) - densities[0].log(text_vector())
    return 1 / (1 + F.exp(-F.greatest(F.least(odds, F.lit(500.0)), F.lit(-500.0))))


def score_documents(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for each row of
    ``docs``.

    Learns from the rows of ``labels`` (``doc_id``, ``quality``) whose document
    isn't ``held_out``; a null label or id teaches nothing, and equal label rows
    count once. Null and empty texts are scored like any others, from counts of
    zero. Only ``doc_id`` and ``text`` of ``docs`` are read.
    """
    with Scratch(docs.sparkSession) as scratch:
        rows = scratch.write(with_text_counts(docs, "doc_id"), "statistics").withColumn("held_out", held_out)
        taught = labels.select("doc_id", "quality").distinct()
        densities = fit(rows.where(~F.col("held_out")).join(taught, "doc_id"))
        scored = rows.select("doc_id", "held_out", score(densities).alias("score"))
        return scratch.keep(scored.withColumn("predicted", (F.col("score") >= threshold).cast("int")))
