"""Projections, filters, rule-based expansion and side outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, *cols: str | Column) -> DataFrame:
    return df.select(*cols)


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly; null never matches."""
    return df.where(F.col(col) == F.lit(value))


def filter_contains(df: DataFrame, col: str, text: str) -> DataFrame:
    """Rows whose ``col`` contains ``text`` as a literal, case-sensitive substring."""
    return df.where(F.col(col).contains(F.lit(text)))


def expand_by_rule(df: DataFrame, rules: Sequence[tuple[Column, Sequence[Column]]], keep: Sequence[str]) -> DataFrame:
    """Zero or more output values per row: the first rule whose condition holds
    gives its list of values; a row matching no rule gives none.

    Output: ``keep`` columns, ``idx`` (1-based place of the value) and ``value``.
    """
    chosen = None
    for cond, values in rules:
        arr = F.array(*[v.cast("string") for v in values])
        chosen = F.when(cond, arr) if chosen is None else chosen.when(cond, arr)
    chosen = chosen.otherwise(F.array().cast("array<string>"))
    return df.select(*keep, F.posexplode(chosen).alias("pos", "value")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("idx"), "value"
    )


def side_output(df: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Main output (every row) and side output (rows matching ``predicate``).

    Both are views of one input; persist it, or write both from one
    ``foreachBatch`` call on a stream, to read the source once.
    """
    return df, df.where(F.coalesce(predicate, F.lit(False)))
