"""Running aggregates per key in arrival order.

Each output row carries the aggregate over the rows of its key that arrived
up to and including it. All of them run on :func:`tidemark.operators.scan.prefix_scan`,
so a hot key is spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import Measure, order_splits, prefix_scan


def running_sum(df: DataFrame, key: str, col: str, seq: str, out: str = "sum_so_far") -> DataFrame:
    return prefix_scan(df, [Measure(out, "sum", F.col(col))], [seq], [key])


def running_count(df: DataFrame, key: str, seq: str, out: str = "count_so_far") -> DataFrame:
    return prefix_scan(df, [Measure(out, "count", F.lit(1))], [seq], [key])


def min_max_measures(col: str, seq: str, first_cols: tuple[str, ...] = ()) -> list[Measure]:
    """``min_so_far`` and ``max_so_far`` of ``col``; ``first`` has the key's first row's ``first_cols``."""
    measures = [Measure("min_so_far", "min", F.col(col)), Measure("max_so_far", "max", F.col(col))]
    return measures + [Measure("first", "min", F.struct(seq, *first_cols))] * bool(first_cols)


def running_min_max(df: DataFrame, key: str, col: str, seq: str, first_cols: tuple[str, ...] = ()) -> DataFrame:
    """Running min and max of ``col``; ``first_cols`` keep the key's first row's values."""
    out = prefix_scan(df, min_max_measures(col, seq, first_cols), [seq], [key])
    return out.withColumns({f"first_{c}": F.col(f"first.{c}") for c in first_cols}).drop("first") if first_cols else out


def min_max_by_measures(col: str, seq: str, carry: tuple[str, ...]) -> list[Measure]:
    """``min_row`` and ``max_row``: the rows with the lowest and highest ``col`` so
    far, the earliest of equals."""
    low = F.struct(F.col(col).alias("v"), F.col(seq).alias("seq"), *carry)
    high = F.struct(F.col(col).alias("v"), (-F.col(seq)).alias("neg_seq"), F.col(seq).alias("seq"), *carry)
    return [Measure("min_row", "min", low), Measure("max_row", "max", high)]


def running_min_max_by(df: DataFrame, key: str, col: str, seq: str, carry: tuple[str, ...]) -> DataFrame:
    """The whole rows holding the running minimum and maximum of ``col``; the
    earliest row (smallest ``seq``) wins a tie.

    Adds struct columns ``min_row`` and ``max_row`` with ``col``, ``seq`` and
    ``carry`` fields.
    """
    return prefix_scan(df, min_max_by_measures(col, seq, carry), [seq], [key])


def running_leader(df: DataFrame, key: str, seq: str) -> DataFrame:
    """After every row, the key with the most rows so far; among keys tied at
    that count, the one whose count changed last.

    A key's count only grows, and it changes exactly at its own rows, so the
    leader is the prefix maximum of ``(count so far, seq, key)`` over all rows,
    computed with a global two-level scan.
    """
    splits = order_splits(df, seq)
    counted = prefix_scan(df, [Measure("__count", "count", F.lit(1))], [seq], [key], splits=splits)
    lead = prefix_scan(
        counted,
        [Measure("__lead", "max", F.struct(F.col("__count").alias("n"), F.col(seq).alias("s"), F.col(key).alias("k")))],
        [seq],
        materialize=True,
        splits=splits,
    )
    return lead.select(
        *df.columns,
        F.col("__count").alias("count_so_far"),
        F.col("__lead.k").alias("leader"),
        F.col("__lead.n").alias("leader_count"),
    )


def running_distinct(df: DataFrame, key: list[str], id_col: str, seq: str, out: str = "distinct_so_far") -> DataFrame:
    """Distinct non-null ``id_col`` values so far per key, emitted for repeats too."""
    from pyspark.sql import Window

    first = Window.partitionBy(*key, id_col)
    flagged = df.withColumn(
        "__new", F.when(F.col(id_col).isNotNull() & (F.col(seq) == F.min(seq).over(first)), 1).otherwise(0)
    )
    return prefix_scan(flagged, [Measure(out, "sum", F.col("__new"))], [seq], key).drop("__new")
