"""Unions and data layout: placing rows in partitions before a write."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame) -> DataFrame:
    """All rows of all inputs, matched by column name; duplicates are kept."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def distribute_by(df: DataFrame, n: int, key: str | None = None, partition_id: Column | None = None) -> DataFrame:
    """Hash-place rows by ``key`` into ``n`` partitions, or place each row in
    the partition ``partition_id`` names exactly (``0 <= id < n``)."""
    if partition_id is not None:
        return df.repartitionById(n, partition_id.cast("int"))
    return df.repartition(n, key)


def distribute_evenly(df: DataFrame, n: int, mode: str = "round_robin", seed_col: str | None = None, seed: int = 0) -> DataFrame:
    """Even out rows over ``n`` partitions whatever the key skew.

    ``round_robin`` deals rows in turn, so that partitions differ by one row at
    most and none is empty if there are ``n`` rows; ``random`` places them by a seeded hash
    of ``seed_col``, stable across retries; ``single`` gathers all rows into
    one partition (for a single output file).
    """
    if mode == "single":
        return df.repartition(1)
    if mode == "random":
        return df.repartition(n, F.xxhash64(F.col(seed_col), F.lit(seed)))
    # Spark's own dealing begins anew in every task. Here each row has a number:
    # the rows of earlier partitions, then its place in its own.
    place = F.monotonically_increasing_id()
    parts = df.groupBy(F.spark_partition_id().alias("__part")).count().collect()
    before, total = {}, 0
    for part, count in sorted(map(tuple, parts)):
        before[part], total = total, total + count
    if not before:
        return df.repartition(n)
    start = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.spark_partition_id()]
    number = start + place.bitwiseAND(F.lit((1 << 33) - 1))
    return df.withColumn("__place", (number % n).cast("int")).repartitionById(n, F.col("__place")).drop("__place")
