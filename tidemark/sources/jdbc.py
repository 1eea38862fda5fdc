"""Parallel reads of database tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table_parallel(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int,
    bounds: tuple[int, int] | None = None,
    props: dict[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` as ``num_partitions`` range queries on numeric ``column``.

    Without ``bounds`` the minimum and maximum are read first with one small
    query. Every row is read exactly once: the first and last ranges are open,
    so rows outside the bounds still land in them.
    """
    props = dict(props or {})
    if bounds is None:
        q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b"
        row = spark.read.jdbc(url, q, properties=props).first()
        bounds = (int(row["lo"] or 0), int(row["hi"] or 0))
    props.setdefault("fetchsize", str(fetch_size))
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=bounds[0],
        upperBound=bounds[1] + 1,
        numPartitions=num_partitions,
        properties=props,
    )


def first_row_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the one with the smallest ``order``, as a point
    query returning its first match would."""
    cols = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.min_by(F.struct(*cols), F.col(order)).alias("__r")).select(key, "__r.*")
