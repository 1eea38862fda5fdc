"""Reading the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{base_dir}/{name}.parquet``.

    Only the columns a job selects are read, and its filters are pushed into
    the Parquet scan by the optimizer.
    """
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
