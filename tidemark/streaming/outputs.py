"""Micro-batch outputs that stay correct when a batch is retried.

``foreachBatch`` runs at least once per batch id. The writers here give each batch
a folder of its own, which a replayed batch replaces, so nothing is there twice.
Readers see the folder's number as the column ``batch_id``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows of one batch, in place of what an earlier try has left."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def batch_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The rows of the latest batch before ``batch_id``; None if there is none.
    Only that batch's folder is read."""
    try:
        written = spark.read.parquet(path)
    except AnalysisException:
        # No batch has completed yet.
        return None
    last = written.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
    return None if last is None else written.where(F.col("batch_id") == last).drop("batch_id")


def split_writer(
    split: Callable[[DataFrame], Sequence[DataFrame]], paths: Sequence[str]
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing several outputs of one micro-batch.

    The batch is persisted, so the outputs come from one read of the input,
    then released.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for out, path in zip(split(batch), paths):
                append_batch(out, path, batch_id)
        finally:
            batch.unpersist()

    return write


def read_unique(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Rows written by :func:`append_batch`, one per key (the latest batch's)."""
    written = spark.read.parquet(path)
    cols = [c for c in written.columns if c not in keys and c != "batch_id"]
    latest = written.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("__r"))
    return latest.select(*keys, *[F.col(f"__r.{c}").alias(c) for c in cols])


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows written by :func:`append_batch`."""
    return spark.read.parquet(path).drop("batch_id")
