"""Mirror tables kept current from a change stream.

Each micro-batch keeps the newest change per key (by log position ``seq``)
and appends it, tagged with the batch id. The mirror read back takes, per
key, the change with the largest ``seq`` over all batches and drops keys whose
newest change is a delete. Replayed or retried batches and snapshot rows
older than a later change therefore change nothing. For a database mirror,
:func:`tidemark.sinks.jdbc.jdbc_merge_changes` applies the same rule with one
``MERGE`` per batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.streaming.outputs import append_batch


def start_mirror_job(
    changes: DataFrame,
    latest_per_key: Callable[[DataFrame], DataFrame],
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append each micro-batch's newest change per key to ``path``;
    ``latest_per_key`` maps decoded changes to ``(key..., last)`` rows with
    ``last.seq`` and ``last.op``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(latest_per_key(batch), path, batch_id)

    return (
        changes.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def current_changes(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Newest change per key over every batch written by :func:`start_mirror_job`."""
    written = spark.read.parquet(path)
    return written.groupBy(*keys).agg(F.max_by(F.col("last"), F.col("last.seq")).alias("last"))
