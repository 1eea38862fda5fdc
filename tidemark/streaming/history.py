"""A history table kept current from a change stream.

Each micro-batch closes the periods that its changes end and opens those that they
start. A closed period is written again with its end, and readers take the newest
version of each. Besides, only the last turning point of each key is kept: with it
in front, a key's new changes give the same periods as its whole log.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.history import periods_between, turning_points
from tidemark.streaming.carried import KeyedTable, run_batches, with_same_keys
from tidemark.streaming.outputs import append_batch, read_unique


def start_history(
    log: DataFrame,
    changes_of: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    value: str,
    path: str,
    state_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the periods of :func:`tidemark.operators.history.validity_periods`
    current under ``path``; read them with :func:`current_history`.

    ``changes_of`` decodes log rows into changes with the ``keys``, ``value``, ``seq``,
    ``broker_ts`` and ``op``. Messages delivered again change nothing.
    """
    state = KeyedTable(state_path, keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        changes = changes_of(batch).select(*keys, value, "seq", "broker_ts", "op")
        if (last := state.of(changes, batch_id)) is not None:
            known = with_same_keys(changes, last.select(*keys, F.col("seq").alias("__last")), keys, "left")
            changes = known.where("__last is null or seq > __last").drop("__last").unionByName(last)
        turns = turning_points(changes, keys, value).persist()
        append_batch(periods_between(turns, keys, value), path, batch_id)
        newest = turns.groupBy(*keys).agg(F.max_by(F.struct(value, "seq", "broker_ts", "op"), "seq").alias("last"))
        state.write(newest.select(*keys, "last.*"), batch_id)
        turns.unpersist()

    return run_batches(log, write, checkpoint, trigger)


def current_history(spark: SparkSession, path: str) -> DataFrame:
    """The history table as of the last micro-batch."""
    return read_unique(spark, path, ["from_seq"])
