"""Parsing line streams with the malformed lines quarantined."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemark.streaming.outputs import split_writer


def start_parsing(
    lines: DataFrame,
    parser: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
    accepted_path: str,
    rejected_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Parse a stream of ``(seq, line)`` rows with one of the parsers of
    :mod:`tidemark.sources.lines`; accepted rows and rejected lines (with
    ``seq`` and text) are written from the same micro-batch."""
    write = split_writer(lambda batch: parser(batch), [accepted_path, rejected_path])
    return (
        lines.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .start()
    )


def start_side_output(
    rows: DataFrame,
    predicate,
    main_path: str,
    side_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Every row to ``main_path`` and the rows matching ``predicate`` to
    ``side_path`` (for example readings below 32 degrees), both written from
    one read of each micro-batch."""
    from pyspark.sql import functions as F

    def split(batch: DataFrame):
        return batch, batch.where(F.coalesce(predicate, F.lit(False)))

    return (
        rows.writeStream.foreachBatch(split_writer(split, [main_path, side_path]))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .start()
    )
