"""File sinks: rolling text files and laid-out table files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def write_text_lines(df: DataFrame, path: str, max_rows_per_file: int | None = None) -> None:
    """Write the ``line`` column as UTF-8 text files in a new folder ``path``.

    ``max_rows_per_file`` starts a new file after that many rows.
    """
    writer = df.select("line").write.mode("errorifexists")
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    writer.text(path)


def stream_text_lines(
    df: DataFrame, path: str, checkpoint: str, interval: str = "1 minute", max_rows_per_file: int | None = None
) -> StreamingQuery:
    """Stream the ``line`` column into text files, a new set per trigger
    ``interval``. The file sink's commit log under ``checkpoint`` makes a
    restart neither lose nor repeat a line."""
    writer = df.select("line").writeStream.format("text").option("checkpointLocation", checkpoint)
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    return writer.trigger(processingTime=interval).start(path)


def write_by_key(df: DataFrame, path: str, n_files: int, key: str, fmt: str = "parquet") -> None:
    """Write ``df`` to a new folder so that all rows of one ``key`` value lie in
    one of at most ``n_files`` files."""
    df.repartition(n_files, key).write.mode("errorifexists").format(fmt).save(path)


def write_evenly(df: DataFrame, path: str, n_files: int, fmt: str = "parquet") -> None:
    """Write ``df`` to a new folder as ``n_files`` files of near-equal row
    counts (round-robin), whatever the skew of any column."""
    df.repartition(n_files).write.mode("errorifexists").format(fmt).save(path)
