"""JDBC sinks: idempotent batched append and keyed upsert.

Rows are written in parallel by the executors into a staging table created
for the batch, then set-based statements move them into the target in one
transaction. They read the staged rows without repeats, as a retried task may
have written some twice, and compare keys with null equal to null. Replaying a
batch therefore leaves the target as it was, and a failed batch is tried again
from the start.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Further attempts after a batch has failed.
RETRIES = 5


def _execute(spark: SparkSession, url: str, statements: Sequence[str], props: dict[str, str]) -> None:
    """Run all ``statements`` in one transaction."""
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        stmt.close()
        conn.commit()
    finally:
        conn.close()


def upsert_statements(
    url: str, target: str, staging: str, keys: Sequence[str], columns: Sequence[str], update: bool = True, newer: str | None = None
) -> list[str]:
    """SQL that moves the ``columns`` of ``staging`` into ``target`` by ``keys``.

    Without ``update``, rows whose key is there already are left as they are; with
    ``newer``, they are changed only if the staged value of that column is larger.
    MySQL and MariaDB, which have no ``MERGE``, get an update and an insert; these
    need no unique index, and find null keys, which such an index never matches.
    """
    listed, others = ", ".join(columns), [c for c in columns if c not in keys]
    staged = f"(SELECT DISTINCT {listed} FROM {staging}) s"
    values = ", ".join(f"s.{c}" for c in columns)
    if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")):
        same = " AND ".join(f"t.{k} <=> s.{k}" for k in keys)
        sets = ", ".join(f"t.{c} = s.{c}" for c in others)
        only = f" WHERE s.{newer} > t.{newer}" if newer else ""
        change = [f"UPDATE {target} t JOIN {staged} ON {same} SET {sets}{only}"] if update and others else []
        return [*change, f"INSERT INTO {target} ({listed}) SELECT {values} FROM {staged} WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE {same})"]
    same = " AND ".join(f"(t.{k} = s.{k} OR (t.{k} IS NULL AND s.{k} IS NULL))" for k in keys)
    sql = f"MERGE INTO {target} t USING {staged} ON {same} "
    if update and others:
        sql += f"WHEN MATCHED{f' AND s.{newer} > t.{newer}' if newer else ''} THEN UPDATE SET " + ", ".join(f"{c} = s.{c}" for c in others) + " "
    return [sql + f"WHEN NOT MATCHED THEN INSERT ({listed}) VALUES ({values})"]


def with_retries(attempt: Callable[[], None], retries: int = RETRIES, pause: float = 1.0) -> None:
    """Call ``attempt`` until it succeeds, ``retries`` times more at most, with
    pauses that double; the last failure is raised."""
    for turn in range(retries + 1):
        try:
            return attempt()
        except Exception:
            if turn == retries:
                raise
            time.sleep(pause * 2**turn)


def _stage_and_move(
    df: DataFrame,
    url: str,
    table: str,
    keys: Sequence[str],
    props: dict[str, str] | None,
    batch_size: int,
    max_connections: int | None = None,
    **how: object,
) -> None:
    props = props or {}
    writer_props = dict(props, batchsize=str(batch_size))
    if max_connections:
        # Spark coalesces to this many partitions, so at most this many
        # connections write at once.
        writer_props["numPartitions"] = str(max_connections)

    def attempt() -> None:
        staging = f"{table}_stage_{uuid.uuid4().hex[:12]}"
        try:
            df.write.jdbc(url, staging, mode="errorifexists", properties=writer_props)
            _execute(df.sparkSession, url, upsert_statements(url, table, staging, keys, df.columns, **how), props)
        finally:
            _execute(df.sparkSession, url, [f"DROP TABLE IF EXISTS {staging}"], props)

    with_retries(attempt)


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    key: Sequence[str],
    props: dict[str, str] | None = None,
    batch_size: int = 10_000,
    max_connections: int | None = None,
) -> None:
    """Append rows in JDBC batches of ``batch_size``; rows whose ``key`` is
    already present are skipped, so a retried batch adds nothing twice."""
    _stage_and_move(df, url, table, key, props, batch_size, max_connections, update=False)


def jdbc_upsert(
    df: DataFrame,
    url: str,
    table: str,
    keys: Sequence[str],
    props: dict[str, str] | None = None,
    batch_size: int = 1_000,
    max_connections: int | None = None,
) -> None:
    """Update the row of each key, or insert it when none matched."""
    _stage_and_move(df, url, table, keys, props, batch_size, max_connections)


def upsert_each_batch(url: str, table: str, keys: Sequence[str], props: dict[str, str] | None = None):
    """A ``foreachBatch`` function that upserts every micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        jdbc_upsert(batch, url, table, keys, props)

    return write


def mirror_rows(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Changes as rows of a mirror table, with ``deleted`` 1 for a delete, else 0."""
    return df.select(*keys, *columns, (F.col("op") == "d").cast("int").alias("deleted"), "last_seq")


def jdbc_merge_changes(
    df: DataFrame,
    url: str,
    table: str,
    keys: Sequence[str],
    columns: Sequence[str],
    props: dict[str, str] | None = None,
    batch_size: int = 1_000,
) -> None:
    """Apply the newest change per key to a mirror table: ``df`` holds
    ``keys``, ``columns``, ``last_seq`` and ``op``.

    A deleted row stays in the table with ``deleted`` 1 and the ``last_seq`` of its
    delete, so that an older change that is replayed later can't bring it back;
    readers ask for ``deleted = 0``. Changes that aren't newer than what the row
    holds leave it as it is.
    """
    _stage_and_move(mirror_rows(df, keys, columns), url, table, keys, props, batch_size, newer="last_seq")
