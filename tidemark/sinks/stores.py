"""Sinks to key-value, search and wide-column stores through client factories.

A factory is a picklable callable that opens a client on the executor. The
writers call it once per partition and send the partition's rows in bulk
requests of ``batch_size``, so the number of connections follows the number
of tasks, not rows. Every request is keyed (hash field, document id, cell
coordinates), which makes a retried task overwrite its own writes.

Client protocol, kept small so real clients need only a thin adapter:

* key-value: ``hset(name, mapping)``
* search: ``bulk_index(index, docs)`` with ``docs`` a list of ``(id, source)``
* wide-column: ``put_cells(cells)`` with ``(row_key, family, qualifier, value)``

Clients may offer ``close()``.

With ``commit=True`` a write becomes visible as a whole or not at all. Clients then also
need what :mod:`tidemark.sinks.committed` describes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, Row

from tidemark.sinks.committed import write_committed


def _chunks(rows: Iterable, size: int) -> Iterator[list]:
    batch = []
    for r in rows:
        batch.append(r)
        if len(batch) >= size:
            yield batch
            batch = []
    if batch:
        yield batch


def _close(client) -> None:
    close = getattr(client, "close", None)
    if close:
        close()


def _write(df: DataFrame, put: Callable[[object, list[Row]], None], client_factory: Callable, batch_size: int, commit: bool) -> None:
    def send(client, rows: Iterable[Row]) -> None:
        for batch in _chunks(rows, batch_size):
            put(client, batch)

    def run(rows: Iterator[Row]) -> None:
        client = client_factory()
        try:
            send(client, rows)
        finally:
            _close(client)

    if commit:
        write_committed(df, send, client_factory)
    else:
        df.foreachPartition(run)


def write_kv_hash(df: DataFrame, client_factory: Callable, batch_size: int = 1_000, commit: bool = False) -> None:
    """Set ``field -> value`` in hash ``hash_name`` for each row."""

    def put(client, batch: list[Row]) -> None:
        by_name: dict[str, dict] = {}
        for r in batch:
            by_name.setdefault(r["hash_name"], {})[r["field"]] = r["value"]
        for name, mapping in by_name.items():
            client.hset(name, mapping)

    _write(df.select("hash_name", "field", "value"), put, client_factory, batch_size, commit)


def write_search_docs(df: DataFrame, client_factory: Callable, batch_size: int = 500, commit: bool = False) -> None:
    """Index ``(doc_id, index_name, source)`` rows; a re-sent id replaces its document."""

    def put(client, batch: list[Row]) -> None:
        by_index: dict[str, list] = {}
        for r in batch:
            by_index.setdefault(r["index_name"], []).append((r["doc_id"], r["source"]))
        for index, docs in by_index.items():
            client.bulk_index(index, docs)

    _write(df.select("doc_id", "index_name", "source"), put, client_factory, batch_size, commit)


def write_wide_cells(df: DataFrame, client_factory: Callable, batch_size: int = 1_000, commit: bool = False) -> None:
    """Put ``(row_key, family, qualifier, value)`` cells."""

    def put(client, batch: list[Row]) -> None:
        client.put_cells([(r["row_key"], r["family"], r["qualifier"], r["value"]) for r in batch])

    _write(df.select("row_key", "family", "qualifier", "value"), put, client_factory, batch_size, commit)
