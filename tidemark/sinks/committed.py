"""Store writes that become visible as a whole, when every task has succeeded.

Each try of a task writes a part of its own, which readers don't see. Once all tasks
are done, the parts of the successful tries are published together; if the job fails,
they are discarded. Parts of failed tries are never published. Those of an executor that was
lost stay hidden until the store's owner clears them.

Beside the requests of :mod:`tidemark.sinks.stores`, a client has:

* ``begin(part)``: what follows belongs to the hidden part of this name
* ``publish(parts)``: shows all of them at once; doing it again changes nothing
* ``discard(parts)``: drops them; parts that don't exist are no error
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, Row
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage


@dataclass
class WrittenPart(WriterCommitMessage):
    name: str


def write_committed(df: DataFrame, send: Callable[[object, Iterable[Row]], None], client_factory: Callable) -> None:
    """Hand the rows of each task to ``send`` with a client, and publish them all at the end."""
    job = uuid4().hex

    class PartWriter(DataSourceWriter):
        def _with_client(self, use: Callable[[object], None]) -> None:
            client = client_factory()
            try:
                use(client)
            finally:
                if hasattr(client, "close"):
                    client.close()

        def write(self, iterator: Iterator[Row]) -> WriterCommitMessage:
            part = f"{job}-{uuid4().hex}"

            def write_part(client) -> None:
                client.begin(part)
                try:
                    send(client, iterator)
                except BaseException:
                    client.discard([part])
                    raise

            self._with_client(write_part)
            return WrittenPart(part)

        def commit(self, messages: list[WriterCommitMessage | None]) -> None:
            self._with_client(lambda client: client.publish([m.name for m in messages if m]))

        def abort(self, messages: list[WriterCommitMessage | None]) -> None:
            self._with_client(lambda client: client.discard([m.name for m in messages if m]))

    class Store(DataSource):
        @classmethod
        def name(cls) -> str:
            return f"store_{job}"

        def writer(self, schema, overwrite: bool) -> DataSourceWriter:
            return PartWriter()

    df.sparkSession.dataSource.register(Store)
    df.write.format(Store.name()).mode("append").save()
