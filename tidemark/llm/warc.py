"""Web captures in WARC files, and back as one nested row per capture.

A capture is a transaction of three records: the request, the response (or a
revisit, if the same payload is kept elsewhere) and metadata. The latter two name
the request in ``WARC-Concurrent-To``, by which a reader joins them wherever the
records lie.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.files import new_folder, write_once
from tidemark.llm.scratch import Scratch
from tidemark.llm.text import utf8

#: Captures don't say when they were made; WARC wants a date.
DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 32 << 20
_RECORD = (
    "record_id string, kind string, concurrent_to string, refers_to string, url string, "
    "payload_digest string, payload binary, payload_bytes long, page_id long"
)


def _record(kind: str, record_id: str, body: bytes, **fields: str | None) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id}", f"WARC-Date: {DATE}"]
    lines += [f"{name.replace('_', '-')}: {value}" for name, value in fields.items() if value is not None]
    head = "\r\n".join([*lines, f"Content-Length: {len(body)}", "", ""])
    return gzip.compress(head.encode() + body + b"\r\n\r\n", compresslevel=3, mtime=0)


def _urn(*parts: object) -> str:
    """A record id that is the same whenever the task runs again."""
    return f"<urn:uuid:{uuid.UUID(bytes=hashlib.md5(repr(parts).encode()).digest())}>"


def _response_id(digest: str, page_id: int | None) -> str:
    return _urn("response", digest, page_id)


def _digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _capture(place: tuple[int, int], page_id: int | None, url: str | None, payload: bytes, original: int | None) -> bytes:
    """The three records of one page; ``original`` is the page that keeps its payload."""
    request, digest = _urn("request", *place), _digest(payload)
    target = "".join((url or "about:blank").split())
    common = {"WARC_Target_URI": target}
    asked = _record("request", request, f"GET {target} HTTP/1.1\r\n\r\n".encode(), Content_Type="application/http;msgtype=request", **common)
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    common |= {"WARC_Concurrent_To": request}
    about = {"Content_Type": "application/http;msgtype=response", "WARC_Payload_Digest": digest, **common}
    if original is None:
        answer = _record("response", _response_id(digest, page_id), head + payload, **about)
    else:
        answer = _record("revisit", _urn("revisit", *place), head, WARC_Refers_To=_response_id(digest, original), WARC_Profile=REVISIT_PROFILE, **about)
    fields = b"" if page_id is None else f"page-id: {page_id}\r\n".encode()
    return asked + answer + _record("metadata", _urn("metadata", *place), fields, Content_Type="application/warc-fields", **common)


def write_captures(pages: DataFrame, folder: str, least_shared: int = 1000) -> None:
    """Write a capture for each row of ``pages`` (``page_id``, ``url``, ``html``)
    to a new ``folder`` that all executors share.

    Of pages with equal payloads of at least ``least_shared`` bytes, that with
    the largest ``page_id`` keeps the payload and the others revisit it; rows that
    tie on it each keep theirs. A null page is empty, a null ``page_id`` counts as
    smallest. Only payloads that do repeat are joined back, one row each.
    """
    keyed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    large = keyed.where(F.octet_length("html") >= least_shared)
    shared = large.groupBy("digest").agg(F.count("*").alias("n"), F.max("page_id").alias("original")).where("n > 1").drop("n")
    revisits = ~F.col("original").eqNullSafe(F.col("page_id"))
    rows = keyed.join(shared, "digest", "left").select("page_id", "url", "html", F.when(revisits, F.col("original")).alias("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place, held, size, files = TaskContext.get().partitionId(), 0, [], 0, 0
        for batch in batches:
            for row in zip(*(batch[c] for c in ("page_id", "url", "html", "original"))):
                page_id, url, html, original = (x.as_py() for x in row)
                held.append(_capture((part, place), page_id, url, utf8(html), original))
                place, size = place + 1, size + len(held[-1])
                if size >= FILE_BYTES:
                    write_once(folder, f"{part:06d}-{files:06d}.warc.gz", b"".join(held))
                    held, size, files = [], 0, files + 1
        if held:
            write_once(folder, f"{part:06d}-{files:06d}.warc.gz", b"".join(held))
        yield pa.RecordBatch.from_arrays([pa.array([place])], ["captures"])

    new_folder(folder)
    rows.mapInArrow(write, "captures long").agg(F.sum("captures")).collect()


def _records(content: io.BufferedReader, payloads: bool) -> Iterator[dict[str, object]]:
    while line := content.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := content.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        body = content.read(int(fields["content-length"]))
        kind, digest, page_id = fields["warc-type"], fields.get("warc-payload-digest"), None
        if kind == "metadata" and body.startswith(b"page-id:"):
            page_id = int(body.partition(b":")[2])
        payload = body.partition(b"\r\n\r\n")[2] if kind == "response" else None
        if payload is not None and _digest(payload) != digest:
            raise ValueError(f"damaged payload of {fields['warc-record-id']}")
        yield {
            "record_id": fields["warc-record-id"], "kind": kind, "concurrent_to": fields.get("warc-concurrent-to"),
            "refers_to": fields.get("warc-refers-to"), "url": fields.get("warc-target-uri"),
            "payload_digest": base64.b32decode(digest.partition(":")[2]).hex() if digest else None,
            "payload": payload if payloads else None, "payload_bytes": None if payload is None else len(payload), "page_id": page_id,
        }


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the WARC files in ``folder``. Payloads are checked against
    their digests; without ``payloads`` only their sizes are kept."""
    names = [x.split()[0] for x in _RECORD.split(", ")]
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    schema = pa.schema([(n, kinds[x.split()[1]]) for n, x in zip(names, _RECORD.split(", "))])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                held = []
                with gzip.open(io.BytesIO(content.as_buffer())) as file:
                    for record in _records(file, payloads):
                        held.append(record)
                        if len(held) == 300:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held = []
                yield pa.RecordBatch.from_pylist(held, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    return files.select("content").mapInArrow(parse, _RECORD)


def read_captures(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per capture: ``page_id``, ``url``, ``record_type`` (``response`` or
    ``revisit``), ``payload_digest`` (SHA-1 in hex) and ``payload_bytes`` of the
    full payload, ``payload`` (null for a revisit, and without ``payloads``), ``refers_to`` (``record_id``
    and ``page_id`` of the response that a revisit repeats) and ``records``, the
    ids of its three records.

    A revisit whose response isn't in ``folder`` has no size. The files are read
    once, into a table of records.
    """
    with Scratch(spark) as scratch:
        records = scratch.keep(read_records(spark, folder, payloads), "records")
    requests = records.where("kind = 'request'").select(F.col("record_id").alias("request"), "url")
    answers = records.where("kind in ('response', 'revisit')").select(
        F.col("concurrent_to").alias("request"), F.col("record_id").alias("answer"), F.col("kind").alias("record_type"),
        F.col("refers_to").alias("target"), "payload_digest", "payload", F.col("payload_bytes").alias("own_bytes"),
    )
    metadata = records.where("kind = 'metadata'").select(F.col("concurrent_to").alias("request"), F.col("record_id").alias("about"), "page_id")
    captures = requests.join(answers, "request").join(metadata, "request", "left")
    # Rows that tie on the largest page id wrote equal responses: one is enough.
    kept = captures.where("record_type = 'response'").groupBy(F.col("answer").alias("target")).agg(
        F.min("page_id").alias("target_page"), F.min("own_bytes").alias("target_bytes")
    )
    return captures.join(kept, "target", "left").select(
        "page_id", "url", "record_type", "payload_digest", F.coalesce("own_bytes", "target_bytes").alias("payload_bytes"), "payload",
        F.when(F.col("target").isNotNull(), F.struct(F.col("target").alias("record_id"), F.col("target_page").alias("page_id"))).alias("refers_to"),
        F.struct("request", "answer", "about").alias("records"),
    )
