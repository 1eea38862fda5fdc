"""Token ids of a corpus in compact files, in ascending document order.

A file (``.npz``) is complete in itself. It holds, for a run of documents,
``doc_id`` and ``known`` (false where the id is null), ``n_tokens`` of each, the
lengths of the Huffman code, ``every`` and the bit ``offsets`` of every so many
ids, and the coded ``words``. The table ``index`` beside the files has the
number of ids before each of them.
"""

from __future__ import annotations

import functools
import io
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import huffman
from tidemark.llm.files import write_once
from tidemark.llm.scratch import Scratch
from tidemark.llm.text import pieces

#: Ids between two bit offsets.
EVERY = 256
LONGEST_CODE = 16
_TWO_SPACES = re.compile(r"\s\s")
_BEFORE_SPACE = re.compile(r"(?<=\S)(?=\s)")
#: Chunks whose ids a task remembers at a time.
_REMEMBERED = 400_000


#: Marks that may follow a word without changing how it is encoded.
_MARKS = ".,;:!?*#%$&()"


def _byte_characters() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself
    if it is printable and no space, else the next unused one from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + others.index(b) if b in others else b for b in range(256)}


class ChunkTokenizer(dict):
    """Ids of texts from a byte-level BPE file, each distinct chunk encoded once.

    The tokenizer never joins a character and the white space after it, nor a
    letter and a mark, so a text's ids are those of its chunks, cut before each
    run of white space. Texts in which special tokens are written out are left
    to the tokenizer as a whole, since those may span or join chunks.

    As a dictionary it has the ids of a chunk by its key: the chunk without its
    leading space, the chunk itself if it begins with a line break, or a zero
    character and any other chunk. Unknown chunks are encoded when asked for.
    """

    def __init__(self, description: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(description)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.characters = _byte_characters()
        self.space = chr(self.characters[32])
        self.marks: dict[str, bytes] = {"": b""}
        self.earlier: dict[str, bytes] = {}

    @staticmethod
    def keys_of(text: str) -> list[str]:
        if "\0" in text or _TWO_SPACES.search(text):
            return ["\0" + chunk for chunk in _BEFORE_SPACE.split(text)]
        keys = text.replace("\n", " \n").split(" ")
        keys[0] = "\0" + keys[0]
        return keys

    def _packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.kind.char}", *ids)

    def _piece(self, piece: str) -> bytes:
        """Ids of a word or a run of marks, which the tokenizer doesn't split."""
        if piece.isascii():
            written = piece.replace(" ", self.space)
        else:
            written = piece.encode().decode("latin-1").translate(self.characters)
        return self._packed([t.id for t in self.model.tokenize(written)])

    def __missing__(self, key: str) -> bytes:
        found = self.earlier.get(key)
        if found is None:
            word = key.rstrip(_MARKS)
            # Later alphabets may be news to one of the two libraries.
            if word.isalpha() and (word.isascii() or max(word) < "\u0500"):
                marks = key[len(word) :]
                if marks not in self.marks:
                    self.marks[marks] = self._piece(marks)
                found = (self[word] if marks else self._piece(" " + word)) + self.marks[marks]
            else:
                chunk = key[1:] if key[:1] == "\0" else key if key[:1] == "\n" else " " + key
                found = self._packed(self.tokenizer.encode(chunk, add_special_tokens=False).ids)
        self[key] = found
        return found

    def _text(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(token in text for token in self.added):
            return self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.__getitem__, self.keys_of(text)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian ids of each text, of type ``kind``."""
        if len(self) > _REMEMBERED:
            self.earlier = dict(self)
            self.clear()
        return [self._text(t) for t in texts]


@functools.lru_cache(maxsize=1)
def _tokenizer(description: str) -> ChunkTokenizer:
    """One for all tasks of a Python worker, with the chunks it knows."""
    return ChunkTokenizer(description)


def _tokenized(docs: DataFrame, description: str, end_id: int, file_tokens: int) -> DataFrame:
    """Runs of whole documents in order, each with about ``file_tokens`` ids."""
    shared = docs.sparkSession.sparkContext.broadcast(description)
    names = ["part", "run", "doc_id", "n_tokens", "ids"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        end = np.array([end_id], dtype=tokenizer.kind).tobytes()
        part, run, size = TaskContext.get().partitionId(), 0, 0
        doc_ids, counts, ids = [], [], []
        row = lambda: pa.RecordBatch.from_arrays(
            [pa.array([part]), pa.array([run]), pa.array([doc_ids], pa.list_(pa.int64())), pa.array([counts], pa.list_(pa.int64())),
             pa.array([b"".join(ids)], pa.binary())],
            names,
        )
        for batch in pieces(batches, 500):
            for doc_id, found in zip(batch["doc_id"].to_pylist(), tokenizer.encode(batch["text"].to_pylist())):
                doc_ids.append(doc_id)
                ids += [found, end]
                counts.append(len(found) // tokenizer.kind.itemsize + 1)
                size += counts[-1]
                if size >= file_tokens:
                    yield row()
                    run, size, doc_ids, counts, ids = run + 1, 0, [], [], []
        if doc_ids:
            yield row()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(scan, "part long, run long, doc_id array<long>, n_tokens array<long>, ids binary")


def _counts(runs: DataFrame, kind: np.dtype, size: int) -> np.ndarray:
    """How often each id occurs in all runs: one row for each id of the vocabulary."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                total += np.bincount(np.frombuffer(ids.as_buffer(), dtype=kind), minlength=size)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["id", "n"])

    found = runs.select("ids").mapInArrow(scan, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, dtype=np.int64)
    counts[found["id"].to_numpy()] = found["n"].to_numpy()
    return counts


def _index(runs: DataFrame) -> DataFrame:
    """``(part, run, before)``: the ids before each run, from totals by part."""
    sizes = runs.select("part", "run", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("parts_before")
    )
    inside = F.sum("size").over(Window.partitionBy("part").orderBy("run")) - F.col("size")
    return sizes.join(parts, "part").select("part", "run", (F.col("parts_before") + inside).alias("before"))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, file_tokens: int = 4_000_000) -> None:
    """Write the ids of every ``text`` of ``docs``, each followed by ``end_id``,
    to a new ``folder`` that all executors share.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers library.
    Documents are in order of ``doc_id``, null ids first, equal ids in order of
    their texts. A null text has just the end id. An empty table gives no files.
    """
    with open(tokenizer, encoding="utf-8") as file:
        description = file.read()
    own = _tokenizer(description)
    kind, size = own.kind, max(own.tokenizer.get_vocab_size(), end_id + 1)
    with Scratch(docs.sparkSession) as scratch:
        runs = scratch.write(_tokenized(docs, description, end_id, file_tokens), "tokens")
        counts = _counts(runs, kind, size)
        lengths = huffman.code_lengths(counts, max(LONGEST_CODE, int(np.count_nonzero(counts)).bit_length() + 1))
        shared = docs.sparkSession.sparkContext.broadcast(lengths)

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            code = huffman.Code(shared.value)
            for batch in batches:
                for row in range(batch.num_rows):
                    part, run = batch["part"][row].as_py(), batch["run"][row].as_py()
                    words, offsets = code.encode(np.frombuffer(batch["ids"][row].as_buffer(), dtype=kind), EVERY)
                    doc_ids = batch["doc_id"][row].values
                    content = io.BytesIO()
                    np.savez(
                        content, doc_id=doc_ids.fill_null(0).to_numpy(), known=np.array(doc_ids.is_valid()), n_tokens=batch["n_tokens"][row].values.to_numpy(),
                        lengths=shared.value, every=EVERY, offsets=offsets, words=words,
                    )
                    write_once(f"{folder}/files", f"{part:08d}-{run:08d}.npz", content.getvalue())
                yield batch.select(["part", "run"])

        written = scratch.write(runs.mapInArrow(encode, "part long, run long"), "written")
        _index(runs).join(written, ["part", "run"]).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit integers) of each document in ``folder``."""
    index = spark.read.parquet(f"{folder}/index")
    names = ["part", "run", "doc_id", "inside", "n_tokens", "ids"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, code = None, None
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                file = np.load(io.BytesIO(content.as_buffer()))
                if lengths is None or not np.array_equal(lengths, file["lengths"]):
                    lengths = file["lengths"]
                    code = huffman.Code(lengths)
                counts = file["n_tokens"]
                ids = code.decode(file["words"], file["offsets"], int(counts.sum()), int(file["every"])).astype("<u4").tobytes()
                ends = np.cumsum(counts)
                part, run = map(int, os.path.basename(path).removesuffix(".npz").split("-"))
                for start in range(0, len(counts), 500):
                    rows = slice(start, start + 500)
                    size = len(counts[rows])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part] * size), pa.array([run] * size), pa.array(file["doc_id"][rows], mask=~file["known"][rows]),
                         pa.array(ends[rows] - counts[rows]), pa.array(counts[rows]),
                         pa.array([ids[4 * (e - n) : 4 * e] for e, n in zip(ends[rows], counts[rows])], pa.binary())],
                        names,
                    )

    if index.isEmpty():
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids binary")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.npz").load(f"{folder}/files").select("path", "content")
    rows = files.mapInArrow(decode, "part long, run long, doc_id long, inside long, n_tokens long, ids binary")
    return rows.join(index, ["part", "run"]).select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids")
