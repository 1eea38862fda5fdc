"""Finding benchmark items inside documents.

Every run of a document's words that is as long as an item and shares a shingle
with the benchmark gets a SimHash fingerprint. An index over blocks of the items'
fingerprints returns each item within ``RADIUS`` bits: that many differences over
``BLOCKS`` blocks leave one block with at most ``RADIUS // BLOCKS``. What it returns
counts only if the shingles themselves, weighted by how often they occur, are as
similar as asked for.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.simhash import shingle_hashes
from tidemark.llm.text import pieces, utf8

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 19
BLOCKS = 10
#: Items that are looked for in one pass, and so sent to the executors at once.
ITEMS_AT_ONCE = 20_000
#: Windows times items that are compared at once, however long the text is.
_PAIRS_AT_ONCE = 1 << 22

_EDGES = np.linspace(0, 64, BLOCKS + 1).astype(int)
_PLAIN = bytes.maketrans((string.punctuation + string.ascii_uppercase).encode(), (" " * len(string.punctuation) + string.ascii_lowercase).encode())


def plain_words(text: str | None) -> list[bytes]:
    """Words without regard to A-Z's case and ASCII punctuation."""
    return utf8(text).translate(_PLAIN).split()


def shingles(words: list[bytes], size: int) -> Iterator[bytes]:
    return map(b" ".join, zip(*(words[k:] for k in range(size))))


def window_fingerprints(bits: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of ``size`` shingles from each of ``starts``; ``bits`` are running
    sums of the shingles' bits, from 0."""
    ones = 2 * (bits[starts + size] - bits[starts]) > size
    return np.packbits(ones, axis=1, bitorder="little").view("<u8").ravel()


def running_bits(hashes: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.vstack([np.zeros((1, 64), dtype=np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])


class _SameSize:
    """Items of one number of words, found by their fingerprints' blocks."""

    def __init__(self, size: int, items: list[tuple[int, list[bytes]]]):
        self.size, self.shingle = size, min(SHINGLE, size)
        self.ids = [i for i, _ in items]
        self.counts = [Counter(shingles(words, self.shingle)) for _, words in items]
        hashes = [running_bits(shingle_hashes(words, self.shingle)) for _, words in items]
        runs = size - self.shingle + 1
        self.prints = np.concatenate([window_fingerprints(h, np.zeros(1, dtype=int), runs) for h in hashes])
        self.near = []
        for low, high in zip(_EDGES, _EDGES[1:]):
            values = np.arange(1 << (high - low), dtype=np.uint64)
            self.near.append(np.bitwise_count(values[:, None] ^ self._block(self.prints, low, high)) <= RADIUS // BLOCKS)

    @staticmethod
    def _block(prints: np.ndarray, low: int, high: int) -> np.ndarray:
        return (prints >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)

    def candidates(self, prints: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of a window and an item within the radius."""
        at_once = max(1, _PAIRS_AT_ONCE // len(self.ids))
        for start in range(0, len(prints), at_once):
            part = prints[start : start + at_once]
            found = np.zeros((len(part), len(self.ids)), dtype=bool)
            for near, low, high in zip(self.near, _EDGES, _EDGES[1:]):
                found |= near[self._block(part, low, high).astype(int)]
            windows, items = np.nonzero(found)
            close = np.bitwise_count(part[windows] ^ self.prints[items]) <= RADIUS
            yield from zip((start + windows[close]).tolist(), items[close].tolist())


class Benchmark:
    """Items to look for; those without words are never found."""

    def __init__(self, items: list[tuple[int, str | None]]):
        by_size = defaultdict(list)
        for item_id, text in items:
            if words := plain_words(text):
                by_size[len(words)].append((item_id, words))
        self.sizes = [_SameSize(size, same) for size, same in sorted(by_size.items())]
        self.known: dict[int, set[bytes]] = defaultdict(set)
        for same in self.sizes:
            for counts in same.counts:
                self.known[same.shingle].update(counts)

    def find(self, text: str | None) -> list[tuple[int, int, float]]:
        """``(item, first word, similarity)`` of each item in ``text``, at its best place."""
        words, best = plain_words(text), {}
        for size, known in self.known.items():
            if known.isdisjoint(shingles(words, size)):
                continue
            own = list(shingles(words, size))
            hits = np.array([i for i, s in enumerate(own) if s in known])
            bits = running_bits(shingle_hashes(words, size))
            for same in self.sizes:
                if same.shingle == size:
                    self._find_same(same, own, hits, bits, best)
        ordered = sorted(best.items(), key=lambda x: (x[0] is None, x[0] or 0))
        return [(item, start, similarity) for item, (similarity, start) in ordered]

    @staticmethod
    def _find_same(same: _SameSize, own: list[bytes], hits: np.ndarray, bits: np.ndarray, best: dict) -> None:
        runs = min(same.size - same.shingle + 1, len(own))
        touched = np.zeros(len(own) + 1, dtype=np.int32)
        np.add.at(touched, np.maximum(hits - runs + 1, 0), 1)
        np.add.at(touched, hits + 1, -1)
        starts = np.flatnonzero(np.cumsum(touched)[: len(own) - runs + 1])
        if not len(starts):
            return
        for window, item in same.candidates(window_fingerprints(bits, starts, runs)):
            start, wanted = int(starts[window]), same.counts[item]
            there = Counter(own[start : start + runs])
            common = (there & wanted).total()
            similarity = common / (runs + wanted.total() - common)
            before = best.get(same.ids[item], (0.0, 0))
            if similarity >= SIMILARITY and (similarity, -start) > (before[0], -before[1]):
                best[same.ids[item]] = (similarity, start)


def _benchmarks(items: DataFrame) -> Iterator[Benchmark]:
    """The benchmark in blocks of about ``ITEMS_AT_ONCE`` items."""
    items = items.select("item_id", "text").distinct()
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield Benchmark([(r["item_id"], r["text"]) for r in rows])


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, item_id, first_word, similarity)`` for each benchmark item in
    each row of ``docs``; documents without any are not in the result.

    ``items`` has ``item_id`` and ``text``. Null, empty and wordless texts on
    either side match nothing; equal rows of ``docs`` give equal results. A
    benchmark of any size is searched for block by block.
    """
    spark, rows = docs.sparkSession, docs.select("doc_id", "text")
    schema = f"doc_id {rows.dtypes[0][1]}, item_id {dict(items.dtypes)['item_id']}, first_word long, similarity double"
    result = spark.createDataFrame([], schema)
    for benchmark in _benchmarks(items):
        shared = spark.sparkContext.broadcast(benchmark)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches):
                found = [(row, *x) for row, t in enumerate(batch["text"].to_pylist()) for x in shared.value.find(t)]
                row, item, start, similarity = zip(*found) if found else ([],) * 4
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(row, pa.int64())), pa.array(item, pa.int64()), pa.array(start, pa.int64()), pa.array(similarity, pa.float64())],
                    ["doc_id", "item_id", "first_word", "similarity"],
                )

        result = result.unionByName(rows.mapInArrow(scan, schema))
    return result


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; columns as given."""
    for benchmark in _benchmarks(items):
        shared = docs.sparkSession.sparkContext.broadcast(benchmark)
        at = docs.columns.index("text")

        def scan(batches: Iterator[pa.RecordBatch], shared=shared, at=at) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches):
                yield batch.filter(pa.array([not shared.value.find(t) for t in batch.column(at).to_pylist()], pa.bool_()))

        docs = docs.mapInArrow(scan, docs.schema)
    return docs
