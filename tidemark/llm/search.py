"""The documents that match a text best, found with ball trees.

A document is a vector with a weight for each term; its score for a query is the
sum over the query's terms. Every task puts its documents into ball trees. The
distance of a ball's documents from their centre bounds their scores, so balls that
can't reach the best scores found so far are left out.
"""

from __future__ import annotations

import heapq
import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.scratch import Scratch
from tidemark.llm.text import pieces, utf8

#: Queries that are looked for in one pass, and so sent to the executors at once.
ITEMS_AT_ONCE = 500
DOCUMENTS_A_TREE = 4096
LEAF = 64

_ALNUM = (string.digits + string.ascii_letters).encode()
_OTHER = bytes(b for b in range(128) if b not in _ALNUM)
_PLAIN = bytes.maketrans(_OTHER + string.ascii_uppercase.encode(), b" " * len(_OTHER) + string.ascii_lowercase.encode())


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters beyond ASCII, with A-Z in lower case."""
    return utf8(text).translate(_PLAIN).split()


@dataclass(frozen=True)
class Ranking:
    """What scores depend on: documents with terms, their terms in all, and the
    weight of each query term."""

    documents: int
    length: int
    weights: np.ndarray

    @classmethod
    def of(cls, documents: int, length: int, holders: np.ndarray) -> Ranking:
        rare = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holders.tolist()]
        return cls(documents, length, np.array(rare, dtype=np.int64))

    def values(self, n: int, found: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What each of a document's query terms adds to its score. Terms in long
        documents count for less."""
        longer = 100 - 50 + 50 * n * self.documents // self.length
        return self.weights[found] * (1_000_000_000 * times // (1000 * times + 20 * longer))


class BallTree:
    """Sparse vectors in nested balls. ``firsts`` is where each one's entries start."""

    def __init__(self, found: np.ndarray, values: np.ndarray, firsts: np.ndarray, dimensions: int):
        self.found, self.values, self.dimensions = found, values, dimensions
        self.firsts, self.sizes = firsts, np.diff(firsts, append=len(found))
        self.squares = np.add.reduceat(values.astype(float) ** 2, firsts)
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        #: Either two balls, or vectors with their entries.
        self.inside: list[tuple] = []
        self._ball(np.arange(len(firsts)))
        self.centre, self.radius = np.array(self.centres), np.array(self.radii)

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.sizes[rows]
        starts = np.cumsum(sizes) - sizes
        return np.arange(sizes.sum()) + np.repeat(self.firsts[rows] - starts, sizes), starts

    def _ball(self, rows: np.ndarray) -> int:
        at, starts = self._entries(rows)
        found, values = self.found[at], self.values[at]
        centre = np.bincount(found, weights=values, minlength=self.dimensions) / len(rows)
        along = lambda direction: np.add.reduceat(values * direction[found], starts)
        length, squares = centre @ centre, self.squares[rows]
        away = np.maximum(squares - 2 * along(centre) + length, 0)
        number = len(self.centres)
        self.centres.append(centre)
        # Rounding errors of the difference are far below this share of its parts.
        self.radii.append(math.sqrt(away.max() + 1e-11 * (squares.max() + length)))
        self.inside.append(())
        if len(rows) <= LEAF:
            self.inside[number] = rows, found, values, starts
        else:
            outermost = slice(starts[away.argmax()], starts[away.argmax()] + self.sizes[rows[away.argmax()]])
            direction = -centre
            direction[found[outermost]] += values[outermost]
            order = rows[np.argsort(along(direction), kind="stable")]
            self.inside[number] = self._ball(order[: len(rows) // 2]), self._ball(order[len(rows) // 2 :])
        return number

    def search(self, query: np.ndarray, least: int, best: list[tuple[int, float]], top: int, ids: list[int | None]) -> None:
        """Put into the heap ``best`` the ``top`` vectors whose entries in ``query``
        have the highest sum, each with its negated id: the lower one wins a tie."""
        wanted = np.zeros(self.dimensions, dtype=np.int64)
        wanted[query] = 1
        bounds = self.centre[:, query].sum(axis=1) + math.sqrt(len(query)) * self.radius
        bounds = (bounds * (1 + 1e-9) + 1).tolist()
        queue = [(-bounds[0], 0)]
        while queue:
            bound, ball = heapq.heappop(queue)
            if -bound < (best[0][0] if len(best) == top else least):
                break
            inside = self.inside[ball]
            if len(inside) == 2:
                for part in inside:
                    heapq.heappush(queue, (-bounds[part], part))
                continue
            rows, found, values, starts = inside
            scores = np.add.reduceat(values * wanted[found], starts)
            for i in np.flatnonzero(scores >= (best[0][0] if len(best) == top else least)).tolist():
                own = ids[rows[i]]
                entry = int(scores[i]), -math.inf if own is None else -own
                if len(best) < top:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)


def _count_terms(docs: DataFrame, index: dict[bytes, int]) -> DataFrame:
    """``n`` terms of each document, and which query terms it has how often."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = shared.value.get
        for batch in pieces(batches):
            lengths, found, times = [], [], []
            for text in batch["text"].to_pylist():
                own = terms(text)
                counts = Counter(map(get, own))
                counts.pop(None, None)
                lengths.append(len(own))
                found.append(list(counts))
                times.append(list(counts.values()))
            kinds = pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, (lengths, found, times), kinds)], ["doc_id", "n", "found", "times"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, n long, found array<int>, times array<long>")


def _best_of_tasks(counted: DataFrame, ranking: Ranking, queries: list[np.ndarray], top: int) -> DataFrame:
    """``(item, doc_id, score)``: the ``top`` documents of each task for each query."""
    shared = counted.sparkSession.sparkContext.broadcast((ranking, queries))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking, queries = shared.value
        best: list[list[tuple[int, float]]] = [[] for _ in queries]
        for batch in pieces(batches, DOCUMENTS_A_TREE):
            found, times = (batch[c].flatten().to_numpy() for c in ("found", "times"))
            sizes = batch["found"].value_lengths().to_numpy()
            ends = np.cumsum(sizes)
            values = [ranking.values(n, found[e - s : e], times[e - s : e]) for n, s, e in zip(batch["n"].to_pylist(), sizes, ends)]
            tree = BallTree(found, np.concatenate(values), ends - sizes, len(ranking.weights))
            ids = batch["doc_id"].to_pylist()
            for query, own in zip(queries, best):
                if len(query):
                    tree.search(query, 1, own, top, ids)
        rows = [(item, None if doc == -math.inf else -doc, score) for item, own in enumerate(best) for score, doc in own]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["item", "doc_id", "score"])

    return counted.where(F.size("found") > 0).select("doc_id", "n", "found", "times").mapInArrow(scan, "item long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: for each row of ``items`` the ``top`` rows
    of ``docs`` with the highest scores above 0, the lower ``doc_id`` first if equal.

    ``docs`` has ``doc_id``, a whole number, and ``text``; ``items`` has ``item_id``
    and ``text``. Texts that are null or have no terms match nothing. Repeated rows of
    ``docs`` have a rank each, null ids come last among equal scores, and repeated rows
    of ``items`` count once. Items are searched for in blocks of ``ITEMS_AT_ONCE``.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").distinct()
    kind = items.dtypes[0][1]
    result = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    with Scratch(spark) as scratch:
        for block in range(blocks):
            chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
            wanted = [set(terms(r["text"])) for r in chosen]
            index = {t: i for i, t in enumerate(sorted(set().union(*wanted)))}
            counted = scratch.write(_count_terms(docs, index), "terms")
            documents, length = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
            holders = np.zeros(len(index), dtype=np.int64)
            for term, df in counted.select(F.explode("found").alias("term")).groupBy("term").count().collect():
                holders[term] = df
            queries = [np.array(sorted(index[t] for t in own), dtype=np.int64) for own in wanted]
            found = _best_of_tasks(counted, Ranking.of(documents, length or 0, holders), queries, top)
            order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
            ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(chosen)], f"item long, item_id {kind}")
            result = result.unionByName(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
        return scratch.keep(result, "ranked")
