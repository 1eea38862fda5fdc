"""Scoring texts with a class-based bigram model.

A word's probability is that of its class after the class before it, times that
of the word within its class. Classes come from exchange clustering: round by
round, words move to the class that explains their neighbours best. Every word
of the training texts takes part.

Words never seen there share a class. It follows and precedes the others as words do
that occur once, and its probability is spread over as many words as are likely to be
missing from the training texts.

Texts are read once and kept as numbers. Counts and classes of the most frequent
words, up to a fixed number, go to the executors as plain arrays. Those of the rest are
in tables and looked up by joins. Words are told apart by 64-bit digests, and the end of
a text counts as an empty word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tidemark.llm.scratch import Scratch
from tidemark.llm.text import lower_tokens, pieces

#: At most this many words are sent to the executors, with 17 bytes each.
FREQUENT = 1 << 22
CLASSES = 64
ROUNDS = 5
#: The end of a text and the words unseen in training have classes of their own.
END, RARE, FIRST = 0, 1, 2
END_ID = int(np.uint64(xxh3_64_intdigest(b"")).astype(np.int64))
#: Stands for a class that is yet to be looked up.
_OPEN = 255
#: Links of words with at least one in so many tokens are spread over all blocks.
_HOT_SHARE = 1000
_BYTES_AT_ONCE = 4_000_000
_TOKENS_A_BLOCK = 250_000
_WORDS_AT_ONCE = 20_000
#: A row of numbers may take megabytes, so tasks get few of them at once.
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "1m"
#: For the same reason files are cut into pages by size after every row: pages are packed
#: and unpacked as a whole.
_FILES = {"compression": "zstd", "parquet.page.size.row.check.min": "1"}


def _numbers(value: pa.Scalar, kind: type = np.int32) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), dtype=kind)


def _row(values: list[object], names: list[str]) -> pa.RecordBatch:
    """One row; arrays of numbers become bytes."""
    return pa.RecordBatch.from_arrays([v if isinstance(v, pa.Array) else pa.array([v.tobytes() if isinstance(v, np.ndarray) else v]) for v in values], names)


def encode(rows: DataFrame) -> DataFrame:
    """Texts as numbers, many to a row: lists of their ``doc_id``, ``held_out`` and number
    of ``tokens``, the distinct ``words`` (64-bit digests), and each token's place among
    these in ``codes`` (32 bits)."""
    names = ["doc_id", "held_out", "tokens", "words", "codes"]

    def emit(kept: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(kept).combine_chunks().to_batches()[0]
        tokens, sizes = lower_tokens(table["text"])
        found = tokens.dictionary_encode()
        words = found.dictionary.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
        bounds = pa.array([0, len(sizes)], pa.int32())
        lists = [pa.ListArray.from_arrays(bounds, x) for x in (table["doc_id"], table["held_out"], pa.array(sizes, pa.int64()))]
        return _row([*lists, ids, found.indices.to_numpy().astype(np.int32)], names)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, size = [], 0
        for batch in pieces(batches):
            if batch.num_rows:
                kept.append(batch)
                size += batch["text"].nbytes
            if size > _BYTES_AT_ONCE:
                yield emit(kept)
                kept, size = [], 0
        if kept:
            yield emit(kept)

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "held_out", "text").mapInArrow(scan, f"doc_id array<{kind}>, held_out array<boolean>, tokens array<long>, words binary, codes binary")


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            held = batch["held_out"][i].values.to_numpy(zero_copy_only=False).astype(bool)
            yield batch["doc_id"][i].values, held, batch["tokens"][i].values.to_numpy(), _numbers(batch["words"][i], np.int64), _numbers(batch["codes"][i])


def count_words(encoded: DataFrame) -> DataFrame:
    """``(id, n, seen)``: how often each word occurs in training texts and in all."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, held, tokens, words, codes in _encoded(batches):
            seen = np.bincount(codes, minlength=len(words))
            n = np.bincount(codes[np.repeat(~held, tokens)], minlength=len(words))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (words, n, seen)], ["id", "n", "seen"])

    return encoded.select("doc_id", "held_out", "tokens", "words", "codes").mapInArrow(scan, "id long, n long, seen long").groupBy("id").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words, in the order of their ids."""

    ids: np.ndarray
    n: np.ndarray

    def find(self, ids: np.ndarray) -> np.ndarray:
        """The place of each word; for one that isn't here, the number of places."""
        if not len(self.ids):
            return np.zeros(len(ids), dtype=np.int64)
        at = np.searchsorted(self.ids, ids)
        return np.where(self.ids[np.minimum(at, len(self.ids) - 1)] == ids, at, len(self.ids))


def _training_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """``n`` times ``words[a]`` stands before ``words[b]``."""
    for _, held, tokens, words, codes in _encoded(batches):
        codes = codes[np.repeat(~held, tokens)].astype(np.int64)
        if len(codes):
            # Every text ends with an empty word, and so does what comes before the first one.
            pairs, n = np.unique(np.concatenate([codes[-1:], codes[:-1]]) << 32 | codes, return_counts=True)
            yield words, pairs >> 32, pairs & 0xFFFFFFFF, n


def link_blocks(encoded: DataFrame, vocabulary: Broadcast[Vocabulary], tokens: int) -> DataFrame:
    """The neighbours of frequent words, in blocks of bounded size.

    A row has the places of its words in ``own`` and how many links each of them has in
    ``sizes``. A link is twice the ``other`` word's place, plus one if that stands before,
    and ``n``. All links of a word are in one block but for those of hot words. The place
    after the last one stands for any word that isn't frequent.
    """
    blocks = tokens // _TOKENS_A_BLOCK + 1
    hot = max(tokens // _HOT_SHARE, 1)
    names = ["block", "own", "sizes", "other", "n"]

    def pack(block: int, own: np.ndarray, other: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.diff(own, prepend=-1))
        sizes = np.diff(starts, append=len(own))
        return _row([block, *(x.astype(np.int32) for x in (own[starts], sizes, other, n))], names)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        spread = np.append(known.n >= hot, False)
        for words, a, b, n in _training_pairs(batches):
            at = known.find(words).astype(np.int32)
            own, other = np.concatenate([at[a], at[b]]), np.concatenate([at[b], at[a]]) * 2
            other[len(a) :] += 1
            n = n.astype(np.int32)
            del a, b
            block = np.where(spread[own], other, own) % blocks
            order = np.argsort(block.astype(np.int64) * (len(known.ids) + 1) + own)
            order = order[own[order] < len(known.ids)]
            block, own, other, n = block[order], own[order], other[order], np.concatenate([n, n])[order]
            ends = [*np.flatnonzero(np.diff(block)) + 1, len(block)]
            for start, end in zip([0, *ends], ends):
                if end > start:
                    yield pack(int(block[start]), own[start:end], other[start:end], n[start:end])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, block, kept = 2 * len(vocabulary.value.ids) + 2, None, []
        for batch in batches:
            for i, found in enumerate(batch["block"].to_pylist()):
                if found != block and kept:
                    yield added_up(block, kept, width)
                    kept = []
                block = found
                own, sizes, other, n = (_numbers(batch[c][i]) for c in names[1:])
                kept.append((np.repeat(own, sizes).astype(np.int64) * width + other, n.copy()))
        if kept:
            yield added_up(block, kept, width)

    def added_up(block: int, kept: list[tuple[np.ndarray, ...]], width: int) -> pa.RecordBatch:
        links, n = map(np.concatenate, zip(*kept))
        order = np.argsort(links)
        links = links[order]
        starts = np.flatnonzero(np.diff(links, prepend=-1))
        return pack(block, links[starts] // width, links[starts] % width, np.add.reduceat(n[order], starts))

    schema = "block long, own binary, sizes binary, other binary, n binary"
    return encoded.mapInArrow(scan, schema).repartition("block").sortWithinPartitions("block").mapInArrow(merge, schema)


def links_of_others(encoded: DataFrame, vocabulary: Broadcast[Vocabulary]) -> DataFrame:
    """``(id, other, side, n)`` for links with a word that isn't frequent: ``other``
    stands after ``id`` (``side`` 0) or before it (1)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, a, b, n in _training_pairs(batches):
            rare = vocabulary.value.find(words) == len(vocabulary.value.ids)
            at = np.flatnonzero(rare[a] | rare[b])
            for side, (own, other) in enumerate([(a, b), (b, a)]):
                columns = words[own[at]], words[other[at]], np.full(len(at), side, dtype=np.int32), n[at]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "other", "side", "n"])

    return encoded.mapInArrow(scan, "id long, other long, side int, n long").groupBy("id", "other", "side").agg(F.sum("n").alias("n"))


def transition_logs(bigrams: np.ndarray) -> np.ndarray:
    return np.log10(bigrams + 0.5) - np.log10((bigrams + 0.5).sum(axis=1, keepdims=True))


def best_classes(counts: np.ndarray, bigrams: np.ndarray) -> np.ndarray:
    """For each word the class under which its neighbours are likeliest. ``counts``
    has the classes after a word, then those before it."""
    logs, after, before = transition_logs(bigrams), counts[:, :CLASSES], counts[:, CLASSES:]
    gain = after @ logs.T + before @ logs - before.sum(axis=1, keepdims=True) * np.log10(bigrams.sum(axis=0) + 1)
    return gain[:, FIRST:].argmax(axis=1) + FIRST


def _bigrams(own: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each class follows each other one, by the words' classes and those
    beside them. Words that occur once count for the class of unseen words as well."""
    after, before = counts[:, :CLASSES], counts[:, CLASSES:]
    total = np.zeros((CLASSES, CLASSES))
    for c in np.unique(own):
        total[:, c] += before[own == c].sum(axis=0)
    once = before.sum(axis=1) == 1
    total[:, RARE] += before[once].sum(axis=0)
    total[RARE] += after[once].sum(axis=0)
    return total


def _moved(ids: np.ndarray, own: np.ndarray, counts: np.ndarray, bigrams: np.ndarray, turn: int) -> np.ndarray:
    """The words' next classes. Every other word may move in a round; the end never does."""
    free = (((ids >> 7) + turn) % 2 == 0) & (ids != END_ID)
    moved = own.copy()
    moved[free] = best_classes(counts[free], bigrams)
    return moved


class Exchange:
    """Exchange clustering of all training words.

    ``classes`` has those of the frequent words by their place, ``others`` is a table
    ``(id, class)`` of the rest, or None if there are none.
    """

    def __init__(self, encoded: DataFrame, vocabulary: Vocabulary, shared: Broadcast[Vocabulary], others: DataFrame | None, tokens: int, scratch: Scratch):
        self.spark, self.vocabulary, self.shared, self.scratch = encoded.sparkSession, vocabulary, shared, scratch
        self.blocks = scratch.write(link_blocks(encoded, shared, tokens), "links")
        self.hot = max(tokens // _HOT_SHARE, 1)
        self.classes = np.full(len(vocabulary.ids), RARE, dtype=np.uint8)
        trained = np.flatnonzero(vocabulary.n > 0)
        self.classes[trained[np.argsort(-vocabulary.n[trained], kind="stable")]] = np.arange(len(trained)) % (CLASSES - FIRST) + FIRST
        self.classes[vocabulary.ids == END_ID] = END
        self.others = self.far = None
        if others is not None:
            self.far = scratch.write(links_of_others(encoded, shared), "far-links")
            dealt = (F.pmod("id", F.lit(CLASSES - FIRST)) + FIRST).cast("int").alias("class")
            self.others = scratch.write(others.where("n > 0").select("id", dealt), "classes")

    def _beside(self, classes: Broadcast[np.ndarray], whole: bool):
        """Reads blocks into places of words and counts of the classes beside them:
        of the words whose links are all in the block, or of those with links elsewhere."""
        shared, hot = self.shared, self.hot

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            known, end = shared.value, 2 * len(shared.value.ids)
            cells = np.append(classes.value, 0).astype(np.int64)
            for batch in batches:
                for i in range(batch.num_rows):
                    own, sizes, other, n = (_numbers(batch[c][i]) for c in ("own", "sizes", "other", "n"))
                    starts = np.concatenate([[0], np.cumsum(sizes)])
                    far = np.logical_or.reduceat(other >= end, starts[:-1])
                    wanted = (far | (known.n[own] >= hot)) != whole
                    for first in range(0, len(own), _WORDS_AT_ONCE):
                        part = slice(starts[first], starts[min(first + _WORDS_AT_ONCE, len(own))])
                        some = slice(first, first + _WORDS_AT_ONCE)
                        if not wanted[some].any():
                            continue
                        at = np.repeat(np.arange(len(own[some])) * 2 * CLASSES, sizes[some]) + cells[other[part] >> 1] + CLASSES * (other[part] & 1)
                        weights = np.where(other[part] < end, n[part], 0)
                        counts = np.bincount(at, weights=weights, minlength=len(own[some]) * 2 * CLASSES).reshape(-1, 2 * CLASSES)
                        yield own[some][wanted[some]], counts[wanted[some]]

        return read

    def _spread_words(self, classes: Broadcast[np.ndarray]) -> DataFrame:
        """``(id, class, cells)`` of words with links in several places. ``cells`` has how
        often each class stands after them, then before them."""
        shared, read = self.shared, self._beside(classes, whole=False)

        def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for own, counts in read(batches):
                row, cell = np.nonzero(counts)
                columns = shared.value.ids[own[row]], cell.astype(np.int32), counts[row, cell].astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "cell", "n"])

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, _WORDS_AT_ONCE):
                ids, own = batch["id"].to_numpy(), batch["class"].fill_null(_OPEN).to_numpy()
                at = shared.value.find(ids)
                own = np.where(at < len(classes.value), np.append(classes.value, 0)[at], own)
                row = np.repeat(np.arange(len(ids)), batch["cells"].value_lengths().to_numpy())
                found = batch["cells"].flatten()
                counts = np.zeros((len(ids), 2 * CLASSES))
                counts[row, found.field("cell").to_numpy()] = found.field("n").to_numpy()
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1) * 2 * CLASSES, pa.int32()), pa.array(counts.ravel()))
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(own, pa.int32()), lists], ["id", "class", "cells"])

        links = self.blocks.mapInArrow(near, "id long, cell int, n long")
        if self.far is not None:
            known = self._table(classes).unionByName(self.others).withColumnRenamed("id", "other")
            far = self.far.join(known, "other").select("id", (F.col("class") + CLASSES * F.col("side")).alias("cell"), "n")
            links = links.unionByName(far)
        cells = links.groupBy("id", "cell").agg(F.sum("n").alias("n")).groupBy("id").agg(F.collect_list(F.struct("cell", "n")).alias("cells"))
        own = F.lit(None).cast("int").alias("class")
        cells = cells.select("id", own, "cells") if self.others is None else cells.join(self.others, "id", "left").select("id", "class", "cells")
        return cells.mapInArrow(pack, "id long, class int, cells array<double>")

    def _table(self, classes: Broadcast[np.ndarray]) -> DataFrame:
        """``(id, class)`` of the frequent words."""
        shared = self.shared

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = batch["id"].to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(shared.value.ids[at]), pa.array(classes.value[at], pa.int32())], ["id", "class"])

        return self.spark.range(len(self.classes)).mapInArrow(scan, "id long, class int")

    @staticmethod
    def _counts(batch: pa.RecordBatch) -> np.ndarray:
        return batch["cells"].flatten().to_numpy().reshape(-1, 2 * CLASSES)

    def _count_bigrams(self, spread: DataFrame, classes: Broadcast[np.ndarray]) -> np.ndarray:
        read, counts_of = self._beside(classes, whole=True), self._counts

        def rows(total: np.ndarray) -> pa.RecordBatch:
            a, b = np.nonzero(total)
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (a, b, total[a, b].astype(np.int64))], ["a", "b", "n"])

        def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield rows(sum((_bigrams(classes.value[own], counts) for own, counts in read(batches)), np.zeros((CLASSES, CLASSES))))

        def far(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield rows(sum((_bigrams(b["class"].to_numpy(), counts_of(b)) for b in batches), np.zeros((CLASSES, CLASSES))))

        schema = "a long, b long, n long"
        found = self.blocks.mapInArrow(near, schema).unionByName(spread.mapInArrow(far, schema)).groupBy("a", "b").agg(F.sum("n").alias("n")).toArrow()
        total = np.zeros((CLASSES, CLASSES))
        total[found["a"].to_numpy(), found["b"].to_numpy()] = found["n"].to_numpy()
        return total

    def run(self, rounds: int = ROUNDS) -> np.ndarray:
        """Moves words round by round, and returns how often classes follow each other."""
        context = self.spark.sparkContext
        for turn in range(rounds + 1):
            classes = context.broadcast(self.classes)
            spread = self.scratch.write(self._spread_words(classes), "spread-words")
            bigrams = self._count_bigrams(spread, classes)
            if turn < rounds:
                self._move(spread, classes, bigrams, turn)
        return bigrams

    def _move(self, spread: DataFrame, classes: Broadcast[np.ndarray], bigrams: np.ndarray, turn: int) -> None:
        shared, read, counts_of = self.shared, self._beside(classes, whole=True), self._counts

        def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for own, counts in read(batches):
                moved = _moved(shared.value.ids[own], classes.value[own], counts, bigrams, turn)
                yield _row([own, moved], ["own", "classes"])

        def far(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                moved = _moved(batch["id"].to_numpy(), batch["class"].to_numpy(), counts_of(batch), bigrams, turn)
                at = shared.value.find(batch["id"].to_numpy())
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(at), pa.array(moved, pa.int32())], ["id", "at", "class"])

        after = self.classes.copy()
        for row in self.blocks.mapInArrow(near, "own binary, classes binary").collect():
            after[np.frombuffer(row["own"], dtype=np.int32)] = np.frombuffer(row["classes"], dtype=np.uint8)
        moved = spread.mapInArrow(far, "id long, at long, class int")
        frequent = moved.where(F.col("at") < len(after)).toArrow()
        after[frequent["at"].to_numpy()] = frequent["class"].to_numpy()
        if self.others is not None:
            self.others = self.scratch.write(moved.where(F.col("at") == len(after)).select("id", "class"), "classes")
        self.classes = after


def _unseen_words(once: int, twice: int) -> float:
    """How many words the training texts lack, estimated from those that occur once
    and twice (Chao's lower bound)."""
    return max(1.0, once * (once - 1) / (2 * (twice + 1)))


def _least_seen(counts: DataFrame) -> int:
    """The lowest power of two that at most ``FREQUENT`` words are seen as often as."""
    power = F.floor(F.log2("seen")).cast("int").alias("power")
    least, words = 62, 0
    for row in sorted(counts.groupBy(power).count().collect(), reverse=True):
        words += row["count"]
        if words > FREQUENT:
            break
        least = row["power"]
    return 1 << least


@dataclass(frozen=True)
class ClassModel:
    """What a task needs to score texts but for the other words' counts and classes."""

    vocabulary: Vocabulary
    classes: np.ndarray
    transitions: np.ndarray
    sizes: np.ndarray
    tokens: int
    all_size: float

    def emissions(self, n: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """The log chances of words within their classes."""
        return np.log10(n + 0.5) - np.log10(self.sizes[classes])

    def score(self, texts: np.ndarray, tokens: np.ndarray, n: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Known tokens, base score and model score of each text. ``texts`` has the
        number of ``tokens`` of each, the others their words' counts and classes."""
        starts = np.cumsum(texts) - texts
        before = np.concatenate([[END], classes[tokens][:-1]])
        known, base = n > 0, np.log10(n + 0.5) - np.log10(self.all_size)
        steps = self.transitions[before, classes[tokens]] + self.emissions(n, classes)[tokens]
        return tuple(np.add.reduceat(x, starts) for x in (known[tokens].astype(np.int64), base[tokens], steps))


def train(encoded: DataFrame, counts: DataFrame, scratch: Scratch) -> tuple[ClassModel, DataFrame | None]:
    """The model, and ``(id, n, class)`` of the words that it lacks, if there are any."""
    context = encoded.sparkSession.sparkContext
    words, total, types, once, twice = counts.agg(F.count("*"), F.sum("n"), *(F.count_if(c) for c in (F.col("n") > 0, F.col("n") == 1, F.col("n") == 2))).first()
    often = F.col("seen") >= _least_seen(counts)
    table = counts.where(often).select("id", "n").toArrow()
    order = np.argsort(table["id"].to_numpy())
    vocabulary = Vocabulary(table["id"].to_numpy()[order], table["n"].to_numpy()[order])
    others = counts.where(~often).select("id", "n") if len(order) < words else None
    clusters = Exchange(encoded, vocabulary, context.broadcast(vocabulary), others, total or 0, scratch)
    bigrams = clusters.run()
    # Words and occurrences of each class. An unseen word counts half, like any other's addition.
    sizes = np.bincount(clusters.classes, weights=vocabulary.n + 0.5, minlength=CLASSES)
    if others is not None:
        own = F.coalesce("class", F.lit(RARE)).alias("class")
        others = scratch.write(others.join(clusters.others, "id", "left").select("id", "n", own), "others")
        for row in others.groupBy("class").agg(F.sum(F.col("n") + 0.5).alias("size")).collect():
            sizes[row["class"]] += row["size"]
    sizes[RARE] = 0.5 * _unseen_words(once, twice)
    return ClassModel(vocabulary, clusters.classes, transition_logs(bigrams), np.maximum(sizes, 0.5), total or 0, (total or 0) + 0.5 * (types + 1)), others


def _with_others(encoded: DataFrame, others: DataFrame, shared: Broadcast[ClassModel]) -> DataFrame:
    """``encoded`` with the counts and classes of each row's words that the model lacks,
    as ``found`` (place among ``words``, ``n``, ``class``)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.vocabulary
        for batch in batches:
            for row, value in zip(batch["row"].to_pylist(), batch["words"]):
                words = _numbers(value, np.int64)
                at = np.flatnonzero(known.find(words) == len(known.ids))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), row)), pa.array(at), pa.array(words[at])], ["row", "at", "id"])

    asked = encoded.select("row", "words").mapInArrow(scan, "row long, at long, id long")
    found = asked.join(others, "id").groupBy("row").agg(F.collect_list(F.struct("at", "n", "class")).alias("found"))
    return encoded.join(found, "row", "left")


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens`` (words and
    one end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under smoothed word counts), ``score`` (the
    same under the class model) and ``perplexity`` of the latter.

    Learns from all rows that aren't ``held_out`` (null counts as held out). A null or
    empty text is just its end; without training rows every word is unknown. Repeated
    rows count and are returned as often as they occur, and an empty table gives no
    rows. Only ``doc_id`` and ``text`` are read. Memory grows with the longest text.
    """
    spark = docs.sparkSession
    setting, size = _BATCH_BYTES
    before = spark.conf.get(setting)
    spark.conf.set(setting, size)
    try:
        return _score_documents(docs, held_out)
    finally:
        spark.conf.set(setting, before)


def _score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), "text")
    with Scratch(spark, drop_shuffles=True, options=_FILES) as scratch:
        encoded = scratch.write(encode(rows).withColumn("row", F.monotonically_increasing_id()), "encoded")
        model, others = train(encoded, scratch.write(count_words(encoded), "words"), scratch)
        shared, looked_up = spark.sparkContext.broadcast(model), others is not None
        names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"]

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = shared.value.vocabulary
            for batch in batches:
                for i, (ids, held, texts, words, codes) in enumerate(_encoded([batch])):
                    at = known.find(words)
                    n, classes = np.append(known.n, 0)[at], np.append(shared.value.classes, RARE)[at]
                    if looked_up and batch["found"][i].is_valid:
                        place, seen, own = (x.to_numpy() for x in batch["found"][i].values.flatten())
                        n[place], classes[place] = seen, own
                    n_known, base, score = shared.value.score(texts, codes, n, classes)
                    columns = ids, held, texts, n_known, np.full(len(ids), shared.value.tokens), base, score, 10 ** (-score / texts)
                    yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names)

        kind = rows.schema["doc_id"].dataType.simpleString()
        schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double"
        ready = encoded if others is None else _with_others(encoded, others, shared)
        return scratch.keep(ready.mapInArrow(scan, schema))
