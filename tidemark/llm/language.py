"""Language identification: naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.scratch import Scratch
from tidemark.llm.text import pieces

UNDETERMINED = "und"
#: The log-probability matrix has no more cells than this, whatever the number of languages.
MOST_CELLS = 1 << 24
MOST_BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
#: Odd multipliers that spread the characters of an n-gram over 32 bits.
_SPREAD = np.array([2654435761, 2246822519, 3266489917], dtype=np.uint32)
_ROWS = 64
#: What a task works on at once, so that its memory doesn't grow with the texts.
_CHARACTERS_AT_ONCE = 1 << 17
_CELLS_AT_ONCE = 1 << 21


def _plain(codes: np.ndarray) -> np.ndarray:
    """ASCII characters that aren't letters say nothing about a language: spaces."""
    ascii_code = np.minimum(codes, 127)
    letter = (ascii_code >= 97) & (ascii_code <= 122)
    return np.where(letter | (codes > 127) | (codes == 0), codes, 32)


def gram_buckets(texts: list[str | None], buckets: int, size: int) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """The bucket of each n-gram of each order, one row an order, for ``size``
    characters at a time, however long the texts are. With them comes the number of the
    text that these start in, and where its part and those of the next texts start.
    N-grams that run past a text's end are in bucket ``buckets``."""
    padded = [f" {(t or '').lower()} ".replace("\0", " ") for t in texts]
    joined = "\0\0".join([*padded, ""])
    starts = np.concatenate([[0], np.cumsum([len(t) + 2 for t in padded])])[:-1].astype(np.int64)
    for low in range(0, len(joined), size):
        # N-grams that start here may end in the next characters.
        ahead = joined[low : low + size + max(ORDERS) - 1].encode("utf-32-le", "surrogatepass")
        codes = _plain(np.frombuffer(ahead, dtype="<u4"))
        found = np.full((len(ORDERS), min(size, len(joined) - low)), buckets, dtype=np.int64)
        for row, order in enumerate(ORDERS):
            n = max(0, min(found.shape[1], len(codes) - order + 1))
            mixed, inside = np.full(n, order * 40503, dtype=np.uint32), np.ones(n, dtype=bool)
            for k in range(order):
                part = codes[k : k + n]
                mixed = (mixed ^ (mixed >> np.uint32(15))) * _SPREAD[2] + part * _SPREAD[k]
                inside &= part != 0
            found[row, :n] = np.where(inside, (mixed >> np.uint32(8)) % np.uint32(buckets), buckets)
        first, end = np.searchsorted(starts, low, "right") - 1, np.searchsorted(starts, low + found.shape[1])
        yield found, int(first), np.maximum(starts[first:end] - low, 0)


@dataclass(frozen=True)
class LanguageModel:
    """``weights[bucket, language]`` are log probabilities; the last row is 0."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The likeliest language and its probability; ``und`` and 0 for a text
        without letters or a model without languages."""
        if not texts or not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        logs = np.zeros((len(texts), len(self.languages)))
        for found, first, starts in gram_buckets(texts, len(self.weights) - 1, max(1, _CELLS_AT_ONCE // len(self.languages))):
            for row in found:
                logs[first : first + len(starts)] += np.add.reduceat(self.weights[row], starts, axis=0, dtype=np.float64)
        odds = np.exp(logs - logs.max(axis=1, keepdims=True))
        best = logs.argmax(axis=1)
        chance = 1 / odds.sum(axis=1)
        return [
            (self.languages[b], float(c)) if any(map(str.isalpha, t or "")) else (UNDETERMINED, 0.0)
            for t, b, c in zip(texts, best, chance)
        ]


def train(labelled: DataFrame) -> LanguageModel:
    """A model from all rows of ``text`` and ``lang`` that have both.

    With very many languages the n-grams share fewer buckets, so the matrix that
    goes to the executors has at most ``MOST_CELLS`` cells. Equally likely
    languages resolve to the first in code point order.
    """
    rows = labelled.where("text is not null and lang is not null")
    languages = sorted(r["lang"] for r in rows.select("lang").distinct().collect())
    buckets = min(MOST_BUCKETS, MOST_CELLS // max(1, len(languages)))
    index = {lang: i for i, lang in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            langs, texts = batch["lang"].to_pylist(), batch["text"].to_pylist()
            for lang in set(langs):
                own = counts.setdefault(index[lang], np.zeros(buckets + 1, dtype=np.int64))
                chosen = [t for t, x in zip(texts, langs) if x == lang]
                for start in range(0, len(chosen), _ROWS):
                    for found, *_ in gram_buckets(chosen[start : start + _ROWS], buckets, _CHARACTERS_AT_ONCE):
                        own += np.bincount(found.ravel(), minlength=buckets + 1)
        for lang, own in counts.items():
            at = np.flatnonzero(own[:buckets])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(at), lang)), pa.array(at), pa.array(own[at])], ["lang", "bucket", "n"]
            )

    counted = rows.select("lang", "text").mapInArrow(count, "lang long, bucket long, n long")
    total = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((buckets, len(languages)))
    counts[total["bucket"].to_numpy(), total["lang"].to_numpy()] = total["n"].to_numpy()
    weights = np.log(counts + 0.5) - np.log((counts + 0.5).sum(axis=0))
    return LanguageModel(languages, np.vstack([weights, np.zeros(len(languages))]).astype(np.float32))


def identify(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` for each row of ``docs``.

    Learns from the rows that aren't ``held_out``. Predictions read the whole
    text and nothing else; a null text or one without letters gives ``und`` with
    score 0. Columns other than ``doc_id``, ``text`` and ``lang`` are not read.
    """
    rows = docs.select("doc_id", held_out.alias("held_out"), "text", "lang")
    shared = docs.sparkSession.sparkContext.broadcast(train(rows.where(~F.col("held_out"))))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, _ROWS):
            found = shared.value.predict(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                ["doc_id", "held_out", "lang_pred", "score"],
            )

    kind = dict(rows.dtypes)["doc_id"]
    with Scratch(docs.sparkSession) as scratch:
        predicted = rows.drop("lang").mapInArrow(scan, f"doc_id {kind}, held_out boolean, lang_pred string, score double")
        return scratch.keep(predicted, "languages")
