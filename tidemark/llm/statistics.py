"""Statistics of a document's text that tell prose from junk."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import pieces, utf8

WINDOW = 5
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_letters", "n_upper", "n_digits", "n_marks", "n_lines")

#: Kinds of UTF-8 bytes: continuation bytes aren't characters of their own.
_OTHER, _SPACE, _SYMBOL, _MARK, _DIGIT, _UPPER, _LOWER, _WIDE, _CONTINUED = range(9)


def _kinds() -> np.ndarray:
    kinds = np.full(256, _OTHER, dtype=np.uint8)
    kinds[0x21:0x7F] = _MARK
    kinds[list(b" \t\n\x0b\x0c\r")] = _SPACE
    kinds[ord("0") : ord("9") + 1] = _DIGIT
    kinds[ord("A") : ord("Z") + 1] = _UPPER
    kinds[ord("a") : ord("z") + 1] = _LOWER
    kinds[list(SYMBOLS)] = _SYMBOL
    kinds[0x80:0xC0] = _CONTINUED
    kinds[0xC0:] = _WIDE
    return kinds


KINDS = _kinds()


def repeated_words(words: list[bytes], size: int = WINDOW) -> int:
    """Words inside windows of ``size`` words that occur twice or more."""
    windows = list(zip(*(words[k:] for k in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    inside, covered = 0, 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            inside += start + size - max(covered, start)
            covered = start + size
    return inside


def duplicate_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def text_counts(text: str | None) -> list[int]:
    """The values of ``COUNTS`` for one text; all 0 for null."""
    data = utf8(text)
    words = data.split()
    kinds = np.bincount(KINDS[np.frombuffer(data, dtype=np.uint8)], minlength=9)
    visible = len(data) - int(kinds[_CONTINUED] + kinds[_SPACE])
    letters = int(kinds[_UPPER] + kinds[_LOWER] + kinds[_WIDE])
    return [
        len(words), visible, int(kinds[_SYMBOL]), duplicate_lines(data), repeated_words(words),
        len(set(words)), letters, int(kinds[_UPPER]), int(kinds[_DIGIT]), int(kinds[_MARK]), data.count(b"\n") + bool(data),
    ]


def with_text_counts(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs`` and a long for each of ``COUNTS``, for every row."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            counts = np.array([text_counts(t) for t in batch["text"].to_pylist()], dtype=np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), *(pa.array(counts[:, k]) for k in range(len(COUNTS)))], [*columns, *COUNTS]
            )

    rows = docs.select(*columns, "text")
    kept = ", ".join(f"`{c}` {kind}" for c, kind in rows.dtypes[:-1])
    return rows.mapInArrow(scan, ", ".join([kept, *(f"{c} long" for c in COUNTS)]))


def _share(part: str, whole: str, usual: float, weight: int) -> Column:
    """Square root of a share, drawn to its usual value where the text is short."""
    return F.sqrt((F.col(part) + usual * weight) / (F.col(whole) + weight))


def text_vector() -> list[Column]:
    """The counts as six numbers of similar spread whose values for prose lie
    close together at any length: mean word length, symbols, capitals,
    punctuation, repeated passages and variety of words."""
    return [
        F.log((F.col("word_chars") + 100) / (F.col("n_words") + 20)),
        _share("n_symbols", "word_chars", 0.0, 20),
        _share("n_upper", "n_letters", 0.02, 50),
        _share("n_marks", "word_chars", 0.03, 50),
        _share("n_repeat_words", "n_words", 0.0, 20),
        F.log((F.col("n_distinct_words") + 10) / (F.col("n_words") + 10)),
    ]


#: The least spread of each number that counts as real: a single odd character
#: in a short text moves it by less.
VECTOR_SPREAD = (0.05, 0.05, 0.05, 0.05, 0.1, 0.05)


def moments(vector: list[Column]) -> list[Column]:
    """Aggregates ``rows``, ``means`` and ``products`` (the means of all products
    of two numbers, row by row of their matrix)."""
    return [
        F.count("*").alias("rows"),
        F.array(*[F.avg(x) for x in vector]).alias("means"),
        F.array(*[F.avg(x * y) for x in vector for y in vector]).alias("products"),
    ]


def covariance(means: np.ndarray, products: np.ndarray) -> np.ndarray:
    return np.asarray(products).reshape(len(means), len(means)) - np.outer(means, means)


def whitening(cov: np.ndarray) -> np.ndarray:
    """The inverse of the covariance's Cholesky factor: distances from the mean
    are plain lengths after it."""
    return np.linalg.inv(np.linalg.cholesky(cov))


def squared_distance(vector: list[Column], mean: Sequence[Column], factor: Sequence[Sequence[Column]]) -> Column:
    """Squared Mahalanobis distance for a mean and a :func:`whitening` matrix."""
    apart = [x - m for x, m in zip(vector, mean)]
    parts = [sum((factor[i][j] * apart[j] for j in range(i + 1)), F.lit(0.0)) for i in range(len(apart))]
    return sum((p * p for p in parts), F.lit(0.0))
