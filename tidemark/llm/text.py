"""Words of a text, the same way for every operator here.

A word is a run of characters other than space and the five ASCII control
characters from tab to carriage return. Working on UTF-8 bytes makes both the
split and the lower-casing of A-Z exact and quick: ``bytes.split`` knows just
these six separators and ``bytes.lower`` changes just these letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def utf8(text: str | None) -> bytes:
    return text.encode("utf-8", "surrogatepass") if text else b""


def words(text: str | None) -> list[bytes]:
    """The words of ``text`` as written; none for null."""
    return utf8(text).split()


def lower_words(text: str | None) -> list[bytes]:
    """The words of ``text`` with A-Z in lower case; none for null."""
    return utf8(text).lower().split()


def pieces(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what a task derives from a
    batch stays small beside the batch itself."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)


def lower_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """``lower_words`` of every text in one array, with an empty word after each
    text, and how many of these tokens each text has. Null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return pa.array([], pa.large_binary()), np.zeros(0, dtype=np.int64)
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8)[bounds[0] : bounds[-1]] if buffer is not None else np.zeros(0, dtype=np.uint8)
    bounds = bounds - bounds[0]
    letter = ~_SPACE[data]
    first, last = letter.copy(), letter.copy()
    first[1:] &= ~letter[:-1]
    last[:-1] &= ~letter[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    first[inner] = letter[inner]
    last[inner - 1] = letter[inner - 1]
    starts = np.flatnonzero(first)
    until = np.searchsorted(starts, bounds[1:])
    sizes = np.insert(np.flatnonzero(last) + 1 - starts, until, 0)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(_LOWER[data[letter]])]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers), np.diff(until, prepend=0) + 1
