"""Telling new ids from known ones on a stream, in fixed memory.

Each key has a Bloom filter: a field of bits of which every id sets a few. An id
whose bits are all set has most likely been seen. A sketch for distinct counts is
smaller, but can't say whether a single id is new.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidemark.streaming.stateful import use_rocksdb_state


class BloomFilter:
    """Takes ``capacity`` ids before more than ``error_rate`` of new ones pass for known.

    Ids come as two independent 64-bit hashes each."""

    def __init__(self, capacity: int, error_rate: float, packed: bytes | None = None):
        self.size = max(64, math.ceil(-capacity * math.log(error_rate) / math.log(2) ** 2))
        self.hashes = max(1, round(self.size / capacity * math.log(2)))
        size = -(-self.size // 8)
        self.bits = np.zeros(size, dtype=np.uint8) if packed is None else np.frombuffer(zlib.decompress(packed), dtype=np.uint8).copy()

    def add(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Add different ids; says for each whether it was new."""
        steps = np.arange(self.hashes, dtype=np.uint64)[:, None]
        at = (first.astype(np.uint64) + steps * (second.astype(np.uint64) | np.uint64(1))) % np.uint64(self.size)
        byte, bit = at >> np.uint64(3), np.left_shift(1, at & np.uint64(7)).astype(np.uint8)
        known = (self.bits[byte] & bit != 0).all(axis=0)
        np.bitwise_or.at(self.bits, byte, bit)
        return ~known

    def merge(self, other: BloomFilter) -> None:
        """Know the ids of ``other`` too, a filter of the same capacity and rate."""
        if (self.size, self.hashes) != (other.size, other.hashes):
            raise ValueError("filters of different sizes can't be merged")
        self.bits |= other.bits

    def packed(self) -> bytes:
        return zlib.compress(self.bits.tobytes(), 1)


class NewIds(StatefulProcessor):
    """Passes on the first row of each id of a ``(*keys, slice)``."""

    def __init__(self, columns: Sequence[str], capacity: int, error_rate: float):
        self.columns, self.capacity, self.error_rate = list(columns), capacity, error_rate

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "bits BINARY")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        seen = BloomFilter(self.capacity, self.error_rate, self.seen.get()[0] if self.seen.exists() else None)
        for frame in rows:
            if frame.empty:
                continue
            # Spark renames columns that start with an underscore here, so they go by place.
            frame.columns = [*self.columns, *range(frame.shape[1] - len(self.columns))]
            frame = frame.drop_duplicates([0, 1])
            new = seen.add(frame[0].to_numpy(), frame[1].to_numpy())
            yield frame.loc[new, self.columns]
        self.seen.update((seen.packed(),))

    def close(self) -> None:
        pass


def new_ids(df: DataFrame, keys: Sequence[str], id_col: str, capacity: int, error_rate: float = 0.01, slices: int = 16) -> DataFrame:
    """``(*keys, id_col)`` of a stream, once for each id that its key hasn't had before.

    No id comes twice. Up to ``error_rate`` of the new ones are missing while a key
    has at most ``capacity`` ids; beyond that more are. Null ids are left out, null keys
    are a key of their own. A key's ids are dealt over ``slices`` filters, so that a busy
    key is spread over tasks; together they take about ``1.44 * log2(1 / error_rate)``
    bits for each id of the capacity, however many rows come.
    """
    use_rocksdb_state(df.sparkSession)
    # Slices don't fill evenly: leave room for six standard deviations.
    share = math.ceil(capacity / slices + 6 * math.sqrt(capacity / slices))
    columns = [*keys, id_col]
    hashed = df.where(F.col(id_col).isNotNull()).select(*columns, F.xxhash64(id_col).alias("__first"), F.xxhash64(F.lit("second"), id_col).alias("__second"))
    sliced = hashed.withColumn("__slice", F.pmod(F.xxhash64(F.lit("slice"), id_col), F.lit(slices)))
    return sliced.groupBy(*keys, "__slice").transformWithStateInPandas(NewIds(columns, share, error_rate), df.select(*columns).schema, "append", "None")
