"""Canonical Huffman codes of limited length for token ids, in numpy.

A code is given by its lengths alone. Data is one run of bits with the bit
offset of every ``every``-th id beside it; decoding starts at all of these
offsets at once and takes one table lookup an id.
"""

from __future__ import annotations

import numpy as np


def code_lengths(counts: np.ndarray, most: int) -> np.ndarray:
    """The best code lengths of at most ``most`` bits for these counts (package
    merge); 0 for ids that don't occur."""
    lengths = np.zeros(len(counts), dtype=np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << most:
        raise ValueError(f"{len(used)} ids need codes of more than {most} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights, packages, levels = counts[used].astype(np.int64), np.empty(0, dtype=np.int64), []
    for _ in range(most):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(weights))
        merged = merged[order]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken = 2 * len(used) - 2
    for single in reversed(levels):
        leaves = int(single[:taken].sum())
        lengths[used[:leaves]] += 1
        taken = 2 * (taken - leaves)
    return lengths


class Code:
    """The canonical code of given lengths: by length, then by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint64)
        self.bits = max(1, int(lengths.max(initial=1)))
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        # Each code covers a run of the table of all ``bits``-bit strings.
        runs = np.left_shift(1, self.bits - lengths[order].astype(np.int64))
        starts = np.cumsum(runs) - runs
        self.codes = np.zeros(len(lengths), dtype=np.uint64)
        self.codes[order] = starts >> (self.bits - lengths[order].astype(np.int64))
        table = np.repeat(order.astype(np.int64) << 8 | lengths[order], runs)
        self.table = np.concatenate([table, np.full((1 << self.bits) - len(table), 1, dtype=np.int64)])

    def encode(self, ids: np.ndarray, every: int) -> tuple[np.ndarray, np.ndarray]:
        """32-bit words of the codes in order, and the bit offset of each ``every``-th id."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes, dtype=np.uint64)
        offsets = ends - sizes
        words = np.zeros(int(ends[-1]) // 32 + 3 if len(ids) else 3, dtype=np.uint32)
        if len(ids):
            at = (offsets >> np.uint64(5)).astype(np.int64)
            shifted = self.codes[ids] << (np.uint64(64) - sizes - (offsets & np.uint64(31)))
            first = np.flatnonzero(np.diff(at, prepend=-1))
            joined = np.bitwise_or.reduceat(shifted, first)
            words[at[first]] = (joined >> np.uint64(32)).astype(np.uint32)
            words[at[first] + 1] |= (joined & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        return words, offsets[::every]

    def decode(self, words: np.ndarray, offsets: np.ndarray, size: int, every: int) -> np.ndarray:
        """The ``size`` ids that :meth:`encode` was given."""
        pairs = words[:-1].astype(np.uint64) << np.uint64(32) | words[1:]
        at, last = offsets.astype(np.int64), len(pairs) - 1
        ids = np.empty((every, len(offsets)), dtype=np.uint32)
        for row in ids:
            window = pairs[np.minimum(at >> 5, last)] << (at & 31).astype(np.uint64)
            found = self.table[(window >> np.uint64(64 - self.bits)).astype(np.int64)]
            row[:] = found >> 8
            at += found & 255
        return ids.T.ravel()[:size]
