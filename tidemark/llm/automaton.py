"""Many regular expressions in one pass: deterministic automata over bytes.

Patterns are read with Python's own regex parser, joined into one
non-deterministic automaton, made deterministic by subset construction and
minimised. The result is a flat transition array: one lookup a byte, however
many rules there are.
"""

from __future__ import annotations

import re
from re import _constants as op
from re import _parser as parser

import numpy as np

_LETTERS = frozenset(range(65, 91)) | frozenset(range(97, 123))


class _Parts:
    """States with byte sets to next states, and free moves."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, tree, start: int, any_case: bool, backwards: bool) -> int:
        """Append a parsed pattern after ``start``; returns its end state."""
        for kind, value in reversed(list(tree)) if backwards else tree:
            if kind is op.MAX_REPEAT:
                least, most, inner = value
                for _ in range(least):
                    start = self.add(inner, start, any_case, backwards)
                if most is op.MAXREPEAT:
                    loop = self.state()
                    self.free[start].append(loop)
                    self.free[self.add(inner, loop, any_case, backwards)].append(loop)
                    start = loop
                else:
                    ends = [start]
                    for _ in range(most - least):
                        ends.append(self.add(inner, ends[-1], any_case, backwards))
                    start = self.joined(ends)
            elif kind is op.SUBPATTERN:
                _, on, off, inner = value
                start = self.add(inner, start, (any_case or bool(on & re.I)) and not off & re.I, backwards)
            elif kind is op.BRANCH:
                start = self.joined([self.add(inner, start, any_case, backwards) for inner in value[1]])
            else:
                after = self.state()
                self.moves[start].append((_byte_set(kind, value, any_case), after))
                start = after
        return start

    def joined(self, ends: list[int]) -> int:
        after = self.state()
        for end in ends:
            self.free[end].append(after)
        return after

    def closure(self, states: set[int]) -> frozenset[int]:
        seen, queue = set(states), list(states)
        while queue:
            for x in self.free[queue.pop()]:
                if x not in seen:
                    seen.add(x)
                    queue.append(x)
        return frozenset(seen)


def _byte_set(kind, value, any_case: bool) -> frozenset[int]:
    if kind is op.LITERAL:
        found = {value}
    elif kind is op.IN and value[0][0] is not op.NEGATE:
        found = set()
        for inner, x in value:
            if inner is op.LITERAL:
                found.add(x)
            elif inner is op.RANGE:
                found |= set(range(x[0], x[1] + 1))
            else:
                raise ValueError(f"not supported in a set: {inner}")
    else:
        raise ValueError(f"not supported in a rule: {kind}")
    return frozenset(found | {b ^ 32 for b in found & _LETTERS} if any_case else found)


class Automaton:
    """A minimal deterministic automaton for ``patterns``.

    ``table[state + byte]`` is the next state, a multiple of 256. State 0 is the
    start. States from ``accepting`` on have just ended a match of the patterns in
    ``ends[state]``. ``floating`` lets matches begin anywhere; ``dead`` is the
    state that no match leaves, if there is one.
    """

    def __init__(self, patterns: list[bytes], floating: bool = False, backwards: bool = False):
        parts = _Parts()
        begin = parts.state()
        ends = {}
        for k, pattern in enumerate(patterns):
            start = parts.state()
            parts.free[begin].append(start)
            ends[parts.add(parser.parse(pattern), start, False, backwards)] = k
        kinds, representatives = self._byte_kinds(parts)
        first = parts.closure({begin})
        numbers, order, rows = {first: 0}, [first], []
        for states in order:
            row = []
            for byte in representatives:
                reached = {after for s in states for allowed, after in parts.moves[s] if byte in allowed}
                target = parts.closure(reached) | (first if floating else frozenset())
                if target not in numbers:
                    numbers[target] = len(order)
                    order.append(target)
                row.append(numbers[target])
            rows.append(row)
        accepted = [tuple(sorted(ends[s] for s in states if s in ends)) for states in order]
        self._minimise(np.array(rows), accepted, kinds, numbers.get(frozenset()))

    @staticmethod
    def _byte_kinds(parts: _Parts) -> tuple[np.ndarray, list[int]]:
        """Bytes that every set treats alike are one kind."""
        sets = list(dict.fromkeys(allowed for moves in parts.moves for allowed, _ in moves))
        kinds: dict[tuple[bool, ...], int] = {}
        of_byte = [kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)]
        return np.array(of_byte), [of_byte.index(k) for k in range(len(kinds))]

    def _minimise(self, rows: np.ndarray, accepted: list[tuple[int, ...]], kinds: np.ndarray, dead: int | None) -> None:
        """Split states by what they accept, then by where they lead, until stable."""
        names = {a: i for i, a in enumerate(sorted(set(accepted)))}
        block = np.array([names[a] for a in accepted])
        while True:
            _, new = np.unique(np.column_stack([block, block[rows]]), axis=0, return_inverse=True)
            new = new.ravel()
            if new.max() == block.max():
                break
            block = new
        members = {int(b): i for i, b in reversed(list(enumerate(block)))}
        ordered = sorted(members, key=lambda b: (bool(accepted[members[b]]), b != block[0]))
        if accepted[0]:
            raise ValueError("a rule must not match the empty string")
        place = {b: 256 * i for i, b in enumerate(ordered)}
        table = np.array([[place[int(block[t])] for t in rows[members[b]]] for b in ordered])
        self.table: list[int] = table[:, kinds].ravel().tolist()
        self.ends = {place[b]: accepted[members[b]] for b in ordered if accepted[members[b]]}
        self.accepting = min(self.ends, default=len(self.table))
        self.dead = None if dead is None else place[int(block[dead])]

    def longest(self, data: bytes) -> int:
        """Length of the longest match at the start of ``data``; 0 if none."""
        state, best = 0, 0
        for at, byte in enumerate(data, 1):
            state = self.table[state + byte]
            if state >= self.accepting:
                best = at
            elif state == self.dead:
                break
        return best

    def first_end(self, data: bytes, start: int) -> int:
        """The last byte of the first match to end from ``start`` on; the length of ``data`` if none does."""
        state = 0
        for at in range(start, len(data)):
            state = self.table[state + data[at]]
            if state >= self.accepting:
                return at
        return len(data)


class Scanner:
    """Leftmost, longest, non-overlapping matches of each pattern, in one pass.

    One floating automaton for all patterns tells where a match has come to an
    end; the pattern's own backward automaton then finds its start, and its
    forward one how far it reaches. A match that began inside the pattern's last one
    doesn't count: the pattern is then looked for alone, from where that one ended. No
    byte is searched for a pattern twice, so the time grows with the length.
    """

    def __init__(self, patterns: list[bytes]):
        self.all = Automaton(patterns, floating=True)
        self.alone = [Automaton([p], floating=True) for p in patterns]
        self.back = [Automaton([p], backwards=True) for p in patterns]
        self.ahead = [Automaton([p]) for p in patterns]

    def find(self, data: bytes) -> list[tuple[int, int, int]]:
        """``(start, pattern, end)`` in bytes, in order."""
        table, accepting, ends = self.all.table, self.all.accepting, self.all.ends
        done, found, state = [0] * len(self.back), [], 0
        for at, byte in enumerate(data):
            state = table[state + byte]
            if state >= accepting:
                for k in ends[state]:
                    if at >= done[k]:
                        last = at
                        length = self.back[k].longest(_Reversed(data, last, done[k]))
                        if not length:
                            last = self.alone[k].first_end(data, done[k])
                            if last == len(data):
                                done[k] = last
                                continue
                            length = self.back[k].longest(_Reversed(data, last, done[k]))
                        start = last + 1 - length
                        done[k] = start + self.ahead[k].longest(memoryview(data)[start:])
                        found.append((start, k, done[k]))
        return sorted(found)


class _Reversed:
    """The bytes from ``at`` back to ``least``, without a copy."""

    def __init__(self, data: bytes, at: int, least: int):
        self.data, self.at, self.least = data, at, least

    def __iter__(self):
        return (self.data[i] for i in range(self.at, self.least - 1, -1))
