"""Finding credentials in texts with one automaton for all rules."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.automaton import Scanner
from tidemark.llm.text import pieces, utf8


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: bytes
    least: int = 0
    group: int = 0


BASE = (
    Rule("assign", rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 1),
    Rule("access", rb"AKIA[A-Z0-9]+", 20),
    Rule("hex", rb"[0-9a-f]{24,}"),
)
#: Credentials that carry the issuer's own prefix.
ISSUED = (
    Rule("github", rb"gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("google", rb"AIza[0-9A-Za-z_-]+", 39),
    Rule("slack", rb"xox[abprs]-[0-9A-Za-z-]+", 20),
    Rule("private_key", rb"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
)
RULES = BASE + ISSUED


class SecretScanner:
    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.scanner = Scanner([r.pattern for r in rules])
        self.exact = [re.compile(r.pattern) for r in rules]

    def find(self, text: str | None) -> list[tuple[int, int, int]]:
        """``(start, rule, end)`` in characters, by start, then rule."""
        data = utf8(text)
        found = [
            (start, k, end)
            for start, k, end in self.scanner.find(data)
            if len(self.exact[k].fullmatch(data, start, end)[self.rules[k].group]) >= self.rules[k].least
        ]
        if data.isascii():
            return found
        places, before, characters = {}, 0, 0
        for offset in sorted({x for start, _, end in found for x in (start, end)}):
            characters += len(data[before:offset].decode("utf-8", "surrogatepass"))
            places[offset], before = characters, offset
        return [(places[start], k, places[end]) for start, k, end in found]


def _spans(found: list[tuple[int, int, int]], rules: tuple[Rule, ...]) -> str:
    return ",".join(f"{rules[k].kind}:{start}:{end}" for start, k, end in found)


def scan_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES, base: int = len(BASE)) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, a count ``n_<kind>`` for each of the
    first ``base`` rules, ``base_sha256`` over their spans, and ``spans``, all
    matches as ``kind:start:end``.

    The automata are built once and sent to the tasks; their size depends on the
    rules alone. A null or empty text has no spans; matches of different kinds may
    overlap; equal rows give equal results. Only ``doc_id`` and ``text`` are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(SecretScanner(rules))
    names = ["doc_id", *(f"n_{r.kind}" for r in rules[:base]), "base_sha256", "spans"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = [shared.value.find(t) for t in batch["text"].to_pylist()]
            own = [[x for x in one if x[1] < base] for one in found]
            counts = [pa.array([sum(x[1] == k for x in one) for one in own], pa.int64()) for k in range(base)]
            digests = [hashlib.sha256(_spans(one, rules).encode()).hexdigest() for one in own]
            spans = [_spans(one, rules) for one in found]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *counts, pa.array(digests, pa.string()), pa.array(spans, pa.string())], names)

    rows = docs.select("doc_id", "text")
    kinds = [rows.dtypes[0][1], *["long"] * base, "string", "string"]
    return rows.mapInArrow(scan, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))
