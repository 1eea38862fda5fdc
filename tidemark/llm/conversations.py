"""Repairing conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation has an optional system turn, then user and assistant in
turn. The cheapest edits that lead there are found by divide and conquer: costs from
the start and costs from the end meet in the middle of a conversation, which fixes
the state there, and each half is solved in the same way. Only a few numbers are kept
for each half, however long the conversation is.

A conversation may be spread over tasks. Each part then reports what it costs to get
from any state to any other, which is enough to choose the states between parts.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.llm.scratch import Scratch
from tidemark.llm.text import utf8

#: What the last turn so far was.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
_LEGAL = {"su", "ua", "au"}
_SPACES = " \t\n\v\f\r"

#: For each state the least cost to get there and, among the edits that cost so little
#: to get to the states, the place in alphabetical order.
Costs = tuple[tuple[float, int], ...]


def _next(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _start(state: int) -> Costs:
    return tuple((0 if s == state else math.inf, s) for s in STATES)


#: What it costs to end a conversation after each state, by inserting turns.
_ENDS = (0, 2 * INSERT, INSERT, 0)


@cache
def moves(kind: str, state: int) -> dict[int, tuple[int, str]]:
    """Where a turn can lead from ``state``: the cost and the edits, each K, R, D or I.

    ``kind`` is ``D`` for a turn that has to go, else the initial of its role, with
    ``.`` behind it if the text is cut off.
    """
    found: dict[int, tuple[int, str]] = {}

    def reach(after: int, cost: int, edits: str) -> None:
        found[after] = min(found.get(after, (math.inf, "")), (cost, edits))

    for inserted in range(3):
        cost, edits = inserted * INSERT, "I" * inserted
        reach(state, cost + DELETE, edits + "D")
        if kind != "D":
            bad, after = CUT_OFF * kind.endswith("."), _next(state)
            reach(after, cost + RELABEL + bad, edits + "R")
            if kind[0] == ROLES[after][0]:
                reach(after, cost + bad, edits + "K")
            if kind[0] == "s" and state == NOTHING:
                reach(SYSTEM, cost + bad, edits + "K")
        state = _next(state)
    return found


@cache
def _forward(costs: Costs, kind: str) -> tuple[float, Costs]:
    """``costs`` after one more turn, less their least one, which comes first.

    Few different ones exist, so they are computed once each. Edits up to a turn end
    with what happens to it, so none continue others and their order stays.
    """
    best = {}
    for state, (cost, place) in enumerate(costs):
        if cost < math.inf:
            for after, (more, edits) in moves(kind, state).items():
                best[after] = min(best.get(after, (math.inf,)), (cost + more, place, edits))
    order = {after: i for i, (_, after) in enumerate(sorted((x[1:], after) for after, x in best.items()))}
    least = min(x[0] for x in best.values())
    return least, tuple((best[s][0] - least, order[s]) if s in best else (math.inf, s) for s in STATES)


@cache
def _backward(costs: tuple[float, ...], kind: str) -> tuple[float, ...]:
    """What is left to pay from each state before one more turn, less the least one."""
    found = [min(more + costs[after] for after, (more, _) in moves(kind, s).items()) for s in STATES]
    return tuple(x - min(found) for x in found)


def costs_after(kinds: Sequence[str], start: int) -> Costs:
    total, costs = 0.0, _start(start)
    for kind in kinds:
        least, costs = _forward(costs, kind)
        total += least
    return tuple((cost + total, place) for cost, place in costs)


def _crossing(before: Costs, after: Sequence[float]) -> int:
    """The state of the cheapest way through, the first in alphabetical order if several are."""
    return min(STATES, key=lambda s: (before[s][0] + after[s], before[s][1]))


def cheapest_edits(kinds: Sequence[str], start: int = NOTHING, end: int | None = None) -> tuple[list[str], int]:
    """The edits of each turn that lead from ``start`` to ``end``, or to the end of a
    conversation, and the state that they lead to."""
    if end is None:
        end = _crossing(costs_after(kinds, start), _ENDS)
        edits, _ = cheapest_edits(kinds, start, end)
        edits[-1] += "I" * (_ENDS[end] // INSERT)
        return edits, end
    if len(kinds) == 1:
        return [moves(kinds[0], start)[end][1]], end
    half = len(kinds) // 2
    left = tuple(0 if s == end else math.inf for s in STATES)
    for kind in reversed(kinds[half:]):
        left = _backward(left, kind)
    middle = _crossing(costs_after(kinds[:half], start), left)
    return cheapest_edits(kinds[:half], start, middle)[0] + cheapest_edits(kinds[half:], middle, end)[0], end


def crossings(parts: Sequence[Sequence[Costs]]) -> list[tuple[int, int | None]]:
    """The states at both ends of each part of a conversation, from what each part
    costs from every state. The last part ends the conversation."""
    left = [_ENDS]
    for part in reversed(parts[1:]):
        left.append(tuple(min(part[s][t][0] + left[-1][t] for t in STATES) for s in STATES))
    state, found = NOTHING, []
    for part, after in zip(parts, reversed(left)):
        end = _crossing(part[state], after)
        found.append((state, end))
        state = end
    return [*found[:-1], (found[-1][0], None)]


def _map_turns(turns: DataFrame, scan: Callable[[Iterator[dict]], Iterator[tuple]], columns: str) -> DataFrame:
    """What ``scan`` makes of each task's turns, one after another."""
    schema = StructType.fromDDL(columns)
    target = to_arrow_schema(schema)

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = scan(row for batch in found for row in batch.to_pylist())
        while some := list(islice(rows, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*some), target.types)], schema=target)

    return turns.mapInArrow(batches, schema)


def _in_parts(turns: Iterator[dict]) -> Iterator[tuple[tuple, list[dict]]]:
    """The turns of one conversation in one part at a time."""
    return ((key, list(own)) for key, own in groupby(turns, key=lambda r: (r["part"], r["conv_id"])))


def _find_faults(ordered: DataFrame) -> DataFrame:
    """``fault`` of each turn: ``blank``, ``duplicate`` of an earlier one, ``truncated`` or null."""
    last = F.right(F.rtrim("text", F.lit(_SPACES)), F.lit(1))
    turns = ordered.select("conv_id", "place", "turn", "role", last.alias("last"), F.md5("text").alias("said"))
    first = turns.groupBy("conv_id", "role", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(F.col("last") == "", "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("last").isin(*".!?"), "truncated")
    return turns.join(first, "place", "left").select("conv_id", "place", F.shiftright("place", 33).alias("part"), "turn", "role", fault.alias("fault"))


def _kind(turn: dict) -> str:
    return "D" if turn["fault"] in ("blank", "duplicate") else (turn["role"][:1] or "?") + "." * (turn["fault"] == "truncated")


def _cut_conversations(turns: DataFrame) -> dict[tuple, tuple[int, int | None, str]]:
    """For each part of a conversation that is in several parts: the states at its
    ends and the initial before it. A part of the table cuts two conversations at most."""

    def report(key: tuple, own: list[dict]) -> tuple:
        kinds = [_kind(r) for r in own]
        return *key, [float(x) for s in STATES for pair in costs_after(kinds, s) for x in pair], own[-1]["role"][:1]

    def scan(rows: Iterator[dict]) -> Iterator[tuple]:
        previous = None
        for key, own in _in_parts(rows):
            if previous is None or previous[0][0] != key[0]:
                if previous:
                    yield report(*previous)
                yield report(key, own)
            previous = key, own
        if previous:
            yield report(*previous)

    parts = defaultdict(dict)
    for r in _map_turns(turns, scan, f"part long, conv_id {dict(turns.dtypes)['conv_id']}, costs array<double>, last string").collect():
        parts[r["conv_id"]][r["part"]] = r
    found = {}
    for conv_id, own in parts.items():
        if len(own) > 1:
            rows = [own[p] for p in sorted(own)]
            pairs = [list(zip(r["costs"][::2], map(int, r["costs"][1::2]))) for r in rows]
            ends = crossings([[tuple(x[4 * s : 4 * s + 4]) for s in STATES] for x in pairs])
            for row, before, (start, end) in zip(rows, ["", *(r["last"] for r in rows)], ends):
                found[row["part"], conv_id] = start, end, before
    return found


def _edits(turns: DataFrame) -> DataFrame:
    """``place``, ``edits``, ``roles`` that the turn's place has after them, and
    whether the turn may not follow the one before it."""
    turns = turns.repartition("part").sortWithinPartitions("place")
    cut = turns.sparkSession.sparkContext.broadcast(_cut_conversations(turns))

    def scan(rows: Iterator[dict]) -> Iterator[tuple]:
        for key, own in _in_parts(rows):
            state, end, before = cut.value.get(key, (NOTHING, None, ""))
            for row, edits in zip(own, cheapest_edits([_kind(r) for r in own], state, end)[0]):
                roles, initial = [], row["role"][:1] or "?"
                for edit in edits.replace("D", ""):
                    state = SYSTEM if edit == "K" and initial == "s" else _next(state)
                    roles.append(row["role"] if edit == "K" else ROLES[state])
                yield row["place"], edits, roles, bool(before) and before + initial not in _LEGAL
                before = initial

    return _map_turns(turns, scan, "place long, edits string, roles array<string>, illegal boolean")


def plan_repairs(turns: DataFrame, scratch: Scratch) -> DataFrame:
    """Each row of ``turns`` with its ``fault``, ``edits`` and the ``roles`` left of it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text is a
    space. Turns are in order of ``turn``, nulls first, then role and text. ``place``
    numbers them over all conversations.
    """
    known = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    # Equal rows are told apart, so that many of them are not one task's work.
    order = ["conv_id", "turn", "role", "text", "__row"]
    ranged = known.withColumn("__row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = scratch.write(ranged.drop("__row").withColumn("place", F.monotonically_increasing_id()), "ordered")
    faults = scratch.write(_find_faults(ordered), "faults")
    edits = scratch.write(_edits(faults), "edits")
    found = faults.select("place", "part", "fault").join(edits, "place")
    return ordered.join(found, "place")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``role`` and ``text`` in the order of
    ``place`` and ``step``. Inserted turns have an empty text; a conversation of which
    nothing is left has no rows."""
    with Scratch(turns.sparkSession) as scratch:
        planned = plan_repairs(turns, scratch).withColumn("edit", F.split(F.regexp_replace("edits", "D", ""), ""))
        one = planned.select("conv_id", "place", "text", "edit", F.posexplode("roles").alias("step", "role"))
        said = F.when(F.get("edit", "step") == "I", "").otherwise(F.col("text"))
        return scratch.keep(one.select("conv_id", "place", "step", "role", said.alias("text")), "repaired")


def _digests(planned: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, read turn by turn."""

    def scan(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, key=lambda r: r["conv_id"]):
            digest, between = hashlib.sha256(), b""
            for row in own:
                for edit, role in zip(row["edits"].replace("D", ""), row["roles"]):
                    digest.update(between + utf8(role) + b":" + (b"" if edit == "I" else utf8(row["text"])))
                    between = b"\n"
            yield conv_id, digest.hexdigest()

    rows = planned.select("conv_id", "place", "text", "edits", "roles").repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return _map_turns(rows, scan, f"conv_id {dict(planned.dtypes)['conv_id']}, repaired_sha256 string")


def _cost() -> Column:
    count = lambda letters: F.length(F.regexp_replace("edits", f"[^{letters}]", ""))
    bad = F.when((F.col("fault") == "truncated") & ~F.contains("edits", F.lit("D")), CUT_OFF).otherwise(0)
    return count("R") * RELABEL + count("D") * DELETE + count("I") * INSERT + bad


def repair_report(turns: DataFrame) -> DataFrame:
    """For each conversation: ``gaps`` in its turn numbers, its ``blank``,
    ``duplicate`` and ``truncated`` turns, ``illegal`` successions of roles, the
    ``cost`` of the repair, its edits in order (``audit``) and ``repaired_sha256``
    over the lines ``role:text`` that it leaves.

    An empty table gives an empty one. See :func:`plan_repairs` for nulls and order.
    """
    with Scratch(turns.sparkSession) as scratch:
        planned = scratch.write(plan_repairs(turns, scratch), "planned")
        counts = {f: F.count_if(F.col("fault") == f) for f in ("blank", "duplicate", "truncated")}
        sums = {**counts, "illegal": F.count_if("illegal"), "cost": F.sum(_cost())}
        # Edits are put together part by part, then conversation by conversation.
        joined = lambda key, c: F.array_join(F.array_sort(F.collect_list(F.struct(key, c)))[c], "")
        parts = planned.groupBy("conv_id", "part").agg(*(c.alias(n) for n, c in sums.items()), joined("place", "edits").alias("audit"))
        totals = parts.groupBy("conv_id").agg(*(F.sum(n).alias(n) for n in sums), joined("part", "audit").alias("audit"))
        gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps")
        report = planned.groupBy("conv_id").agg(gaps)
        for more in (totals, _digests(planned)):
            more = more.withColumnRenamed("conv_id", "of")
            report = report.join(more, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")
        return scratch.keep(report.select("conv_id", "gaps", *sums, "audit", "repaired_sha256"))
