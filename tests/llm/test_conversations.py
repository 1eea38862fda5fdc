"""The conversations here are made up for the tests."""

import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from tidemark.llm import conversations as C

COLUMNS = "conv_id long, turn long, role string, text string, edits long"


def plain(kinds):
    """The cheapest edits, the first in alphabetical order among them, from all."""
    step = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    @cache
    def rest(at, state, inserted):
        found = [(0, "")] if at == len(kinds) and state in ("", "a") else []
        for role in "ua":
            if inserted < 3 and (state, role) in step:
                cost, edits = rest(at, step[state, role], inserted + 1)
                found.append((cost + 5, "I" + edits))
        if at < len(kinds):
            cost, edits = rest(at + 1, state, 0)
            found.append((cost + 2, "D" + edits))
            if kinds[at] != "D":
                for role, edit in [(kinds[at][0], "K"), ("u", "R"), ("a", "R")]:
                    if (state, role) in step:
                        cost, edits = rest(at + 1, step[state, role], 0)
                        found.append((cost + 5 * kinds[at].endswith(".") + (edit == "R"), edit + edits))
        return min(found, default=(10**9, ""))

    return rest(0, "", 0)[1]


def made_up(seed, n):
    return random.Random(seed).choices(["D", "s", "u", "a", "x", "s.", "u.", "a.", "x."], [2, 1, 4, 4, 1, 1, 2, 2, 1], k=n)


def test_halving_finds_the_first_of_the_cheapest_edits():
    for seed in range(600):
        kinds = made_up(seed, 1 + seed % 9)
        assert "".join(C.cheapest_edits(kinds)[0]) == plain(tuple(kinds)), kinds


def test_parts_meet_in_the_same_states():
    for seed in range(300):
        kinds = made_up(seed, 12)
        parts = [kinds[:3], kinds[3:4], kinds[4:9], kinds[9:]]
        ends = C.crossings([[C.costs_after(p, s) for s in C.STATES] for p in parts])
        found = [e for p, (start, end) in zip(parts, ends) for e in C.cheapest_edits(p, start, end)[0]]
        assert found == C.cheapest_edits(kinds)[0]


def test_long_conversations_are_solved():
    kinds = made_up(1, 100_000)
    assert len(C.cheapest_edits(kinds)[0]) == 100_000


def turns(spark, rows):
    return spark.createDataFrame([(*r, 0) for r in rows], COLUMNS)


def test_faults_and_repairs(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Yes"), (1, None, "system", "Be kind.\n"), (2, 0, None, None), (3, 5, "assistant", "So?")]
    report = {r["conv_id"]: tuple(r)[1:-1] for r in C.repair_report(turns(spark, rows)).collect()}
    assert report == {1: (2, 0, 1, 1, 1, 6, "RRDD"), 2: (0, 1, 0, 0, 0, 2, "D"), 3: (0, 0, 0, 0, 0, 2, "D")}
    left = C.repaired_turns(turns(spark, rows)).orderBy("conv_id", "place", "step").collect()
    assert [(r["conv_id"], r["role"], r["text"]) for r in left] == [(1, "user", "Be kind.\n"), (1, "assistant", "Hi.")]
    assert C.repair_report(turns(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_one_conversation_may_hold_most_rows(spark, partitions):
    """Cut into parts or whole, it is repaired in the same way."""
    rng = random.Random(4)
    text = lambda: rng.choice(["One.", "Two", "", f"{rng.random()}.", "x" * 300 + "!"])
    rows = [(7 if i % 4 else i, i // 3, rng.choice(["system", "user", "assistant", "tool"]), text()) for i in range(1200)]
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        table = turns(spark, rows)
        found = {r["conv_id"]: r for r in C.repair_report(table).collect()}
        with C.Scratch(spark) as scratch:
            planned = C.plan_repairs(table, scratch).where("conv_id = 7").orderBy("place").collect()
            parts = len({r["part"] for r in planned})
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert parts > 1 or partitions == "1"
    kinds = [C._kind(r.asDict()) for r in planned]
    assert found[7]["audit"] == "".join(C.cheapest_edits(kinds)[0])
    said = [r["role"][:1] for r in planned]
    assert found[7]["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(said, said[1:]))
