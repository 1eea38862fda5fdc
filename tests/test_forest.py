"""Trees built by doubling paths, on made-up edges."""

import pytest

from tests.compare import rows_of_spark
from tidemark.operators.hierarchy import build_forest, build_hierarchy

SCHEMA = "name string, parent string"


def test_forest_equals_the_level_by_level_form(spark):
    """With leaves, a repeated edge, an orphan, a null name, and a circle with a tail."""
    edges = [("r", None), ("s", None)] + [(f"n{i}", f"n{(i - 1) // 2}" if i else "r") for i in range(60)]
    edges += [("n5", "n2"), ("lost", "nowhere"), (None, "r"), ("a", "b"), ("b", "c"), ("c", "a"), ("tail", "a")]
    df = spark.createDataFrame(edges, SCHEMA)
    expected = build_hierarchy(df)
    assert rows_of_spark(build_forest(df).select(expected.columns)) == rows_of_spark(expected)
    assert build_forest(df.limit(0)).count() == 0


def test_rounds_grow_with_the_logarithm_of_the_depth(spark, monkeypatch):
    chain = spark.createDataFrame([(f"n{i:04}", f"n{i - 1:04}" if i else None) for i in range(1000)], SCHEMA)
    frame, rounds = type(chain), []
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, eager=True: rounds.append(1) or checkpoint(self, eager))
    found = build_forest(chain, max_depth=999).orderBy("node").collect()
    assert [r["depth"] for r in found] == list(range(1000))
    assert found[-1]["path"] == [f"n{i:04}" for i in range(1000)]
    assert len(rounds) <= 11


def test_unfit_edges_fail_clearly(spark):
    with pytest.raises(Exception, match="more than one parent: x"):
        build_forest(spark.createDataFrame([("r", None), ("q", None), ("x", "r"), ("x", "q")], SCHEMA)).collect()
    with pytest.raises(Exception, match="deeper than max_depth 3"):
        build_forest(spark.createDataFrame([("r", None), *((f"{i + 1}", f"{i}" if i else "r") for i in range(9))], SCHEMA), max_depth=3).collect()
