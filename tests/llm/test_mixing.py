from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.helpers import documents, prose
from tidemark.llm import mixing


def plain_targets(sizes, weights=(5, 2, 1), total=1.5, most=2.0):
    """Share the budget, cap, and share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, target, open_now = total * sum(sizes.values()), dict.fromkeys(names, 0.0), set(names)
    while open_now and left > 1e-6:
        unit, left = left / sum(weight[s] for s in open_now), 0.0
        for s in list(open_now):
            target[s] += unit * weight[s]
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_now.remove(s)
    return target


def test_sources_come_near_their_targets(spark):
    texts = [prose(i, 5 + i % 40) for i in range(600)] + [None, "", prose(1), prose(1)]
    name = F.when(F.col("doc_id") % 3 == 0, "big").when(F.col("doc_id") % 50 == 1, None).when(F.col("doc_id") % 7 == 1, "é").otherwise("Zed")
    docs = documents(spark, texts).withColumn("source", name)
    rows = mixing.mix(docs).collect()
    assert len(rows) == len(texts)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").split()) and r["taken"] <= 2 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
    expected = plain_targets(sizes)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]]
        assert abs(r["target"] - expected[r["source"]]) < 1e-6 * max(1, r["target"])
    assert all(abs(taken[s] - expected[s]) <= 25 for s in sizes)
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix(docs.repartition(3)).collect()), key=str)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    times = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert all(times.get(r["doc_id"], 0) * r["size"] == r["taken"] for r in rows)


def test_empty_and_wordless_tables(spark):
    docs = documents(spark, [None, ""])
    assert [r["taken"] for r in mixing.mix(docs).collect()] == [0, 0]
    assert mixing.mix(docs.limit(0)).count() == 0
