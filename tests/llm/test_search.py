import math
import re
from collections import Counter

import numpy as np

from tests.llm.helpers import documents, prose
from tidemark.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain(texts, items, top):
    """Every document scored for every item."""
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "")
    own = [Counter(TERM.findall(lower(t))) for t in texts]
    n, length = sum(map(bool, own)), sum(c.total() for c in own)
    df = Counter(t for c in own for t in c)
    found = set()
    for item, text in items:
        scores = []
        for doc, counts in enumerate(own):
            score = 0
            for t in set(TERM.findall(lower(text))) & set(counts):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                score += weight * (1_000_000_000 * counts[t] // (1000 * counts[t] + 20 * (50 + 50 * counts.total() * n // length)))
            scores.append((-score, doc))
        found |= {(item, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(scores)[:top]) if s < 0}
    return found


def test_best_documents_equal_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(search, "DOCUMENTS_A_TREE", 120)
    monkeypatch.setattr(search, "LEAF", 4)
    monkeypatch.setattr(search, "ITEMS_AT_ONCE", 3)
    texts = [prose(i % 250, 1 + i % 90) for i in range(400)] + [None, "", "...", "É-river É_stone 7", "river " * 50_000]
    items = [(i, prose(i, 12)) for i in range(6)] + [(6, "É RIVER's"), (7, None), (8, "?!"), (9, "nowhere")]
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    rows = search.best_documents(documents(spark, texts), queries, top=7)
    assert {tuple(r) for r in rows.collect()} == plain(texts, items, 7)


def test_balls_that_cannot_hold_a_better_document_are_left_out():
    """Two far groups: finding the best of one leaves out the other."""
    rng = np.random.default_rng(5)
    found = np.concatenate([np.arange(5) + 20 * (i % 2) for i in range(2000)])
    tree = search.BallTree(found, rng.integers(900, 1000, len(found)), np.arange(0, len(found), 5), 40)
    opened = []

    class Watched(list):
        def __getitem__(self, ball):
            opened.append(ball)
            return super().__getitem__(ball)

    tree.inside = Watched(tree.inside)
    best = []
    tree.search(np.arange(5), 1, best, 3, list(range(2000)))
    sums = [(int(tree.values[i * 5 : i * 5 + 5][found[i * 5 : i * 5 + 5] < 5].sum()), -i) for i in range(2000)]
    assert sorted(best) == sorted(sums)[-3:]
    assert len(opened) < 0.6 * len(tree.radii)


def test_empty_tables(spark):
    docs, items = documents(spark, ["a", None]), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.best_documents(docs.limit(0), items).count() == 0
    assert search.best_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in search.best_documents(docs, items).collect()] == [(1, 1, 0)]
