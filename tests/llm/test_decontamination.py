import random
from collections import Counter

from tests.llm.helpers import documents, prose
from tidemark.llm import decontamination
from tidemark.llm.decontamination import contaminated, without_benchmark

ITEMS = [(i, prose(1000 + i, n)) for i, n in enumerate([15, 20, 30, 55, 55, 60, 3, 5])] + [(8, None), (9, ""), (10, "...")]


def plain(text):
    """Every window of every item, without fingerprints."""
    words, found = decontamination.plain_words(text), set()
    for item, wanted in ITEMS:
        target = decontamination.plain_words(wanted)
        size = min(5, len(target))
        if not target or len(words) < size:
            continue
        own, goal = list(decontamination.shingles(words, size)), Counter(decontamination.shingles(target, size))
        runs = min(len(target) - size + 1, len(own))
        for start in range(len(own) - runs + 1):
            there = Counter(own[start : start + runs])
            common = (there & goal).total()
            if common / (runs + goal.total() - common) >= 0.8:
                found.add(item)
    return found


def edited(text, rng):
    words = text.split()
    kind = rng.randrange(4)
    if kind == 1:
        words[rng.randrange(len(words))] = "changed"
    elif kind == 2:
        del words[-rng.randint(1, 3) :]
    elif kind == 3:
        words = [w.upper() + "," for w in words]
    return " ".join(words)


def test_finds_what_a_full_search_finds(spark):
    rng = random.Random(5)
    texts = [" ".join([prose(i, rng.randint(0, 90)), edited(rng.choice(ITEMS[:8])[1], rng), prose(i + 500, 20)]) for i in range(120)]
    texts += [prose(i) for i in range(30)] + [None, "", ITEMS[3][1], ITEMS[4][1][:-12], "of"]
    docs = documents(spark, texts)
    items = spark.createDataFrame([(i, t, "x") for i, t in ITEMS], "item_id long, text string, doc_id string")
    expected = {(d, i) for d, t in enumerate(texts) for i in plain(t)}
    assert len(expected) > 80
    assert {(r["doc_id"], r["item_id"]) for r in contaminated(docs, items).collect()} == expected
    clean = without_benchmark(docs, items)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in expected}
    assert contaminated(docs, items.limit(0)).count() == 0 and contaminated(docs.limit(0), items).count() == 0


def test_large_benchmarks_go_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 3)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = documents(spark, [t for _, t in ITEMS[:6]])
    assert {(r["doc_id"], r["item_id"]) for r in contaminated(docs, items).collect()} >= {(i, i) for i in range(6)}
    assert without_benchmark(docs, items).count() == 0
