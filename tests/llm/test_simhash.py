import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.helpers import documents, prose
from tidemark.llm import simhash


def plain_fingerprint(text, size=3):
    """Bit by bit, as the definition says."""
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if not words:
        return 0
    runs = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, ids, radius=3):
    """Smallest id reachable over all pairs."""
    root = list(ids)
    while True:
        new = [min(root[j] for j in range(len(ids)) if (prints[i] ^ prints[j]).bit_count() <= radius) for i in range(len(ids))]
        if new == root:
            return root
        root = new


def test_groups_match_all_pairs(spark):
    texts = [prose(i) for i in range(12)]
    texts += [texts[0], texts[1].replace("the", "a"), texts[2] + " End", None, "", "  \n", "Two words", "two WORDS", "solo"]
    texts += [" ".join([texts[3]] * 30), " ".join(prose(4, 400).split()[:-1]), prose(4, 400)]
    got = {r["doc_id"]: r for r in simhash.near_duplicate_groups(documents(spark, texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i]["fingerprint"] % 2**64 for i in range(len(texts))] == prints
    assert [got[i]["component_id"] for i in range(len(texts))] == plain_components(prints, range(len(texts)))


def test_covering_tables_catch_every_pair_within_the_radius():
    rng = random.Random(1)
    masks = simhash.covering_masks(3)
    for _ in range(3000):
        flipped = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(flipped & (m % 2**64) == 0 for m in masks)


@pytest.mark.parametrize("block", [4, 2048])
def test_links_connect_what_all_pairs_connect(spark, block):
    rng = random.Random(2)
    base = [rng.getrandbits(63) for _ in range(4)]
    prints = list({b ^ sum(1 << k for k in rng.sample(range(12), rng.randint(0, 4))) for b in base for _ in range(40)})
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = [tuple(r) for r in simhash.links_within(frame, 3, block).collect()]
    assert all(0 < (a ^ b).bit_count() <= 3 for a, b in links)
    linked = {p: {p} for p in prints}
    for a, b in links:
        merged = linked[a] | linked[b]
        for p in merged:
            linked[p] = merged
    assert [min(linked[p]) for p in prints] == plain_components(prints, prints)


def test_long_chain_is_one_component(spark):
    from tidemark.llm.components import connected_components
    from tidemark.llm.scratch import Scratch

    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    with Scratch(spark) as scratch:
        found = connected_components(links.union(spark.sql("select 7L, 7L")), scratch).collect()
    assert len(found) == 61 and {r["root"] for r in found} == {0}


def test_one_document_of_each_group_stays(spark):
    texts = [prose(1), prose(2), prose(1), prose(1), prose(3), None, None, prose(3)]
    docs = documents(spark, texts, doc_id=[5, 6, 4, 4, None, 8, 9, None])
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or -1, r["text"] or "") for r in kept.collect()) == sorted(
        [(4, prose(1)), (6, prose(2)), (-1, prose(3)), (8, "")]
    )
    assert simhash.one_of_each_group(docs.limit(0)).count() == 0


def test_majority_of_many_hashes_is_counted_in_parts():
    hashes = np.random.default_rng(3).integers(0, 2**63, 70000, dtype=np.uint64)
    expected = sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))
    assert simhash.majority_bits(hashes) == expected
