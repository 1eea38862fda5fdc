import math
import random
import tracemalloc
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.helpers import documents
from tidemark.llm.language import LanguageModel, gram_buckets, identify

SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ver", "eit"], "cc": ["éau", "que", "oui", "çon"]}


def made_up(lang, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=2)) for _ in range(12))


def test_held_out_documents_are_recognised(spark):
    langs = [sorted(SYLLABLES)[i % 3] for i in range(90)]
    texts = [made_up(lang, i) for i, lang in enumerate(langs)] + [None, "", "123 !!", made_up("bb", 99), "\0"]
    docs = documents(spark, texts, lang=[*langs, "aa", "aa", "bb", None, None])
    rows = identify(docs, held_out=F.col("doc_id") % 4 == 1).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows] == [*langs, "und", "und", "und", "bb", "und"]
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_no_labels_and_no_rows(spark):
    docs = documents(spark, ["some text", None], lang=[None, None])
    assert [r["lang_pred"] for r in identify(docs, held_out=F.lit(False)).collect()] == ["und", "und"]
    assert identify(docs.limit(0), held_out=F.lit(False)).count() == 0


def test_ngrams_stay_inside_their_text():
    (alone, *_), = gram_buckets(["ab cd"], 1000, 100)
    (both, first, starts), = gram_buckets(["ab cd", "xyz"], 1000, 100)
    assert first == 0 and (both[:, : starts[1]] == alone[:, : starts[1]]).all()


def test_ngrams_are_the_same_however_texts_are_cut():
    texts = ["ab cd", None, "", "xyz é" * 7, "q"]
    (whole, _, starts), = gram_buckets(texts, 1000, 1000)
    for size in range(1, 12):
        parts = list(gram_buckets(texts, 1000, size))
        assert (np.hstack([found for found, *_ in parts]) == whole).all()
        owners = [first + int(np.searchsorted(cuts, i, "right")) - 1 for found, first, cuts in parts for i in range(found.shape[1])]
        assert owners == [int(np.searchsorted(starts, i, "right")) - 1 for i in range(whole.shape[1])]


def test_probabilities_follow_their_definition():
    """Against a sum over single n-grams; one text is a million characters long."""
    rng = np.random.default_rng(1)
    model = LanguageModel(["aa", "bb", "cc"], np.vstack([rng.normal(-5, 0.01, (500, 3)), np.zeros(3)]).astype(np.float32))
    texts = ["ka to", None, "mi" * 500_000, "é", "12"]
    tracemalloc.start()
    got = model.predict(texts)
    assert tracemalloc.get_traced_memory()[1] < 150_000_000
    tracemalloc.stop()
    for text, (lang, chance) in zip(texts, got):
        if not text or text == "12":
            assert (lang, chance) == ("und", 0.0)
            continue
        (found, *_), = gram_buckets([text], 500, 1 << 21)
        times = Counter(found.ravel().tolist())
        logs = [math.fsum(n * float(model.weights[at, k]) for at, n in times.items()) for k in range(3)]
        best = max(range(3), key=logs.__getitem__)
        assert lang == model.languages[best]
        assert abs(chance - 1 / sum(math.exp(x - logs[best]) for x in logs)) < 1e-6
