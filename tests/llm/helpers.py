"""Small document tables that the tests make up."""

from __future__ import annotations

import random

WORDS = "river stone walks under green light while seven birds carry small letters over cold hills and nobody counts them".split()


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    text = [rng.choice(WORDS) + rng.choice(["", "", "", "s", "ing"]) for _ in range(n)]
    return " ".join(text).capitalize() + "."


def documents(spark, texts, **columns):
    """A document table with these texts, ids from 0, and clashing extra columns."""
    rows = [
        (columns.get("doc_id", range(len(texts)))[i], t, columns.get("lang", ["en"] * len(texts))[i], "web", len(t or ""), i, "x")
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, fingerprint long, `group` string"
    )
