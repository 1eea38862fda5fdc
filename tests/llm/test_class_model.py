import math
import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.helpers import documents
from tidemark.llm import class_model


def grammar(seed):
    """Made-up texts in which kinds of words follow each other in turn."""
    rng = random.Random(seed)
    kinds = [[f"{k}{i}" for i in range(12)] for k in ("the", "old", "dog", "ran")]
    return " ".join(rng.choice(kinds[i % 4]) for i in range(40))


def test_scores_follow_their_definition_and_learn_word_order(spark, monkeypatch):
    monkeypatch.setattr(class_model, "FREQUENT", 60)
    texts = [grammar(i) for i in range(150)] + [None, "", "Never seen Words", "the0 THE0\x85 é"]
    rows = class_model.score_documents(documents(spark, texts), held_out=F.col("doc_id") % 5 == 1).orderBy("doc_id").collect()
    tokens = [[*"".join(c.lower() if c.isascii() else c for c in t or "").split(), None] for t in texts]
    tokens[-1] = ["the0", "the0\x85", "é", None]
    trained = Counter(t for i, own in enumerate(tokens) if i % 5 != 1 for t in own)
    total, types = trained.total(), len(trained)
    for row, own in zip(rows, tokens, strict=True):
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(t in trained for t in own), total)
        expected = sum(math.log10((trained[t] + 0.5) / (total + 0.5 * (types + 1))) for t in own)
        assert abs(row["base_score"] - expected) < 1e-6
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 150]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held) + 10 * len(held)


def trained(docs, scratch):
    encoded = scratch.write(class_model.encode(docs).withColumn("row", F.monotonically_increasing_id()))
    return class_model.train(encoded, class_model.count_words(encoded), scratch)


def test_word_probabilities_add_up_to_one(spark):
    docs = documents(spark, ["a b a c", "b b d"]).withColumn("held_out", F.lit(False))
    with class_model.Scratch(spark) as scratch:
        model, others = trained(docs, scratch)
    assert model.tokens == 9 and others is None
    # "c" and "d" occur once, "a" and the end twice: half a word is likely to be missing, counted as one.
    assert model.sizes[class_model.RARE] == 0.5
    unseen = 0.5 / model.sizes[class_model.RARE]
    for before in (class_model.END, class_model.RARE):
        chances = 10 ** (model.transitions[before][model.classes] + model.emissions(model.vocabulary.n, model.classes))
        used = set(model.classes) | {class_model.RARE}
        reach = (10 ** model.transitions[before])[sorted(used)].sum()
        assert abs(chances.sum() + 10 ** model.transitions[before][class_model.RARE] * unseen - reach) < 1e-9


def test_words_too_many_to_send_have_classes_too(spark, monkeypatch):
    monkeypatch.setattr(class_model, "FREQUENT", 20)
    docs = documents(spark, [grammar(i) for i in range(150)]).withColumn("held_out", F.lit(False))
    names = {class_model.xxh3_64_intdigest(f"{k}{i}".encode()): k for k in ("the", "old", "dog", "ran") for i in range(12)}
    with class_model.Scratch(spark) as scratch:
        model, others = trained(docs, scratch)
        classes = {names[r["id"] % 2**64]: set() for r in others.collect()}
        for r in others.collect():
            classes[names[r["id"] % 2**64]].add(r["class"])
        assert len(model.vocabulary.ids) <= 20 and len(model.vocabulary.ids) + others.count() == 49
    assert class_model.RARE not in set().union(*classes.values())
    assert sum(map(len, classes.values())) == len(set().union(*classes.values()))


def test_where_classes_are_kept_does_not_change_scores(spark, monkeypatch):
    docs = documents(spark, [grammar(i) for i in range(60)] + ["never seen", None])
    found = []
    for frequent in (1 << 22, 30):
        monkeypatch.setattr(class_model, "FREQUENT", frequent)
        rows = class_model.score_documents(docs, held_out=F.col("doc_id") % 5 == 1).orderBy("doc_id").collect()
        found.append([(r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in rows])
    assert found[0] == found[1]


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["a b", None])
    rows = class_model.score_documents(docs, held_out=F.lit(True)).orderBy("doc_id").collect()
    assert [(r["n_tokens"], r["n_known"], r["train_tokens"]) for r in rows] == [(3, 0, 0), (1, 0, 0)]
    assert class_model.score_documents(docs.limit(0), held_out=F.lit(False)).count() == 0


def test_made_up_words_are_less_likely_than_held_out_prose(spark):
    """As many words as a held-out text has, none of them ever seen."""
    rng = random.Random(3)
    syllables = ["ba", "ri", "to", "len", "sha", "mok", "ur"]
    names = ["".join(rng.choices(syllables, k=4)) for _ in range(3000)]
    texts = [grammar(i) + " " + " ".join(names[int(rng.paretovariate(0.5)) % 3000] for _ in range(6)) for i in range(200)]
    texts += [" ".join("".join(rng.choices("qxzvkj", k=7)) for _ in range(46)) for _ in range(10)]
    rows = class_model.score_documents(documents(spark, texts), held_out=(F.col("doc_id") % 5 == 1) | (F.col("doc_id") >= 200)).collect()
    prose = [r["perplexity"] for r in rows if r["held_out"] and r["doc_id"] < 200]
    assert min(r["perplexity"] for r in rows if r["doc_id"] >= 200) > max(prose)


def test_large_rows_are_stored_and_read_a_few_at_a_time(spark, monkeypatch):
    """Texts of 1.2 MB, each a row of its own as numbers."""
    pages, read = [], []
    write = class_model.Scratch.write

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["n"])

    def measured(self, df, name="step"):
        table = write(self, df, name)
        if name == "encoded":
            parquet, conf = spark._jvm.org.apache.parquet.hadoop, spark._jsc.hadoopConfiguration()
            for path in table.inputFiles():
                file = parquet.ParquetFileReader.open(parquet.util.HadoopInputFile.fromPath(spark._jvm.org.apache.hadoop.fs.Path(path), conf))
                columns = [c for block in file.getFooter().getBlocks() for c in block.getColumns()]
                pages.extend(c.getTotalUncompressedSize() / file.readOffsetIndex(c).getPageCount() for c in columns)
                file.close()
            read.extend(r["n"] for r in table.mapInArrow(sizes, "n long").collect())
        return table

    monkeypatch.setattr(class_model.Scratch, "write", measured)
    monkeypatch.setattr(class_model, "_BYTES_AT_ONCE", 1_000_000)
    rng = random.Random(5)
    docs = documents(spark, [" ".join(rng.choices(["abc", "def", "ghi"], k=300_000)) for _ in range(8)]).coalesce(1)
    assert class_model.score_documents(docs, held_out=F.lit(False)).agg(F.sum("n_tokens")).first()[0] == 8 * 300_001
    assert max(pages) < 2_500_000 and max(read) < 2_500_000
