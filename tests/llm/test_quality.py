import re
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.helpers import documents, prose
from tidemark.llm import quality_model, quality_rules
from tidemark.llm.statistics import COUNTS, text_counts


@given(st.text(alphabet="aB é&\n\t#1.", max_size=80))
def test_counts_follow_their_definitions(text):
    got = dict(zip(COUNTS, text_counts(text)))
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    assert got["n_words"] == len(words)
    assert got["word_chars"] == sum(map(len, words))
    assert got["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
    assert got["n_dup_lines"] == len(lines) - len(set(lines))
    assert got["n_repeat_words"] == len(repeated)


JUNK = "THE!! RIVER!! STONE!! WALKS!! UNDER!! GREEN!! LIGHT!! WHILE!! SEVEN!! BIRDS!! CARRY!! SMALL!!"


def test_outliers_and_failing_documents_go_and_prose_stays(spark):
    texts = [prose(i) for i in range(150)] + [JUNK, None, "", "too short", "again and again " * 40]
    docs = documents(spark, texts)
    got = {r["doc_id"]: r for r in quality_rules.judge(docs).collect()}
    assert [i for i in range(len(texts)) if not got[i]["kept"]] == [150, 151, 152, 153, 154]
    assert [i for i in range(len(texts)) if got[i]["base_failed"]] == [151, 152, 153, 154]
    kept = quality_rules.kept_documents(docs)
    assert kept.columns == docs.columns and kept.count() == 150


def test_null_groups_and_empty_tables(spark):
    docs = documents(spark, [prose(i) for i in range(20)], lang=[None] * 20).withColumn("source", F.lit(None).cast("string"))
    assert quality_rules.judge(docs).where("kept").count() == 20
    assert quality_rules.judge(docs.limit(0)).count() == 0
    assert quality_rules.judge(documents(spark, [None, "a"])).where("kept").count() == 0


def test_classifier_separates_held_out_documents(spark):
    texts = [prose(i) if i % 3 else " ".join(w + "!!" for w in prose(i).upper().split()) for i in range(200)] + [None, ""]
    docs = documents(spark, texts)
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    labels = labels.union(spark.sql("select cast(null as long), 1 union all select 7L, cast(null as int)"))
    scored = quality_model.score_documents(docs, labels, held_out=F.col("doc_id") % 5 == 0).collect()
    assert len(scored) == 202 and all(0 <= r["score"] <= 1 for r in scored)
    held = [r for r in scored if r["held_out"] and r["doc_id"] < 200]
    assert all(r["predicted"] == (r["doc_id"] % 3 != 0) for r in held)


def test_classifier_without_both_labels(spark):
    docs = documents(spark, [prose(1), prose(2)])
    for labels, expected in (("select 0L doc_id, 1 quality", 1.0), ("select 0L doc_id, 1 quality where false", 0.5)):
        scored = quality_model.score_documents(docs, spark.sql(labels), held_out=F.lit(False))
        assert {r["score"] for r in scored.collect()} == {expected}
