import corpus_pipeline
from tests.llm.helpers import documents, prose


def test_each_stage_acts_on_what_is_left(spark, tmp_path):
    leak = prose(9000, 40)
    texts = [prose(i, 80) for i in range(60)] + [prose(3, 80), f"{prose(7001)} {leak}", "THE!! RIVER!! " * 20, None, "short"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), kept.schema)
        left.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    assert left == [set(range(62)), set(range(60)) | {61}, set(range(60))]
    rows = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    assert {r["doc_id"] for r in rows} == set(range(60)) and len(rows) >= 85
    assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(rows, rows[1:]))
