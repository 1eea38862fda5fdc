"""Laws the jobs must keep: error bounds, partitions of the input, file layouts."""

import glob
import json
import os

from pyspark.sql import functions as F

from tidemark.plans import changelog_jobs, sink_jobs, window_jobs
from tidemark.sinks import files, stores


def test_daily_distinct_approx_within_bounds(spark, sf01):
    key = ["target_name", "business_date", "org_code"]
    exact = {tuple(r[k] for k in key): r.target_value for r in changelog_jobs.prescription_daily_metrics(spark, sf01).collect()}
    approx = {tuple(r[k] for k in key): r.target_value for r in changelog_jobs.prescription_daily_distinct_approx(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(approx[k] - n) <= allowed, (k, n, approx[k])


def test_today_count_approx_within_bounds(spark, sf01):
    exact = changelog_jobs.today_prescription_count(spark, sf01).collect()
    approx = changelog_jobs.today_prescription_count_approx(spark, sf01).collect()
    assert [r.date for r in approx] == [r.date for r in exact] == ["20240205"]
    n, est = exact[0].today_pre_count, approx[0].today_pre_count
    assert abs(est - n) <= (2 if n < 100 else 0.02 * n)


def test_late_tiers_partition_the_input(spark, sf01):
    classified = window_jobs._classified_views(spark, sf01, 10_000, 2_000, 60_000)
    counts = {r.tier: r.n for r in classified.groupBy("tier").agg(F.count("*").alias("n")).collect()}
    kept = spark.read.parquet(os.path.join(sf01, "page_views.parquet")).where("url IS NOT NULL").count()
    assert sum(counts.values()) == kept
    assert set(counts) == {"on_time", "late", "too_late"}
    updates = window_jobs.url_window_late_tiers(spark, sf01).where("is_update").count()
    assert updates <= counts["late"]


def _files_with_rows(path):
    return [f for f in glob.glob(os.path.join(path, "*.parquet"))]


def test_layout_by_user_keeps_each_user_in_one_file(spark, sf01, tmp_path):
    out = str(tmp_path / "by_user")
    files.write_by_key(spark.read.parquet(os.path.join(sf01, "page_views.parquet")), out, 16, "user")
    back = spark.read.parquet(out).withColumn("f", F.input_file_name())
    assert back.count() == spark.read.parquet(os.path.join(sf01, "page_views.parquet")).count()
    per_user = back.groupBy("user").agg(F.countDistinct("f").alias("n")).where("n > 1").count()
    assert per_user == 0 and len(_files_with_rows(out)) <= 16


def test_compaction_gives_near_equal_files(spark, sf01, tmp_path):
    out = str(tmp_path / "even")
    views = sink_jobs.compact_view_files(spark, sf01, 8)
    views.write.parquet(out)
    sizes = [r.n for r in spark.read.parquet(out).groupBy(F.input_file_name()).agg(F.count("*").alias("n")).collect()]
    assert len(sizes) == 8 and max(sizes) <= 2 * sum(sizes) / 8


def test_text_lines_round_trip(spark, sf01, tmp_path):
    out = str(tmp_path / "lines")
    payload = sink_jobs.view_text_files(spark, sf01)
    files.write_text_lines(payload, out, max_rows_per_file=1000)
    back = sorted(r.value for r in spark.read.text(out).collect())
    assert back == sorted(r.line for r in payload.collect())


def _recording_client(folder):
    # A made-up client that records each request as a JSON line in a shared folder.
    class Recorder:
        def __init__(self):
            self.path = os.path.join(folder, f"{os.getpid()}-{id(self)}.jsonl")

        def _log(self, kind, payload):
            with open(self.path, "a", encoding="utf-8") as fh:
                fh.write(json.dumps([kind, payload]) + "\n")

        def hset(self, name, mapping):
            self._log("hset", [name, mapping])

        def bulk_index(self, index, docs):
            self._log("index", [index, docs])

        def put_cells(self, cells):
            self._log("put", cells)

    return Recorder


def _replay(folder):
    state = {}
    for path in sorted(glob.glob(os.path.join(folder, "*.jsonl"))):
        for line in open(path, encoding="utf-8"):
            kind, payload = json.loads(line)
            if kind == "hset":
                state.setdefault(("hash", payload[0]), {}).update(payload[1])
            elif kind == "index":
                for doc_id, source in payload[1]:
                    state.setdefault(("index", payload[0]), {})[doc_id] = source
            else:
                for row_key, fam, qual, val in payload:
                    state.setdefault(("cells",), {})[(row_key, fam, qual)] = val
    return state


def test_store_writers_are_idempotent(spark, sf01, tmp_path):
    folder = str(tmp_path / "store")
    os.makedirs(folder)
    factory = _recording_client(folder)
    kv = sink_jobs.last_url_per_user(spark, sf01)
    docs = sink_jobs.view_search_documents(spark, sf01)
    cells = sink_jobs.view_wide_cells(spark, sf01)
    for _ in range(2):
        stores.write_kv_hash(kv, factory)
        stores.write_search_docs(docs, factory)
        stores.write_wide_cells(cells, factory)
    state = _replay(folder)
    assert state[("hash", "clicks")] == {r.field: r.value for r in kv.collect()}
    assert state[("index", "my-index")] == {r.doc_id: r.source for r in docs.collect()}
    assert len(state[("cells",)]) == cells.count()
