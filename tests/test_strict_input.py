"""Messages and documents that look almost right. All of them are made up."""

import json

from pyspark.sql import functions as F

from tidemark.operators import documents as D
from tidemark.operators.alerts import sustained_rise_alerts
from tidemark.operators.layout import distribute_evenly
from tidemark.operators.metrics import daily_distinct_metrics
from tidemark.plans import changelog_jobs as C
from tidemark.sources.changelog import read_changelog
from tidemark.sources.messages import number_records, parse_profile_messages
from tidemark.streaming.metrics import PRESCRIPTION, metric_streams

LOG = "seq long, msg_key string, value string, broker_ts timestamp"
DAY = 1706745600000


def log_of(spark, values):
    return spark.createDataFrame([(i, None, v, None) for i, v in enumerate(values)], LOG)


def message(before="null", pres_time=DAY, org='"A"', ident=1, op="c", rest=""):
    after = f'{{"id":{ident},"org_code":{org},"pres_time":{pres_time},"updated_last":"2024-01-20T11:31:41.123456Z"}}'
    return f'{{"before":{before},"after":{after},"source":{{"table":"prescription_202402"}},"op":"{op}","ts_ms":1}}{rest}'


def test_only_true_inserts_count(spark):
    values = [
        message(), message(rest=" junk"), message(rest=',{"op":"c"}'), message(before='"x"'), message(before="{}"), message(pres_time=f"{DAY}.0"),
        message(pres_time=f'"{DAY}"'), message(pres_time='"NaN"'), message(pres_time="null"), message()[:-3], "", None, message(rest=" \n"),
    ]
    assert sorted(r["seq"] for r in C.prescription_inserts_of(log_of(spark, values)).collect()) == [0, 5, 12]


def test_wrong_types_are_null_and_instants_keep_microseconds(spark):
    rows = C.prescription_changes_of(log_of(spark, [message(org="7"), message(org='"7"'), message(org="null")])).orderBy("seq").collect()
    assert [r["img"]["org_code"] for r in rows] == [None, "7", None]
    seen = spark.createDataFrame([("2024-01-20T11:31:41.123456Z",), ("2024-01-20",), ("soon",)], "t string")
    assert [r[0] for r in seen.select(F.unix_micros(C.iso_instant(F.col("t")))).collect()] == [1705750301123456, None, None]


def test_every_snapshot_row_reaches_the_mirror(spark):
    snapshot = spark.createDataFrame([(i, "A", DAY) for i in range(5)], "id long, org_code string, pres_time long")
    log = read_changelog(log_of(spark, [message(ident=2, op="u", org='"B"')]), snapshot, "prescription_202402")
    mirror = C.prescription_mirror_view(C.prescription_mirror_rows(C.prescription_changes_of(log)))
    assert {r["id"]: r["org_code"] for r in mirror.collect()} == {0: "A", 1: "A", 2: "B", 3: "A", 4: "A"}


def test_groups_of_null_ids_show_zero(spark):
    rows = spark.createDataFrame([("d1", "A", None), ("d1", "B", 1), ("d1", "C", 1), ("d2", None, None)], "business_date string, org_code string, id long")
    got = {(r["business_date"], r["target_name"], r["org_code"]): r["target_value"] for r in daily_distinct_metrics(rows, ["id"], "x", "t", "o").collect()}
    assert got == {("d1", "t", None): 1, ("d2", "t", None): 0, ("d1", "o", "A"): 0, ("d1", "o", "B"): 1, ("d1", "o", "C"): 1, ("d2", "o", None): 0}


def test_windows_cover_every_month():
    assert C.shards_for_window("2024-03-10", 60) == ["prescription_202403", "prescription_202402", "prescription_202401"]


def test_topic_records_pass_through_the_parser(spark):
    value = '{"userName":"u","cityId":1,"ts":5}'
    raw = spark.createDataFrame(
        [(t, p, o, bytearray(value.encode()), None) for t in ("user_info", "city_info") for p in (0, 1) for o in (0, 1)]
        + [("user_info", 0, 2, bytearray(f"{value} x".encode()), None)],
        "topic string, partition int, offset long, value binary, timestamp timestamp",
    )
    accepted, rejected = parse_profile_messages(number_records(raw, "user_info,city_info"))
    assert accepted.select("seq").distinct().count() == 8 and rejected.count() == 1


def test_no_output_file_stays_empty(spark):
    rows = spark.range(0, 12, numPartitions=6)
    sizes = distribute_evenly(rows, 8).groupBy(F.spark_partition_id()).count().collect()
    assert sorted(r["count"] for r in sizes) == [1, 1, 1, 1, 2, 2, 2, 2]


def test_documents_with_empty_keys_objects_and_arrays(spark):
    deep = '{"a":' * 70 + "1" + "}" * 70
    texts = ['{"a":{},"b":[1,2]}', '{"l":[{"a":{},"b":[1]}]}', '{"":1}', '{"a":{"":1}}', '{"x":{},"l":[{"a":{}}]}', '{"a":{}}', '{"a":1} junk', '{"a":1},{"a":2}', deep]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, body string")
    accepted, rejected = D.parse_documents(docs, "doc_id", "body")
    assert sorted(r["doc_id"] for r in rejected.collect()) == [6, 7]
    flat = {i: [json.loads(r["flat"]) for r in rows] for i, rows in _by_id(D.flatten_keep_arrays(accepted))}
    assert flat == {
        0: [{"b": [1, 2]}], 1: [{"l": [{"b": [1]}]}], 2: [{"": 1}], 3: [{"a.": 1}], 4: [{"l": [{}]}], 5: [{}], 8: [{".".join("a" * 70): 1}],
    }
    leaves = D.all_leaves(accepted).select("doc_id", D.parse_key(D.render_key(F.col("path"))).alias("path"), "value")
    rebuilt = {i: [json.loads(r["doc"]) for r in rows] for i, rows in _by_id(D.assemble(leaves))}
    assert rebuilt == {i: [json.loads(t)] for i, t in enumerate(texts) if i not in (6, 7)}


def _by_id(frame):
    rows = {}
    for r in frame.collect():
        rows.setdefault(r["doc_id"], []).append(r)
    return rows.items()


def test_streamed_metrics_show_groups_without_ids_as_zero(spark):
    log = log_of(spark, [message(ident="null"), message(org='"B"'), message(org='"B"', ident="null")])
    for approximate in (False, True):
        totals, per_org = metric_streams(log, PRESCRIPTION, approximate)
        assert [r["target_value"] for r in totals.collect()] == [1]
        assert {r["org_code"]: r["target_value"] for r in per_org.collect()} == {"A": 0, "B": 1}


def test_one_value_for_long_adds_nothing_to_a_rise(spark):
    readings = [(0, 1.0), (1, 2.0), *[(n, 2.0) for n in range(2, 40)], (40, 3.0), (41, 1.0)]
    rows = spark.createDataFrame([(n, "s", 100 * n, v) for n, v in readings], "seq long, sensor string, ts long, value double")
    alerts = sustained_rise_alerts(rows, "sensor", "value", "ts", "seq", 1000)
    assert [r["alert_ts"] for r in alerts.collect()] == [1100]
