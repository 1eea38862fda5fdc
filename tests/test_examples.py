"""Small worked examples for the operators, built in the tests."""

import json

import pytest
from pyspark.sql import functions as F

from tidemark.operators import alerts, asof, joins, lateness, running, windows
from tidemark.operators.filters import expand_by_rule, filter_contains, filter_equals
from tidemark.operators.scan import Measure, prefix_scan
from tidemark.sources import lines as L


def _lines(spark, texts):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "seq long, line string")


def test_word_count_and_running_form(spark):
    toks = L.words(_lines(spark, ["hello spark", "hello world", "hello java"]))
    counts = {r.word: r["count"] for r in toks.groupBy("word").agg(F.count(F.lit(1)).alias("count")).collect()}
    assert counts == {"hello": 3, "spark": 1, "world": 1, "java": 1}
    run = prefix_scan(toks, [Measure("n", "count", F.lit(1))], ["seq", "pos"], ["word"]).collect()
    assert len(run) == 6
    assert sorted(r.n for r in run if r.word == "hello") == [1, 2, 3]


def test_tokens_drop_empty_and_keep_tabs(spark):
    toks = L.words(_lines(spark, ["  a  b\tc ", "", " "])).collect()
    assert [(r.pos, r.word) for r in toks] == [(1, "a"), (2, "b\tc")]


def test_filters_and_rule_expansion(spark):
    views = spark.createDataFrame([(1, "Mary", "./home", 1000), (2, "Bob", "./cart", 2000)], "seq long, user string, url string, ts long")
    assert [r.user for r in filter_equals(views, "user", "Mary").collect()] == ["Mary"]
    assert [r.user for r in filter_contains(views, "url", "home").collect()] == ["Mary"]
    out = expand_by_rule(
        views,
        [(F.col("user") == "Mary", [F.col("user")]), (F.col("user") == "Bob", [F.col("user"), F.col("url")])],
        ["seq"],
    ).orderBy("seq", "idx")
    assert [r.value for r in out.collect()] == ["Mary", "Bob", "./cart"]


def test_running_sum_min_max(spark):
    df = spark.createDataFrame([(1, "a", 1.0), (2, "a", 3.0), (3, "b", 3.0), (4, "b", 4.0)], "seq long, k string, v double")
    s = running.running_sum(df, "k", "v", "seq").orderBy("seq").collect()
    assert [r.sum_so_far for r in s] == [1, 4, 3, 7]
    mm = running.running_min_max(df, "k", "v", "seq").orderBy("seq").collect()
    assert [r.max_so_far for r in mm] == [1, 3, 3, 4]
    assert [r.min_so_far for r in mm] == [1, 1, 3, 3]


def test_running_min_max_by_earliest_wins_tie(spark):
    df = spark.createDataFrame([(1, "a", 5.0, 10), (2, "a", 5.0, 20), (3, "a", 7.0, 30)], "seq long, k string, v double, ts long")
    out = running.running_min_max_by(df, "k", "v", "seq", ("ts",)).orderBy("seq").collect()
    assert [r.min_row.seq for r in out] == [1, 1, 1]
    assert [r.max_row.seq for r in out] == [1, 1, 3]


def test_running_leader_newest_wins_tie(spark):
    df = spark.createDataFrame([(1, "A"), (2, "B"), (3, "B"), (4, "A")], "seq long, user string")
    out = running.running_leader(df, "user", "seq").orderBy("seq").collect()
    assert [(r.leader, r.leader_count) for r in out] == [("A", 1), ("B", 1), ("B", 2), ("A", 2)]


def test_scan_matches_plain_window_for_any_bucket_count(spark):
    from pyspark.sql import Window

    rows = [(i, ["x", "y", None][i % 3], float((i * 37) % 11)) for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, k string, v double")
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = {r.seq: (r.s, r.m) for r in df.select("seq", F.sum("v").over(w).alias("s"), F.max("v").over(w).alias("m")).collect()}
    for buckets in (1, 2, 7, 64, 1000):
        out = prefix_scan(df, [Measure("s", "sum", F.col("v")), Measure("m", "max", F.col("v"))], ["seq"], ["k"], buckets=buckets)
        assert {r.seq: (r.s, r.m) for r in out.collect()} == want


def test_lookup_static_miss_gives_empty(spark):
    dim = spark.createDataFrame([(1001, "beijing"), (1002, "shanghai"), (1003, "wuhan"), (1004, "changsha")], "city_id int, city_name string")
    facts = spark.createDataFrame([(1, 1001), (2, 1000)], "seq long, city_id int")
    out = joins.lookup_static(facts, dim, ["city_id"], "", ["city_name"]).orderBy("seq").collect()
    assert [r.city_name for r in out] == ["beijing", ""]


def test_as_of_join_versions(spark):
    facts = spark.createDataFrame([(1, 1001, 1), (2, 1001, 10), (3, 1002, 2), (4, 1002, 15)], "seq long, city_id int, ts long")
    versions = spark.createDataFrame(
        [(1001, "beijing", 1, 1), (1001, "beijing2", 10, 2), (1002, "shanghai", 1, 3), (1002, "shanghai2", 5, 4)],
        "city_id int, city_name string, v_ts long, v_seq long",
    )
    out = asof.as_of_join(facts, versions, ["city_id"], "ts", "v_ts", "v_seq", ["city_name"], how="inner").orderBy("seq")
    assert [r.city_name for r in out.collect()] == ["beijing", "beijing2", "shanghai", "shanghai2"]


def test_as_of_join_respects_null_fields_and_misses(spark):
    facts = spark.createDataFrame([(1, 7, 5), (2, 7, 20), (3, 8, 20)], "seq long, k int, ts long")
    versions = spark.createDataFrame([(7, "a", 1, 1), (7, None, 10, 2)], "k int, name string, v_ts long, v_seq long")
    out = asof.as_of_join(facts, versions, ["k"], "ts", "v_ts", "v_seq", ["name"]).orderBy("seq").collect()
    assert [r.name for r in out] == ["a", None, None]


def test_interval_join_ends_included(spark):
    minute = 60_000
    clicks = spark.createDataFrame([(1, "u", 10 * minute)], "click_seq long, user string, click_ts long")
    browses = spark.createDataFrame(
        [(2, "u", 5 * minute), (3, "u", 6 * minute), (4, "u", 0), (5, "u", 10 * minute), (6, "v", 6 * minute)],
        "browse_seq long, user string, browse_ts long",
    )
    out = joins.join_interval(clicks, browses, ["user"], "click_ts", "browse_ts", -10 * minute, 0)
    assert sorted(r.browse_seq for r in out.collect()) == [2, 3, 4, 5]


def test_window_join_pairs(spark):
    left = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate([("a", 1000), ("a", 2000), ("b", 1000), ("b", 2000)])], "l long, key string, lt long")
    right = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate([("a", 3000), ("a", 4000), ("b", 3000), ("b", 4000)])], "r long, key string, rt long")
    out = joins.join_window(left, right, ["key"], "lt", "rt", 5000).collect()
    assert len(out) == 8 and {(r.window_start, r.window_end) for r in out} == {(0, 5000)}


def test_sliding_windows_hold_each_row_twice(spark):
    df = spark.createDataFrame([(1, "u", 7000)], "seq long, url string, ts long")
    out = windows.window_count(df, ["url"], "ts", 10_000, 5_000).collect()
    assert sorted((r.window_start, r.window_end) for r in out) == [(0, 10_000), (5_000, 15_000)]


def test_negative_event_times_align_to_epoch(spark):
    df = spark.createDataFrame([(1, "u", -1)], "seq long, url string, ts long")
    out = windows.window_count(df, ["url"], "ts", 10_000).collect()
    assert [(r.window_start, r.window_end) for r in out] == [(-10_000, 0)]


def test_strict_watermark_flags_only_the_last_row(spark):
    df = spark.createDataFrame([(1, 5000), (2, 4999), (3, 4998)], "seq long, ts long")
    out = lateness.with_watermark(df, "ts", "seq", 0).orderBy("seq").collect()
    assert [r.watermark for r in out] == [None, 4999, 4999]
    assert [r.ts < r.watermark if r.watermark is not None else False for r in out] == [False, False, True]


def test_late_tiers_example(spark):
    rows = [(i + 1, "u", t) for i, t in enumerate([1000, 2000, 12000, 9000, 72000, 8000])]
    df = spark.createDataFrame(rows, "seq long, url string, ts long")
    classified = lateness.classify(df, "ts", "seq", 10_000, 2_000, 60_000)
    tiers = {r.seq: r.tier for r in classified.collect()}
    assert tiers[6] == "too_late" and tiers[4] == "late"
    out = lateness.window_revisions(classified, ["url"], "seq")
    got = sorted((r.window_start, r["count"], r.is_update) for r in out.collect())
    assert got == [(0, 2, False), (0, 3, True), (10_000, 1, False), (70_000, 1, False)]


def test_sustained_rise_alerts_example(spark):
    pts = [(0, 10.0), (200, 11.0), (600, 11.0), (1300, 12.0), (1500, 9.0), (1600, 10.0), (2700, 10.0)]
    df = spark.createDataFrame([(i + 1, "s", t, v) for i, (t, v) in enumerate(pts)], "seq long, sensor_id string, ts long, temperature double")
    out = alerts.sustained_rise_alerts(df, "sensor_id", "temperature", "ts", "seq", 1000)
    assert sorted(r.alert_ts for r in out.collect()) == [1200, 2600]


def test_gate_example(spark):
    cmds = spark.createDataFrame([("s", 0, 10_000), ("s", 8_000, 10_000)], "sensor_id string, ts long, duration_ms long")
    reads = spark.createDataFrame([(i + 1, "s", t, 1.0) for i, t in enumerate([5000, 9000, 12000, 19000])], "seq long, sensor_id string, ts long, temperature double")
    out = alerts.gate_by_control(reads, cmds, "sensor_id", "ts", "duration_ms", "seq")
    assert sorted(r.ts for r in out.collect()) == [5000, 9000]


def test_followup_timers_merge(spark):
    from tidemark.plans.stream_jobs import _followups

    df = spark.createDataFrame([(1, "u", 1000), (2, "u", 11000), (3, "u", 11001), (4, "u", 1000)], "seq long, user string, ts long")
    out = _followups(df, F.col("ts"), 10_000).where("kind = 'timer'")
    assert sorted(r.at for r in out.collect()) == [11000, 21000, 21001]


def test_distribute_by_id_places_parity(spark):
    from tidemark.operators.layout import distribute_by

    df = distribute_by(spark.range(1, 9), 2, partition_id=F.col("id") % 2)
    parts = {(r.id, r.p) for r in df.select("id", F.spark_partition_id().alias("p")).collect()}
    assert parts == {(i, i % 2) for i in range(1, 9)}


def test_distribute_evenly_balances_a_hot_key(spark):
    from tidemark.operators.layout import distribute_evenly

    rows = [(i, "hot" if i % 3 else f"u{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "seq long, user string")
    sizes = [r.n for r in distribute_evenly(df, 8).groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    assert len(sizes) == 8 and max(sizes) <= 2 * (3000 / 8)


def test_parse_lines_reject_malformed(spark):
    clicks, bad = L.parse_clicks(_lines(spark, [" Mary , ./home , 1000", "Bob, ./cart", "x, y, 12z", "a,b,+5"]))
    assert [(r.user, r.url, r.ts) for r in clicks.orderBy("seq").collect()] == [("Mary", "./home", 1000), ("a", "b", 5)]
    assert sorted(r.seq for r in bad.collect()) == [2, 3]
    ticks, bad_ticks = L.parse_ticks(_lines(spark, ["a 1", "b  2", "c", "d 3 "]))
    assert [(r.key, r.ts) for r in ticks.orderBy("seq").collect()] == [("a", 1000), ("d", 3000)]
    assert bad_ticks.count() == 2


def test_profile_messages(spark):
    from tidemark.sources.messages import parse_profile_messages

    msgs = spark.createDataFrame(
        [
            (1, "user_info", 0, 1, '{"userName": "u1", "cityId": 5, "ts": 10}'),
            (2, "user_info", 0, 2, '{"userName": "u2", "cityId": "5", "ts": 10}'),
            (3, "city_info", 0, 3, '{"cityId": 5, "cityName": "X", "ts": 1}'),
            (4, "city_info", 0, 4, '{"cityId": 5, "cityName": "Y", "ts": null}'),
            (5, "city_info", 0, 5, '{"cityId": 4294967296, "cityName": "Z", "ts": 1}'),
            (6, "user_info", 0, 6, '{"userName": "u3", "cityId": 5, "ts": 1'),
        ],
        "seq long, topic string, msg_partition int, msg_offset long, value string",
    )
    ok, bad = parse_profile_messages(msgs)
    assert sorted(r.seq for r in ok.collect()) == [1, 3]
    assert sorted(r.seq for r in bad.collect()) == [2, 4, 5, 6]


def test_changelog_metrics_example(spark, tmp_path):
    from tidemark.plans import changelog_jobs

    def env(op, before, after):
        return json.dumps({"before": before, "after": after, "source": {"table": "web_therapy_supervise_info"}, "op": op, "ts_ms": 0})

    day = 1_700_000_000_000
    # Made-up change messages for one business day.
    values = [
        env("r", None, {"id": 1, "org_code": "A", "visit_time": day}),
        env("c", None, {"id": 1, "org_code": "A", "visit_time": day}),
        env("c", None, {"id": 1, "org_code": "B", "visit_time": day}),
        env("c", None, {"id": 2, "org_code": "A", "visit_time": day}),
        env("u", {"id": 3, "org_code": "A", "visit_time": day}, {"id": 3, "org_code": "A", "visit_time": day}),
        env("d", {"id": 2, "org_code": "A", "visit_time": day}, None),
        '{"before": null, "after": {"id": 9',
    ]
    rows = [(i + 1, "{}", v, None) for i, v in enumerate(values)]
    spark.createDataFrame(rows, "seq long, msg_key string, value string, broker_ts timestamp").write.parquet(str(tmp_path / "visit_log.parquet"))
    out = {(r.target_name, r.org_code): r.target_value for r in changelog_jobs.therapy_daily_metrics(spark, str(tmp_path)).collect()}
    assert out == {("therapy_cnt_1d", None): 2, ("therapy_org_cnt_1d", "A"): 2, ("therapy_org_cnt_1d", "B"): 1}
    rejects = changelog_jobs.log_rejects(spark, str(tmp_path), "visit_log")
    assert [r.seq for r in rejects.collect()] == [7]


def test_wall_clock_and_calendar(spark):
    from tidemark.sources.changelog import epoch_to_wall_clock

    df = spark.createDataFrame([(1659524400000,)], "t long")
    row = df.select(epoch_to_wall_clock(F.col("t")).cast("string").alias("s")).first()
    assert row.s == "2022-08-03 11:00:00"


def test_snapshot_rows_join_the_log_as_reads(spark, tmp_path):
    from tidemark.plans.changelog_jobs import prescription_inserts_of
    from tidemark.sources.changelog import read_changelog

    snap = spark.createDataFrame([(7, "A", 1_706_000_000_000)], "id long, org_code string, pres_time long")
    log = spark.createDataFrame([(1, "{}", None, None)], "seq long, msg_key string, value string, broker_ts timestamp")
    rows = prescription_inserts_of(read_changelog(log, snap, "prescription_202401")).collect()
    assert [(r.id, r.org_code, r.business_date) for r in rows] == [(7, "A", "2024-01-23")]


def test_current_day_rows_half_open(spark):
    from tidemark.sources.changelog import current_day_rows

    df = spark.createDataFrame(
        [("2024-02-04 23:59:59",), ("2024-02-05 00:00:00",), ("2024-02-05 23:59:59",), ("2024-02-06 00:00:00",)], "t string"
    ).select(F.col("t").cast("timestamp_ntz").alias("t"))
    assert current_day_rows(df, "t", "2024-02-05").count() == 2


def test_calendar_helpers():
    from tidemark.functions.dates import local_midnight_epoch_ms, wall_clock_epoch_ms

    assert local_midnight_epoch_ms("2024-02-05 12:00:00", 8) == wall_clock_epoch_ms("2024-02-04 16:00:00")


def test_upsert_statements():
    from tidemark.sinks.jdbc import upsert_statements

    assert upsert_statements("jdbc:postgresql://h/d", "metrics", "stage", ["d", "k"], ["d", "k", "v"]) == [
        "MERGE INTO metrics t USING (SELECT DISTINCT d, k, v FROM stage) s "
        "ON (t.d = s.d OR (t.d IS NULL AND s.d IS NULL)) AND (t.k = s.k OR (t.k IS NULL AND s.k IS NULL)) "
        "WHEN MATCHED THEN UPDATE SET v = s.v "
        "WHEN NOT MATCHED THEN INSERT (d, k, v) VALUES (s.d, s.k, s.v)"
    ]
    assert upsert_statements("jdbc:mysql://h/d", "metrics", "stage", ["d", "k"], ["d", "k", "v"], newer="v") == [
        "UPDATE metrics t JOIN (SELECT DISTINCT d, k, v FROM stage) s ON t.d <=> s.d AND t.k <=> s.k SET t.v = s.v WHERE s.v > t.v",
        "INSERT INTO metrics (d, k, v) SELECT s.d, s.k, s.v FROM (SELECT DISTINCT d, k, v FROM stage) s "
        "WHERE NOT EXISTS (SELECT 1 FROM metrics t WHERE t.d <=> s.d AND t.k <=> s.k)",
    ]
    for url in ("jdbc:postgresql://h/d", "jdbc:mysql://h/d"):
        (append_only,) = upsert_statements(url, "clicks", "stage", ["seq"], ["seq", "user"], update=False)
        assert "WHEN MATCHED" not in append_only and "UPDATE" not in append_only


def test_failed_batches_are_tried_again():
    from tidemark.sinks.jdbc import with_retries

    calls = []

    def attempt(failures):
        calls.append(1)
        if len(calls) <= failures:
            raise ConnectionError

    with_retries(lambda: attempt(5), pause=0)
    assert len(calls) == 6
    calls.clear()
    with pytest.raises(ConnectionError):
        with_retries(lambda: attempt(6), pause=0)
    assert len(calls) == 6


def test_mirror_rows_remember_deletes(spark):
    from tidemark.sinks.jdbc import mirror_rows

    changes = spark.createDataFrame([(1, "a", 5, "u"), (2, None, 7, "d")], "id int, v string, last_seq long, op string")
    assert [tuple(r) for r in mirror_rows(changes, ["id"], ["v"]).collect()] == [(1, "a", 0, 5), (2, None, 1, 7)]


def test_clean_nulls_and_time_normalization(spark):
    from tidemark.functions.records import clean_nulls
    from tidemark.sources.changelog import normalize_times

    df = spark.createDataFrame([(None, "null", "", 1659524400000, "2024-01-20T11:31:41Z")], "org string, a string, b string, t long, u string")
    row = normalize_times(clean_nulls(df, {"org": ""}, ("a", "b")), epoch_datetimes=["t"], instants=["u"]).first()
    assert (row.org, row.a, row.b) == ("", None, None)
    assert str(row.t) == "2022-08-03 11:00:00" and str(row.u) == "2024-01-20 19:31:41"


def test_parse_delimited_counts_fields_exactly(spark):
    ok, bad = L.parse_delimited(_lines(spark, ["a|1", "b|x", "c|2|", "d|-3"]), "|", [("k", "string"), ("n", "int")])
    assert [(r.k, r.n) for r in ok.orderBy("seq").collect()] == [("a", 1), ("d", -3)]
    assert bad.count() == 2


def test_scan_ranges_stay_balanced_with_an_outlier(spark):
    from tidemark.operators.scan import _bucket_splits
    from pyspark.ml.feature import Bucketizer

    # Made-up event times: 10,000 rows a second apart and one far-future outlier.
    df = spark.range(10_000).select((F.col("id") * 1000).alias("ts")).union(spark.range(1).select(F.lit(10**15).alias("ts")))
    splits = _bucket_splits(df, "ts", 16, None)
    sizes = (
        Bucketizer(splits=splits, inputCol="v", outputCol="b")
        .transform(df.withColumn("v", F.col("ts").cast("double")))
        .groupBy("b").count().collect()
    )
    assert max(r["count"] for r in sizes) < 2 * 10_001 / 16


def test_shard_layout_prunes_to_the_current_month(spark, sf01, tmp_path):
    from tidemark.plans import changelog_jobs as C
    from tidemark.sources.changelog import write_log_by_shard

    folder = str(tmp_path / "rx_by_shard")
    write_log_by_shard(spark.read.parquet(f"{sf01}/rx_log.parquet"), folder)
    df = C.today_prescription_count_from_shards(spark, folder)
    assert df.collect() == C.today_prescription_count(spark, sf01).collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(shard" in plan and "prescription_202402" in plan
