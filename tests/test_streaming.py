"""Stream forms against the batch jobs: replay a table as files in arrival
order, and restart from the checkpoint halfway through."""

import os
import shutil

import numpy as np
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from tidemark.plans import changelog_jobs, window_jobs
from tidemark.streaming import metrics as M
from tidemark.streaming import windows as SW
from tests.compare import rows_of_spark


def _split(table_path, order, n_parts, out_dir):
    """Write the table as ``n_parts`` files in arrival order; returns their paths."""
    table = pq.read_table(table_path).to_pandas().sort_values(order, kind="stable")
    os.makedirs(out_dir, exist_ok=True)
    paths = []
    bounds = np.linspace(0, len(table), n_parts + 1).astype(int)
    for i in range(n_parts):
        part = table.iloc[bounds[i] : bounds[i + 1]]
        p = os.path.join(out_dir, f"part-{i:04d}.parquet")
        part.to_parquet(p, index=False)
        paths.append(p)
    return paths


def _run(queries, timeout=600):
    for q in queries:
        q.awaitTermination(timeout)
        assert q.exception() is None


def test_metric_stream_equals_batch_across_restart(spark, sf01, tmp_path):
    staged = str(tmp_path / "staged")
    _split(os.path.join(sf01, "rx_log.parquet"), "seq", 6, staged)
    incoming = str(tmp_path / "incoming")
    os.makedirs(incoming)
    schema = spark.read.parquet(os.path.join(sf01, "rx_log.parquet")).schema
    ckpt, total_path, org_path = str(tmp_path / "ckpt"), str(tmp_path / "total"), str(tmp_path / "org")
    files = sorted(os.listdir(staged))
    for half in (files[:3], files[3:]):
        for f in half:
            shutil.copy(os.path.join(staged, f), os.path.join(incoming, f))
        log = M.read_log_files(spark, incoming, schema, max_files_per_trigger=1)
        qs = M.start_metric_job(
            log,
            M.PRESCRIPTION,
            ckpt,
            M.versioned_table_writer(total_path),
            M.versioned_table_writer(org_path),
            trigger={"availableNow": True},
        )
        _run(qs)
    streamed = M.current_rows(spark, total_path, M.TOTAL_KEYS).unionByName(M.current_rows(spark, org_path, M.ORG_KEYS))
    assert rows_of_spark(streamed) == rows_of_spark(changelog_jobs.prescription_daily_metrics(spark, sf01))


def test_window_stream_equals_batch(spark, sf01, tmp_path):
    folder = str(tmp_path / "views")
    _split(os.path.join(sf01, "page_views.parquet"), "seq", 4, folder)
    views = spark.read.parquet(os.path.join(sf01, "page_views.parquet"))
    far = views.agg(F.max("ts")).first()[0] + 30 * 86_400_000
    # A made-up final view far in the future moves the watermark past every real window.
    flush = views.limit(1).withColumn("seq", F.lit(-1).cast("long")).withColumn("ts", F.lit(far).cast("long")).withColumn("url", F.lit("__flush__"))
    flush.toPandas().to_parquet(os.path.join(folder, "part-9999.parquet"), index=False)
    stream = spark.readStream.schema(views.schema).option("maxFilesPerTrigger", 1).parquet(folder).where("url IS NOT NULL")
    counts = SW.window_counts(stream, ["url"], "ts", 10_000, 5_000, delay_ms=4 * 3_600_000)
    q = counts.writeStream.outputMode("append").format("memory").queryName("sliding_counts_stream").trigger(availableNow=True).start()
    _run([q])
    got = spark.table("sliding_counts_stream").where("url <> '__flush__'")
    assert rows_of_spark(got.select("url", "count", "window_start", "window_end")) == rows_of_spark(window_jobs.sliding_url_counts(spark, sf01))


def _stream_table(spark, sf01, name, tmp_path, order, n_parts=4, extra=None):
    folder = str(tmp_path / name)
    _split(os.path.join(sf01, f"{name}.parquet"), order, n_parts, folder)
    schema = spark.read.parquet(os.path.join(sf01, f"{name}.parquet")).schema
    if extra is not None:
        extra.toPandas().to_parquet(
            os.path.join(folder, "part-9999.parquet"), index=False, coerce_timestamps="us", allow_truncated_timestamps=True
        )
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def _collect_stream(df, name, tmp_path):
    q = (
        df.writeStream.outputMode("append")
        .format("memory")
        .queryName(name)
        .option("checkpointLocation", str(tmp_path / f"ckpt-{name}"))
        .trigger(availableNow=True)
        .start()
    )
    _run([q])
    return df.sparkSession.table(name)


def test_sustained_rise_stream_equals_batch(spark, sf01, tmp_path):
    from tidemark.plans.join_jobs import sustained_rise_alerts
    from tidemark.streaming.stateful import sustained_rise_stream

    readings = spark.read.parquet(os.path.join(sf01, "sensor_readings.parquet"))
    far = readings.agg(F.max("ts")).first()[0] + 30 * 86_400_000
    # A made-up reading of an unused sensor far in the future, so the watermark passes every pending timer.
    flush = readings.limit(1).withColumn("sensor_id", F.lit("__flush__")).withColumn("seq", F.lit(2**62).cast("long")).withColumn("ts", F.lit(far).cast("long"))
    stream = _stream_table(spark, sf01, "sensor_readings", tmp_path, "seq", extra=flush)
    got = _collect_stream(sustained_rise_stream(stream, 1000, delay_ms=7 * 86_400_000), "rise_stream", tmp_path)
    assert rows_of_spark(got.where("sensor_id <> '__flush__'")) == rows_of_spark(sustained_rise_alerts(spark, sf01))


def test_latest_lookup_stream_equals_batch(spark, sf01, tmp_path):
    from tidemark.plans.line_jobs import city_join_arrival_time, city_lookup_latest
    from tidemark.sources import lines as L
    from tidemark.streaming.stateful import latest_lookup_stream

    stream = _stream_table(spark, sf01, "raw_lines", tmp_path, "seq")
    users = L.parse_users(stream.where("feed = 'users'").select("seq", "line"))[0]
    cities = L.parse_cities(stream.where("feed = 'cities'").select("seq", "line"))[0]
    got = _collect_stream(latest_lookup_stream(users, cities), "latest_city_stream", tmp_path)
    assert rows_of_spark(got.select("seq", "name", "city_id", "city_name")) == rows_of_spark(city_lookup_latest(spark, sf01))
    inner = _collect_stream(latest_lookup_stream(users, cities, drop_misses=True), "arrival_city_stream", tmp_path)
    assert rows_of_spark(inner.select("seq", "name", "city_id", "city_name")) == rows_of_spark(city_join_arrival_time(spark, sf01))


def test_transaction_alert_stream_equals_batch(spark, sf01, tmp_path):
    from tidemark.plans.stream_jobs import transaction_alerts
    from tidemark.streaming.stateful import account_state_stream, transaction_alert_stream

    stream = _stream_table(spark, sf01, "card_txns", tmp_path, "txn_id")
    got = _collect_stream(transaction_alert_stream(stream), "txn_alert_stream", tmp_path)
    assert rows_of_spark(got) == rows_of_spark(transaction_alerts(spark, sf01))
    path = str(tmp_path / "accounts")
    q = (
        account_state_stream(stream)
        .writeStream.outputMode("update")
        .foreachBatch(M.versioned_table_writer(path))
        .option("checkpointLocation", str(tmp_path / "ckpt-accounts"))
        .trigger(availableNow=True)
        .start()
    )
    _run([q])
    got_state = M.current_rows(spark, path, ("account_id",), ("account_id", "transactions", "last_ts"))
    txns = spark.read.parquet(os.path.join(sf01, "card_txns.parquet"))
    want = txns.groupBy("account_id").agg(F.count(F.lit(1)).alias("transactions"), F.max("ts").alias("last_ts"))
    assert rows_of_spark(got_state) == rows_of_spark(want)


def test_line_parsing_stream_quarantines(spark, sf01, tmp_path):
    from tidemark.plans.line_jobs import click_line_rejects, parse_click_lines
    from tidemark.sources.lines import parse_clicks
    from tidemark.streaming.lines import start_parsing
    from tidemark.streaming.outputs import read_unique

    stream = _stream_table(spark, sf01, "raw_lines", tmp_path, "seq").where("feed = 'clicks'").select("seq", "line")
    ok_path, bad_path = str(tmp_path / "ok"), str(tmp_path / "bad")
    q = start_parsing(stream, parse_clicks, ok_path, bad_path, str(tmp_path / "ckpt-lines"), trigger={"availableNow": True})
    _run([q])
    assert rows_of_spark(read_unique(spark, ok_path, ["seq"]).select("seq", "user", "url", "ts")) == rows_of_spark(parse_click_lines(spark, sf01))
    assert rows_of_spark(read_unique(spark, bad_path, ["seq"]).select("seq", "line")) == rows_of_spark(click_line_rejects(spark, sf01))


def test_arrival_day_stream_equals_batch(spark, sf01, tmp_path):
    from tidemark.plans.changelog_jobs import arrival_day_prescription_metrics

    stream = _stream_table(spark, sf01, "rx_log", tmp_path, "seq")
    path = str(tmp_path / "arrival")
    q = (
        M.arrival_day_stream(stream)
        .writeStream.outputMode("update")
        .foreachBatch(M.versioned_table_writer(path))
        .option("checkpointLocation", str(tmp_path / "ckpt-arrival"))
        .trigger(availableNow=True)
        .start()
    )
    _run([q])
    cols = ("arrival_day", "business_date", "distinct_ids")
    got = M.current_rows(spark, path, ("arrival_day", "business_date"), cols)
    assert rows_of_spark(got) == rows_of_spark(arrival_day_prescription_metrics(spark, sf01))


def test_temporal_join_stream_equals_batch(spark, sf01, tmp_path):
    from tidemark.plans.line_jobs import user_city_enrichment
    from tidemark.sources.messages import parse_profile_messages
    from tidemark.streaming.joins import temporal_join_stream

    msgs = spark.read.parquet(os.path.join(sf01, "topic_messages.parquet"))
    far = 4_000_000_000_000
    # A made-up city message far in the future, for an unused id, moves the watermark past every fact.
    flush = msgs.limit(1).withColumn("seq", F.lit(2**62).cast("long")).withColumn("topic", F.lit("city_info")).withColumn(
        "value", F.lit('{"cityId": -999, "cityName": "flush", "ts": %d}' % far)
    )
    stream = _stream_table(spark, sf01, "topic_messages", tmp_path, "seq", extra=flush)
    accepted = parse_profile_messages(stream)[0]
    users = accepted.where("topic = 'user_info'").select("seq", "user_name", "city_id", "ts")
    cities = accepted.where("topic = 'city_info'").select("seq", "city_id", "city_name", "ts")
    got = _collect_stream(temporal_join_stream(users, cities, delay_ms=3650 * 86_400_000), "temporal_stream", tmp_path)
    assert rows_of_spark(got) == rows_of_spark(user_city_enrichment(spark, sf01))


def test_late_split_stream_equals_batch(spark, sf01, tmp_path):
    from tidemark.plans.window_jobs import split_late_views
    from tidemark.streaming.lateness import start_late_split
    from tidemark.streaming.outputs import read_unique

    stream = _stream_table(spark, sf01, "page_views", tmp_path, "seq", n_parts=5).select("seq", "user", "url", "ts")
    main, late = str(tmp_path / "main"), str(tmp_path / "late")
    q = start_late_split(stream, main, late, str(tmp_path / "state"), str(tmp_path / "ckpt-late"), trigger={"availableNow": True})
    _run([q])
    got = read_unique(spark, main, ["seq"]).withColumn("is_late", F.lit(False)).unionByName(
        read_unique(spark, late, ["seq"]).withColumn("is_late", F.lit(True))
    )
    want = split_late_views(spark, sf01)
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def test_followup_stream_equals_batch(spark, sf01, tmp_path):
    from tidemark.plans.stream_jobs import event_time_followups
    from tidemark.streaming.stateful import followup_stream

    views = spark.read.parquet(os.path.join(sf01, "page_views.parquet"))
    far = views.agg(F.max("ts")).first()[0] + 30 * 86_400_000
    # A made-up view of an unused user far in the future, so the watermark passes every timer.
    flush = views.limit(1).withColumn("user", F.lit("__flush__")).withColumn("seq", F.lit(2**62).cast("long")).withColumn("ts", F.lit(far).cast("long"))
    stream = _stream_table(spark, sf01, "page_views", tmp_path, "seq", extra=flush)
    got = _collect_stream(followup_stream(stream, "ts", 10_000, delay_ms=7 * 86_400_000), "followup_stream", tmp_path)
    got = got.where("user <> '__flush__'")
    assert rows_of_spark(got) == rows_of_spark(event_time_followups(spark, sf01))


def test_gate_stream_equals_batch(spark, sf01, tmp_path):
    from tidemark.plans.join_jobs import gated_readings
    from tidemark.streaming.stateful import gate_stream

    readings = spark.read.parquet(os.path.join(sf01, "sensor_readings.parquet"))
    far = readings.agg(F.max("ts")).first()[0] + 30 * 86_400_000
    # A made-up reading of an unused sensor far in the future, so the watermark passes every reading.
    flush = readings.limit(1).withColumn("sensor_id", F.lit("__flush__")).withColumn("seq", F.lit(2**62).cast("long")).withColumn("ts", F.lit(far).cast("long"))
    r = _stream_table(spark, sf01, "sensor_readings", tmp_path, "seq", extra=flush)
    c = _stream_table(spark, sf01, "gate_commands", tmp_path, "seq", n_parts=2)
    got = _collect_stream(gate_stream(r.select("seq", "sensor_id", "ts", "temperature"), c, delay_ms=7 * 86_400_000), "gate_stream", tmp_path)
    assert rows_of_spark(got.where("sensor_id <> '__flush__'")) == rows_of_spark(gated_readings(spark, sf01))


def test_signal_alert_stream_equals_batch(spark, sf01, tmp_path):
    from tidemark.plans.join_jobs import smoke_heat_alerts
    from tidemark.streaming.lookups import start_signal_alerts
    from tidemark.streaming.outputs import read_unique

    stream = _stream_table(spark, sf01, "sensor_readings", tmp_path, "seq")
    out = str(tmp_path / "smoke_alerts")
    q = start_signal_alerts(
        stream, lambda: spark.read.parquet(os.path.join(sf01, "smoke_levels.parquet")), out, str(tmp_path / "ckpt-smoke"), trigger={"availableNow": True}
    )
    _run([q])
    assert rows_of_spark(read_unique(spark, out, ["seq"]).select("seq", "sensor_id", "ts", "temperature")) == rows_of_spark(smoke_heat_alerts(spark, sf01))


def test_refreshing_dimension_reloads_after_ttl(spark):
    from tidemark.streaming.lookups import RefreshingDimension

    now = [0.0]
    dim = RefreshingDimension(lambda: spark.createDataFrame([(1, "a")], "city_id int, city_name string"), 600_000, clock=lambda: now[0])
    dim.get()
    now[0] = 599.0
    dim.get()
    assert dim.loads == 1
    now[0] = 600.0
    dim.get()
    assert dim.loads == 2


def test_refreshing_lookup_stream(spark, sf01, tmp_path):
    from tidemark.plans.line_jobs import city_lookup_static
    from tidemark.sources import lines as L
    from tidemark.streaming.lookups import RefreshingDimension, start_refreshing_lookup
    from tidemark.streaming.outputs import read_unique

    raw = spark.read.parquet(os.path.join(sf01, "raw_lines.parquet"))

    def load():
        cities = L.parse_cities(raw.where("feed = 'cities'").select("seq", "line"))[0]
        return cities.groupBy("city_id").agg(F.min_by("city_name", "seq").alias("city_name"))

    stream = _stream_table(spark, sf01, "raw_lines", tmp_path, "seq")
    users = L.parse_users(stream.where("feed = 'users'").select("seq", "line"))[0]
    out = str(tmp_path / "refreshing")
    q = start_refreshing_lookup(users, RefreshingDimension(load, 600_000), "city_id", "city_name", out, str(tmp_path / "ckpt-ref"), trigger={"availableNow": True})
    _run([q])
    got = read_unique(spark, out, ["seq"]).select("seq", "name", "city_id", "city_name")
    assert rows_of_spark(got) == rows_of_spark(city_lookup_static(spark, sf01))


def test_window_revisions_stream_equals_batch(spark, sf01, tmp_path):
    from tidemark.plans.window_jobs import too_late_url_views, url_window_late_tiers
    from tidemark.streaming.lateness import start_window_revisions
    from tidemark.streaming.outputs import read_unique

    views = spark.read.parquet(os.path.join(sf01, "page_views.parquet"))
    far = views.agg(F.max("ts")).first()[0] + 30 * 86_400_000
    # A made-up view far in the future closes every real window.
    flush = views.limit(1).withColumn("url", F.lit("__flush__")).withColumn("seq", F.lit(2**62).cast("long")).withColumn("ts", F.lit(far).cast("long"))
    stream = _stream_table(spark, sf01, "page_views", tmp_path, "seq", n_parts=5, extra=flush).where("url IS NOT NULL")
    out, side = str(tmp_path / "rev"), str(tmp_path / "rev_side")
    q = start_window_revisions(
        stream, "url", 10_000, 2_000, 60_000, out, side, str(tmp_path / "rev_state"), str(tmp_path / "ckpt-rev"), trigger={"availableNow": True}
    )
    _run([q])
    got = read_unique(spark, out, ["url", "window_start", "count"]).where("url <> '__flush__'")
    want = url_window_late_tiers(spark, sf01)
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)
    too_late = read_unique(spark, side, ["seq"]).select("seq")
    assert rows_of_spark(too_late) == rows_of_spark(too_late_url_views(spark, sf01).select("seq"))


def test_trigger_style_windows_on_a_stream(spark, sf01, tmp_path):
    from tidemark.operators.windows import cumulative_window, early_and_final
    from tidemark.plans.window_jobs import cumulative_url_counts, early_and_final_url_counts

    stream = _stream_table(spark, sf01, "page_views", tmp_path, "seq").where("url IS NOT NULL")
    cases = [
        ("cumulative", cumulative_window(stream, "url", "ts", 10_000, 1_000), ("url", "window_start", "step_end"), cumulative_url_counts),
        ("early_final", early_and_final(stream, "url", "ts", 5_000, 1_000), ("url", "window_start", "step_end"), early_and_final_url_counts),
    ]
    for name, df, keys, batch_job in cases:
        path = str(tmp_path / name)
        q = (
            df.writeStream.outputMode("update")
            .foreachBatch(M.versioned_table_writer(path))
            .option("checkpointLocation", str(tmp_path / f"ckpt-{name}"))
            .trigger(availableNow=True)
            .start()
        )
        _run([q])
        want = batch_job(spark, sf01)
        got = M.current_rows(spark, path, keys, tuple(want.columns))
        assert rows_of_spark(got) == rows_of_spark(want), name


def test_approximate_metric_stream_within_bounds(spark, sf01, tmp_path):
    stream = _stream_table(spark, sf01, "rx_log", tmp_path, "seq")
    total_path, org_path = str(tmp_path / "a_total"), str(tmp_path / "a_org")
    qs = M.start_metric_job(
        stream, M.PRESCRIPTION, str(tmp_path / "ckpt-approx"), M.versioned_table_writer(total_path), M.versioned_table_writer(org_path),
        trigger={"availableNow": True}, approximate=True,
    )
    _run(qs)
    key = ("target_name", "business_date", "org_code")
    got = M.current_rows(spark, total_path, M.TOTAL_KEYS).unionByName(M.current_rows(spark, org_path, M.ORG_KEYS))
    est = {tuple(r[k] for k in key): r.target_value for r in got.collect()}
    exact = {tuple(r[k] for k in key): r.target_value for r in changelog_jobs.prescription_daily_metrics(spark, sf01).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - n) <= max(2, 0.05 * n) for k, n in exact.items())


def test_text_file_stream_survives_restart(spark, sf01, tmp_path):
    from tidemark.plans.sink_jobs import render_view_lines, view_text_files
    from tidemark.sinks.files import stream_text_lines

    staged = str(tmp_path / "staged_views")
    _split(os.path.join(sf01, "page_views.parquet"), "seq", 4, staged)
    incoming = str(tmp_path / "incoming_views")
    os.makedirs(incoming)
    schema = spark.read.parquet(os.path.join(sf01, "page_views.parquet")).schema
    out, ckpt = str(tmp_path / "lines_out"), str(tmp_path / "ckpt-lines-out")
    files = sorted(os.listdir(staged))
    for half in (files[:2], files[2:]):
        for f in half:
            shutil.copy(os.path.join(staged, f), os.path.join(incoming, f))
        views = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(incoming)
        q = stream_text_lines(render_view_lines(views), out, ckpt, interval="1 second", max_rows_per_file=500)
        q.processAllAvailable()
        q.stop()
    written = sorted(r.value for r in spark.read.text(out).collect())
    assert written == sorted(r.line for r in view_text_files(spark, sf01).collect())


def test_mirror_stream_equals_batch(spark, sf01, tmp_path):
    from tidemark.plans import changelog_jobs as C
    from tidemark.streaming.mirror import current_changes, start_mirror_job

    stream = _stream_table(spark, sf01, "rx_log", tmp_path, "seq", n_parts=5)
    path = str(tmp_path / "mirror")
    q = start_mirror_job(C.prescription_changes_of(stream), C.prescription_mirror_rows, path, str(tmp_path / "ckpt-mirror"), trigger={"availableNow": True})
    _run([q])
    got = C.prescription_mirror_view(current_changes(spark, path, ["id"]))
    assert rows_of_spark(got) == rows_of_spark(C.prescription_current_state(spark, sf01))


def test_today_count_stream_and_metric_rejects(spark, sf01, tmp_path):
    from tidemark.plans import changelog_jobs as C

    stream = _stream_table(spark, sf01, "rx_log", tmp_path, "seq")
    path = str(tmp_path / "today")
    q = (
        M.today_count_stream(stream, "2024-02-05")
        .writeStream.outputMode("update")
        .foreachBatch(M.versioned_table_writer(path))
        .option("checkpointLocation", str(tmp_path / "ckpt-today"))
        .trigger(availableNow=True)
        .start()
    )
    _run([q])
    got = M.current_rows(spark, path, ("date",), ("today_pre_count", "date"))
    assert rows_of_spark(got) == rows_of_spark(C.today_prescription_count(spark, sf01))

    rejects_path = str(tmp_path / "rejects")
    stream2 = _stream_table(spark, sf01, "rx_log", tmp_path / "again", "seq")
    qs = M.start_metric_job(
        stream2, M.PRESCRIPTION, str(tmp_path / "ckpt-m2"), M.versioned_table_writer(str(tmp_path / "t2")),
        M.versioned_table_writer(str(tmp_path / "o2")), trigger={"availableNow": True}, rejects_path=rejects_path,
    )
    _run(qs)
    batch_rejects = C.metric_rejects_of(spark.read.parquet(os.path.join(sf01, "rx_log.parquet")), "pres_time")
    assert rows_of_spark(spark.read.parquet(rejects_path)) == rows_of_spark(batch_rejects)
    assert spark.read.parquet(rejects_path).where("reason = 'undated'").count() > 0


def test_side_output_stream_reads_once_and_keeps_every_row(spark, sf01, tmp_path):
    from tidemark.plans.stream_jobs import cold_reading_warnings
    from tidemark.streaming.lines import start_side_output
    from tidemark.streaming.outputs import read_unique

    stream = _stream_table(spark, sf01, "sensor_readings", tmp_path, "seq").select("seq", "sensor_id", "ts", "temperature")
    main, side = str(tmp_path / "main_r"), str(tmp_path / "cold_r")
    q = start_side_output(stream, F.col("temperature") < 32, main, side, str(tmp_path / "ckpt-side"), trigger={"availableNow": True})
    _run([q])
    assert read_unique(spark, main, ["seq"]).count() == spark.read.parquet(os.path.join(sf01, "sensor_readings.parquet")).count()
    assert rows_of_spark(read_unique(spark, side, ["seq"]).select("seq", "sensor_id", "ts", "temperature")) == rows_of_spark(cold_reading_warnings(spark, sf01))


def test_word_count_of_text_files(spark, tmp_path):
    from tidemark.plans.line_jobs import word_count_of_text

    folder = tmp_path / "text"
    folder.mkdir()
    (folder / "a.txt").write_text("hello spark\nhello  world \n")
    (folder / "b.txt").write_text("hello java\n")
    got = {r.word: r["count"] for r in word_count_of_text(spark, str(folder)).collect()}
    assert got == {"hello": 3, "spark": 1, "world": 1, "java": 1}


def _views_with_flush(spark, sf01, tmp_path):
    views = spark.read.parquet(os.path.join(sf01, "page_views.parquet"))
    far = views.agg(F.max("ts")).first()[0] + 30 * 86_400_000
    # A made-up view of an unused user far in the future moves the watermark past every real window.
    flush = views.limit(1).withColumn("user", F.lit("__flush__")).withColumn("seq", F.lit(2**62).cast("long")).withColumn("ts", F.lit(far).cast("long"))
    return _stream_table(spark, sf01, "page_views", tmp_path, "seq", extra=flush), far


def test_unique_visitors_stream_equals_batch(spark, sf01, tmp_path):
    from tidemark.plans.window_jobs import window_unique_visitors

    stream, far = _views_with_flush(spark, sf01, tmp_path)
    got = _collect_stream(SW.window_unique(stream, "user", "ts", 10_000, delay_ms=4 * 3_600_000), "unique_stream", tmp_path)
    got = got.where(F.col("window_start") < far - 10_000)
    assert rows_of_spark(got) == rows_of_spark(window_unique_visitors(spark, sf01))


def test_views_per_visitor_stream_equals_batch(spark, sf01, tmp_path):
    from tidemark.plans.window_jobs import views_per_visitor

    stream, far = _views_with_flush(spark, sf01, tmp_path)
    got = _collect_stream(SW.views_per_visitor(stream, "user", "ts", 10_000, 2_000, delay_ms=4 * 3_600_000), "vpv_stream", tmp_path)
    got = got.where(F.col("window_start") < far - 10_000)
    assert rows_of_spark(got) == rows_of_spark(views_per_visitor(spark, sf01))


def test_latest_lookup_batches_equal_batch(spark, sf01, tmp_path):
    from tidemark.plans.line_jobs import city_lookup_latest
    from tidemark.sources import lines as L
    from tidemark.streaming.lookups import start_latest_lookup
    from tidemark.streaming.outputs import read_unique

    stream = _stream_table(spark, sf01, "raw_lines", tmp_path, "seq", n_parts=5).where("feed IN ('users', 'cities')")
    out = str(tmp_path / "latest_b")
    q = start_latest_lookup(
        stream,
        lambda b: L.parse_users(b.where("feed = 'users'").select("seq", "line"))[0],
        lambda b: L.parse_cities(b.where("feed = 'cities'").select("seq", "line"))[0],
        out,
        str(tmp_path / "latest_state"),
        str(tmp_path / "ckpt-latest-b"),
        trigger={"availableNow": True},
    )
    _run([q])
    got = read_unique(spark, out, ["seq"]).select("seq", "name", "city_id", "city_name")
    assert rows_of_spark(got) == rows_of_spark(city_lookup_latest(spark, sf01))


def test_a_repeated_batch_leaves_one_state(spark, tmp_path):
    from tidemark.streaming.outputs import append_batch, batch_before

    path = str(tmp_path / "state")
    assert batch_before(spark, path, 0) is None
    for batch_id, value in ((0, 1), (1, 2), (1, 3)):
        append_batch(spark.createDataFrame([(value,)], "v long"), path, batch_id)
    assert [tuple(r) for r in batch_before(spark, path, 2).collect()] == [(3,)]
    assert [tuple(r) for r in batch_before(spark, path, 1).collect()] == [(1,)]
    assert batch_before(spark, path, 0) is None
