"""Streams that carry what each key adds up to, against the batch jobs. Every stream
is stopped after half of the files and started again."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tests.test_streaming import _run, _split
from tidemark.operators.running import min_max_by_measures, min_max_measures, running_distinct
from tidemark.operators.scan import Measure
from tidemark.plans import join_jobs, stream_jobs, supervision_jobs, window_jobs
from tidemark.streaming import carried, joins, reports
from tidemark.streaming.alerts import start_fraud_alerts
from tidemark.streaming.history import current_history, start_history
from tidemark.streaming.outputs import read_batches

NOW = {"availableNow": True}


@pytest.fixture
def replay(spark, sf01, tmp_path):
    """Runs a stream over a table's rows in order, in two halves; a further
    row may close it."""

    def run(name, order, start, last=None, parts=2):
        staged, incoming = str(tmp_path / "staged"), str(tmp_path / "incoming")
        files = [os.path.basename(p) for p in _split(os.path.join(sf01, f"{name}.parquet"), order, parts, staged)]
        schema = spark.read.parquet(os.path.join(sf01, f"{name}.parquet")).schema
        os.makedirs(incoming)
        if last is not None:
            last.toPandas().to_parquet(os.path.join(staged, "part-9999.parquet"), index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
            files.append("part-9999.parquet")
        for half in (files[: parts // 2], files[parts // 2 :]):
            for f in half:
                shutil.copy(os.path.join(staged, f), os.path.join(incoming, f))
            _run([start(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(incoming))])

    return run


def paths(tmp_path):
    return [str(tmp_path / x) for x in ("out", "state", "checkpoint")]


def test_history_stays_current(spark, sf01, tmp_path, replay):
    out, *rest = paths(tmp_path)
    changes = supervision_jobs.doctor_titles_of
    replay("doctor_log", "seq", lambda log: start_history(log, changes, ["org_code", "in_doc_code"], "title_code", out, *rest, trigger=NOW))
    expected = supervision_jobs.doctor_title_history(spark, sf01)
    assert rows_of_spark(current_history(spark, out).select(expected.columns)) == rows_of_spark(expected)


def test_history_ignores_messages_delivered_again(spark, tmp_path):
    """Made-up changes of one key; the last batch repeats old ones."""
    schema = "k string, v string, seq long, broker_ts timestamp, op string"
    log = [("a", "x", 1, "c"), ("a", "x", 2, "u"), ("a", None, 3, "u"), ("a", None, 4, "d"), (None, "y", 5, "c"), ("a", "z", 6, "c")]
    rows = [(k, v, seq, None, op) for k, v, seq, op in log]
    folder = str(tmp_path / "log")
    out, *rest = paths(tmp_path)
    for batch in (rows[:2], rows[1:4], rows[:4], rows[4:], rows):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(folder)
        _run([start_history(spark.readStream.schema(schema).parquet(folder), lambda b: b.dropDuplicates(["seq"]), ["k"], "v", out, *rest, trigger=NOW)])
    found = {(r["k"], r["v"], r["from_seq"], r["to_seq"]) for r in current_history(spark, out).collect()}
    assert found == {("a", "x", 1, 3), ("a", None, 3, 4), (None, "y", 5, None), ("a", "z", 6, None)}


def test_fraud_alerts_resume(spark, sf01, tmp_path, replay):
    limits = {"small": 20.0, "large": 100.0, "within": 7_200_000}  # wide enough for some alerts
    txns = spark.read.parquet(os.path.join(sf01, "card_txns.parquet"))
    span = txns.agg(F.max("ts") - F.min("ts")).first()[0]
    # A made-up transaction long after all others lets them be released.
    last = txns.limit(1).withColumns({"txn_id": F.lit(-1).cast("long"), "account_id": F.lit(-1).cast("long"), "ts": F.col("ts") + 3 * span})
    out, state, checkpoint = paths(tmp_path)
    replay("card_txns", ["arrival_ts", "txn_id"], lambda s: start_fraud_alerts(s, out, state, checkpoint, 2 * 86_400_000, trigger=NOW, **limits), last)
    expected = rows_of_spark(stream_jobs.card_fraud_alerts(spark, sf01, **limits))
    assert len(expected) and rows_of_spark(read_batches(spark, out)) == expected


def test_late_transactions_are_set_aside(spark, tmp_path):
    """Made-up transactions: the third comes after its time was passed."""
    schema, folder = "account_id long, txn_id long, ts long, amount double", str(tmp_path / "txns")
    out, state, checkpoint = paths(tmp_path)
    for row in [(1, 1, 0, 0.5), (1, 2, 40_000, 600.0), (1, 3, 10_000, 5.0), (1, 4, 200_000, 7.0)]:
        spark.createDataFrame([row], schema).write.mode("append").parquet(folder)
        _run([start_fraud_alerts(spark.readStream.schema(schema).parquet(folder), out, state, checkpoint, 20_000, trigger=NOW)])
    assert [tuple(r) for r in read_batches(spark, out).collect()] == [(1, 1, 2, 600.0, 40_000)]
    assert [r["txn_id"] for r in read_batches(spark, f"{state}/late").collect()] == [3]


def running_cases():
    temperature = F.col("temperature")
    return {
        "sum": ([Measure("sum_so_far", "sum", temperature)], stream_jobs.running_temperature_sum),
        "min_max": (min_max_measures("temperature", "seq", ("ts",)), stream_jobs.running_temperature_min_max),
        "extremes": (min_max_by_measures("temperature", "seq", ("ts",)), stream_jobs.running_extreme_reading),
    }


@pytest.mark.parametrize("case", ["sum", "min_max", "extremes"])
def test_running_readings_equal_batch(spark, sf01, tmp_path, replay, case):
    measures, batch_job = running_cases()[case]
    out, *rest = paths(tmp_path)
    replay("sensor_readings", "seq", lambda s: carried.start_running(s.where("temperature is not null"), measures, ["seq"], ["sensor_id"], out, *rest, trigger=NOW))
    rows, expected = read_batches(spark, out), batch_job(spark, sf01)
    if case == "min_max":
        rows = rows.withColumn("first_ts", F.col("first.ts"))
    if case == "extremes":
        names = {"seq": "seq", "ts": "ts", "temp": "v"}
        rows = rows.select("seq", "sensor_id", *(F.col(f"{side}_row.{f}").alias(f"{side}_{n}") for side in ("min", "max") for n, f in names.items()))
    assert rows_of_spark(rows.select(expected.columns)) == rows_of_spark(expected)


def test_running_counts_equal_batch(spark, sf01, tmp_path, replay):
    out, *rest = paths(tmp_path)
    measures = [Measure("views_so_far", "count", F.lit(1))]
    replay("page_views", "seq", lambda s: carried.start_running(s.where("user is not null"), measures, ["seq"], ["user"], out, *rest, trigger=NOW))
    assert rows_of_spark(read_batches(spark, out).select("seq", "user", "views_so_far")) == rows_of_spark(stream_jobs.running_view_count(spark, sf01))


def test_running_distinct_equals_batch(spark, sf01, tmp_path, replay):
    """Distinct pages of each user, null pages and users included."""
    out, *rest = paths(tmp_path)
    columns = ["seq", "user", "url"]
    replay("page_views", "seq", lambda s: carried.start_running_distinct(s.select(columns), ["user"], "url", "seq", out, *rest, trigger=NOW))
    expected = running_distinct(spark.read.parquet(os.path.join(sf01, "page_views.parquet")).select(columns), ["user"], "url", "seq")
    assert rows_of_spark(read_batches(spark, out).select(expected.columns)) == rows_of_spark(expected)


def test_state_is_compacted(spark, tmp_path):
    table = carried.KeyedTable(str(tmp_path / "state"), ["k"], full_every=3)
    for i in range(8):
        table.write(spark.createDataFrame([(i % 4, i), (None, i)], "k long, v long"), i)
    rows = table.before(spark.range(1), 8).collect()
    assert {(r["k"], r["v"]) for r in rows} == {(0, 4), (1, 5), (2, 6), (3, 7), (None, 7)}
    again = table.before(spark.range(1), 6).collect()
    assert {(r["k"], r["v"]) for r in again} == {(0, 4), (1, 5), (2, 2), (3, 3), (None, 5)}


def pairs(spark, sf01, tmp_path, join):
    """The pairs of a join of clicks and browses, and the rows left in its state."""
    views = spark.read.parquet(os.path.join(sf01, "page_views.parquet"))
    folder = str(tmp_path / "views")
    _split(os.path.join(sf01, "page_views.parquet"), "seq", 4, folder)
    far = views.agg(F.max("ts")).first()[0]
    for i in (1, 2):
        # Made-up views long after all others move time past everything kept.
        last = views.limit(1).withColumns({"ts": F.lit(far + i * 30 * 86_400_000), "user": F.lit("__flush__"), "seq": F.lit(-i).cast("long")})
        last = last.unionByName(last.withColumn("action", F.lit("browse"))).unionByName(last.withColumn("action", F.lit("click")))
        last.toPandas().to_parquet(os.path.join(folder, f"part-999{i}.parquet"), index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
    stream = spark.readStream.schema(views.schema).option("maxFilesPerTrigger", 1).parquet(folder).where("user is not null")
    side = lambda action: stream.where(F.col("action") == action).select(F.col("seq").alias(f"{action}_seq"), "user", F.col("ts").alias(f"{action}_ts"))
    query = join(side("click"), side("browse")).writeStream.format("memory").queryName("pairs").option("checkpointLocation", str(tmp_path / "ckpt"))
    query = query.trigger(**NOW).start()
    _run([query])
    return spark.table("pairs").where("user <> '__flush__'"), query.lastProgress.stateOperators[0].numRowsTotal


def test_interval_join_of_two_streams(spark, sf01, tmp_path):
    found, kept = pairs(spark, sf01, tmp_path, lambda c, b: joins.interval_join_stream(c, b, ["user"], "click_ts", "browse_ts", -600_000, 0, 86_400_000))
    expected = join_jobs.click_browse_interval_join(spark, sf01)
    assert rows_of_spark(found.select(expected.columns)) == rows_of_spark(expected)
    assert kept < 20


def test_window_join_of_two_streams(spark, sf01, tmp_path):
    found, kept = pairs(spark, sf01, tmp_path, lambda c, b: joins.window_join_stream(c, b, ["user"], "click_ts", "browse_ts", 5_000, 86_400_000))
    expected = join_jobs.window_pair_join(spark, sf01)
    assert rows_of_spark(found.select(expected.columns)) == rows_of_spark(expected)
    assert kept < 20


@pytest.mark.parametrize(
    "report, size, batch_job",
    [
        (reports.cumulative_reports, 10_000, window_jobs.cumulative_url_counts),
        (reports.early_and_final_reports, 5_000, window_jobs.early_and_final_url_counts),
    ],
)
def test_reports_equal_the_batch_job(spark, sf01, tmp_path, replay, report, size, batch_job):
    views = spark.read.parquet(f"{sf01}/page_views.parquet")
    far = views.agg(F.max("ts")).first()[0] + 30 * 86_400_000
    # A made-up view far in the future, which ends all windows before it.
    last = views.limit(1).withColumns({"ts": F.lit(far).cast("long"), "url": F.lit("later")})
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")

    def start(stream):
        found = report(stream.where("url IS NOT NULL"), "url", "ts", size, 1_000, delay_ms=86_400_000)
        return found.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(**NOW).start(out)

    replay("page_views", "seq", start, last)
    expected = batch_job(spark, sf01)
    got = spark.read.parquet(out).where("url <> 'later'").select(expected.columns)
    assert rows_of_spark(got) == rows_of_spark(expected)
    if "is_final" in got.columns:
        finals = got.where("is_final").groupBy("url", "window_start").count()
        assert finals.where("count <> 1").isEmpty()
        assert finals.count() == got.select("url", "window_start").distinct().count()


def test_steps_must_fill_the_window(spark):
    with pytest.raises(ValueError, match="steps of 3 ms"):
        reports.cumulative_reports(spark.range(1), "id", "id", 10, 3)
