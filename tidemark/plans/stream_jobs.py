"""Jobs over the page-view, sensor and transaction streams.

The tables hold each stream as it arrived: ``seq`` is the arrival order,
``ts`` the event time in epoch milliseconds and ``arrival_ts`` the arrival
instant. Per-row filters and projections stay inside one scan stage; running
aggregates use the two-level scan, so the hot user and the hot sensor do not
funnel into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.filters import expand_by_rule, filter_contains, filter_equals, side_output
from tidemark.operators.running import (
    running_count,
    running_leader,
    running_min_max,
    running_min_max_by,
    running_sum,
)
from tidemark.operators.scan import Measure, prefix_scan
from tidemark.operators.windows import count_by_period
from tidemark.sources.tables import read_table


def _views(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "page_views")


def _readings(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "sensor_readings")


def views_by_user(spark: SparkSession, tables: str, user_name: str = "tavi_hot") -> DataFrame:
    """Page views of one user, matched exactly."""
    return filter_equals(_views(spark, tables), "user", user_name).select("seq", "user", "url", "ts")


def views_url_contains(spark: SparkSession, tables: str, text: str = "home") -> DataFrame:
    """Page views whose url contains ``text`` literally, case-sensitive."""
    return filter_contains(_views(spark, tables), "url", text).select("seq", "user", "url", "ts")


def expand_views_by_rule(
    spark: SparkSession, tables: str, user_name: str = "tavi_hot", url_prefix: str = "./cart"
) -> DataFrame:
    """The user for views of ``user_name``; the user then the url for urls
    starting with ``url_prefix``; nothing for other views. First rule wins."""
    views = _views(spark, tables)
    rules = [
        (F.col("user") == F.lit(user_name), [F.col("user")]),
        (F.col("url").startswith(url_prefix), [F.col("user"), F.col("url")]),
    ]
    return expand_by_rule(views, rules, ["seq"])


def cold_reading_warnings(spark: SparkSession, tables: str, threshold: float = 32.0) -> DataFrame:
    """Side output of readings strictly below ``threshold``; the main output
    (see :func:`split_cold_readings`) keeps every reading."""
    return split_cold_readings(spark, tables, threshold)[1]


def split_cold_readings(spark: SparkSession, tables: str, threshold: float = 32.0) -> tuple[DataFrame, DataFrame]:
    """Main output (every reading) and side output (readings below ``threshold``)."""
    readings = _readings(spark, tables).select("seq", "sensor_id", "ts", "temperature")
    return side_output(readings, F.col("temperature") < F.lit(threshold))


def running_temperature_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Per sensor, the temperature sum so far after each reading."""
    rows = _readings(spark, tables).where(F.col("temperature").isNotNull()).select("seq", "sensor_id", "temperature")
    return running_sum(rows, "sensor_id", "temperature", "seq")


def running_temperature_min_max(spark: SparkSession, tables: str) -> DataFrame:
    """Per sensor, the running min and max, with the first reading's ``ts``."""
    rows = _readings(spark, tables).where(F.col("temperature").isNotNull()).select("seq", "sensor_id", "ts", "temperature")
    out = running_min_max(rows, "sensor_id", "temperature", "seq", first_cols=("ts",))
    return out.select("seq", "sensor_id", "min_so_far", "max_so_far", "first_ts")


def running_extreme_reading(spark: SparkSession, tables: str) -> DataFrame:
    """Per sensor, the readings holding the lowest and highest temperature so far."""
    rows = _readings(spark, tables).where(F.col("temperature").isNotNull()).select("seq", "sensor_id", "ts", "temperature")
    out = running_min_max_by(rows, "sensor_id", "temperature", "seq", carry=("ts",))
    return out.select(
        "seq",
        "sensor_id",
        F.col("min_row.seq").alias("min_seq"),
        F.col("min_row.ts").alias("min_ts"),
        F.col("min_row.v").alias("min_temp"),
        F.col("max_row.seq").alias("max_seq"),
        F.col("max_row.ts").alias("max_ts"),
        F.col("max_row.v").alias("max_temp"),
    )


def running_view_count(spark: SparkSession, tables: str) -> DataFrame:
    """Per user, the number of views so far after each view."""
    rows = _views(spark, tables).where(F.col("user").isNotNull()).select("seq", "user")
    return running_count(rows, "user", "seq", "views_so_far")


def running_top_user(spark: SparkSession, tables: str) -> DataFrame:
    """After every view, the user with the most views so far; the user whose
    count changed last wins a tie."""
    rows = _views(spark, tables).where(F.col("user").isNotNull()).select("seq", "user")
    out = running_leader(rows, "user", "seq")
    return out.select("seq", "leader", F.col("leader_count").alias("leader_views"))


def views_per_minute(spark: SparkSession, tables: str) -> DataFrame:
    """Page views per event-time minute."""
    return count_by_period(_views(spark, tables), "ts", 60_000, "minute_start", "views")


def union_stream_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """All arrivals of the three feeds as one stream tagged by feed."""
    views = _views(spark, tables).select(F.lit("page_views").alias("feed"), F.col("seq").alias("id"), "ts", "arrival_ts")
    readings = _readings(spark, tables).select(
        F.lit("sensor_readings").alias("feed"), F.col("seq").alias("id"), "ts", "arrival_ts"
    )
    txns = read_table(spark, tables, "card_txns").select(
        F.lit("card_txns").alias("feed"), F.col("txn_id").alias("id"), "ts", "arrival_ts"
    )
    return views.unionByName(readings).unionByName(txns)


def transaction_alerts(spark: SparkSession, tables: str, predicate=None) -> DataFrame:
    """One alert per card transaction matching ``predicate`` (every one by default)."""
    txns = read_table(spark, tables, "card_txns")
    if predicate is not None:
        txns = txns.where(predicate)
    return txns.select("txn_id", "account_id")


def _followups(rows: DataFrame, at, after: int) -> DataFrame:
    arrivals = rows.select(F.lit("arrival").alias("kind"), "seq", "user", at.alias("at"))
    timers = (
        rows.select("user", (at + F.lit(after)).alias("at"))
        .distinct()
        .select(F.lit("timer").alias("kind"), F.lit(None).cast("long").alias("seq"), "user", "at")
    )
    return arrivals.unionByName(timers)


def event_time_followups(spark: SparkSession, tables: str, after: int = 10_000) -> DataFrame:
    """Each view on arrival, plus one follow-up per distinct (user, ts + after)."""
    rows = _views(spark, tables).where(F.col("user").isNotNull())
    return _followups(rows, F.col("ts"), after)


def arrival_time_followups(spark: SparkSession, tables: str, after: int = 10_000) -> DataFrame:
    """Each view on arrival, plus one follow-up per distinct (user, arrival + after)."""
    rows = _views(spark, tables).where(F.col("user").isNotNull())
    return _followups(rows, F.unix_millis(F.col("arrival_ts")), after)


def transaction_before() -> Measure:
    """The transaction just before each one on its account."""
    return Measure("before", "max", F.struct("ts", "txn_id", "amount"))


def fraud_alerts(txns: DataFrame, small: float = 1.0, large: float = 500.0, within: int = 60_000) -> DataFrame:
    """Alerts among transactions with the one ``before`` each."""
    tested = (F.col("amount") > large) & (F.col("before.amount") < small) & (F.col("ts") - F.col("before.ts") < within)
    return txns.where(tested).select(
        "account_id", F.col("before.txn_id").alias("small_txn_id"), F.col("txn_id").alias("large_txn_id"), "amount", F.col("ts").alias("alert_ts")
    )


def card_fraud_alerts(
    spark: SparkSession, tables: str, small: float = 1.0, large: float = 500.0, within: int = 60_000
) -> DataFrame:
    """Charges above ``large`` made less than ``within`` ms after one below
    ``small``, with no other transaction of the account between the two. Late
    rows take their place by time. :mod:`tidemark.streaming.alerts` has the stream."""
    txns = read_table(spark, tables, "card_txns").select("account_id", "txn_id", "ts", "amount")
    return fraud_alerts(prefix_scan(txns, [transaction_before()], ["ts", "txn_id"], ["account_id"], inclusive=False), small, large, within)
