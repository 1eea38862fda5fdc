"""Joins and alerts over the page-view and sensor streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.alerts import alert_on_signal, gate_by_control
from tidemark.operators.alerts import sustained_rise_alerts as _rise_alerts
from tidemark.operators.joins import join_interval, join_window
from tidemark.sources.tables import read_table


def _clicks_and_browses(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    views = read_table(spark, tables, "page_views").where(F.col("user").isNotNull())
    clicks = views.where(F.col("action") == "click").select(
        F.col("seq").alias("click_seq"), "user", F.col("ts").alias("click_ts")
    )
    browses = views.where(F.col("action") == "browse").select(
        F.col("seq").alias("browse_seq"), F.col("user").alias("b_user"), F.col("ts").alias("browse_ts")
    )
    return clicks, browses


def click_browse_interval_join(spark: SparkSession, tables: str, lower: int = -600_000, upper: int = 0) -> DataFrame:
    """Each click with the same user's browses in the ten minutes before it,
    both ends included."""
    clicks, browses = _clicks_and_browses(spark, tables)
    browses = browses.withColumnRenamed("b_user", "user")
    pairs = join_interval(clicks, browses, ["user"], "click_ts", "browse_ts", lower, upper)
    return pairs.select("click_seq", "browse_seq", clicks["user"], "click_ts", "browse_ts")


def window_pair_join(spark: SparkSession, tables: str, size: int = 5_000) -> DataFrame:
    """Click and browse pairs of one user in the same tumbling window."""
    clicks, browses = _clicks_and_browses(spark, tables)
    browses = browses.withColumnRenamed("b_user", "user")
    pairs = join_window(clicks, browses, ["user"], "click_ts", "browse_ts", size)
    return pairs.select("click_seq", "browse_seq", clicks["user"], "window_start", "window_end")


def gated_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Readings that arrive while a control command holds their gate open."""
    readings = read_table(spark, tables, "sensor_readings").select("seq", "sensor_id", "ts", "temperature")
    commands = read_table(spark, tables, "gate_commands").select("sensor_id", "ts", "duration_ms")
    return gate_by_control(readings, commands, "sensor_id", "ts", "duration_ms", "seq")


def smoke_heat_alerts(spark: SparkSession, tables: str, threshold: float = 100.0) -> DataFrame:
    """Readings above ``threshold`` while the latest global smoke level is HIGH."""
    readings = read_table(spark, tables, "sensor_readings").select("seq", "sensor_id", "ts", "temperature")
    levels = read_table(spark, tables, "smoke_levels").where(F.col("level").isin("LOW", "HIGH"))
    return alert_on_signal(
        readings,
        levels.select("ts", "seq", "level"),
        "ts",
        "seq",
        "level",
        alert_level="HIGH",
        default_level="LOW",
        reading_predicate=F.col("temperature") > F.lit(threshold),
    )


def sustained_rise_alerts(spark: SparkSession, tables: str, hold: int = 1_000) -> DataFrame:
    """Alerts when a sensor's temperature rises without a fall for ``hold`` ms."""
    readings = read_table(spark, tables, "sensor_readings")
    return _rise_alerts(readings, "sensor_id", "temperature", "ts", "seq", hold)
