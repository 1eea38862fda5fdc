"""Reports that put the change logs side by side, to find figures that disagree,
and histories built from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import parse_any_format
from tidemark.operators.history import validity_periods
from tidemark.plans.changelog_jobs import (
    doctor_latest_registration,
    prescription_current_state,
    prescription_daily_metrics,
    therapy_daily_metrics,
)
from tidemark.sources.changelog import (
    DOCTOR_ROW,
    VISIT_ROW,
    envelope_schema,
    needed_image_present,
    parse_envelopes,
    row_fields,
    text_of,
    whole_number,
    with_types,
)
from tidemark.sources.tables import read_table


def _by_organisation(metrics: DataFrame, target_name: str) -> DataFrame:
    return metrics.where(F.col("target_name") == target_name).select("business_date", "org_code", "target_value")


def _side_by_side(left: DataFrame, right: DataFrame, names: tuple[str, str]) -> DataFrame:
    """Values of two ``(business_date, org_code, target_value)`` tables in one row
    for each date and organisation of either; 0 where one has none."""
    sides = [
        side.select("business_date", "org_code", *[(F.col("target_value") if n == own else F.lit(0)).cast("long").alias(n) for n in names])
        for side, own in zip((left, right), names)
    ]
    return sides[0].unionByName(sides[1]).groupBy("business_date", "org_code").agg(*[F.sum(n).alias(n) for n in names])


def prescription_metric_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Published prescription counts per date and organisation beside the
    prescriptions that exist now: ``drift`` is what updates and deletes since
    then have made wrong."""
    counted = _by_organisation(prescription_daily_metrics(spark, tables), "prescription_org_cnt_1d")
    dated = prescription_current_state(spark, tables).where(F.col("pres_time").isNotNull())
    existing = dated.groupBy(F.to_date("pres_time").cast("string").alias("business_date"), "org_code").agg(
        F.count(F.lit(1)).alias("target_value")
    )
    both = _side_by_side(counted, existing, ("counted", "existing"))
    return both.withColumn("drift", F.col("counted") - F.col("existing"))


def org_daily_overview(spark: SparkSession, tables: str) -> DataFrame:
    """Prescriptions and online visits of each organisation and date, with the
    doctors registered there now, to find organisations that prescribe without
    visits or doctors."""
    prescribed = _by_organisation(prescription_daily_metrics(spark, tables), "prescription_org_cnt_1d")
    visited = _by_organisation(therapy_daily_metrics(spark, tables), "therapy_org_cnt_1d")
    days = _side_by_side(prescribed, visited, ("prescriptions", "visits"))
    doctors = doctor_latest_registration(spark, tables).groupBy(F.col("org_code").alias("doctors_org")).agg(
        F.count(F.lit(1)).alias("doctors")
    )
    joined = days.join(doctors, F.col("org_code").eqNullSafe(F.col("doctors_org")), "left")
    return joined.select("business_date", "org_code", "prescriptions", "visits", F.coalesce("doctors", F.lit(0)).alias("doctors"))


def _changes(log: DataFrame, row: str, fields: list[str]) -> DataFrame:
    """``seq``, ``broker_ts``, ``op`` and ``img``, the image the operation needs,
    of each usable message."""
    env = parse_envelopes(log, envelope_schema(row_fields(row, fields), source_ddl="table STRING"))
    image = F.when(F.col("env.op") == "d", F.col("env.before")).otherwise(F.col("env.after"))
    usable = env.where((F.col("status") == "ok") & needed_image_present())
    return usable.select("seq", "broker_ts", F.col("env.op").alias("op"), image.alias("img"))


def doctor_titles_of(log: DataFrame) -> DataFrame:
    """The title each usable message of a doctor log gives, replayed copies once."""
    row = with_types(DOCTOR_ROW, "VARIANT", ["title_code"])
    return _changes(log, row, ["org_code", "in_doc_code", "title_code"]).select(
        "seq", "broker_ts", "op", "img.org_code", "img.in_doc_code", text_of(F.col("img.title_code")).alias("title_code")
    ).dropDuplicates(["seq"])


def doctor_title_history(spark: SparkSession, tables: str) -> DataFrame:
    """Validity periods of every title each doctor ``(org_code, in_doc_code)`` has held."""
    titles = doctor_titles_of(read_table(spark, tables, "doctor_log"))
    return validity_periods(titles, ["org_code", "in_doc_code"], "title_code")


def _epoch_ms(wall_clock: Column) -> Column:
    return F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), wall_clock)


def org_visit_durations(spark: SparkSession, tables: str) -> DataFrame:
    """Finished online visits and their mean length in minutes, per organisation
    and month of the finish. Finish times come in several date formats; visits
    without a readable one are unfinished."""
    row = with_types(VISIT_ROW, "VARIANT", ["org_code", "visit_finish_time"])
    changes = _changes(read_table(spark, tables, "visit_log"), row, ["id", "org_code", "visit_time", "visit_finish_time"]).select(
        "seq", "op", "img.id", text_of(F.col("img.org_code")).alias("org_code"), whole_number(F.col("img.visit_time")).alias("started"),
        parse_any_format(text_of(F.col("img.visit_finish_time"))).alias("finished"),
    )
    latest = changes.where("id is not null").groupBy("id").agg(
        F.max_by(F.struct("op", "org_code", "started", "finished"), "seq").alias("last")
    )
    finished = latest.select("last.*").where("op <> 'd' and finished is not null")
    return finished.groupBy("org_code", F.date_format("finished", "yyyyMM").alias("month")).agg(
        F.count(F.lit(1)).alias("visits"), (F.avg(_epoch_ms(F.col("finished")) - F.col("started")) / 60_000).alias("avg_minutes")
    )
