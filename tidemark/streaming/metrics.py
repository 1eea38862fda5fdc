"""Daily distinct-count metrics kept current from a change-log stream.

Two queries per metric read the same log: one keeps the total per business
date, one the count per (business date, organisation). Each drops repeated
identities with ``dropDuplicates`` (state keyed by the identity, kept in the
checkpoint) and counts in update mode, so every trigger emits only the groups
whose counts changed. ``foreachBatch`` hands those rows to an upsert writer:
:func:`tidemark.sinks.jdbc.upsert_each_batch` for a database table, or
:func:`versioned_table_writer` for files.

State grows with the number of distinct identities. The ``approximate``
option replaces the exact count by an HLL sketch per group, whose size is
fixed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.metrics import METRIC_COLUMNS, approx_distinct
from tidemark.plans.changelog_jobs import doctor_inserts_of, metric_rejects_of, prescription_inserts_of, visit_inserts_of
from tidemark.sources.changelog import DOCTOR_ROW, PRESCRIPTION_ROW, VISIT_ROW, epoch_to_date_text

TOTAL_KEYS = ("business_date", "business_type", "target_type", "target_name")
ORG_KEYS = ("business_date", "business_type", "org_code", "target_type", "target_name")


@dataclass(frozen=True)
class MetricSpec:
    """How one change log becomes a metric."""

    business_type: str
    inserts: Callable[[DataFrame], DataFrame]
    ids: tuple[str, ...]
    total_name: str
    org_name: str
    date_field: str
    row_schema: str
    total_includes_org: bool = False
    drop_null_ids: bool = True


PRESCRIPTION = MetricSpec(
    "prescription", prescription_inserts_of, ("id",), "prescription_cnt_1d", "prescription_org_cnt_1d", "pres_time", PRESCRIPTION_ROW
)
THERAPY = MetricSpec("therapy", visit_inserts_of, ("id",), "therapy_cnt_1d", "therapy_org_cnt_1d", "visit_time", VISIT_ROW)
DOCTOR = MetricSpec(
    "doctor",
    doctor_inserts_of,
    ("in_doc_code",),
    "doctor_cnt_1d",
    "doctor_org_cnt_1d",
    "hos_opinion_date",
    DOCTOR_ROW,
    total_includes_org=True,
    drop_null_ids=False,
)


def _shape(df: DataFrame, spec: MetricSpec, name: str, with_org: bool) -> DataFrame:
    return df.select(
        "business_date",
        F.lit(spec.business_type).alias("business_type"),
        (F.col("org_code") if with_org else F.lit(None).cast("string")).alias("org_code"),
        F.lit("count").alias("target_type"),
        F.lit(name).alias("target_name"),
        F.col("target_value").cast("long").alias("target_value"),
    )


def metric_streams(log: DataFrame, spec: MetricSpec, approximate: bool = False, lg_k: int = 14) -> tuple[DataFrame, DataFrame]:
    """``(totals, per_org)`` streaming aggregates of a change-log stream."""
    rows = spec.inserts(log)
    ids = list(spec.ids)
    # A group whose ids are all null shows 0.
    identified = F.col(ids[0]).isNotNull() | F.lit(not spec.drop_null_ids)
    total_ids = ["org_code", *ids] if spec.total_includes_org else ids
    if approximate:
        # One text identity per row: null-safe, so null parts count as values.
        def ident(cols):
            return F.when(identified, F.to_json(F.array(*[F.col(c).cast("string") for c in cols])))

        keyed = rows.withColumn("__id", ident(ids)).withColumn("__total_id", ident(total_ids))
        per_org = keyed.groupBy("business_date", "org_code").agg(approx_distinct("__id", lg_k).alias("target_value"))
        totals = keyed.groupBy("business_date").agg(approx_distinct("__total_id", lg_k).alias("target_value"))
    else:
        per_org = (
            rows.select("business_date", "org_code", *ids)
            .dropDuplicates(["business_date", "org_code", *ids])
            .groupBy("business_date", "org_code")
            .agg(F.count_if(identified).alias("target_value"))
        )
        totals = (
            rows.select("business_date", *total_ids)
            .dropDuplicates(["business_date", *total_ids])
            .groupBy("business_date")
            .agg(F.count_if(identified).alias("target_value"))
        )
    return _shape(totals, spec, spec.total_name, False), _shape(per_org, spec, spec.org_name, True)


def start_metric_job(
    log: DataFrame,
    spec: MetricSpec,
    checkpoint_root: str,
    write_total: Callable[[DataFrame, int], None],
    write_org: Callable[[DataFrame, int], None],
    trigger: dict | None = None,
    approximate: bool = False,
    rejects_path: str | None = None,
) -> list[StreamingQuery]:
    """Start the two queries of a metric; ``trigger`` defaults to every 10 s.
    With ``rejects_path`` a third query appends the quarantined messages
    (unreadable or undated) there, exactly once, through the file sink."""
    totals, per_org = metric_streams(log, spec, approximate)
    trigger = trigger or {"processingTime": "10 seconds"}
    queries = []
    for name, df, write in (("total", totals, write_total), ("org", per_org, write_org)):
        q = (
            df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{spec.business_type}_{name}")
            .foreachBatch(write)
            .trigger(**trigger)
            .start()
        )
        queries.append(q)
    if rejects_path:
        rejects = metric_rejects_of(log, spec.date_field, spec.row_schema)
        queries.append(
            rejects.writeStream.format("parquet")
            .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{spec.business_type}_rejects")
            .trigger(**trigger)
            .start(rejects_path)
        )
    return queries


def versioned_table_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that appends each batch's rows to a Parquet
    folder, tagged with the batch id. Read the table's current state with
    :func:`current_rows`; a retried batch writes the same rows under the same
    id, so the state read back is unchanged."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return write


def current_rows(spark: SparkSession, path: str, keys: tuple[str, ...], columns: tuple[str, ...] = METRIC_COLUMNS) -> DataFrame:
    """The latest row per key of a folder written by :func:`versioned_table_writer`."""
    values = [c for c in columns if c not in keys]
    written = spark.read.parquet(path)
    latest = written.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("__v"))
    return latest.select(*[F.col(k) for k in keys], *[F.col(f"__v.{c}").alias(c) for c in values]).select(*columns)


def read_log_files(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A change log arriving as Parquet files in ``path``, as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def arrival_day_stream(log: DataFrame, offset_hours: int = 8) -> DataFrame:
    """Distinct prescriptions per (arrival day, business date) over one-day
    arrival windows that start at local midnight (``offset_hours`` east of
    UTC), as a streaming aggregate to run in update mode with a 10-second
    trigger, so each open day's running totals are re-emitted as they change."""
    rows = prescription_inserts_of(log)
    start = f"{(24 - offset_hours) % 24} hours"
    day = F.window("broker_ts", "1 day", "1 day", start)
    deduped = rows.select(day.alias("w"), "business_date", "id").dropDuplicates(["w", "business_date", "id"])
    counted = deduped.groupBy("w", "business_date").agg(F.count("id").alias("distinct_ids"))
    local_day = epoch_to_date_text(F.unix_millis(F.col("w.start")) + F.lit(offset_hours * 3_600_000))
    return counted.select(local_day.alias("arrival_day"), "business_date", "distinct_ids")


def today_count_stream(log: DataFrame, as_of_date: str) -> DataFrame:
    """Distinct prescriptions dated ``as_of_date`` in that month's shard, as a
    streaming aggregate for update mode: late messages for the day count
    whenever they arrive, and a restarted query keeps the ids it has seen."""
    from tidemark.plans.changelog_jobs import today_rows_of

    stamp = as_of_date.replace("-", "")
    ids = today_rows_of(log, as_of_date).where(F.col("id").isNotNull()).dropDuplicates(["id"])
    return ids.groupBy(F.lit(stamp).alias("date")).agg(F.count(F.lit(1)).alias("today_pre_count")).select("today_pre_count", "date")
