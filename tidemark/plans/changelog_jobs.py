"""Jobs over the change logs of the supervision service.

``rx_log`` (prescriptions, monthly shard tables), ``visit_log`` (online
visits) and ``doctor_log`` (doctor registrations) hold snapshot and streamed
change envelopes. The jobs compute the daily distinct-count metrics, decode and
mirror the rows, and report on the health of the logs.

Every job parses a message once, with a schema naming only the fields it reads.
Replayed copies of a message share its ``seq``; jobs whose result depends on
multiplicity drop copies after the narrow projection, so the shuffle carries a
few columns rather than the message text.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import add_calendar_columns
from tidemark.operators.metrics import (
    METRIC_COLUMNS,
    approx_distinct,
    count_by_period,
    daily_distinct_metrics,
    daily_distinct_metrics_approx,
)
from tidemark.operators.scan import Measure, prefix_scan
from tidemark.sources.changelog import (
    DOCTOR_ROW,
    PRESCRIPTION_ROW,
    VISIT_ROW,
    envelope_schema,
    epoch_to_date_text,
    epoch_to_wall_clock,
    has_after_object,
    insert_images,
    iso_instant,
    needed_image_present,
    parse_envelopes,
    read_log_shards,
    row_fields,
    text_of,
    whole_number,
    with_types,
)
from tidemark.sources.tables import read_table

RX_SHARD_PREFIX = "prescription_"


def _parsed(spark: SparkSession, tables: str, log: str, row: str, fields: list[str], **kw) -> DataFrame:
    schema = envelope_schema(row_fields(row, fields), **kw)
    return parse_envelopes(read_table(spark, tables, log), schema)


# --------------------------------------------------------------------------
# Daily distinct metrics
# --------------------------------------------------------------------------


def prescription_inserts_of(log: DataFrame) -> DataFrame:
    """Usable prescription inserts of a log (batch or stream) with
    ``business_date``, ``org_code``, ``id``.

    Kept: an ``after`` object, no ``before``, a shard table named
    ``prescription_*`` and a numeric ``pres_time``; everything else is left
    to :func:`log_rejects`.
    """
    schema = envelope_schema(row_fields(PRESCRIPTION_ROW, ["id", "org_code", "pres_time"]), before_as_text=True)
    env = parse_envelopes(log, schema)
    return env.where(
        insert_images()
        & F.col("env.source.table").startswith(RX_SHARD_PREFIX)
        & whole_number(F.col("env.after.pres_time")).isNotNull()
    ).select(
        "seq",
        "broker_ts",
        epoch_to_date_text(F.col("env.after.pres_time")).alias("business_date"),
        F.col("env.after.org_code").alias("org_code"),
        F.col("env.after.id").alias("id"),
        whole_number(F.col("env.after.pres_time")).alias("pres_time_ms"),
    )


def visit_inserts_of(log: DataFrame) -> DataFrame:
    """Usable visit inserts of a log with ``business_date``, ``org_code``, ``id``."""
    env = parse_envelopes(log, envelope_schema(row_fields(VISIT_ROW, ["id", "org_code", "visit_time"]), before_as_text=True))
    return env.where(insert_images() & whole_number(F.col("env.after.visit_time")).isNotNull()).select(
        "seq",
        "broker_ts",
        epoch_to_date_text(F.col("env.after.visit_time")).alias("business_date"),
        F.col("env.after.org_code").alias("org_code"),
        F.col("env.after.id").alias("id"),
    )


def doctor_inserts_of(log: DataFrame) -> DataFrame:
    """Usable doctor registrations of a log with ``business_date``,
    ``org_code``, ``in_doc_code``."""
    fields = ["org_code", "in_doc_code", "hos_opinion_date"]
    env = parse_envelopes(log, envelope_schema(row_fields(DOCTOR_ROW, fields), before_as_text=True))
    return env.where(insert_images() & whole_number(F.col("env.after.hos_opinion_date")).isNotNull()).select(
        "seq",
        "broker_ts",
        epoch_to_date_text(F.col("env.after.hos_opinion_date")).alias("business_date"),
        F.col("env.after.org_code").alias("org_code"),
        F.col("env.after.in_doc_code").alias("in_doc_code"),
    )


def prescription_insert_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Usable prescription inserts of the ``rx_log`` table."""
    return prescription_inserts_of(read_table(spark, tables, "rx_log"))


def visit_insert_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Usable visit inserts of the ``visit_log`` table."""
    return visit_inserts_of(read_table(spark, tables, "visit_log"))


def doctor_insert_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Usable doctor registrations of the ``doctor_log`` table."""
    return doctor_inserts_of(read_table(spark, tables, "doctor_log"))


def prescription_daily_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct prescriptions per business date, in total and per organisation."""
    return daily_distinct_metrics(
        prescription_insert_rows(spark, tables), ["id"], "prescription", "prescription_cnt_1d", "prescription_org_cnt_1d"
    )


def therapy_daily_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct online visits per business date, in total and per organisation."""
    rows = visit_insert_rows(spark, tables)
    return daily_distinct_metrics(rows, ["id"], "therapy", "therapy_cnt_1d", "therapy_org_cnt_1d")


def doctor_daily_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct doctors ``(org_code, in_doc_code)`` per hospital-opinion date."""
    rows = doctor_insert_rows(spark, tables)
    return daily_distinct_metrics(
        rows,
        ["in_doc_code"],
        "doctor",
        "doctor_cnt_1d",
        "doctor_org_cnt_1d",
        total_ids_include_org=True,
        count_nulls=True,
    )


def supervise_metric_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of the shared total and organisation metric tables after all three
    metric jobs have written to them."""
    return (
        prescription_daily_metrics(spark, tables)
        .unionByName(therapy_daily_metrics(spark, tables))
        .unionByName(doctor_daily_metrics(spark, tables))
        .select(*METRIC_COLUMNS)
    )


def prescription_daily_distinct_approx(spark: SparkSession, tables: str, lg_k: int = 14) -> DataFrame:
    """Sketch form of :func:`prescription_daily_metrics` with fixed state per
    group; ``lg_k`` 14 keeps the error near 0.6 %, so a 5 % bound is several
    standard errors away."""
    rows = prescription_insert_rows(spark, tables)
    return daily_distinct_metrics_approx(
        rows, "id", "prescription", "prescription_cnt_1d", "prescription_org_cnt_1d", lg_k
    )


def prescription_daily_row_count(spark: SparkSession, tables: str) -> DataFrame:
    """Inserted prescription messages per business date, replayed copies once."""
    rows = prescription_insert_rows(spark, tables).select("seq", "business_date").distinct()
    return count_by_period(rows, "business_date", "row_count")


def _local_date_text(instant_col, offset_hours: int = 8):
    """``yyyy-MM-dd`` of an instant in a fixed UTC offset."""
    return epoch_to_date_text(F.unix_millis(instant_col) + F.lit(offset_hours * 3_600_000))


def arrival_day_prescription_metrics(spark: SparkSession, tables: str, offset_hours: int = 8) -> DataFrame:
    """Distinct prescriptions per (arrival day, business date): the one-day
    arrival windows start at local midnight of the UTC+8 business zone."""
    rows = prescription_insert_rows(spark, tables)
    return (
        rows.select(
            _local_date_text(F.col("broker_ts"), offset_hours).alias("arrival_day"),
            "business_date",
            "id",
        )
        .distinct()
        .groupBy("arrival_day", "business_date")
        .agg(F.count("id").alias("distinct_ids"))
    )


def _today_rows(spark: SparkSession, tables: str, as_of_date: str) -> DataFrame:
    return today_rows_of(read_table(spark, tables, "rx_log"), as_of_date)


def today_rows_of(log: DataFrame, as_of_date: str) -> DataFrame:
    """Ids of the usable inserts of ``as_of_date``'s monthly shard dated that day."""
    day = _dt.date.fromisoformat(as_of_date)
    shard = f"{RX_SHARD_PREFIX}{day:%Y%m}"
    env = parse_envelopes(log, envelope_schema(row_fields(PRESCRIPTION_ROW, ["id", "pres_time"]), before_as_text=True))
    return env.where(
        insert_images()
        & (F.col("env.source.table") == shard)
        & (epoch_to_date_text(F.col("env.after.pres_time")) == as_of_date)
    ).select(F.col("env.after.id").alias("id"))


def today_prescription_count(spark: SparkSession, tables: str, as_of_date: str = "2024-02-05") -> DataFrame:
    """Distinct prescriptions dated ``as_of_date`` in the current month's shard;
    no row when nothing qualifies."""
    stamp = as_of_date.replace("-", "")
    return (
        _today_rows(spark, tables, as_of_date)
        .groupBy(F.lit(stamp).alias("date"))
        .agg(F.count_distinct("id").alias("today_pre_count"))
        .select("today_pre_count", "date")
    )


def today_prescription_count_from_shards(spark: SparkSession, shard_folder: str, as_of_date: str = "2024-02-05") -> DataFrame:
    """:func:`today_prescription_count` over a log laid out by
    :func:`tidemark.sources.changelog.write_log_by_shard`: only the current
    month's shard folder is read."""
    day = _dt.date.fromisoformat(as_of_date)
    log = read_log_shards(spark, shard_folder, [f"{RX_SHARD_PREFIX}{day:%Y%m}"])
    stamp = as_of_date.replace("-", "")
    return (
        today_rows_of(log, as_of_date)
        .groupBy(F.lit(stamp).alias("date"))
        .agg(F.count_distinct("id").alias("today_pre_count"))
        .select("today_pre_count", "date")
    )


def today_prescription_count_approx(
    spark: SparkSession, tables: str, as_of_date: str = "2024-02-05", lg_k: int = 16
) -> DataFrame:
    """Sketch form of :func:`today_prescription_count` with fixed memory;
    ``lg_k`` 16 keeps the error near 0.3 %, well inside a 2 % bound."""
    stamp = as_of_date.replace("-", "")
    return (
        _today_rows(spark, tables, as_of_date)
        .groupBy(F.lit(stamp).alias("date"))
        .agg(approx_distinct("id", lg_k).alias("today_pre_count"))
        .select("today_pre_count", "date")
    )


def visit_running_distinct(spark: SparkSession, tables: str) -> DataFrame:
    """After each visit insert, distinct visit ids so far in its (date, org)."""
    rows = visit_insert_rows(spark, tables).select("seq", "business_date", "org_code", "id").distinct()
    first_seen = Window.partitionBy("business_date", "org_code", "id")
    flagged = rows.withColumn(
        "__new",
        F.when(F.col("id").isNotNull() & (F.col("seq") == F.min("seq").over(first_seen)), 1).otherwise(0),
    )
    out = prefix_scan(
        flagged,
        [Measure("distinct_so_far", "sum", F.col("__new"))],
        ["seq"],
        ["business_date", "org_code"],
        materialize=True,
    )
    return out.select("seq", "business_date", "org_code", "id", F.col("distinct_so_far").cast("long"))


# --------------------------------------------------------------------------
# Decoding, shards, mirrors
# --------------------------------------------------------------------------


def shards_for_window(as_of_date: str, days_back: int) -> list[str]:
    """Monthly shard names covering ``days_back`` days up to ``as_of_date``."""
    last = _dt.date.fromisoformat(as_of_date)
    days = (last - _dt.timedelta(days=n) for n in range(days_back + 1))
    return list(dict.fromkeys(f"{RX_SHARD_PREFIX}{day:%Y%m}" for day in days))


def recent_shard_changes(
    spark: SparkSession, tables: str, as_of_date: str = "2024-02-05", days_back: int = 15
) -> DataFrame:
    """Messages of the shards that cover the last ``days_back`` days."""
    shards = shards_for_window(as_of_date, days_back)
    env = parse_envelopes(read_table(spark, tables, "rx_log"), "source STRUCT<table: STRING>, op STRING")
    return (
        env.where(F.col("env.source.table").isin(*shards))
        .select("seq", F.col("env.source.table").alias("shard"), F.col("env.op").alias("op"))
        .distinct()
    )


_DECODE_FIELDS = ["id", "org_code", "pres_time", "handle_status", "updated_last"]


def _decoded_prescriptions(spark: SparkSession, tables: str) -> DataFrame:
    return prescription_changes_of(read_table(spark, tables, "rx_log"))


def prescription_changes_of(log: DataFrame) -> DataFrame:
    """Usable prescription changes of a log (batch or stream): ``seq``,
    ``op``, ``source_table``, ``change_ts`` and ``img``, the image the
    operation needs (``before`` for deletes, else ``after``)."""
    row = row_fields(with_types(PRESCRIPTION_ROW, "VARIANT", ["org_code"]), _DECODE_FIELDS)
    env = parse_envelopes(log, envelope_schema(row, source_ddl="table STRING"))
    image = F.when(F.col("env.op") == "d", F.col("env.before")).otherwise(F.col("env.after"))
    image = image.withField("org_code", text_of(image["org_code"])).withField("pres_time", whole_number(image["pres_time"]))
    return env.where((F.col("status") == "ok") & needed_image_present()).select(
        "seq",
        F.col("env.op").alias("op"),
        F.col("env.source.table").alias("source_table"),
        F.timestamp_millis(F.col("env.ts_ms")).alias("change_ts"),
        image.alias("img"),
    )


def decode_prescription_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Typed change rows from the prescription log, snapshot and stream alike."""
    return (
        _decoded_prescriptions(spark, tables)
        .select(
            "seq",
            "op",
            "source_table",
            "change_ts",
            F.col("img.id").alias("id"),
            F.col("img.org_code").alias("org_code"),
            epoch_to_wall_clock(F.col("img.pres_time")).alias("pres_time"),
            iso_instant(F.col("img.updated_last")).alias("updated_last"),
        )
        .dropDuplicates(["seq"])
    )


def log_rejects(spark: SparkSession, tables: str, log: str = "rx_log") -> DataFrame:
    """Quarantine of one log: non-null messages that are unreadable or lack the
    image their operation needs, with ``seq`` and the raw text."""
    env = parse_envelopes(
        read_table(spark, tables, log), "before STRUCT<x: STRING>, after STRUCT<x: STRING>, op STRING"
    )
    return (
        env.where((F.col("status") == "unreadable") | ((F.col("status") == "ok") & ~needed_image_present()))
        .select("seq", "value")
        .dropDuplicates(["seq"])
    )


def metric_rejects_of(log: DataFrame, date_field: str, row_schema: str = PRESCRIPTION_ROW) -> DataFrame:
    """Quarantine of a metric job: messages that are unreadable, and inserts
    whose business time ``date_field`` is missing or not a number, with
    ``seq``, the raw text and a ``reason``."""
    env = parse_envelopes(log, envelope_schema(row_fields(row_schema, [date_field])))
    unreadable = (F.col("status") == "unreadable") | ((F.col("status") == "ok") & ~needed_image_present())
    undated = (F.col("status") == "ok") & insert_images() & F.col(f"env.after.{date_field}").isNull()
    reason = F.when(unreadable, F.lit("unreadable")).when(undated, F.lit("undated"))
    return env.select("seq", "value", reason.alias("reason")).where(F.col("reason").isNotNull())


def changelog_rejects(spark: SparkSession, tables: str, logs=("rx_log", "visit_log", "doctor_log")) -> DataFrame:
    """Quarantine of every change log: ``(log, seq, value)``."""
    parts = [log_rejects(spark, tables, log).select(F.lit(log).alias("log"), "seq", "value") for log in logs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def prescription_inserts(spark: SparkSession, tables: str) -> DataFrame:
    """Messages with an ``after`` object and no ``before`` image, op as written."""
    env = _parsed(spark, tables, "rx_log", PRESCRIPTION_ROW, ["id"], before_as_text=True)
    return (
        env.where(insert_images())
        .select("seq", F.col("env.op").alias("op"), F.col("env.after.id").alias("id"))
        .distinct()
    )


def prescription_mirror_rows(changes: DataFrame) -> DataFrame:
    """Latest change per id of decoded changes: ``(id, last)`` with ``last`` a
    struct of ``seq``, ``op`` and ``img``. Applying it to a mirror keyed by id
    (newest ``seq`` wins, deletes remove) is idempotent."""
    keyed = changes.where(F.col("img.id").isNotNull())
    return keyed.groupBy(F.col("img.id").alias("id")).agg(F.max_by(F.struct("seq", "op", "img"), F.col("seq")).alias("last"))


def prescription_mirror_view(latest: DataFrame) -> DataFrame:
    """The mirror's rows from latest changes per id: deletes drop the id."""
    return latest.where(F.col("last.op") != "d").select(
        "id",
        F.col("last.seq").alias("last_seq"),
        F.col("last.img.org_code").alias("org_code"),
        epoch_to_wall_clock(F.col("last.img.pres_time")).alias("pres_time"),
        F.col("last.img.handle_status").alias("handle_status"),
        iso_instant(F.col("last.img.updated_last")).alias("updated_last"),
    )


def prescription_current_state(spark: SparkSession, tables: str) -> DataFrame:
    """Mirror of the prescription table: the latest change per id, deletes removed."""
    return prescription_mirror_view(prescription_mirror_rows(_decoded_prescriptions(spark, tables)))


def prescription_status_by_org(spark: SparkSession, tables: str) -> DataFrame:
    """Current prescriptions per organisation and handling status, from the
    mirror of the prescription table (deleted prescriptions excluded)."""
    mirror = prescription_current_state(spark, tables)
    return mirror.groupBy("org_code", "handle_status").agg(F.count(F.lit(1)).alias("prescriptions"))


def org_daily_change_activity(spark: SparkSession, tables: str, offset_hours: int = 8) -> DataFrame:
    """Per organisation and local day of the change (the change instant
    ``ts_ms`` in the UTC+8 business zone): prescription rows read or created,
    updated and deleted, from the usable change messages (replayed copies
    once). The organisation is taken from the image the change carries."""
    changes = _decoded_prescriptions(spark, tables).select(
        "seq",
        "op",
        F.col("img.org_code").alias("org_code"),
        epoch_to_date_text(F.unix_millis("change_ts") + F.lit(offset_hours * 3_600_000)).alias("change_day"),
    ).distinct()
    return changes.groupBy("org_code", "change_day").agg(
        F.count(F.when(F.col("op").isin("r", "c"), 1)).alias("inserted"),
        F.count(F.when(F.col("op") == "u", 1)).alias("updated"),
        F.count(F.when(F.col("op") == "d", 1)).alias("deleted"),
    )


def insert_arrival_delay(spark: SparkSession, tables: str, late_after_hours: int = 1) -> DataFrame:
    """Per business date of the prescription inserts: how many arrived, how
    many reached the log more than ``late_after_hours`` after their business
    time, and the largest delay in whole hours. Business times are local
    (UTC+8) wall-clock values, so arrival instants are shifted to the same
    clock before comparing. Replayed copies count once."""
    rows = prescription_insert_rows(spark, tables).select("seq", "business_date", "pres_time_ms", "broker_ts").distinct()
    arrival_local_ms = F.unix_millis("broker_ts") + F.lit(8 * 3_600_000)
    delay_ms = arrival_local_ms - F.col("pres_time_ms")
    return rows.groupBy("business_date").agg(
        F.count(F.lit(1)).alias("inserts"),
        F.count(F.when(delay_ms > F.lit(late_after_hours * 3_600_000), 1)).alias("late_inserts"),
        F.floor(F.max(delay_ms) / F.lit(3_600_000)).cast("long").alias("max_delay_hours"),
    )


def doctor_latest_registration(spark: SparkSession, tables: str) -> DataFrame:
    """Latest registration image per doctor ``(org_code, in_doc_code)``."""
    fields = ["org_code", "in_doc_code", "doc_name", "title_code", "hos_opinion_date", "handle_status"]
    env = _parsed(spark, tables, "doctor_log", DOCTOR_ROW, fields)
    image = F.when(F.col("env.op") == "d", F.col("env.before")).otherwise(F.col("env.after"))
    changes = env.where((F.col("status") == "ok") & needed_image_present()).select(
        "seq", F.col("env.op").alias("op"), image.alias("img")
    )
    latest = changes.groupBy(
        F.col("img.org_code").alias("org_code"), F.col("img.in_doc_code").alias("in_doc_code")
    ).agg(F.max_by(F.struct("seq", "op", "img"), F.col("seq")).alias("last"))
    return latest.where(F.col("last.op") != "d").select(
        "org_code",
        "in_doc_code",
        F.col("last.seq").alias("last_seq"),
        F.col("last.img.doc_name").alias("doc_name"),
        F.col("last.img.title_code").alias("title_code"),
        epoch_to_wall_clock(F.col("last.img.hos_opinion_date")).alias("hos_opinion_date"),
        F.col("last.img.handle_status").alias("handle_status"),
    )


def visit_time_normalization(spark: SparkSession, tables: str, offset_hours: int = 8) -> DataFrame:
    """Visit epoch and ISO times as dates and timestamps of the business zone."""
    env = _parsed(
        spark, tables, "visit_log", VISIT_ROW, ["id", "visit_time", "pt_birthdate_wait", "updated_last"]
    )
    visit = epoch_to_wall_clock(F.col("env.after.visit_time"))
    updated = iso_instant(F.col("env.after.updated_last"))
    return (
        env.where(has_after_object())
        .select(
            "seq",
            F.col("env.after.id").alias("id"),
            visit.alias("visit_time"),
            F.to_date(visit).alias("visit_date"),
            F.to_date(epoch_to_wall_clock(F.col("env.after.pt_birthdate_wait"))).alias("birthdate_wait"),
            epoch_to_wall_clock(F.unix_millis(updated) + F.lit(offset_hours * 3_600_000)).alias(
                "updated_last_local"
            ),
        )
        .dropDuplicates(["seq"])
    )


def visit_null_tokens(spark: SparkSession, tables: str, tokens: tuple[str, ...] = ("", "null")) -> DataFrame:
    """Null organisation as empty text; empty or ``null`` text as a real null."""
    fields = ["id", "org_code", "past_history", "ask_or_med", "visit_finish_time"]
    env = _parsed(spark, tables, "visit_log", VISIT_ROW, fields)

    def nullify(name: str):
        c = F.col(f"env.after.{name}")
        return F.when(~c.isin(*tokens), c).alias(name)

    return (
        env.where(has_after_object())
        .select(
            "seq",
            F.col("env.after.id").alias("id"),
            F.coalesce(F.col("env.after.org_code"), F.lit("")).alias("org_code"),
            nullify("past_history"),
            nullify("ask_or_med"),
            nullify("visit_finish_time"),
        )
        .dropDuplicates(["seq"])
    )


def prescription_calendar_columns(
    spark: SparkSession, tables: str, as_of: str = "2024-02-05 12:00:00", offset_hours: int = 8
) -> DataFrame:
    """Prescription inserts with day bounds, month, next day, whole days to
    ``as_of`` and the epoch milliseconds of ``as_of``'s local midnight."""
    rows = prescription_insert_rows(spark, tables).select("seq", "id", "pres_time_ms").distinct()
    timed = rows.withColumn("pres_time", epoch_to_wall_clock(F.col("pres_time_ms")))
    out = add_calendar_columns(timed, "pres_time", "pres_time_ms", as_of, offset_hours)
    return out.select(
        "seq", "id", "pres_time", "day_start", "day_end", "month", "next_day", "days_between", "as_of_day_start_ms"
    )


def changelog_quality_report(spark: SparkSession, tables: str, logs=("rx_log", "visit_log", "doctor_log")) -> DataFrame:
    """Per log: rows, messages, replayed copies, tombstones, unreadable
    messages and messages per operation."""
    parts = []
    for log in logs:
        env = parse_envelopes(read_table(spark, tables, log), "op STRING")
        per_seq = env.groupBy("seq", "status", F.col("env.op").alias("op")).agg(F.count(F.lit(1)).alias("copies"))

        def n_where(cond):
            return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")

        ok = F.col("status") == "ok"
        stats = per_seq.agg(
            F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows"),
            F.count(F.lit(1)).cast("long").alias("messages"),
            n_where(F.col("status") == "tombstone").alias("tombstones"),
            n_where(F.col("status") == "unreadable").alias("unreadable"),
            *[n_where(ok & (F.col("op") == op)).alias(f"op_{op}") for op in ("r", "c", "u", "d")],
        ).withColumn("replayed", F.col("rows") - F.col("messages"))
        measures = ["rows", "messages", "replayed", "tombstones", "unreadable", "op_r", "op_c", "op_u", "op_d"]
        parts.append(
            stats.select(
                F.lit(log).alias("log"),
                F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("n")) for m in measures])).alias("m"),
            ).select("log", "m.measure", "m.n")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_table_snapshot_scan(spark: SparkSession, tables: str, partitions: int | None = None) -> DataFrame:
    """The prescription source table as captured by the log's initial snapshot,
    range-partitioned on ``id`` like a parallel JDBC read on that column.

    Against a live database, :func:`tidemark.sources.jdbc.read_table_parallel`
    gives the same layout; here the snapshot reads (``op = 'r'``) of the log
    stand in for the table.
    """
    fields = ["id", "org_code", "pres_time", "handle_status", "updated_last"]
    env = _parsed(spark, tables, "rx_log", PRESCRIPTION_ROW, fields)
    snap = env.where((F.col("env.op") == "r") & has_after_object()).select(
        F.col("env.after.id").alias("id"),
        F.col("env.after.org_code").alias("org_code"),
        epoch_to_wall_clock(F.col("env.after.pres_time")).alias("pres_time"),
        F.col("env.after.handle_status").alias("handle_status"),
        iso_instant(F.col("env.after.updated_last")).alias("updated_last"),
        F.col("env.source.table").alias("source_table"),
    ).dropDuplicates(["id", "source_table"])
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return snap.repartitionByRange(n, "id")
