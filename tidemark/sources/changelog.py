"""Change-log envelopes: snapshot and streamed row changes as JSON messages.

A message carries ``before`` and ``after`` row images, ``source`` metadata
(``table``, ``ts_ms``, ``snapshot``, ...), ``op`` (``r`` snapshot read, ``c``
create, ``u`` update, ``d`` delete) and ``ts_ms``. Logs are tables or streams of
``(seq, msg_key, value, broker_ts)`` where ``seq`` is the log position; a
replayed block repeats rows with the same ``seq``, and a ``null`` value is a
tombstone.

Each message is parsed once with ``from_json`` against a schema that names only
the fields a job reads, so the parser skips the rest of the (wide) row. Text
that is not JSON, or not an object, parses to a struct of nulls; a ``before`` or
``after`` that is not an object parses to null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json import parse_objects, whole_object

# Wire schemas of the three source rows, in source column order. Business times
# are read as any JSON number: some writers add a decimal point.
PRESCRIPTION_ROW = (
    "id BIGINT, pres_no STRING, pres_class_code STRING, pres_class_name STRING, pt_id STRING, "
    "pt_no STRING, ge_code STRING, ge_name STRING, pt_age INT, birthday BIGINT, "
    "valid_cert_code STRING, valid_cert_name STRING, id_no STRING, pt_tel STRING, "
    "pt_district STRING, ins_class_code STRING, ins_class_name STRING, med_rd_no STRING, "
    "med_class_code STRING, med_class_name STRING, org_code STRING, org_name STRING, "
    "visit_dept_code STRING, visit_dept_name STRING, pres_dept_code STRING, "
    "pres_dept_name STRING, pres_time DOUBLE, pres_doc_code STRING, pres_doc_name STRING, "
    "pres_doc_phote_data STRING, review_time BIGINT, review_doc_code STRING, "
    "review_doc_name STRING, trial_time BIGINT, trial_doc_code STRING, trial_doc_name STRING, "
    "diag_code_type STRING, diseases_code STRING, diseases_name STRING, diseases_type INT, "
    "mobility_flag INT, long_medical_flag INT, pres_effec_days INT, total_price STRING, "
    "handle_status INT, updated_last STRING"
)

VISIT_ROW = (
    "id BIGINT, org_code STRING, org_name STRING, visit_time DOUBLE, visit_finish_time STRING, "
    "visit_dept_code STRING, visit_dept_name STRING, visit_doc_code STRING, "
    "visit_doc_name STRING, pt_id STRING, med_rd_no STRING, revisit_flag INT, "
    "first_visit_org_code STRING, first_visit_org_name STRING, med_class_code STRING, "
    "med_class_name STRING, price STRING, pt_no STRING, ge_code STRING, ge_name STRING, "
    "pt_age INT, pt_birthdate_wait BIGINT, valid_cert_code STRING, valid_cert_name STRING, "
    "id_no STRING, pt_tel STRING, pt_district STRING, consult_doc_list STRING, "
    "diseases_code STRING, diseases_name STRING, complaint_content STRING, "
    "present_illness STRING, past_history STRING, ask_or_med STRING, handle_status INT, "
    "updated_last STRING, pt_birthdate STRING"
)

DOCTOR_ROW = (
    "org_code STRING, org_name STRING, in_doc_code STRING, doc_type STRING, doc_name STRING, "
    "ge_code STRING, ge_name STRING, nation_code STRING, nation_name STRING, "
    "doc_address STRING, doc_edu STRING, doc_position STRING, doc_comment STRING, "
    "title_code STRING, title_name STRING, work_inst_code STRING, work_inst_name STRING, "
    "doc_dept_code STRING, doc_dept_name STRING, doc_tel STRING, id_card STRING, "
    "prac_no STRING, prac_rec_date BIGINT, cert_no STRING, cert_rec_date BIGINT, "
    "title_no STRING, title_rec_date BIGINT, prac_type STRING, prac_scope_approval STRING, "
    "qualify_or_not STRING, professional STRING, agree_terms STRING, "
    "doc_multi_sited_date_start BIGINT, doc_multi_sited_date_end BIGINT, hos_opinion STRING, "
    "hos_opinion_date DOUBLE, record_flag INT, hos_confirm_flag INT, pres_record_flag INT, "
    "doc_birthdate BIGINT, doc_postal_code STRING, health_condition STRING, "
    "appraisal_content STRING, punish_content STRING, other_content STRING, "
    "prac_level STRING, org_reg_no STRING, org_address STRING, org_postal_code STRING, "
    "org_tel STRING, handle_status STRING, updated_last STRING, updater BIGINT, "
    "update_date BIGINT"
)

OPERATIONS = ("r", "c", "u", "d")


def row_fields(row_schema: str, names: Sequence[str] | None = None) -> str:
    """The DDL of ``row_schema`` restricted to ``names`` (all when None)."""
    parts = [p.strip() for p in row_schema.split(",")]
    if names is None:
        return ", ".join(parts)
    wanted = {n: None for n in names}
    kept = [p for p in parts if p.split(" ", 1)[0] in wanted]
    missing = set(wanted) - {p.split(" ", 1)[0] for p in kept}
    if missing:
        raise ValueError(f"fields not in the row schema: {sorted(missing)}")
    return ", ".join(kept)


def with_types(row_schema: str, kind: str, names: Sequence[str]) -> str:
    """``row_schema`` with ``names`` read as ``kind``."""
    return ", ".join(f"{name} {kind if name in names else own}" for name, own in (p.split(" ") for p in row_schema.split(", ")))


def text_of(value: Column) -> Column:
    """A JSON string read as ``VARIANT``; null for values of other types, which
    reading them as ``STRING`` would turn into text."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def envelope_schema(row_ddl: str, before_as_text: bool = False, source_ddl: str = "table STRING, ts_ms BIGINT, snapshot STRING") -> str:
    """DDL of a change envelope whose images hold ``row_ddl``.

    With ``before_as_text`` any value of ``before`` but null is kept as text, for
    jobs that only ask whether there is one.
    """
    before = "STRING" if before_as_text else f"STRUCT<{row_ddl}>"
    return (
        f"before {before}, after STRUCT<{row_ddl}>, source STRUCT<{source_ddl}>, "
        "op STRING, ts_ms BIGINT"
    )


def parse_envelopes(log: DataFrame, schema: str, keep: Sequence[str] = ("seq", "broker_ts")) -> DataFrame:
    """Parse ``value`` into an ``env`` struct column, keeping ``keep`` columns.

    Adds ``status``: ``tombstone`` for a null value, ``unreadable`` for text
    that is not a JSON object with ``op`` one of r, c, u, d, else ``ok``.
    """
    parsed = parse_objects(F.col("value"), schema)
    # Parsing inside a one-element generator keeps the parse in one place:
    # filters on the parsed fields cannot be pushed below a generator, whereas
    # through a projection the optimizer would copy from_json into every
    # predicate and parse each message once per predicate.
    parsed = log.select(*keep, F.col("value"), F.explode(F.array(parsed)).alias("env"))
    parsed = parsed.withColumn("env", whole_object(F.col("env")))
    status = (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(F.col("env.op").isin(*OPERATIONS), F.lit("ok"))
        .otherwise(F.lit("unreadable"))
    )
    return parsed.withColumn("status", status)


def has_after_object() -> Column:
    """True when the message parsed as a JSON object whose ``after`` is an object."""
    return F.col("env.after").isNotNull()


def insert_images() -> Column:
    """Messages the metric jobs count: an ``after`` object and no ``before``.

    Snapshot reads and creates qualify; ``op`` is not consulted, so an update
    or delete never changes a count.
    """
    return has_after_object() & F.col("env.before").isNull()


def needed_image_present() -> Column:
    """The image a change needs is an object: ``after`` for r, c, u; ``before`` for d."""
    op = F.col("env.op")
    return (op.isin("r", "c", "u") & F.col("env.after").isNotNull()) | (
        (op == "d") & F.col("env.before").isNotNull()
    )


def whole_number(col: Column) -> Column:
    """A JSON number as ``BIGINT``; null where it has no such value."""
    return col.try_cast("bigint")


def epoch_to_wall_clock(col: Column) -> Column:
    """Epoch milliseconds holding a local wall-clock time, as ``TIMESTAMP_NTZ``.

    Business times are written as if the local time were UTC, so they are read
    in UTC with no shift.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", whole_number(col), epoch)


def epoch_to_date_text(col: Column) -> Column:
    """``yyyy-MM-dd`` of an epoch-milliseconds business time read as UTC."""
    return F.to_date(epoch_to_wall_clock(col)).cast("string")


def iso_instant(col: Column) -> Column:
    """An ISO-8601 instant such as ``2024-01-20T11:31:41.5Z`` as a ``TIMESTAMP``;
    null for any other text."""
    instant = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d([.]\d{1,9})?(Z|[+-]\d\d:\d\d)$"
    return F.when(col.rlike(instant), col.try_cast("timestamp"))


def snapshot_as_changes(snapshot: DataFrame, table: str, seq_col: str | None = None) -> DataFrame:
    """Rows of a table snapshot (for instance a parallel JDBC read) as change
    messages with ``op = 'r'``, so they can be unioned with a streamed log and
    parsed by the same jobs. ``seq`` is taken from ``seq_col``, or else
    numbers the rows below zero, so that each is a message of its own and comes
    before every streamed change."""
    after = F.to_json(F.struct(*[F.col(c) for c in snapshot.columns]))
    value = F.concat(
        F.lit('{"before":null,"after":'),
        after,
        F.lit(',"source":{"table":'),
        F.to_json(F.array(F.lit(table))).substr(F.lit(2), F.length(F.to_json(F.array(F.lit(table)))) - 2),
        F.lit(',"snapshot":"true"},"op":"r","ts_ms":0}'),
    )
    seq = F.col(seq_col).cast("long") if seq_col else F.monotonically_increasing_id() + F.lit(-(2**63))
    return snapshot.select(
        seq.alias("seq"),
        F.lit(None).cast("string").alias("msg_key"),
        value.alias("value"),
        F.lit(None).cast("timestamp").alias("broker_ts"),
    )


def read_changelog(log: DataFrame, snapshot: DataFrame | None = None, table: str | None = None) -> DataFrame:
    """A change log, optionally preceded by a table snapshot wrapped as
    ``op = 'r'`` messages, as one input of ``(seq, msg_key, value, broker_ts)``."""
    log = log.select("seq", "msg_key", "value", "broker_ts")
    if snapshot is None:
        return log
    return snapshot_as_changes(snapshot, table or "snapshot").unionByName(log)


def current_day_rows(df: DataFrame, ts_col: str, as_of_date: str) -> DataFrame:
    """Rows whose wall-clock ``ts_col`` (``TIMESTAMP_NTZ``) falls on
    ``as_of_date``, as a half-open range that pushes down to the scan."""
    start = F.lit(as_of_date).cast("timestamp_ntz")
    return df.where((F.col(ts_col) >= start) & (F.col(ts_col) < F.timestamp_add("DAY", F.lit(1), start)))


def normalize_times(
    df: DataFrame,
    epoch_datetimes: Sequence[str] = (),
    epoch_dates: Sequence[str] = (),
    instants: Sequence[str] = (),
    offset_hours: int = 8,
) -> DataFrame:
    """Typed time columns from a change row: epoch-millisecond wall-clock
    fields as ``TIMESTAMP_NTZ`` (``epoch_datetimes``) or ``DATE``
    (``epoch_dates``), and ISO-8601 instants shown as wall-clock time of the
    business zone (``instants``). Unparseable values become null."""
    out = df
    for c in epoch_datetimes:
        out = out.withColumn(c, epoch_to_wall_clock(F.col(c)))
    for c in epoch_dates:
        out = out.withColumn(c, F.to_date(epoch_to_wall_clock(F.col(c))))
    for c in instants:
        out = out.withColumn(c, epoch_to_wall_clock(F.unix_millis(iso_instant(F.col(c))) + F.lit(offset_hours * 3_600_000)))
    return out


def write_log_by_shard(log: DataFrame, path: str, max_rows_per_file: int | None = None) -> None:
    """Write a change log to a new folder partitioned by its source table
    (``shard=...``), so jobs that need some shards read only their folders.

    Only ``source.table`` is parsed; the message text is kept as it is.
    Ranges of ``seq`` are written side by side, so a large month takes many tasks.
    """
    shard = F.from_json(F.col("value"), "source STRUCT<table: STRING>")["source"]["table"]
    laid = log.select("seq", "msg_key", "value", "broker_ts", F.coalesce(shard, F.lit("__unknown__")).alias("shard"))
    writer = laid.repartitionByRange("shard", "seq").sortWithinPartitions("shard", "seq").write.mode("errorifexists").partitionBy("shard")
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    writer.parquet(path)


def read_log_shards(spark, path: str, shards: Sequence[str]) -> DataFrame:
    """The messages of ``shards`` from a folder written by
    :func:`write_log_by_shard`; the filter prunes the other partitions."""
    return spark.read.parquet(path).where(F.col("shard").isin(*shards)).drop("shard")
