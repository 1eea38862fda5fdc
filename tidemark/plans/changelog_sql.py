"""DuckDB expected-result SQL for the change-log jobs, over views named like the tables.

Each constant states what the job of the same name returns; the tests compare
the Spark job with it.
"""

from tidemark.plans._sql import PARSED, is_null_or_absent, is_object, json_int, json_text


def _date(expr: str) -> str:
    return f"strftime(epoch_ms({expr}), '%Y-%m-%d')"


def _ntz(expr: str) -> str:
    return f"epoch_ms({expr})"


def _with(log: str, *ctes: str) -> str:
    return "WITH " + ",\n".join([PARSED.replace("{log}", log).strip(), *ctes])


_RX_INSERTS = f"""
rows AS (
  SELECT seq, broker_ts,
         {_date(json_int('$.after.pres_time'))} AS business_date,
         {json_int('$.after.pres_time')} AS pres_time_ms,
         {json_text('$.after.org_code')} AS org_code,
         {json_int('$.after.id')} AS id
  FROM parsed
  WHERE {is_object('$.after')} AND {is_null_or_absent('$.before')}
    AND starts_with(j->>'$.source.table', 'prescription_')
    AND {json_int('$.after.pres_time')} IS NOT NULL
)"""

_VISIT_INSERTS = f"""
rows AS (
  SELECT seq, {_date(json_int('$.after.visit_time'))} AS business_date,
         {json_text('$.after.org_code')} AS org_code, {json_int('$.after.id')} AS id
  FROM parsed
  WHERE {is_object('$.after')} AND {is_null_or_absent('$.before')}
    AND {json_int('$.after.visit_time')} IS NOT NULL
)"""

_DOCTOR_INSERTS = f"""
rows AS (
  SELECT seq, {_date(json_int('$.after.hos_opinion_date'))} AS business_date,
         {json_text('$.after.org_code')} AS org_code, {json_text('$.after.in_doc_code')} AS in_doc_code
  FROM parsed
  WHERE {is_object('$.after')} AND {is_null_or_absent('$.before')}
    AND {json_int('$.after.hos_opinion_date')} IS NOT NULL
)"""


def _metric_sql(log: str, inserts: str, btype: str, total: str, per_org: str) -> str:
    return _with(log, inserts) + f"""
SELECT business_date, '{btype}' AS business_type, NULL::VARCHAR AS org_code, 'count' AS target_type,
       '{total}' AS target_name, count(DISTINCT id) AS target_value
FROM rows GROUP BY business_date
UNION ALL
SELECT business_date, '{btype}', org_code, 'count', '{per_org}', count(DISTINCT id)
FROM rows GROUP BY business_date, org_code
"""


PRESCRIPTION_DAILY_METRICS_SQL = _metric_sql(
    "rx_log", _RX_INSERTS, "prescription", "prescription_cnt_1d", "prescription_org_cnt_1d"
)
THERAPY_DAILY_METRICS_SQL = _metric_sql(
    "visit_log", _VISIT_INSERTS, "therapy", "therapy_cnt_1d", "therapy_org_cnt_1d"
)
DOCTOR_DAILY_METRICS_SQL = _with("doctor_log", _DOCTOR_INSERTS) + """
, pairs AS (SELECT DISTINCT business_date, org_code, in_doc_code FROM rows)
SELECT business_date, 'doctor' AS business_type, NULL::VARCHAR AS org_code, 'count' AS target_type,
       'doctor_cnt_1d' AS target_name, count(*) AS target_value
FROM pairs GROUP BY business_date
UNION ALL
SELECT business_date, 'doctor', org_code, 'count', 'doctor_org_cnt_1d', count(*)
FROM pairs GROUP BY business_date, org_code
"""

SUPERVISE_METRIC_TABLES_SQL = (
    "SELECT * FROM (" + PRESCRIPTION_DAILY_METRICS_SQL + ")\nUNION ALL\nSELECT * FROM ("
    + THERAPY_DAILY_METRICS_SQL + ")\nUNION ALL\nSELECT * FROM (" + DOCTOR_DAILY_METRICS_SQL + ")"
)

PRESCRIPTION_DAILY_ROW_COUNT_SQL = _with("rx_log", _RX_INSERTS) + """
SELECT business_date, count(DISTINCT seq) AS row_count FROM rows GROUP BY business_date
"""

ARRIVAL_DAY_PRESCRIPTION_METRICS_SQL = _with("rx_log", _RX_INSERTS) + """
SELECT strftime(epoch_ms(epoch_ms(broker_ts) + 28800000), '%Y-%m-%d') AS arrival_day, business_date,
       count(DISTINCT id) AS distinct_ids
FROM rows GROUP BY ALL
"""

TODAY_PRESCRIPTION_COUNT_SQL = _with("rx_log") + f"""
SELECT count(DISTINCT {json_int('$.after.id')}) AS today_pre_count, '20240205' AS date
FROM parsed
WHERE {is_object('$.after')} AND {is_null_or_absent('$.before')}
  AND j->>'$.source.table' = 'prescription_202402'
  AND {_date(json_int('$.after.pres_time'))} = '2024-02-05'
HAVING count(*) > 0
"""

VISIT_RUNNING_DISTINCT_SQL = _with("visit_log", _VISIT_INSERTS) + """
, firsts AS (
  SELECT seq, business_date, org_code, id,
         CASE WHEN id IS NOT NULL AND seq = min(seq) OVER (PARTITION BY business_date, org_code, id)
              THEN 1 ELSE 0 END AS is_new
  FROM (SELECT DISTINCT seq, business_date, org_code, id FROM rows)
)
SELECT seq, business_date, org_code, id,
       sum(is_new) OVER (PARTITION BY business_date, org_code ORDER BY seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS distinct_so_far
FROM firsts
"""

RECENT_SHARD_CHANGES_SQL = _with("rx_log") + """
SELECT DISTINCT seq, j->>'$.source.table' AS shard, j->>'$.op' AS op
FROM parsed
WHERE json_type(j) = 'OBJECT'
  AND j->>'$.source.table' IN ('prescription_202402', 'prescription_202401')
"""

_RX_CHANGES = f"""
changes AS (
  SELECT seq, j->>'$.op' AS op, j->>'$.source.table' AS source_table,
         CASE WHEN json_type(j, '$.ts_ms') IN ('BIGINT', 'UBIGINT')
              THEN epoch_ms(TRY_CAST(j->>'$.ts_ms' AS BIGINT)) AT TIME ZONE 'UTC' END AS change_ts,
         CASE WHEN j->>'$.op' = 'd' THEN '$.before' ELSE '$.after' END AS img
  FROM parsed
  WHERE json_type(j) = 'OBJECT'
    AND ((j->>'$.op' IN ('r', 'c', 'u') AND {is_object('$.after')})
      OR (j->>'$.op' = 'd' AND {is_object('$.before')}))
), typed AS (
  SELECT seq, op, source_table, change_ts,
         CASE WHEN json_type(p.j, img || '.id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(p.j->>(img || '.id') AS BIGINT) END AS id,
         CASE WHEN json_type(p.j, img || '.org_code') = 'VARCHAR' THEN p.j->>(img || '.org_code') END AS org_code,
         CASE WHEN json_type(p.j, img || '.pres_time') IN ('BIGINT', 'UBIGINT')
              THEN epoch_ms(TRY_CAST(p.j->>(img || '.pres_time') AS BIGINT)) END AS pres_time,
         CASE WHEN json_type(p.j, img || '.handle_status') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(p.j->>(img || '.handle_status') AS INTEGER) END AS handle_status,
         TRY_CAST(CASE WHEN json_type(p.j, img || '.updated_last') = 'VARCHAR'
              THEN p.j->>(img || '.updated_last') END AS TIMESTAMPTZ) AS updated_last
  FROM changes JOIN parsed p USING (seq)
)"""

DECODE_PRESCRIPTION_CHANGES_SQL = _with("rx_log", _RX_CHANGES) + """
SELECT DISTINCT seq, op, source_table, change_ts, id, org_code, pres_time, updated_last FROM typed
"""

PRESCRIPTION_INSERTS_SQL = _with("rx_log") + f"""
SELECT DISTINCT seq, j->>'$.op' AS op, {json_int('$.after.id')} AS id
FROM parsed
WHERE json_type(j) = 'OBJECT' AND {is_object('$.after')} AND {is_null_or_absent('$.before')}
"""

PRESCRIPTION_CURRENT_STATE_SQL = _with("rx_log", _RX_CHANGES) + """
, latest AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
  FROM (SELECT DISTINCT * FROM typed) WHERE id IS NOT NULL
)
SELECT id, seq AS last_seq, org_code, pres_time, handle_status, updated_last
FROM latest WHERE rn = 1 AND op <> 'd'
"""

DOCTOR_LATEST_REGISTRATION_SQL = _with("doctor_log") + f"""
, changes AS (
  SELECT seq, j->>'$.op' AS op, CASE WHEN j->>'$.op' = 'd' THEN '$.before' ELSE '$.after' END AS img, j
  FROM parsed
  WHERE json_type(j) = 'OBJECT'
    AND ((j->>'$.op' IN ('r', 'c', 'u') AND {is_object('$.after')})
      OR (j->>'$.op' = 'd' AND {is_object('$.before')}))
), typed AS (
  SELECT DISTINCT seq, op,
    CASE WHEN json_type(j, img || '.org_code') = 'VARCHAR' THEN j->>(img || '.org_code') END AS org_code,
    CASE WHEN json_type(j, img || '.in_doc_code') = 'VARCHAR' THEN j->>(img || '.in_doc_code') END AS in_doc_code,
    CASE WHEN json_type(j, img || '.doc_name') = 'VARCHAR' THEN j->>(img || '.doc_name') END AS doc_name,
    CASE WHEN json_type(j, img || '.title_code') = 'VARCHAR' THEN j->>(img || '.title_code') END AS title_code,
    CASE WHEN json_type(j, img || '.hos_opinion_date') IN ('BIGINT', 'UBIGINT')
         THEN epoch_ms(TRY_CAST(j->>(img || '.hos_opinion_date') AS BIGINT)) END AS hos_opinion_date,
    CASE WHEN json_type(j, img || '.handle_status') = 'VARCHAR' THEN j->>(img || '.handle_status') END AS handle_status
  FROM changes
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY org_code, in_doc_code ORDER BY seq DESC) AS rn FROM typed
)
SELECT org_code, in_doc_code, seq AS last_seq, doc_name, title_code, hos_opinion_date, handle_status
FROM latest WHERE rn = 1 AND op <> 'd'
"""

VISIT_TIME_NORMALIZATION_SQL = _with("visit_log") + f"""
SELECT DISTINCT seq, {json_int('$.after.id')} AS id,
       epoch_ms({json_int('$.after.visit_time')}) AS visit_time,
       CAST(epoch_ms({json_int('$.after.visit_time')}) AS DATE) AS visit_date,
       CAST(epoch_ms({json_int('$.after.pt_birthdate_wait')}) AS DATE) AS birthdate_wait,
       epoch_ms(epoch_ms(TRY_CAST({json_text('$.after.updated_last')} AS TIMESTAMPTZ)) + 28800000)
         AS updated_last_local
FROM parsed WHERE {is_object('$.after')}
"""


def _nullify(name: str) -> str:
    t = json_text(f"$.after.{name}")
    return f"CASE WHEN {t} IN ('', 'null') THEN NULL ELSE {t} END AS {name}"


VISIT_NULL_TOKENS_SQL = _with("visit_log") + f"""
SELECT DISTINCT seq, {json_int('$.after.id')} AS id,
       coalesce({json_text('$.after.org_code')}, '') AS org_code,
       {_nullify('past_history')}, {_nullify('ask_or_med')}, {_nullify('visit_finish_time')}
FROM parsed WHERE {is_object('$.after')}
"""

PRESCRIPTION_CALENDAR_COLUMNS_SQL = _with("rx_log", _RX_INSERTS) + """
SELECT DISTINCT seq, id, epoch_ms(pres_time_ms) AS pres_time,
       date_trunc('day', epoch_ms(pres_time_ms)) AS day_start,
       date_trunc('day', epoch_ms(pres_time_ms)) + INTERVAL 86399 SECOND AS day_end,
       strftime(epoch_ms(pres_time_ms), '%Y%m') AS month,
       strftime(CAST(epoch_ms(pres_time_ms) AS DATE) + 1, '%Y-%m-%d') AS next_day,
       (abs(pres_time_ms - epoch_ms(TIMESTAMP '2024-02-05 12:00:00')) // 86400000)::BIGINT AS days_between,
       epoch_ms(TIMESTAMP '2024-02-04 16:00:00')::BIGINT AS as_of_day_start_ms
FROM rows
"""


def _quality(log: str) -> str:
    return f"""
SELECT '{log}' AS log, measure, n FROM (
  WITH {PARSED.replace('{log}', log).strip()},
  allrows AS (SELECT seq FROM {log}),
  msgs AS (
    SELECT seq,
      CASE WHEN value IS NULL THEN 'tombstone'
           WHEN json_type(j) = 'OBJECT' AND j->>'$.op' IN ('r', 'c', 'u', 'd') THEN 'ok'
           ELSE 'unreadable' END AS status,
      j->>'$.op' AS op
    FROM parsed
  ), s AS (
    SELECT (SELECT count(*) FROM allrows) AS rows,
           count(DISTINCT seq) AS messages,
           count(DISTINCT seq) FILTER (WHERE status = 'tombstone') AS tombstones,
           count(DISTINCT seq) FILTER (WHERE status = 'unreadable') AS unreadable,
           count(DISTINCT seq) FILTER (WHERE status = 'ok' AND op = 'r') AS op_r,
           count(DISTINCT seq) FILTER (WHERE status = 'ok' AND op = 'c') AS op_c,
           count(DISTINCT seq) FILTER (WHERE status = 'ok' AND op = 'u') AS op_u,
           count(DISTINCT seq) FILTER (WHERE status = 'ok' AND op = 'd') AS op_d
    FROM msgs
  )
  SELECT * FROM (SELECT rows, messages, rows - messages AS replayed, tombstones, unreadable,
                        op_r, op_c, op_u, op_d FROM s)
  UNPIVOT (n FOR measure IN (rows, messages, replayed, tombstones, unreadable, op_r, op_c, op_u, op_d))
)"""


CHANGELOG_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_quality(t) for t in ("rx_log", "visit_log", "doctor_log"))


def _rejects(log: str) -> str:
    return _with(log) + f"""
SELECT DISTINCT '{log}' AS log, seq, value FROM parsed
WHERE value IS NOT NULL AND NOT (
  json_type(j) = 'OBJECT' AND coalesce(j->>'$.op' IN ('r', 'c', 'u', 'd'), false)
  AND ((j->>'$.op' IN ('r', 'c', 'u') AND {is_object('$.after')})
    OR (j->>'$.op' = 'd' AND {is_object('$.before')})))
"""


CHANGELOG_REJECTS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_rejects(t)})" for t in ("rx_log", "visit_log", "doctor_log")
)

PRESCRIPTION_STATUS_BY_ORG_SQL = (
    "SELECT org_code, handle_status, count(*) AS prescriptions FROM ("
    + PRESCRIPTION_CURRENT_STATE_SQL
    + ") GROUP BY org_code, handle_status"
)

INSERT_ARRIVAL_DELAY_SQL = _with("rx_log", _RX_INSERTS) + """
, d AS (SELECT DISTINCT seq, business_date, pres_time_ms, broker_ts FROM rows)
SELECT business_date, count(*) AS inserts,
       count(*) FILTER (WHERE epoch_ms(broker_ts) + 28800000 - pres_time_ms > 3600000) AS late_inserts,
       floor(max(epoch_ms(broker_ts) + 28800000 - pres_time_ms) / 3600000)::BIGINT AS max_delay_hours
FROM d GROUP BY business_date
"""

ORG_DAILY_CHANGE_ACTIVITY_SQL = _with("rx_log", _RX_CHANGES) + """
, d AS (SELECT DISTINCT seq, op, org_code, strftime(epoch_ms(epoch_ms(change_ts) + 28800000), '%Y-%m-%d') AS change_day FROM typed)
SELECT org_code, change_day,
       count(*) FILTER (WHERE op IN ('r', 'c')) AS inserted,
       count(*) FILTER (WHERE op = 'u') AS updated,
       count(*) FILTER (WHERE op = 'd') AS deleted
FROM d GROUP BY org_code, change_day
"""
