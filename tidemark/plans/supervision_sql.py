"""DuckDB expected-result SQL for the supervision reports."""

from tidemark.plans._sql import PARSED, is_object, json_int, json_text
from tidemark.plans.changelog_sql import (
    DOCTOR_LATEST_REGISTRATION_SQL,
    PRESCRIPTION_CURRENT_STATE_SQL,
    PRESCRIPTION_DAILY_METRICS_SQL,
    THERAPY_DAILY_METRICS_SQL,
)

PRESCRIPTION_METRIC_DRIFT_SQL = f"""
SELECT business_date, org_code, sum(c)::BIGINT AS counted, sum(e)::BIGINT AS existing, (sum(c) - sum(e))::BIGINT AS drift
FROM (
  SELECT business_date, org_code, target_value AS c, 0 AS e FROM ({PRESCRIPTION_DAILY_METRICS_SQL})
  WHERE target_name = 'prescription_org_cnt_1d'
  UNION ALL
  SELECT strftime(pres_time, '%Y-%m-%d'), org_code, 0, 1 FROM ({PRESCRIPTION_CURRENT_STATE_SQL}) WHERE pres_time IS NOT NULL
) GROUP BY business_date, org_code
"""

ORG_DAILY_OVERVIEW_SQL = f"""
WITH days AS (
  SELECT business_date, org_code, coalesce(sum(target_value) FILTER (WHERE business_type = 'prescription'), 0)::BIGINT AS prescriptions,
         coalesce(sum(target_value) FILTER (WHERE business_type = 'therapy'), 0)::BIGINT AS visits
  FROM (SELECT * FROM ({PRESCRIPTION_DAILY_METRICS_SQL}) UNION ALL SELECT * FROM ({THERAPY_DAILY_METRICS_SQL}))
  WHERE target_name LIKE '%org%' GROUP BY business_date, org_code
), doctors AS (SELECT org_code, count(*) AS doctors FROM ({DOCTOR_LATEST_REGISTRATION_SQL}) GROUP BY org_code)
SELECT business_date, days.org_code, prescriptions, visits, coalesce(doctors, 0) AS doctors
FROM days LEFT JOIN doctors ON days.org_code IS NOT DISTINCT FROM doctors.org_code
"""


def _changes(log: str, fields: str) -> str:
    return f"""
WITH {PARSED.replace('{log}', log).strip()},
images AS (
  SELECT seq, broker_ts, j->>'$.op' AS op, CASE WHEN j->>'$.op' = 'd' THEN j->'$.before' ELSE j->'$.after' END AS j
  FROM parsed
  WHERE (j->>'$.op' IN ('r', 'c', 'u') AND {is_object('$.after')}) OR (j->>'$.op' = 'd' AND {is_object('$.before')})
), changes AS (SELECT seq, broker_ts, op, {fields} FROM images)"""


DOCTOR_TITLE_HISTORY_SQL = _changes(
    "doctor_log",
    f"{json_text('$.org_code')} AS org_code, {json_text('$.in_doc_code')} AS in_doc_code, {json_text('$.title_code')} AS title_code",
) + """
, held AS (
  SELECT *, lag(op) OVER w AS last_op, lag(title_code) OVER w AS last_title FROM changes
  WINDOW w AS (PARTITION BY org_code, in_doc_code ORDER BY seq)
), turns AS (
  SELECT *, lead(seq) OVER w AS to_seq, lead(broker_ts) OVER w AS valid_to FROM held
  WHERE op = 'd' OR last_op IS NULL OR last_op = 'd' OR title_code IS DISTINCT FROM last_title
  WINDOW w AS (PARTITION BY org_code, in_doc_code ORDER BY seq)
)
SELECT org_code, in_doc_code, title_code, seq AS from_seq, broker_ts AS valid_from, to_seq, valid_to FROM turns WHERE op <> 'd'
"""

ORG_VISIT_DURATIONS_SQL = _changes(
    "visit_log",
    f"{json_int('$.id')} AS id, {json_text('$.org_code')} AS org_code, {json_int('$.visit_time')} AS started, "
    f"trim({json_text('$.visit_finish_time')}) AS finish",
) + """
, latest AS (SELECT * FROM changes WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
timed AS (
  SELECT org_code, started,
         try_strptime(finish, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%dT%H:%M:%S', '%Y/%m/%d %H:%M:%S', '%Y%m%d%H%M%S']) AS finished
  FROM latest WHERE op <> 'd'
)
SELECT org_code, strftime(finished, '%Y%m') AS month, count(*) AS visits, avg(epoch_ms(finished) - started) / 60000 AS avg_minutes
FROM timed WHERE finished IS NOT NULL GROUP BY ALL
"""
