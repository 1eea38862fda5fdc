"""DuckDB expected-result SQL for the page-view, sensor and transaction jobs."""

_RUN = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

VIEWS_BY_USER_SQL = "SELECT seq, user, url, ts FROM page_views WHERE user = 'tavi_hot'"

VIEWS_URL_CONTAINS_SQL = "SELECT seq, user, url, ts FROM page_views WHERE contains(url, 'home')"

EXPAND_VIEWS_BY_RULE_SQL = """
SELECT seq, 1 AS idx, user AS value FROM page_views WHERE user = 'tavi_hot'
UNION ALL
SELECT seq, 1, user FROM page_views
WHERE user IS DISTINCT FROM 'tavi_hot' AND starts_with(url, './cart')
UNION ALL
SELECT seq, 2, url FROM page_views
WHERE user IS DISTINCT FROM 'tavi_hot' AND starts_with(url, './cart')
"""

COLD_READING_WARNINGS_SQL = """
SELECT seq, sensor_id, ts, temperature FROM sensor_readings WHERE temperature < 32
"""

RUNNING_TEMPERATURE_SUM_SQL = f"""
SELECT seq, sensor_id, temperature,
       sum(temperature) OVER (PARTITION BY sensor_id ORDER BY seq {_RUN}) AS sum_so_far
FROM sensor_readings WHERE temperature IS NOT NULL
"""

RUNNING_TEMPERATURE_MIN_MAX_SQL = f"""
SELECT seq, sensor_id,
       min(temperature) OVER (PARTITION BY sensor_id ORDER BY seq {_RUN}) AS min_so_far,
       max(temperature) OVER (PARTITION BY sensor_id ORDER BY seq {_RUN}) AS max_so_far,
       first_value(ts) OVER (PARTITION BY sensor_id ORDER BY seq {_RUN}) AS first_ts
FROM sensor_readings WHERE temperature IS NOT NULL
"""

RUNNING_EXTREME_READING_SQL = f"""
WITH r AS (SELECT seq, sensor_id, ts, temperature FROM sensor_readings WHERE temperature IS NOT NULL),
x AS (
  SELECT seq, sensor_id,
    min({{'t': temperature, 's': seq, 'ts': ts}}) OVER (PARTITION BY sensor_id ORDER BY seq {_RUN}) AS lo,
    max({{'t': temperature, 'ns': -seq, 's': seq, 'ts': ts}}) OVER (PARTITION BY sensor_id ORDER BY seq {_RUN}) AS hi
  FROM r
)
SELECT seq, sensor_id, lo.s AS min_seq, lo.ts AS min_ts, lo.t AS min_temp,
       hi.s AS max_seq, hi.ts AS max_ts, hi.t AS max_temp
FROM x
"""

RUNNING_VIEW_COUNT_SQL = f"""
SELECT seq, user, count(*) OVER (PARTITION BY user ORDER BY seq {_RUN}) AS views_so_far
FROM page_views WHERE user IS NOT NULL
"""

RUNNING_TOP_USER_SQL = f"""
WITH c AS (
  SELECT seq, user, count(*) OVER (PARTITION BY user ORDER BY seq {_RUN}) AS n
  FROM page_views WHERE user IS NOT NULL
), lead AS (
  SELECT seq, max({{'n': n, 's': seq, 'u': user}}) OVER (ORDER BY seq {_RUN}) AS m FROM c
)
SELECT seq, m.u AS leader, m.n AS leader_views FROM lead
"""

VIEWS_PER_MINUTE_SQL = """
SELECT ts - ((ts % 60000) + 60000) % 60000 AS minute_start, count(*) AS views
FROM page_views GROUP BY 1
"""

UNION_STREAM_ARRIVALS_SQL = """
SELECT 'page_views' AS feed, seq AS id, ts, arrival_ts FROM page_views
UNION ALL SELECT 'sensor_readings', seq, ts, arrival_ts FROM sensor_readings
UNION ALL SELECT 'card_txns', txn_id, ts, arrival_ts FROM card_txns
"""

TRANSACTION_ALERTS_SQL = "SELECT txn_id, account_id FROM card_txns"

EVENT_TIME_FOLLOWUPS_SQL = """
SELECT 'arrival' AS kind, seq, user, ts AS at FROM page_views WHERE user IS NOT NULL
UNION ALL
SELECT DISTINCT 'timer', NULL::BIGINT, user, ts + 10000 FROM page_views WHERE user IS NOT NULL
"""

ARRIVAL_TIME_FOLLOWUPS_SQL = """
SELECT 'arrival' AS kind, seq, user, epoch_ms(arrival_ts) AS at FROM page_views WHERE user IS NOT NULL
UNION ALL
SELECT DISTINCT 'timer', NULL::BIGINT, user, epoch_ms(arrival_ts) + 10000 FROM page_views WHERE user IS NOT NULL
"""

CARD_FRAUD_ALERTS_SQL = """
SELECT account_id, p.txn_id AS small_txn_id, txn_id AS large_txn_id, amount, ts AS alert_ts
FROM (
  SELECT *, lag({'txn_id': txn_id, 'amount': amount, 'ts': ts}) OVER (PARTITION BY account_id ORDER BY ts, txn_id) AS p FROM card_txns
) WHERE amount > 500 AND p.amount < 1 AND ts - p.ts < 60000
"""
