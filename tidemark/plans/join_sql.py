"""DuckDB expected-result SQL for the join and alert jobs."""

CLICK_BROWSE_INTERVAL_JOIN_SQL = """
WITH v AS (SELECT * FROM page_views WHERE user IS NOT NULL)
SELECT c.seq AS click_seq, b.seq AS browse_seq, c.user, c.ts AS click_ts, b.ts AS browse_ts
FROM v c JOIN v b ON b.user = c.user AND b.ts BETWEEN c.ts - 600000 AND c.ts
WHERE c.action = 'click' AND b.action = 'browse'
"""

WINDOW_PAIR_JOIN_SQL = """
WITH v AS (SELECT *, ts - ((ts % 5000) + 5000) % 5000 AS ws FROM page_views WHERE user IS NOT NULL)
SELECT c.seq AS click_seq, b.seq AS browse_seq, c.user, c.ws AS window_start, c.ws + 5000 AS window_end
FROM v c JOIN v b ON b.user = c.user AND b.ws = c.ws
WHERE c.action = 'click' AND b.action = 'browse'
"""

GATED_READINGS_SQL = """
WITH cmd AS (SELECT sensor_id, ts, duration_ms FROM gate_commands WHERE duration_ms IS NOT NULL),
ev AS (SELECT sensor_id, ts AS t, 0 AS kind FROM cmd UNION ALL SELECT sensor_id, ts + duration_ms, 1 FROM cmd),
last AS (
  SELECT r.seq, max(ev.t * 2 + ev.kind) AS code
  FROM sensor_readings r JOIN ev ON ev.sensor_id = r.sensor_id AND ev.t <= r.ts
  GROUP BY r.seq
)
SELECT r.seq, r.sensor_id, r.ts, r.temperature
FROM sensor_readings r JOIN last USING (seq) WHERE last.code % 2 = 0
"""

SMOKE_HEAT_ALERTS_SQL = """
WITH s AS (SELECT ts, seq, level FROM smoke_levels WHERE level IN ('LOW', 'HIGH')),
hot AS (SELECT seq, sensor_id, ts, temperature FROM sensor_readings WHERE temperature > 100),
m AS (SELECT hot.seq, s.level, row_number() OVER (PARTITION BY hot.seq ORDER BY s.ts DESC, s.seq DESC) AS rn
      FROM hot JOIN s ON s.ts <= hot.ts)
SELECT hot.seq, hot.sensor_id, hot.ts, hot.temperature
FROM hot LEFT JOIN m ON m.seq = hot.seq AND m.rn = 1
WHERE coalesce(m.level, 'LOW') = 'HIGH'
"""

SUSTAINED_RISE_ALERTS_SQL = """
WITH RECURSIVE r AS (
  SELECT sensor_id, ts, temperature AS v,
         row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS rn,
         count(*) OVER (PARTITION BY sensor_id) AS n
  FROM sensor_readings WHERE temperature IS NOT NULL
), st(sensor_id, rn, n, prev, due, fired) AS (
  SELECT sensor_id, rn, n, v, NULL::BIGINT, NULL::BIGINT FROM r WHERE rn = 1
  UNION ALL
  SELECT r.sensor_id, r.rn, r.n, r.v,
    CASE WHEN st.due IS NOT NULL AND r.ts >= st.due
           THEN CASE WHEN r.v > st.prev THEN r.ts + 1000 END
         WHEN r.v < st.prev THEN NULL
         WHEN st.due IS NULL AND r.v > st.prev THEN r.ts + 1000
         ELSE st.due END,
    CASE WHEN st.due IS NOT NULL AND r.ts >= st.due THEN st.due END
  FROM st JOIN r ON r.sensor_id = st.sensor_id AND r.rn = st.rn + 1
)
SELECT sensor_id, fired AS alert_ts FROM st WHERE fired IS NOT NULL
UNION ALL
SELECT sensor_id, due FROM st WHERE due IS NOT NULL AND rn = n
"""
