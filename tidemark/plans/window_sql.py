"""DuckDB expected-result SQL for the window and late-data jobs."""


def _ws(size: int, col: str = "ts") -> str:
    return f"({col} - (({col} % {size}) + {size}) % {size})"


TUMBLING_USER_COUNTS_SQL = f"""
SELECT user, {_ws(10000)} AS window_start, {_ws(10000)} + 10000 AS window_end, count(*) AS views
FROM page_views WHERE user IS NOT NULL GROUP BY ALL
"""

SLIDING_URL_COUNTS_SQL = f"""
WITH w AS (
  SELECT url, ws FROM page_views,
       unnest([{_ws(5000)}, {_ws(5000)} - 5000]) AS t(ws)
  WHERE url IS NOT NULL AND ws + 10000 > ts
)
SELECT url, count(*) AS count, ws AS window_start, ws + 10000 AS window_end FROM w GROUP BY url, ws
"""

WINDOW_UNIQUE_VISITORS_SQL = f"""
SELECT {_ws(10000)} AS window_start, {_ws(10000)} + 10000 AS window_end, count(DISTINCT user) AS visitors
FROM page_views WHERE user IS NOT NULL GROUP BY 1, 2
"""

VIEWS_PER_VISITOR_SQL = f"""
WITH w AS (
  SELECT user, ws FROM page_views,
       unnest([{_ws(2000)}, {_ws(2000)} - 2000, {_ws(2000)} - 4000, {_ws(2000)} - 6000, {_ws(2000)} - 8000]) AS t(ws)
  WHERE user IS NOT NULL AND ws + 10000 > ts
)
SELECT ws AS window_start, ws + 10000 AS window_end, count(*) AS views, count(DISTINCT user) AS visitors,
       count(*)::DOUBLE / count(DISTINCT user) AS views_per_visitor
FROM w GROUP BY ws
"""

CUMULATIVE_URL_COUNTS_SQL = f"""
WITH r AS (SELECT url, ts, {_ws(10000)} AS ws FROM page_views WHERE url IS NOT NULL),
g AS (SELECT url, ws, min(ts) AS min_ts FROM r GROUP BY url, ws),
s AS (SELECT g.url, g.ws, g.ws + 1000 * j AS step_end FROM g, range(1, 11) AS t(j) WHERE g.ws + 1000 * j > g.min_ts)
SELECT s.url, s.ws AS window_start, s.ws + 10000 AS window_end, s.step_end,
       (SELECT count(*) FROM r WHERE r.url = s.url AND r.ws = s.ws AND r.ts < s.step_end) AS count
FROM s
"""

EARLY_AND_FINAL_URL_COUNTS_SQL = f"""
WITH r AS (SELECT url, ts, {_ws(5000)} AS ws FROM page_views WHERE url IS NOT NULL),
early AS (
  SELECT DISTINCT url, ws, ws + 1000 * (((ts - ws) // 1000) + 1) AS step_end FROM r WHERE ts - ws < 4000
)
SELECT e.url, e.ws AS window_start, e.ws + 5000 AS window_end, e.step_end,
       (SELECT count(*) FROM r WHERE r.url = e.url AND r.ws = e.ws AND r.ts < e.step_end) AS count,
       false AS is_final
FROM early e
UNION ALL
SELECT url, ws, ws + 5000, ws + 5000, count(*), true FROM r GROUP BY url, ws
"""

_PRIOR_MAX = "max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

WATERMARK_AUDIT_SQL = f"""
WITH m AS (SELECT seq, ts, {_PRIOR_MAX} - 5001 AS watermark FROM page_views)
SELECT seq, ts, watermark, CASE WHEN ts < watermark THEN watermark - ts ELSE 0 END AS late_by FROM m
"""

SPLIT_LATE_VIEWS_SQL = f"""
WITH m AS (SELECT seq, user, url, ts, {_PRIOR_MAX} - 1 AS watermark FROM page_views)
SELECT seq, user, url, ts, watermark, coalesce(ts < watermark, false) AS is_late FROM m
"""

_TICKS = """
ticks AS (
  SELECT seq, p[1] AS key, TRY_CAST(p[2] AS BIGINT) * 1000 AS ts
  FROM (SELECT seq, string_split(rtrim(line, ' '), ' ') AS p FROM raw_lines WHERE feed = 'ticks')
  WHERE len(p) = 2 AND regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
)"""


def _tiers(src: str, key: str, size: int, delay: int, lateness: int) -> str:
    return f"""
c AS (
  SELECT seq, {key} AS k, ts, {_ws(size)} AS ws, {_ws(size)} + {size} AS we, {_PRIOR_MAX} AS m FROM {src}
), t AS (
  SELECT *, CASE WHEN m IS NULL OR m < we + {delay} THEN 'on_time'
                 WHEN m < we + {delay + lateness} THEN 'late' ELSE 'too_late' END AS tier
  FROM c
)"""


def _revisions(key: str) -> str:
    return f"""
, per AS (SELECT k, ws, count(*) FILTER (WHERE tier = 'on_time') AS on_time FROM t WHERE tier <> 'too_late' GROUP BY k, ws),
lr AS (SELECT seq, k, ws, row_number() OVER (PARTITION BY k, ws ORDER BY seq) AS r FROM t WHERE tier = 'late')
SELECT k AS {key}, ws AS window_start, ws + SIZE AS window_end, on_time AS count, false AS is_update
FROM per WHERE on_time > 0
UNION ALL
SELECT lr.k, lr.ws, lr.ws + SIZE, per.on_time + lr.r, per.on_time > 0 OR lr.r > 1
FROM lr JOIN per ON per.k = lr.k AND per.ws = lr.ws
"""


WINDOW_LATE_SIDE_OUTPUT_SQL = f"WITH {_TICKS.strip()}, {_tiers('ticks', 'key', 5000, 0, 0).strip()}" + """
SELECT k AS key, ws AS window_start, we AS window_end, count(*) AS count FROM t WHERE tier = 'on_time' GROUP BY ALL
"""

WINDOW_LATE_REVISIONS_SQL = (
    f"WITH {_TICKS.strip()}, {_tiers('ticks', 'key', 5000, 5000, 5000).strip()}" + _revisions("key").replace("SIZE", "5000")
)

URL_WINDOW_LATE_TIERS_SQL = (
    "WITH v AS (SELECT seq, url, ts FROM page_views WHERE url IS NOT NULL), "
    + _tiers("v", "url", 10000, 2000, 60000).strip()
    + _revisions("url").replace("SIZE", "10000")
)

LATE_VIEW_SIDE_OUTPUT_SQL = f"""
WITH m AS (SELECT seq, user, url, ts, {_PRIOR_MAX} - 1 AS watermark FROM page_views)
SELECT seq, user, url, ts, watermark FROM m WHERE ts < watermark
"""

CLOSED_WINDOW_TICK_SIDE_OUTPUT_SQL = (
    f"WITH {_TICKS.strip()}, {_tiers('ticks', 'key', 5000, 0, 0).strip()}"
    + "\nSELECT seq, k AS key, ts FROM t WHERE tier <> 'on_time'"
)

TOO_LATE_URL_VIEWS_SQL = (
    "WITH v AS (SELECT seq, url, ts FROM page_views WHERE url IS NOT NULL), "
    + _tiers("v", "url", 10000, 2000, 60000).strip()
    + "\nSELECT seq, k AS url, ts, ws AS window_start, we AS window_end FROM t WHERE tier = 'too_late'"
)

_MARKED = f"""
WITH v AS (SELECT seq, user, url, ts, {_ws(10000)} AS ws, {_ws(10000)} + 10000 AS we FROM page_views WHERE user IS NOT NULL),
s AS (
  SELECT *, max(ts) FILTER (WHERE user = 'tavi_hot') OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM v
)"""

MARKER_WINDOW_COUNTS_SQL = _MARKED + """
, c AS (SELECT user, ws, we, count(*) AS views FROM s WHERE seen IS NULL OR seen < we GROUP BY ALL),
e AS (SELECT we, (SELECT arg_min(ts, seq) - 1 FROM v WHERE user = 'tavi_hot' AND ts >= d.we) AS closing FROM (SELECT DISTINCT we FROM c) d)
SELECT user, ws AS window_start, we AS window_end, views, closing AS closing_watermark FROM c JOIN e USING (we)
"""

MARKER_WINDOW_SIDE_OUTPUT_SQL = _MARKED + """
SELECT seq, user, url, ts, ws AS window_start, we AS window_end FROM s WHERE seen >= we
"""
