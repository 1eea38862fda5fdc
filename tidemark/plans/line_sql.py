"""DuckDB expected-result SQL for the line and message jobs."""

from tidemark.plans._sql import PARSED, json_text

PARSE_CLICK_LINES_SQL = """
WITH l AS (SELECT seq, string_split(line, ',') AS p FROM raw_lines WHERE feed = 'clicks'),
t AS (SELECT seq, trim(p[1], ' ') AS user, trim(p[2], ' ') AS url, trim(p[3], ' ') AS ts_text
      FROM l WHERE len(p) = 3)
SELECT seq, user, url, TRY_CAST(ts_text AS BIGINT) AS ts FROM t
WHERE regexp_full_match(ts_text, '[+-]?[0-9]+') AND TRY_CAST(ts_text AS BIGINT) IS NOT NULL
"""

PARSE_TICK_LINES_SQL = """
WITH l AS (SELECT seq, string_split(rtrim(line, ' '), ' ') AS p FROM raw_lines WHERE feed = 'ticks')
SELECT seq, p[1] AS key, TRY_CAST(p[2] AS BIGINT) * 1000 AS ts FROM l
WHERE len(p) = 2 AND regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
"""

_TOKENS = """
toks AS (
  SELECT seq, list_filter(string_split(line, ' '), lambda x: x <> '') AS t
  FROM raw_lines WHERE feed = 'words'
), occ AS (
  SELECT seq, unnest(range(1, len(t) + 1)) AS pos, unnest(t) AS word FROM toks
)"""

WORD_COUNT_SQL = f"WITH {_TOKENS.strip()} SELECT word, count(*) AS count FROM occ GROUP BY word"

RUNNING_WORD_COUNT_SQL = f"""WITH {_TOKENS.strip()}
SELECT seq, pos::INTEGER AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY seq, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS count_so_far
FROM occ
"""

_PAIRS = """
ul AS (SELECT seq, arrival_ts, string_split(line, ',') AS p FROM raw_lines WHERE feed = 'users'),
u AS (SELECT seq, arrival_ts, p[1] AS name, TRY_CAST(p[2] AS INTEGER) AS city_id FROM ul
      WHERE len(p) = 2 AND regexp_full_match(p[2], '-?[0-9]+') AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL),
cl AS (SELECT seq, arrival_ts, string_split(line, ',') AS p FROM raw_lines WHERE feed = 'cities'),
c AS (SELECT seq, arrival_ts, TRY_CAST(p[1] AS INTEGER) AS city_id, p[2] AS city_name FROM cl
      WHERE len(p) = 2 AND regexp_full_match(p[1], '-?[0-9]+') AND TRY_CAST(p[1] AS INTEGER) IS NOT NULL)"""

CITY_LOOKUP_STATIC_SQL = f"""WITH {_PAIRS.strip()},
dim AS (SELECT city_id, arg_min(city_name, seq) AS city_name FROM c GROUP BY city_id)
SELECT u.seq, u.name, u.city_id, coalesce(dim.city_name, '') AS city_name
FROM u LEFT JOIN dim USING (city_id)
"""

CITY_LOOKUP_LATEST_SQL = f"""WITH {_PAIRS.strip()},
m AS (SELECT u.seq, c.city_name, row_number() OVER (PARTITION BY u.seq ORDER BY c.seq DESC) AS rn
      FROM u JOIN c ON c.city_id = u.city_id AND c.seq < u.seq)
SELECT u.seq, u.name, u.city_id, coalesce(m.city_name, '') AS city_name
FROM u LEFT JOIN m ON m.seq = u.seq AND m.rn = 1
"""

CITY_JOIN_ARRIVAL_TIME_SQL = f"""WITH {_PAIRS.strip()},
m AS (SELECT u.seq, u.name, u.city_id, c.city_name,
             row_number() OVER (PARTITION BY u.seq ORDER BY c.arrival_ts DESC, c.seq DESC) AS rn
      FROM u JOIN c ON c.city_id = u.city_id AND c.arrival_ts <= u.arrival_ts AND c.seq < u.seq)
SELECT seq, name, city_id, city_name FROM m WHERE rn = 1
"""

CITY_LOOKUP_REFRESHING_SQL = f"""WITH {_PAIRS.strip()},
m AS (SELECT u.seq, c.city_name,
             row_number() OVER (PARTITION BY u.seq ORDER BY epoch_ms(c.arrival_ts) DESC, c.seq DESC) AS rn
      FROM u JOIN c ON c.city_id = u.city_id
       AND epoch_ms(c.arrival_ts) <= (epoch_ms(u.arrival_ts) // 600000) * 600000)
SELECT u.seq, u.name, u.city_id, coalesce(m.city_name, '') AS city_name
FROM u LEFT JOIN m ON m.seq = u.seq AND m.rn = 1
"""

CITY_LOOKUP_EXTERNAL_SQL = f"""WITH {_PAIRS.strip()},
f AS (SELECT city_id, min(seq) AS first_seq, arg_min(city_name, seq) AS first_name FROM c GROUP BY city_id)
SELECT u.seq, u.name, u.city_id, CASE WHEN f.first_seq < u.seq THEN f.first_name END AS city_name
FROM u LEFT JOIN f USING (city_id)
"""

_PROFILES = "WITH " + PARSED.replace("{log}", "(SELECT seq, value, topic AS broker_ts FROM topic_messages)").strip() + f""",
acc AS (
  SELECT seq, broker_ts AS topic,
         CASE WHEN broker_ts = 'user_info' THEN {json_text('$.userName')} END AS user_name,
         TRY_CAST(j->>'$.cityId' AS INTEGER) AS city_id,
         CASE WHEN broker_ts = 'city_info' THEN {json_text('$.cityName')} END AS city_name,
         TRY_CAST(j->>'$.ts' AS BIGINT) AS ts
  FROM parsed
  WHERE json_type(j) = 'OBJECT'
    AND json_type(j, '$.cityId') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(j->>'$.cityId' AS INTEGER) IS NOT NULL
    AND json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(j->>'$.ts' AS BIGINT) IS NOT NULL
)"""

PARSE_PROFILE_MESSAGES_SQL = _PROFILES + "\nSELECT seq, topic, user_name, city_id, city_name, ts FROM acc"

USER_CITY_ENRICHMENT_SQL = _PROFILES + """,
u AS (SELECT * FROM acc WHERE topic = 'user_info'),
c AS (SELECT * FROM acc WHERE topic = 'city_info'),
m AS (SELECT u.seq, u.user_name, u.city_id, u.ts, c.city_name,
             row_number() OVER (PARTITION BY u.seq ORDER BY c.ts DESC, c.seq DESC) AS rn
      FROM u JOIN c ON c.city_id = u.city_id AND c.ts <= u.ts)
SELECT seq, user_name, city_id, ts, city_name FROM m WHERE rn = 1
"""
