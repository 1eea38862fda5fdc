"""DuckDB expected-result SQL for the sink payloads."""

_LINE = (
    "'Event{user=''' || coalesce(user, 'null') || ''', url=''' || coalesce(url, 'null') || "
    "''', timestamp=' || ts::VARCHAR || '}'"
)

LATEST_TEMPERATURE_UPSERT_SQL = """
SELECT sensor_id AS id, arg_max(temperature, seq) AS temp
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY sensor_id
"""

VIEW_ROWS_APPEND_SQL = "SELECT seq, user, url FROM page_views"

VIEW_TEXT_FILES_SQL = f"SELECT seq, {_LINE} AS line FROM page_views"

VIEW_MESSAGES_OUT_SQL = f"SELECT seq::VARCHAR AS key, {_LINE} AS value FROM page_views"

LAST_URL_PER_USER_SQL = """
SELECT 'clicks' AS hash_name, user AS field, max({'s': seq, 'u': url}).u AS value
FROM page_views WHERE user IS NOT NULL GROUP BY user
"""

VIEW_WIDE_CELLS_SQL = f"""
SELECT DISTINCT coalesce(user, 'null') AS row_key, 'info' AS family, {_LINE} AS qualifier, '1' AS value
FROM page_views
"""

LAYOUT_VIEWS_BY_USER_SQL = "SELECT seq, user, url, action, ts, arrival_ts FROM page_views"

COMPACT_VIEW_FILES_SQL = LAYOUT_VIEWS_BY_USER_SQL

VIEW_SEARCH_DOCUMENTS_SQL = f"""
SELECT seq::VARCHAR AS doc_id, 'my-index' AS index_name, json_object('data', {_LINE})::VARCHAR AS source
FROM page_views
"""
