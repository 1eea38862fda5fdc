"""DuckDB expected-result SQL for the hierarchy jobs."""

BUILD_HIERARCHY_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT name, parent FROM node_edges WHERE name IS NOT NULL),
h(path, node, root, depth) AS (
  SELECT [name], name, name, 0 FROM (SELECT DISTINCT name FROM e WHERE parent IS NULL)
  UNION ALL
  SELECT list_append(h.path, e.name), e.name, h.root, h.depth + 1
  FROM h JOIN e ON e.parent = h.node WHERE h.depth < 64
)
SELECT DISTINCT path, node, root, depth::INTEGER AS depth FROM h
"""

API_DOC_REJECTS_SQL = """
SELECT doc_id, body FROM api_docs
WHERE NOT coalesce(try(json_valid(body)) AND json_type(CASE WHEN try(json_valid(body)) THEN body END::JSON) = 'OBJECT', false)
"""
