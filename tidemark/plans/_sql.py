"""Shared pieces of the DuckDB expected-result SQL used to check the change-log jobs.

Each piece is text; the per-query constants beside the jobs assemble them.
"""

# Parses every distinct message of a log into JSON when it is valid JSON.
PARSED = """
parsed AS (
  SELECT seq, value, broker_ts,
         CASE WHEN value IS NOT NULL AND try(json_valid(value)) THEN value::JSON END AS j
  FROM (SELECT DISTINCT seq, value, broker_ts FROM {log})
)"""


def json_int(path: str) -> str:
    """A JSON integer at ``path`` as BIGINT, else NULL."""
    return (
        f"CASE WHEN json_type(j, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(j->>'{path}' AS BIGINT) END"
    )


def json_text(path: str) -> str:
    """A JSON string at ``path``, else NULL."""
    return f"CASE WHEN json_type(j, '{path}') = 'VARCHAR' THEN j->>'{path}' END"


def is_object(path: str = "$") -> str:
    return f"coalesce(json_type(j, '{path}') = 'OBJECT', false)"


def is_null_or_absent(path: str) -> str:
    return f"coalesce(json_type(j, '{path}'), 'NULL') = 'NULL'"
