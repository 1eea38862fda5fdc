"""Text renderings of records, as written to files, topics and search indexes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_line(user: Column, url: Column, ts: Column) -> Column:
    """``Event{user='U', url='R', timestamp=T}``; a null value is written ``null``."""
    return F.format_string(
        "Event{user='%s', url='%s', timestamp=%s}",
        F.coalesce(user, F.lit("null")),
        F.coalesce(url, F.lit("null")),
        F.coalesce(ts.cast("string"), F.lit("null")),
    )


def null_tokens(col: Column, tokens: tuple[str, ...] = ("", "null")) -> Column:
    """Null when the text is one of ``tokens`` (exact match), else the text."""
    return F.when(~col.isin(*tokens), col)


def render_records(template: str, *cols: Column) -> Column:
    """Text of each record from a ``format_string`` template; a null value is
    written ``null``, as a record's text form shows it."""
    return F.format_string(template, *[F.coalesce(c.cast("string"), F.lit("null")) for c in cols])


def clean_nulls(df, defaults: dict[str, str], token_cols: tuple[str, ...] = (), tokens: tuple[str, ...] = ("", "null")):
    """Null values of the ``defaults`` columns replaced by their default text;
    exact ``tokens`` in ``token_cols`` turned into real nulls."""
    out = df
    for name, value in defaults.items():
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
    for name in token_cols:
        out = out.withColumn(name, null_tokens(F.col(name), tokens))
    return out
