"""Typed rows from delimited text lines, with malformed lines set aside.

Lines come from any line source: a text file or folder (``spark.read.text``),
a stream (``readStream.text`` or a socket), or a table column. Each parser
returns ``(accepted, rejected)``; the rejected frame keeps ``seq`` and the raw
line for quarantine. Parsing is a handful of built-in string expressions, so
it runs inside the scan stage with no Python.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SIGNED_DIGITS = r"^[+-]?[0-9]+$"
_INT_TEXT = r"^-?[0-9]+$"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file or folder as ``value``, one row per line."""
    return spark.read.text(path)


def read_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same as a stream of files arriving in ``path``."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def _fields(line: Column, sep: str) -> Column:
    # limit -1 keeps trailing empty fields, so "a,b," has three fields.
    return F.split(line, sep, -1)


def _long_or_null(text: Column) -> Column:
    return F.when(text.rlike(_SIGNED_DIGITS), text.try_cast("long"))


def _split(df: DataFrame, ok: Column, accepted_cols: list[Column]) -> tuple[DataFrame, DataFrame]:
    flagged = df.withColumn("__ok", F.coalesce(ok, F.lit(False)))
    return (
        flagged.where("__ok").select(*accepted_cols),
        flagged.where(~F.col("__ok")).select("seq", F.col("line")),
    )


def parse_delimited(
    lines: DataFrame, sep: str, fields: Sequence[tuple[str, str]], trim: bool = False, keep: Sequence[str] = ("seq",)
) -> tuple[DataFrame, DataFrame]:
    """Typed rows from ``line``: exactly ``len(fields)`` fields split on the
    literal ``sep``, each ``(name, kind)`` with kind ``string``, ``long`` (a
    signed 64-bit decimal) or ``int`` (optional minus and digits, 32-bit).
    ``trim`` strips spaces around every field. Returns ``(accepted,
    rejected)``; rejected rows keep ``seq`` and the line."""
    parts = _fields(F.col("line"), re.escape(sep))
    ok = F.size(parts) == len(fields)
    cols = []
    for i, (name, kind) in enumerate(fields):
        text = F.trim(parts.getItem(i)) if trim else parts.getItem(i)
        if kind == "long":
            value = _long_or_null(text)
        elif kind == "int":
            value = F.when(text.rlike(_INT_TEXT), text.try_cast("int"))
        else:
            value = text
        if kind != "string":
            ok = ok & value.isNotNull()
        cols.append(value.alias(name))
    return _split(lines, ok, [*keep, *cols])


def parse_clicks(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``user, url, millis`` lines: exactly three comma-separated fields, each
    trimmed of spaces; the third a signed 64-bit decimal integer."""
    return parse_delimited(lines, ",", [("user", "string"), ("url", "string"), ("ts", "long")], trim=True)


def parse_ticks(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``key seconds`` lines: exactly two fields split on single spaces, with any
    number of spaces behind them; the seconds become milliseconds."""
    parts = _fields(F.rtrim("line"), " ")
    secs = _long_or_null(parts.getItem(1))
    ms = F.try_multiply(secs, F.lit(1000))
    return _split(
        lines,
        (F.size(parts) == 2) & ms.isNotNull(),
        ["seq", parts.getItem(0).alias("key"), ms.alias("ts")],
    )


def _extra(lines: DataFrame) -> list[str]:
    return ["seq", *[c for c in lines.columns if c not in ("seq", "line", "feed")]]


def parse_users(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``name,city_id`` lines; city_id an optional minus and digits fitting 32 bits."""
    return parse_delimited(lines, ",", [("name", "string"), ("city_id", "int")], keep=_extra(lines))


def parse_cities(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``city_id,name`` lines, with the same rules as :func:`parse_users`."""
    return parse_delimited(lines, ",", [("city_id", "int"), ("city_name", "string")], keep=_extra(lines))


def words(lines: DataFrame) -> DataFrame:
    """One row per token of each line, split on the space character only;
    empty tokens are dropped. ``pos`` is the 1-based place among the line's
    tokens."""
    tokens = F.filter(_fields(F.col("line"), " "), lambda t: t != F.lit(""))
    return lines.select("seq", F.posexplode(tokens).alias("pos", "word")).select(
        "seq", (F.col("pos") + 1).cast("int").alias("pos"), "word"
    )
