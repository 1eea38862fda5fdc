"""Calendar columns of the business day, as one table enrichment."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def local_midnight_epoch_ms(as_of: str, offset_hours: int) -> int:
    """Epoch milliseconds of the local midnight of ``as_of`` (local wall-clock
    text) in a zone ``offset_hours`` east of UTC."""
    local = _dt.datetime.fromisoformat(as_of).replace(hour=0, minute=0, second=0, microsecond=0)
    return int((local - _dt.timedelta(hours=offset_hours)).replace(tzinfo=_dt.timezone.utc).timestamp() * 1000)


def wall_clock_epoch_ms(text: str) -> int:
    """Epoch milliseconds of a wall-clock time written as if it were UTC."""
    return int(_dt.datetime.fromisoformat(text).replace(tzinfo=_dt.timezone.utc).timestamp() * 1000)


def whole_days_between(a_ms: Column, b_ms: Column) -> Column:
    """Absolute number of whole 24-hour periods between two epoch-ms values."""
    return (F.abs(a_ms - b_ms) / F.lit(DAY_MS)).cast("long")


def add_calendar_columns(df: DataFrame, ts: str, ts_ms: str, as_of: str, offset_hours: int = 8, prefix: str = "") -> DataFrame:
    """Add day bounds, month, next day, whole days to ``as_of`` and the epoch
    milliseconds of ``as_of``'s local midnight for wall-clock column ``ts``
    (``TIMESTAMP_NTZ``, with ``ts_ms`` its epoch-ms form)."""
    # Midnight as a wall-clock value: date_trunc would return a zoned timestamp.
    day_start = F.to_date(F.col(ts)).cast("timestamp_ntz")
    return df.select(
        "*",
        day_start.alias(f"{prefix}day_start"),
        F.timestamp_add("SECOND", F.lit(86_399), day_start).alias(f"{prefix}day_end"),
        F.date_format(F.col(ts), "yyyyMM").alias(f"{prefix}month"),
        F.date_add(F.to_date(F.col(ts)), 1).cast("string").alias(f"{prefix}next_day"),
        whole_days_between(F.col(ts_ms), F.lit(wall_clock_epoch_ms(as_of))).alias(f"{prefix}days_between"),
        F.lit(local_midnight_epoch_ms(as_of, offset_hours)).cast("long").alias(f"{prefix}as_of_day_start_ms"),
    )


_WRITTEN_TIME = (
    r"^(\d{4}-\d\d-\d\d( \d\d:\d\d(:\d\d)?|T\d\d:\d\d:\d\d)|\d{4}/\d\d/\d\d \d\d:\d\d:\d\d|\d{14})\z"
)


def parse_any_format(text: Column) -> Column:
    """A wall-clock time written as ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-dd HH:mm``,
    ``yyyy-MM-ddTHH:mm:ss``, ``yyyy/MM/dd HH:mm:ss`` or ``yyyyMMddHHmmss``, with
    spaces around it or not; null for other texts and impossible dates."""
    digits = F.rpad(F.regexp_replace(text, r"\D", ""), 14, "0")
    usual = F.regexp_replace(digits, r"^(....)(..)(..)(..)(..)(..)$", "$1-$2-$3 $4:$5:$6")
    return F.when(F.trim(text).rlike(_WRITTEN_TIME), usual.try_cast("timestamp_ntz"))
