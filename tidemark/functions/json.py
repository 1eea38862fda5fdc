"""Strict reading of JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def enclosed(text: Column, last: str) -> Column:
    """``text`` as the first of two elements of a JSON array that ends with
    ``last``. The array parses with just two elements only if ``text`` is one
    whole JSON value; by itself, text after the value would be ignored."""
    return F.concat(F.lit("["), text, F.lit(f",{last}]"))


def parse_objects(text: Column, fields: str) -> Column:
    """An array for :func:`whole_object`, to be parsed once and then read."""
    return F.from_json(enclosed(text, "{}"), f"array<struct<{fields}>>")


def whole_object(parsed: Column) -> Column:
    """The object with ``fields`` that the text is; null if it is anything else."""
    return F.when(F.size(parsed) == 2, parsed[0])
