"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.btrim(col(c), F.lit(" "))


def is_missing(c: str | Column) -> Column:
    """True when the value is NULL or empty text; a number or time is missing only when NULL."""
    c = col(c)
    return c.isNull() | (c.cast("string") == F.lit(""))


def char_count(c: str | Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(col(c))
