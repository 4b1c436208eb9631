"""Strict ISO timestamp parsing and the text forms of the file layers and the target.

The raw and standardized layers carry timestamps as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` text in
UTC; the target database takes ``yyyy-MM-dd HH:mm:ss``. Parsing is strict: anything not
exactly in the layer form, or naming an impossible date or time, becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ferry.functions.text import col

# The layer's timestamp text: four-digit year, three fraction digits, literal Z.
ISO_MILLIS_Z_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
# Spark pattern that renders an instant in the layer form (UTC session).
ISO_MILLIS_Z_RENDER = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
# The target database's datetime text.
DATETIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
DATETIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_PATTERN = "yyyy-MM-dd"


def parse_iso_millis_z(c: str | Column) -> Column:
    """Timestamp of ``yyyy-MM-ddTHH:mm:ss.SSSZ`` text read as UTC; any other text gives NULL.

    Once the shape is checked, Spark's own text-to-timestamp cast reads the value (the
    trailing Z as UTC, so the session time zone plays no part) and yields NULL for an
    impossible date or time such as February 30 or hour 24.
    """
    c = col(c)
    return F.when(c.rlike(ISO_MILLIS_Z_SHAPE), c.try_cast("timestamp"))


def iso_to_datetime_text(c: str | Column) -> Column:
    """Rewrite valid layer text as ``yyyy-MM-dd HH:mm:ss`` of the same UTC instant, fraction dropped.

    A validated value already spells the UTC wall clock, so the rewrite is a cut of the
    text and needs no time-zone arithmetic; invalid text gives NULL.
    """
    c = col(c)
    return F.when(parse_iso_millis_z(c).isNotNull(),
                  F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 8)))


def parse_datetime_text(c: str | Column) -> Column:
    """Timestamp (UTC) of ``yyyy-MM-dd HH:mm:ss`` text; other text gives NULL."""
    c = col(c)
    return F.when(c.rlike(DATETIME_SHAPE), F.concat(c, F.lit("Z")).try_cast("timestamp"))


def format_datetime(ts: str | Column) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss`` in the session time zone (UTC), fraction dropped."""
    return F.date_format(col(ts), DATETIME_PATTERN)


def render_iso_millis_z(ts: str | Column) -> Column:
    """Render a timestamp in the layer form; the fraction is cut, not rounded, to milliseconds."""
    return F.date_format(col(ts), ISO_MILLIS_Z_RENDER)


def render_date(d: str | Column) -> Column:
    return F.date_format(col(d), DATE_PATTERN)


def parse_timestamp(c: str | Column, pattern: str) -> Column:
    """Timestamp of text in a Spark datetime ``pattern`` (session time zone); unparseable text gives NULL."""
    return F.try_to_timestamp(col(c), F.lit(pattern))


def format_timestamp(ts: str | Column, pattern: str) -> Column:
    """Render a timestamp with a Spark datetime ``pattern`` in the session time zone."""
    return F.date_format(col(ts), pattern)
