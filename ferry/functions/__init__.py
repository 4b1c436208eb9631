"""Column expressions shared by the operators. All are built-in Spark expressions (no UDFs)."""

from ferry.functions.text import char_count, is_missing, strip_spaces
from ferry.functions.timestamps import (
    format_datetime,
    iso_to_datetime_text,
    parse_datetime_text,
    parse_iso_millis_z,
    render_date,
    render_iso_millis_z,
)
from ferry.functions.validity import is_valid_date, is_valid_int64, is_valid_iso_timestamp

__all__ = [
    "char_count", "is_missing", "strip_spaces",
    "format_datetime", "iso_to_datetime_text", "parse_datetime_text", "parse_iso_millis_z",
    "render_date", "render_iso_millis_z",
    "is_valid_date", "is_valid_int64", "is_valid_iso_timestamp",
]
