"""Whether text is a valid value of a declared source type (INT, DATE, TIMESTAMP)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ferry.functions.text import col
from ferry.functions.timestamps import parse_iso_millis_z

INT_SHAPE = r"^[ \t]*[+-]?[0-9]+[ \t]*\z"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_valid_int64(c: str | Column) -> Column:
    """Optional sign and digits fitting 64 bits, surrounding spaces or tabs allowed. NULL stays NULL."""
    c = col(c)
    digits = F.btrim(c, F.lit(" \t"))
    return F.when(c.isNotNull(), c.rlike(INT_SHAPE) & digits.try_cast("bigint").isNotNull())


def is_valid_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` naming a real calendar date. NULL stays NULL."""
    c = col(c)
    return F.when(c.isNotNull(), c.rlike(DATE_SHAPE) & c.try_cast("date").isNotNull())


def is_valid_iso_timestamp(c: str | Column) -> Column:
    """Exactly ``yyyy-MM-ddTHH:mm:ss.SSSZ`` naming a real date and time. NULL stays NULL."""
    c = col(c)
    return F.when(c.isNotNull(), parse_iso_millis_z(c).isNotNull())


VALIDATORS = {"INT": is_valid_int64, "DATE": is_valid_date, "TIMESTAMP": is_valid_iso_timestamp}
