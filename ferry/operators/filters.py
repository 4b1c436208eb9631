"""Required-field filtering and quarantine of the rows it removes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.functions.text import is_missing


def required_present(columns: Sequence[str]) -> Column:
    """True when every listed column is neither NULL nor empty text."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~is_missing(c)
    return cond


def filter_required(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows whose listed columns are all present (NULL and empty text are missing)."""
    return df.filter(required_present(columns))


def missing_reason(columns: Sequence[str], prefix: str = "missing_") -> Column:
    """Name of the first listed column that is missing, as ``missing_<column>``; NULL if none."""
    expr = F.lit(None).cast("string")
    for c in reversed(columns):
        expr = F.when(is_missing(c), F.lit(prefix + c)).otherwise(expr)
    return expr


def split_required(df: DataFrame, columns: Sequence[str],
                   reason_column: str = "reason") -> tuple[DataFrame, DataFrame]:
    """Return (kept, quarantined): quarantined rows carry the reason they fail the filter.

    Both come from one expression over the same input, so together they are exactly the
    input rows; callers that write both should cache or checkpoint the input first.
    """
    reason = missing_reason(columns)
    kept = df.filter(reason.isNull())
    quarantined = df.withColumn(reason_column, reason).filter(F.col(reason_column).isNotNull())
    return kept, quarantined
