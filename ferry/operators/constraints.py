"""Table constraints checked on DataFrames: NOT NULL, UNIQUE, PRIMARY KEY, VARCHAR(n), declared types.

Parquet tables do not enforce constraints, so the checks run as aggregations before a
write. Each returns violations, never raises; the load decides what blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.functions.text import char_count
from ferry.functions.validity import VALIDATORS


def _unpivot_counts(df: DataFrame, exprs: dict[str, F.Column], name_col: str, value_col: str) -> DataFrame:
    """One global aggregate of named counts, turned into (name, count) rows."""
    agg = df.agg(*[e.cast("bigint").alias(f"c{i}") for i, e in enumerate(exprs.values())])
    pairs = ", ".join(f"'{n}', c{i}" for i, n in enumerate(exprs))
    return agg.select(F.expr(f"stack({len(exprs)}, {pairs}) AS ({name_col}, {value_col})"))


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, n_violations): rows where each mandatory column is NULL. Empty text passes."""
    return _unpivot_counts(df, {c: F.count(F.when(F.col(f"`{c}`").isNull(), 1)) for c in columns},
                           "column_name", "n_violations")


def repeated_keys(df: DataFrame, keys: Sequence[str], primary: bool) -> DataFrame:
    """Key values held by more than one row, with ``n_rows``.

    UNIQUE semantics ignore NULL keys (any number may exist); PRIMARY KEY semantics report
    the NULL key as a violation even once. Comparison is exact. Aggregated with a map-side
    partial count, so a key repeated very often costs no more than any other.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(f"`{k}`").isNull()
    if primary:
        return counts.filter(any_null | (F.col("n_rows") > 1))
    return counts.filter(~any_null & (F.col("n_rows") > 1))


def count_too_long(df: DataFrame, limits: Sequence[tuple[str, int]]) -> DataFrame:
    """(column_name, max_length, n_violations): non-NULL values longer than VARCHAR(n), in code points."""
    counts = _unpivot_counts(df, {c: F.count(F.when(char_count(F.col(f"`{c}`")) > n, 1)) for c, n in limits},
                             "column_name", "n_violations")
    sizes = df.sparkSession.createDataFrame(list(limits), "column_name string, max_length int")
    return counts.join(F.broadcast(sizes), "column_name").select("column_name", "max_length", "n_violations")


def count_invalid_types(df: DataFrame, declared: Sequence[tuple[str, str]]) -> DataFrame:
    """(column_name, declared_type, n_invalid): non-NULL text not valid for INT, DATE or TIMESTAMP."""
    exprs = {c: F.count(F.when(F.col(f"`{c}`").isNotNull() & ~VALIDATORS[t](F.col(f"`{c}`")), 1))
             for c, t in declared}
    counts = _unpivot_counts(df, exprs, "column_name", "n_invalid")
    types = df.sparkSession.createDataFrame(list(declared), "column_name string, declared_type string")
    return counts.join(F.broadcast(types), "column_name").select("column_name", "declared_type", "n_invalid")
