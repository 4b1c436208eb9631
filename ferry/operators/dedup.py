"""Exact and keyed deduplication.

Keyed dedup keeps one row per key chosen by a total order, so the survivor never depends
on partitioning. It is planned as ``row_number() = 1`` over the key, which Spark executes
with a partial group limit before the shuffle: every map task forwards at most one row per
key, so a key holding a large share of all rows cannot overload the reducer that owns it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column (NULL equals NULL). Partial aggregation runs map-side."""
    return df.dropDuplicates()


def tie_break(df: DataFrame, exclude: Sequence[str]) -> list[Column]:
    """Every column not excluded, ascending with NULLs last, in column order."""
    skip = set(exclude)
    return [F.col(f"`{c}`").asc_nulls_last() for c in df.columns if c not in skip]


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                 ties: Sequence[Column] | None = None) -> DataFrame:
    """Keep the first row per key under ``order_by`` then ``ties``.

    ``ties`` defaults to every non-key column ascending with NULLs last, which makes the
    order total over distinct rows. NULL keys form one group.
    """
    ties = list(ties) if ties is not None else tie_break(df, keys)
    w = Window.partitionBy(*keys).orderBy(*order_by, *ties)
    rn = "__ferry_rn"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)
