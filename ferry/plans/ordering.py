"""Position and predecessor of rows within a key, without putting a whole key in one task.

A window partitioned by the key sends every row of a key to one task; when one key holds
a large share of the rows that task does most of the work. Here each key is cut into slices by a
value of the row; positions and predecessors are computed inside each slice, and its offset and
the last row of the slice before it come from a small summary (one row per key and slice).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_within_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column], carry: Sequence[str],
                        slice_by: Column | None = None) -> DataFrame:
    """Add ``seq`` (1-based position within ``key`` under ``order``) and ``prev_<c>`` for ``carry``.

    ``prev_<c>`` is the value of column ``c`` on the preceding row of the same key (NULL on
    the first row); ``has_prev`` tells a NULL predecessor value from no predecessor.
    ``order`` must be total within a key for the result to be repeatable. ``slice_by`` is computed from
    the row and never falls along ``order``, such as the day of the time that comes first in it. Leave it
    out only where no key can hold many rows, such as a user and a day: one shuffle then does.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if slice_by is None:
        whole = Window.partitionBy(*keys).orderBy(*order)
        before = {f"prev_{c}": F.lag(F.col(f"`{c}`")).over(whole) for c in carry}
        return df.withColumns({"seq": F.row_number().over(whole), **before}).withColumn("has_prev", F.col("seq") > 1)
    sliced_rows = df.withColumn("_slice", slice_by)
    local = Window.partitionBy("_slice", *keys).orderBy(*order)
    sliced = sliced_rows.withColumn("_lseq", F.row_number().over(local))
    for c in carry:
        sliced = sliced.withColumn(f"_lprev_{c}", F.lag(F.col(f"`{c}`")).over(local))
    last = F.max_by(F.struct(*[F.col(f"`{c}`").alias(c) for c in carry]), F.col("_lseq"))
    summary = sliced.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_n"), last.alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_slice")
    summary = (summary
               .withColumn("_offset", F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                                                 F.lit(0)))
               .withColumn("_before", F.lag("_last").over(across))
               .drop("_n", "_last"))
    names = {c: f"_of_{c}" for c in (*keys, "_slice")}
    summary = summary.select(*[F.col(c).alias(name) for c, name in names.items()], "_offset", "_before")
    same_slice = reduce(and_, [F.col(c).eqNullSafe(F.col(name)) for c, name in names.items()])
    joined = sliced.join(summary, same_slice).drop(*names.values())
    first_in_slice = F.col("_lseq") == 1
    out = joined.withColumn("seq", (F.col("_offset") + F.col("_lseq")).cast("int"))
    out = out.withColumn("has_prev", ~first_in_slice | F.col("_before").isNotNull())
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.when(first_in_slice, F.col(f"_before.{c}"))
                             .otherwise(F.col(f"_lprev_{c}")))
    return out.drop("_slice", "_lseq", "_offset", "_before", *[f"_lprev_{c}" for c in carry])
