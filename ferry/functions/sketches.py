"""Approximate distinct counts with mergeable HLL sketches.

Spark's DataSketches HLL aggregate keeps a compact sketch per group and merges sketches
across tasks, so a distinct count costs one pass and no shuffle of the values. Values are
prefixed before hashing because the sketch skips empty strings, which are values here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ferry.functions.text import col


def approx_distinct(c: str | Column, lg_k: int = 14) -> Column:
    """Estimated number of distinct non-NULL values; relative standard error about 1.04/sqrt(2**lg_k)."""
    value = F.concat(F.lit("v"), col(c).cast("string"))
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("double")
