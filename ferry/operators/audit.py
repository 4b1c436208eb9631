"""Audit columns and keyed changes: defaults for omitted columns, updates, appends and merges.

A target table keeps ``created_at`` (set once) and ``last_modified`` (refreshed only when a
row's values really change). The merge operators are joins on the key with null-safe
comparisons; no operator rewrites rows it does not touch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CURRENT_TIMESTAMP = "CURRENT_TIMESTAMP"


def utc(text: str) -> dt.datetime:
    """An ISO instant such as ``2025-01-02T00:00:00Z`` as an aware UTC datetime."""
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc)


def instant(value: dt.datetime) -> Column:
    """A timestamp literal for an aware datetime (independent of the session time zone).

    A plain literal, so comparisons with it are pushed into parquet and JDBC scans.
    """
    if value.tzinfo is None:
        raise ValueError("instants must carry a time zone")
    return F.lit(value.astimezone(dt.timezone.utc))


def fill_defaults(df: DataFrame, declared: Sequence[tuple[str, str, str | None]], now: dt.datetime) -> DataFrame:
    """Add the declared columns the rows lack, in declared order.

    ``declared`` lists ``(name, spark_type, default)``. A missing column whose default is
    ``CURRENT_TIMESTAMP`` takes ``now``; other missing columns are NULL of their type.
    Columns present keep their values, NULLs included: a default fills only absence.
    """
    present = {c.lower(): c for c in df.columns}
    out = []
    for name, dtype, default in declared:
        if name.lower() in present:
            out.append(F.col(f"`{present[name.lower()]}`").alias(name))
        elif default == CURRENT_TIMESTAMP:
            out.append(instant(now).cast(dtype).alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*out)


def values_differ(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair differs, NULL equal to NULL."""
    cond = F.lit(False)
    for a, b in zip(left, right):
        cond = cond | ~a.eqNullSafe(b)
    return cond


def latest_change_per_key(changes: DataFrame, key: str, order_by: Sequence[Column]) -> DataFrame:
    """One change per key: the first under ``order_by`` (a partial limit runs before the shuffle)."""
    w = Window.partitionBy(key).orderBy(*order_by)
    return changes.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def effective_changes(current: DataFrame, changes: DataFrame, key: str, columns: Sequence[str],
                      insert_new: bool = False) -> DataFrame:
    """The changes that ``apply_changes`` would not ignore: with other values, or with ``insert_new`` a new key."""
    cur = current.select(F.col(key).alias("__key"), *[F.col(f"`{c}`").alias(f"__{c}") for c in columns])
    joined = changes.join(cur, F.col(key) == F.col("__key"), "left" if insert_new else "inner")
    differs = values_differ([F.col(f"`{c}`") for c in columns], [F.col(f"`__{c}`") for c in columns])
    return joined.filter(F.col("__key").isNull() | differs).select(*[F.col(f"`{c}`") for c in changes.columns])


def apply_changes(current: DataFrame, changes: DataFrame, key: str, columns: Sequence[str],
                  now: dt.datetime, insert_new: bool = False,
                  created_at: Column | None = None) -> DataFrame:
    """Merge one change row per key into ``current``.

    For a key in both, the listed columns take the change's values; ``last_modified``
    becomes ``now`` only if one of them differs (NULL equals NULL), and ``created_at`` is
    kept. Keys only in ``current`` stay unchanged. With ``insert_new`` keys only in
    ``changes`` are inserted with ``created_at`` (an expression over the change row, NULL
    by default) and ``last_modified = now``; otherwise they are ignored.

    ``changes`` must be unique by key. The join is a full outer join on the key, so both
    sides shuffle once on it; adaptive execution splits a skewed key's partitions.
    """
    cur = current.alias("cur")
    chg = changes.select(key, *columns, *([created_at.alias("__created")] if created_at is not None else [])).alias("chg")
    joined = cur.join(chg, F.col(f"cur.{key}") == F.col(f"chg.{key}"), "full_outer" if insert_new else "left_outer")
    in_cur = F.col(f"cur.{key}").isNotNull()
    in_chg = F.col(f"chg.{key}").isNotNull()
    changed = values_differ([F.col(f"cur.`{c}`") for c in columns], [F.col(f"chg.`{c}`") for c in columns])
    now_col = instant(now)
    out = [F.coalesce(F.col(f"cur.{key}"), F.col(f"chg.{key}")).alias(key)]
    for c in current.columns:
        if c == key:
            continue
        if c in columns:
            expr = F.when(in_chg, F.col(f"chg.`{c}`")).otherwise(F.col(f"cur.`{c}`"))
        elif c == "last_modified":
            expr = (F.when(in_cur & in_chg & changed, now_col)
                    .when(~in_cur, now_col)
                    .otherwise(F.col("cur.last_modified")))
        elif c == "created_at" and created_at is not None:
            expr = F.when(in_cur, F.col("cur.created_at")).otherwise(F.col("chg.__created"))
        else:
            expr = F.col(f"cur.`{c}`")
        out.append(expr.cast(current.schema[c].dataType).alias(c))
    return joined.select(*out)


def append_missing(current: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """``current`` plus the candidates whose key it lacks (exact match); existing rows untouched."""
    new = candidates.join(current.select(key), key, "left_anti")
    return current.unionByName(new.select(*current.columns))
