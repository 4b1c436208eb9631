"""Reloading a target without losing the edits that were made in it since its last load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.timestamps import format_datetime, parse_datetime_text
from ferry.operators.audit import instant
from ferry.session import run_folder
from ferry.sources import catalog
from ferry.spec import LOAD_COLUMNS

VALUES = [c for c in LOAD_COLUMNS if c != "id"]


def as_text(rows: DataFrame) -> DataFrame:
    """The loaded columns of stored rows, with ``created_at`` as the load sends it."""
    return rows.withColumn("created_at", format_datetime(F.date_trunc("second", "created_at"))).select(*LOAD_COLUMNS)


def merge_edits(source: DataFrame, target: DataFrame, base: DataFrame) -> DataFrame:
    """Source and target rows merged column by column, with the ``conflicts``.

    ``base`` is what the last load wrote. A column that only one side has changed since takes that side's value. Where both
    changed it to different values, the source wins and ``conflicts`` names the column. A row that the base has and one side
    lacks was deleted there and goes. Without a base row every column counts as changed. Each table is unique by ``id``.
    """
    sides = [rows.select("id", F.struct(*VALUES).alias(name)) for name, rows in (("s", source), ("t", target), ("b", base))]
    rows = sides[0].join(sides[1], "id", "full").join(sides[2], "id", "left")
    rows = rows.filter("b IS NULL OR (s IS NOT NULL AND t IS NOT NULL)")
    merged, conflicts = [], []
    for c in VALUES:
        s, t, b = (F.col(f"{side}.{c}") for side in "stb")
        known = F.col("b").isNotNull()
        both = F.col("s").isNotNull() & F.col("t").isNotNull()
        edited = F.col("s").isNull() | (both & known & s.eqNullSafe(b))
        merged.append(F.when(edited, t).otherwise(s).alias(c))
        conflicts.append(F.when(both & ~s.eqNullSafe(t) & ~(known & (s.eqNullSafe(b) | t.eqNullSafe(b))), F.lit(c)))
    return rows.select("id", *merged, F.array_compact(F.array(*conflicts)).alias("conflicts"))


def reload_keeping_edits(spark: SparkSession, source: DataFrame, table: str, loads: str, now: dt.datetime) -> DataFrame:
    """Replace the rows of ``table`` with the source's, merged with its own edits; returns them with the conflicts.

    The folder ``loads`` holds the source side of every earlier load, told apart by ``loaded_at``. This one's is added
    once the table has its new rows, so that edits kept now are still known as edits in the next run.
    """
    past = spark.read.parquet(loads)
    last = past.join(F.broadcast(past.agg(F.max("loaded_at").alias("loaded_at"))), "loaded_at", "left_semi").dropDuplicates(["id"])
    folder = run_folder(spark, "kept-edits")
    source.select(*LOAD_COLUMNS).write.parquet(f"{folder}/source")
    source = spark.read.parquet(f"{folder}/source")
    merge_edits(source, as_text(catalog.table_rows(spark, table)), as_text(last)).write.parquet(f"{folder}/merged")
    merged = spark.read.parquet(f"{folder}/merged")
    created = parse_datetime_text("created_at").alias("created_at")
    stamped = merged.select("id", *[c for c in VALUES if c != "created_at"], created, instant(now).alias("last_modified"))
    catalog.replace_rows(stamped, table)
    own = source.withColumn("created_at", created).withColumn("loaded_at", instant(now))
    own.select(*[F.col(f.name).cast(f.dataType) for f in past.schema.fields]).write.mode("append").parquet(loads)
    return merged
