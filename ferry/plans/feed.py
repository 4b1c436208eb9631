"""The target's changes day by day, for systems that follow it."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.operators.columns import drop_columns, map_schema
from ferry.plans.migrate import prepare_for_load
from ferry.session import run_folder, use_utc
from ferry.sources.columnar import read_partitioned, write_partitioned
from ferry.sources.tables import read_table
from ferry.spec import LOAD_COLUMNS, STANDARD_COLUMNS, USERS
from ferry.streaming.jobs import preference


def daily_changes(raw: DataFrame) -> DataFrame:
    """(load_day, id, op, values): what a load at the end of each landing day inserts or updates.

    The rows of a user and day are reduced to the one that the load would keep, before the shuffle. A user then has one
    row a day at most, and the load's result on a day is the best of all rows up to it.
    """
    values = [c for c in LOAD_COLUMNS if c != "id"]
    place = {c: i for i, c in enumerate(c for c in STANDARD_COLUMNS if c != "id")}
    mapped = map_schema(raw.withColumn("load_day", F.to_date("landed_at")), [*USERS.mappings, ("load_day", "date", "load_day", "date")])
    prepared = prepare_for_load(drop_columns(mapped, USERS.dropped))
    daily = prepared.groupBy("id", "load_day").agg(F.min(preference()).alias("best"))
    days = Window.partitionBy("id").orderBy("load_day")
    held = daily.withColumn("best", F.min("best").over(days))
    held = held.select("id", "load_day", *[F.col(f"best.v{place[c]}").alias(c) for c in values])
    before = held.withColumns({"first": F.row_number().over(days) == 1, **{f"old_{c}": F.lag(c).over(days) for c in values}})
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in values])
    changed = before.filter(F.col("first") | ~same)
    return changed.select("load_day", "id", F.when(F.col("first"), "insert").otherwise("update").alias("op"), *values)


def daily_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's inserts and updates of the target, written with a folder for each day and read back."""
    use_utc(spark)
    folder = run_folder(spark, "change-feed")
    changes = daily_changes(read_table(spark, tables_dir, "user_raw"))
    write_partitioned(changes, folder, ["load_day"])
    return read_partitioned(spark, folder).select(changes.columns)
