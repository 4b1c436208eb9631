"""The incremental extract run log: what each successful run delivers, and which windows
still need a successful run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.session import use_utc
from ferry.sources.tables import read_table

SUCCEEDED = "SUCCEEDED"


def open_windows(runs: DataFrame) -> DataFrame:
    """Windows with no SUCCEEDED run: attempts and the status of the latest-started run."""
    latest = F.max_by("status", F.struct("started_at", "run_id"))
    per_window = runs.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        latest.alias("last_status"),
        F.max(F.col("status") == SUCCEEDED).alias("done"))
    return per_window.filter(~F.col("done")).drop("done")


def restart_failed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract windows still without a successful run, with attempts and last status."""
    use_utc(spark)
    return open_windows(read_table(spark, tables_dir, "extract_runs"))


def delivered_rows(runs: DataFrame, source: DataFrame, column: str = "last_modified") -> DataFrame:
    """``run_id`` and the source row for every SUCCEEDED run and source row with start < t <= end.

    The interval join is an equi-join on calendar day: each run lists the days its window
    touches, each row its own day, and the exact bounds are applied after the join, so no
    row is compared with runs of other days.
    """
    ok = runs.filter(F.col("status") == SUCCEEDED).select("run_id", "window_start", "window_end")
    days = ok.withColumn("day", F.explode(F.sequence(F.to_date("window_start"), F.to_date("window_end"))))
    rows = source.filter(F.col(column).isNotNull()).withColumn("day", F.to_date(column))
    hit = rows.join(days, "day").filter((F.col(column) > F.col("window_start")) & (F.col(column) <= F.col("window_end")))
    return hit.select("run_id", *source.columns)


def deliveries(runs: DataFrame, source: DataFrame, column: str = "last_modified") -> DataFrame:
    """(run_id, id, last_modified) of the rows that each successful run delivers."""
    return delivered_rows(runs, source, column).select("run_id", "id", F.col(column).alias("last_modified"))


def incremental_extract_by_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source rows each successful extract run delivers."""
    use_utc(spark)
    return deliveries(read_table(spark, tables_dir, "extract_runs"), read_table(spark, tables_dir, "user_source"))
