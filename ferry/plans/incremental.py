"""Incremental runs with a stored watermark.

An incremental job extracts the source rows modified in ``(since, until]`` and merges them
into the target. ``since`` is kept in a small append-only state table in the shared folder;
it advances to ``until`` only after the run's output is written, so a failed run is simply
run again from the same ``since``. Merges are idempotent: rerunning a window changes nothing.
An increment is never passed to a full reload, which would remove every row outside it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators.audit import instant
from ferry.plans import jobs
from ferry.plans.migrate import migrate, render_as_text
from ferry.plans.runs import delivered_rows
from ferry.plans.steps import WINDOW_SINCE, WINDOW_UNTIL, extract_window
from ferry.plans.target import merge_into_table
from ferry.session import run_folder, use_utc
from ferry.sources import fs
from ferry.sources.tables import read_table

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


class Watermark:
    """The stored ``since`` of one incremental job: an append-only table of advanced bounds."""

    def __init__(self, spark: SparkSession, path: str, initial: dt.datetime = EPOCH):
        self.spark, self.path, self.initial = spark, path, initial

    def since(self) -> dt.datetime:
        if not fs.exists(self.spark, self.path):
            return self.initial
        row = self.spark.read.parquet(self.path).agg(F.max("until").alias("u")).collect()[0]
        return row["u"].replace(tzinfo=dt.timezone.utc) if row["u"] is not None else self.initial

    def advance(self, until: dt.datetime) -> None:
        """Record ``until`` as the new ``since``; call only after the run's output is written."""
        self.spark.range(1).select(instant(until).alias("until")).write.mode("append").parquet(self.path)


def extract_increment(spark: SparkSession, source: DataFrame, raw_folder: str, watermark: Watermark,
                      until: dt.datetime) -> str:
    """Deliver the rows modified since the watermark as one raw file, then advance the watermark."""
    since = watermark.since()
    rows = extract_window(source, since, until)
    stamp = until.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    path = jobs.extract(rows, raw_folder, f"users_{stamp}.csv")
    watermark.advance(until)
    return path


def store_increment(source: DataFrame, folder: str, watermark: Watermark, until: dt.datetime) -> DataFrame:
    """Store the rows modified since the watermark with their types, then advance it; returns the stored rows.

    Each attempt has a folder of its own below ``folder``, so a run that failed is repeated from the same
    start and touches nothing that was there before.
    """
    path = f"{folder}/{until.astimezone(dt.timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex}"
    extract_window(source, watermark.since(), until).write.parquet(path)
    watermark.advance(until)
    return source.sparkSession.read.parquet(path)


def merge_increment(spark: SparkSession, source: DataFrame, table: str, watermark: Watermark,
                    until: dt.datetime, now: dt.datetime) -> None:
    """Merge the cleaned rows modified since the watermark into ``table``, then advance the watermark.

    The merged rows are written beside the old ones before they take their place, so the run can be repeated after
    a failure. Slices of the table without a change are not written again.
    """
    changed = extract_window(source, watermark.since(), until)
    merge_into_table(spark, table, migrate(render_as_text(changed)), now)
    watermark.advance(until)


def deliver_runs(runs: DataFrame, source: DataFrame, raw_folder: str) -> DataFrame:
    """Write one raw delivery per successful run (``run_id=<n>`` folders) and return the delivered rows.

    A delivery holds all source columns. Deliveries of other runs in the folder stay; one of the
    same run is replaced.
    """
    delivered = delivered_rows(runs, source)
    writer = delivered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("run_id").parquet(raw_folder)
    return source.sparkSession.read.schema(delivered.schema).parquet(raw_folder)


def incremental_extract_window(spark: SparkSession, tables_dir: str, since: dt.datetime = WINDOW_SINCE,
                               until: dt.datetime = WINDOW_UNTIL) -> DataFrame:
    """The stored increment of source rows modified in (since, until], all columns and types unchanged."""
    use_utc(spark)
    root = run_folder(spark, "increment")
    watermark = Watermark(spark, f"{root}/watermark", since)
    return store_increment(read_table(spark, tables_dir, "user_source"), f"{root}/source", watermark, until)


def incremental_extract_by_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one delivery per successful extract run; the source rows that each of them holds."""
    use_utc(spark)
    runs, source = (read_table(spark, tables_dir, name) for name in ("extract_runs", "user_source"))
    return deliver_runs(runs, source, f"{run_folder(spark, 'runs')}/raw").select("run_id", "id", "last_modified")
