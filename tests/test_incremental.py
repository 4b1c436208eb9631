"""Incremental runs: the watermark advances only after a write; reruns change nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ferry.plans import incremental, steps, target
from ferry.plans import runs as run_log
from ferry.session import run_folder
from tests.conftest import tables_dir

UTC = dt.timezone.utc
NOW = dt.datetime(2025, 1, 2, tzinfo=UTC)
JUNE = dt.datetime(2024, 6, 1, tzinfo=UTC)
JULY = dt.datetime(2024, 7, 1, tzinfo=UTC)


def test_watermark_starts_at_initial_and_advances(spark):
    mark = incremental.Watermark(spark, run_folder(spark, "wm"), JUNE)
    assert mark.since() == JUNE
    mark.advance(JULY)
    assert mark.since() == JULY


def test_failed_merge_keeps_the_watermark(spark):
    folder = tables_dir("sf0.001")
    root = run_folder(spark, "inc_fail")
    mark = incremental.Watermark(spark, f"{root}/watermark", JUNE)
    source = spark.read.parquet(f"{folder}/user_source.parquet")
    with pytest.raises(Exception):
        incremental.merge_increment(spark, source, "no_such_db.no_such_table", mark, JULY, NOW)
    assert mark.since() == JUNE


def test_extract_increment_delivers_the_window_once(spark):
    folder = tables_dir("sf0.01")
    root = run_folder(spark, "inc_extract")
    source = spark.read.parquet(f"{folder}/user_source.parquet")
    mark = incremental.Watermark(spark, f"{root}/watermark", JUNE)
    path = incremental.extract_increment(spark, source, f"{root}/raw", mark, JULY)
    from ferry.sources.delimited import csv_scan
    from ferry.spec import RAW_FILE_COLUMNS
    delivered = csv_scan(spark, path, columns=RAW_FILE_COLUMNS).count()
    assert delivered == source.filter((F.col("last_modified") > F.lit(JUNE)) & (F.col("last_modified") <= F.lit(JULY))).count()
    assert mark.since() == JULY


def test_deliver_runs_writes_one_folder_per_successful_run(spark):
    folder = tables_dir("sf0.001")
    runs = spark.read.parquet(f"{folder}/extract_runs.parquet")
    source = spark.read.parquet(f"{folder}/user_source.parquet")
    out = incremental.deliver_runs(runs, source, run_folder(spark, "runs"))
    assert out.count() == runs.join(source.select("last_modified"), (source.last_modified > runs.window_start) &
                                    (source.last_modified <= runs.window_end)).filter(F.col("status") == "SUCCEEDED").count()


def test_stored_increments_keep_types_and_failed_ones_are_repeated(spark):
    source = spark.read.parquet(f"{tables_dir('sf0.001')}/user_source.parquet")
    root = run_folder(spark, "stored")
    mark = incremental.Watermark(spark, f"{root}/watermark", JUNE)
    with pytest.raises(Exception):
        incremental.store_increment(source.withColumn("city", F.raise_error(F.lit("lost"))), f"{root}/raw", mark, JULY)
    assert mark.since() == JUNE
    stored = incremental.store_increment(source, f"{root}/raw", mark, JULY)
    expected = source.filter((F.col("last_modified") > F.lit(JUNE)) & (F.col("last_modified") <= F.lit(JULY)))
    assert stored.dtypes == source.dtypes and stored.count() == expected.count() > 0
    assert stored.exceptAll(expected).count() == 0 and mark.since() == JULY


def test_jobs_that_write_return_the_rows_of_the_plain_plans(spark):
    folder = tables_dir("sf0.001")
    for written, plain in ((incremental.incremental_extract_window, steps.incremental_extract_window),
                           (incremental.incremental_extract_by_runs, run_log.incremental_extract_by_runs)):
        got, expected = written(spark, folder), plain(spark, folder)
        assert got.dtypes == expected.dtypes
        assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0
