"""Kept edits, erased accounts, the change feed and masked copies of the target."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from ferry.plans import edits, feed, migrate
from ferry.spec import LOAD_COLUMNS
from tests.conftest import tables_dir

DAY = dt.timedelta(days=1)
NOW = dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc)


def users(spark, rows):
    """Rows of (id, user_name, city); all other columns are NULL."""
    given = spark.createDataFrame(rows, "id string, user_name string, city string")
    return given.select(*[c if c in given.columns else F.lit(None).cast("string").alias(c) for c in LOAD_COLUMNS])


def test_a_target_without_edits_becomes_the_source(spark):
    target = users(spark, [("1", "ann", None), ("2", "bob", "Oslo")])
    source = users(spark, [("1", "ann", "Rome"), ("3", "eve", None)])
    merged = edits.merge_edits(source, target, target)
    assert sorted(map(tuple, merged.drop("conflicts").collect()))[0] == sorted(map(tuple, source.collect()))[0]
    assert merged.filter("id = '2' OR size(conflicts) > 0").count() == 0


def test_the_feed_up_to_a_day_makes_the_target_of_that_day(spark):
    raw = spark.read.parquet(f"{tables_dir('sf0.001')}/user_raw.parquet")
    changes = feed.daily_changes(raw).persist()
    for day in ("2024-02-01", "2024-07-15", "2026-01-01"):
        latest = changes.filter(F.col("load_day") <= day).groupBy("id").agg(F.max_by(F.struct(*LOAD_COLUMNS), "load_day").alias("row"))
        landed = migrate.migrate(raw.filter(F.to_date("landed_at") <= day))
        assert sorted(map(tuple, latest.select("row.*").collect()), key=str) == sorted(map(tuple, landed.collect()), key=str)
