"""Errors that occur while a plan runs name the stage they come from."""

import pytest
from pyspark.sql import functions as F

from ferry.plans import migrate
from ferry.plans.stages import StageError, run_traced
from tests.conftest import tables_dir


def failing(message):
    return lambda df: df.withColumn("id", F.when(F.col("id") == 7, F.raise_error(F.lit(message))).otherwise(F.col("id")))


def test_an_error_while_running_names_its_stage(spark):
    stages = [("first", lambda df: df.withColumn("x", F.col("id") * 2)), ("second", failing("bad row")),
              ("third", lambda df: df.filter("x > 4"))]
    with pytest.raises(StageError, match="bad row") as caught:
        run_traced(spark.range(10), stages, lambda df: df.collect())
    assert caught.value.stage == "second"
    with pytest.raises(StageError) as caught:
        run_traced(failing("unreadable")(spark.range(10)), stages[:1], lambda df: df.collect())
    assert caught.value.stage == "input"
    assert run_traced(spark.range(5), stages, lambda df: df.count()) == 2


def test_a_failed_write_is_not_blamed_on_a_stage(spark, scratch):
    raw = spark.read.parquet(f"{tables_dir('sf0.001')}/user_raw.parquet")
    migrate.write_migrated(raw, f"{scratch}/rows")
    assert spark.read.parquet(f"{scratch}/rows").count() == migrate.migrate(raw).count()
    with pytest.raises(StageError) as caught:
        migrate.write_migrated(raw, f"{scratch}/rows")
    assert caught.value.stage == "output"
