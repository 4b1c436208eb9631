"""Migrating the event table along with the users that it refers to."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ferry.plans.migrate import migrate_source_users
from ferry.plans.stages import run_stage
from ferry.session import run_folder
from ferry.sources.tables import read_table

log = logging.getLogger(__name__)


def mark_loadable(events: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct events with ``loaded``: whether they refer to nobody or to one of ``users``."""
    known = users.select(F.col("id").alias("__user")).distinct()
    marked = events.dropDuplicates().join(known, F.col("user_id").cast("string") == F.col("__user"), "left")
    return marked.withColumn("loaded", F.col("user_id").isNull() | F.col("__user").isNotNull()).drop("__user")


def migrate_with_events(users: DataFrame, events: DataFrame, folder: str) -> DataFrame:
    """Write ``users``, then the events: loaded and set-aside ones apart, below ``folder``; returns all distinct events.

    If the users fail, no event is written.
    """
    spark = users.sparkSession
    run_stage("users", users.write.parquet, f"{folder}/users")
    marked, counts = mark_loadable(events, spark.read.parquet(f"{folder}/users")), Observation("events")
    counted = marked.observe(counts, F.count_if("loaded").alias("loaded"), F.count_if(~F.col("loaded")).alias("set_aside"))
    run_stage("events", counted.write.partitionBy("loaded").parquet, f"{folder}/events")
    log.info("loaded %(loaded)d events, set %(set_aside)d aside", counts.get)
    return spark.read.schema(marked.schema).parquet(f"{folder}/events").select(marked.columns)


def migrate_users_with_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All distinct events, with whether their user reached the target."""
    return migrate_with_events(migrate_source_users(spark, tables_dir), read_table(spark, tables_dir, "events"), run_folder(spark, "with-events"))
