"""Finding and mending what incremental runs leave behind: accounts lost on the way, and accounts
deleted at the source whose data other tables still hold."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.text import is_missing, strip_spaces
from ferry.session import run_folder, use_utc
from ferry.sources import catalog
from ferry.sources.tables import read_table

#: Steps of the migration in which an account can be lost, first to last.
STEPS = ("extract", "standardize", "clean", "write")
#: Digits between white space of any kind, without leading zeros.
ACCOUNT_NUMBER = r"(?U)^\s*0*(0|[1-9][0-9]*)\s*\z"


def lost_accounts(source: DataFrame, raw: DataFrame, staged: DataFrame, target: DataFrame) -> DataFrame:
    """(id, lost_at): source accounts missing from the target, with the step after the last one they passed.

    Every layer is reduced to its keys and how far each one got, so the accounts are joined once.
    """
    passed = raw.select(strip_spaces("id").alias("key"), F.lit(1).alias("step")).unionByName(
        staged.select(strip_spaces("id").alias("key"), F.when(is_missing(strip_spaces("user_name")), 2).otherwise(3).alias("step")))
    furthest = passed.groupBy("key").agg(F.max("step").alias("step"))
    accounts = source.select("id", F.col("id").cast("string").alias("key")).distinct()
    missing = accounts.join(target.select(F.col("id").alias("key")), "key", "left_anti").join(furthest, "key", "left")
    steps = F.array(*map(F.lit, STEPS))
    return missing.select("id", F.get(steps, F.coalesce("step", F.lit(0))).alias("lost_at"))


def trace_missing_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every source account missing from the target, the step of the migration that lost it."""
    use_utc(spark)
    return lost_accounts(*(read_table(spark, tables_dir, t) for t in ("user_source", "user_raw", "user_staged", "user_target")))


def account_of(key: str | Column) -> Column:
    """The account number that an id stands for, or NULL: surrounding white space and leading zeros do not count."""
    number = F.regexp_extract(key, ACCOUNT_NUMBER, 1)
    return F.when(number != "", number)


class EmptySourceError(RuntimeError):
    """The source has no accounts: more likely a failed read than a deletion of all of them."""


def erase_accounts(spark: SparkSession, source: DataFrame, tables: Mapping[str, str]) -> DataFrame:
    """Erase the rows of accounts that ``source`` no longer has from stored tables.

    ``tables`` names the catalog tables, which have a key ``id``. Returns (table_name, id, n_rows): the rows erased per
    table and account. Only slices that hold such rows are written again, so a second run writes nothing.
    """
    if source.isEmpty():
        raise EmptySourceError("the source table is empty; nothing was erased")
    living = source.select(F.col("id").cast("string").alias("account"))
    folder = run_folder(spark, "erased")
    for name, table in tables.items():
        keys = catalog.table_rows(spark, table).groupBy("id").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("account", account_of("id"))
        keys.filter("account IS NOT NULL").join(living, "account", "left_anti").write.parquet(f"{folder}/table_name={name}")
        gone = spark.read.parquet(f"{folder}/table_name={name}").select("id")
        catalog.change_rows(table, gone, lambda rows: rows.join(gone, "id", "left_anti"))
    erased = spark.read.parquet(folder)
    return erased.groupBy("table_name", F.col("account").alias("id")).agg(F.sum("n_rows").alias("n_rows"))
