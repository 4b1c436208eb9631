"""Jobs that compare with or change the target table: change sets, reconciliation, keyed
updates, appends, merges and the validation that gates a reload.

Candidates are the rows the load would send (``load_staged`` on the standardized layer, or
the migrated source). Joins are on the exact key text, shuffled on both sides (adaptive
execution splits a skewed key); nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.text import char_count, strip_spaces
from ferry.functions.timestamps import format_datetime, parse_datetime_text
from ferry.operators import audit
from ferry.plans import migrate as mig
from ferry.plans.checks import target_varchar_limits
from ferry.plans.steps import LOAD_TIME, WINDOW_SINCE, WINDOW_UNTIL, extract_window
from ferry.session import run_folder, use_utc
from ferry.sources import catalog
from ferry.sources.tables import read_table
from ferry.spec import LOAD_COLUMNS, UPDATABLE_COLUMNS


def load_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the load sends to the target from the standardized layer."""
    use_utc(spark)
    return mig.clean_for_load(read_table(spark, tables_dir, "user_staged"))


def target_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "user_target")


def orphan_keys(target: DataFrame, source: DataFrame) -> DataFrame:
    """Target ids equal to the decimal text of no source id (leading zeros matter)."""
    source_ids = source.select(F.col("id").cast("string").alias("id"))
    return target.select("id").join(source_ids, "id", "left_anti")


def target_orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target ids that match no source id."""
    return orphan_keys(target_rows(spark, tables_dir), read_table(spark, tables_dir, "user_source"))


def _compare(cleaned: DataFrame, target: DataFrame) -> DataFrame:
    """Full outer join of cleaned rows and target rows on id, with per-column difference flags."""
    s = cleaned.select(*[F.col(c).alias(f"s_{c}") for c in LOAD_COLUMNS], F.lit(True).alias("in_s"))
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in LOAD_COLUMNS if c != "created_at"],
                      format_datetime(F.date_trunc("second", "created_at")).alias("t_created_at"),
                      F.lit(True).alias("in_t"))
    j = s.join(t, F.col("s_id") == F.col("t_id"), "full_outer")
    both = F.col("in_s").isNotNull() & F.col("in_t").isNotNull()
    cols = [*UPDATABLE_COLUMNS, "created_at"]
    return j.select(F.coalesce("s_id", "t_id").alias("id"),
                    F.col("in_s").isNotNull().alias("in_source"), F.col("in_t").isNotNull().alias("in_target"),
                    *[(both & ~F.col(f"s_{c}").eqNullSafe(F.col(f"t_{c}"))).alias(f"diff_{c}") for c in cols])


def change_set(cleaned: DataFrame, target: DataFrame) -> DataFrame:
    """(id, op): inserts, deletes and updates that bring the target in line with ``cleaned``."""
    cmp = _compare(cleaned, target)
    differs = F.lit(False)
    for c in (*UPDATABLE_COLUMNS, "created_at"):
        differs = differs | F.col(f"diff_{c}")
    op = (F.when(~F.col("in_target"), "insert").when(~F.col("in_source"), "delete")
          .when(differs, "update"))
    return cmp.select("id", op.alias("op")).filter(F.col("op").isNotNull())


def source_target_change_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, op) inserts, deletes and updates from the target to the cleaned source."""
    return change_set(mig.migrate_source_users(spark, tables_dir), target_rows(spark, tables_dir))


def reconcile(cleaned: DataFrame, target: DataFrame) -> DataFrame:
    """(metric, value): key counts on each side and per-column mismatches among shared keys."""
    cmp = _compare(cleaned, target)
    cols = [*UPDATABLE_COLUMNS, "created_at"]
    agg = cmp.agg(
        F.count(F.when(F.col("in_source"), 1)).alias("source_rows"),
        F.count(F.when(F.col("in_target"), 1)).alias("target_rows"),
        F.count(F.when(F.col("in_source") & ~F.col("in_target"), 1)).alias("only_in_source"),
        F.count(F.when(~F.col("in_source") & F.col("in_target"), 1)).alias("only_in_target"),
        F.count(F.when(F.col("in_source") & F.col("in_target"), 1)).alias("in_both"),
        *[F.count(F.when(F.col(f"diff_{c}"), 1)).alias(f"mismatch_{c}") for c in cols])
    names = agg.columns
    pairs = ", ".join(f"'{n}', CAST({n} AS BIGINT)" for n in names)
    return agg.select(F.expr(f"stack({len(names)}, {pairs}) AS (metric, value)"))


def reconcile_source_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key counts and per-column mismatches between the cleaned source and the target."""
    return reconcile(mig.migrate_source_users(spark, tables_dir), target_rows(spark, tables_dir))


def drift(target: DataFrame, loads: DataFrame) -> DataFrame:
    """(column_name, n_rows): target rows that differ from what the latest load in ``loads`` wrote.

    For ``id`` these are the rows that only one of the two has. ``loads`` holds the rows of every
    run, told apart by ``loaded_at``.
    """
    latest = loads.join(F.broadcast(loads.agg(F.max("loaded_at").alias("loaded_at"))), "loaded_at", "left_semi")
    written = latest.dropDuplicates(["id"]).withColumn("created_at", format_datetime(F.date_trunc("second", "created_at")))
    differs = {"id": F.col("in_source") != F.col("in_target"), **{c: F.col(f"diff_{c}") for c in LOAD_COLUMNS if c != "id"}}
    counts = _compare(written, target).agg(*[F.count_if(d).alias(c) for c, d in differs.items()])
    return counts.unpivot([], list(differs), "column_name", "n_rows")


def target_drift_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column, target rows edited since the latest load wrote them."""
    return drift(target_rows(spark, tables_dir), read_table(spark, tables_dir, "user_loads"))


def latest_requests(changes: DataFrame) -> DataFrame:
    """The latest change per trimmed key (ties to the greatest change_id)."""
    keyed = changes.withColumn("id", strip_spaces("id"))
    return audit.latest_change_per_key(keyed, "id", [F.col("requested_at").desc(), F.col("change_id").desc()])


def apply_change_requests(target: DataFrame, changes: DataFrame, now: dt.datetime) -> DataFrame:
    """Apply the latest change per key to the target.

    Unknown keys are ignored; ``last_modified`` moves to ``now`` only on rows whose values change.
    """
    return audit.apply_changes(target, latest_requests(changes), "id", UPDATABLE_COLUMNS, now)


def update_table(spark: SparkSession, table: str, changes: DataFrame, now: dt.datetime) -> list[int]:
    """Apply change requests to the stored target; returns the slices that were written anew.

    Slices without a row whose values really change are left alone, so repeating the requests writes nothing.
    """
    asked = latest_requests(changes)
    real = audit.effective_changes(catalog.table_rows(spark, table), asked, "id", UPDATABLE_COLUMNS)
    real.write.parquet(folder := run_folder(spark, "changes"))
    real = spark.read.parquet(folder)
    return catalog.change_rows(table, real, lambda rows: audit.apply_changes(rows, real, "id", UPDATABLE_COLUMNS, now))


def update_target_with_audit(spark: SparkSession, tables_dir: str, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """The target after applying the latest change request per key."""
    return apply_change_requests(target_rows(spark, tables_dir), read_table(spark, tables_dir, "user_changes"), now)


def merge_candidates(target: DataFrame, candidates: DataFrame, now: dt.datetime) -> DataFrame:
    """Insert new keys (created_at from the candidate's text, last_modified = now), update changed ones."""
    return audit.apply_changes(target, candidates, "id", UPDATABLE_COLUMNS, now, insert_new=True,
                               created_at=parse_datetime_text("created_at"))


def merge_into_table(spark: SparkSession, table: str, candidates: DataFrame, now: dt.datetime) -> list[int]:
    """Merge candidates into the stored target as ``merge_candidates`` does; returns the slices written anew."""
    real = audit.effective_changes(catalog.table_rows(spark, table), candidates, "id", UPDATABLE_COLUMNS, insert_new=True)
    real.write.parquet(folder := run_folder(spark, "changes"))
    real = spark.read.parquet(folder)
    return catalog.change_rows(table, real, lambda rows: merge_candidates(rows, real, now))


def upsert_staged_into_target(spark: SparkSession, tables_dir: str, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """The target after merging the load's candidates from the standardized layer."""
    return merge_candidates(target_rows(spark, tables_dir), load_staged(spark, tables_dir), now)


def append_new(target: DataFrame, candidates: DataFrame, now: dt.datetime) -> DataFrame:
    """Target plus the candidates whose id it lacks; last_modified, not sent, takes its default ``now``."""
    rows = candidates.select(*[c for c in LOAD_COLUMNS if c != "created_at"],
                             parse_datetime_text("created_at").alias("created_at"),
                             audit.instant(now).alias("last_modified"))
    return audit.append_missing(target, rows, "id")


def append_new_users(spark: SparkSession, tables_dir: str, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """The target plus the load's candidates whose id it lacks."""
    return append_new(target_rows(spark, tables_dir), load_staged(spark, tables_dir), now)


def incremental_migrate(source: DataFrame, target: DataFrame, since: dt.datetime, until: dt.datetime,
                        now: dt.datetime) -> DataFrame:
    """Clean the source rows changed in (since, until] and merge them into the target."""
    changed = extract_window(source, since, until)
    return merge_candidates(target, mig.migrate(mig.render_as_text(changed)), now)


def incremental_migrate_window(spark: SparkSession, tables_dir: str, since: dt.datetime = WINDOW_SINCE,
                               until: dt.datetime = WINDOW_UNTIL, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """The target after merging the cleaned source rows changed in the window."""
    use_utc(spark)
    return incremental_migrate(read_table(spark, tables_dir, "user_source"), target_rows(spark, tables_dir),
                               since, until, now)


def reload_checks(candidates: DataFrame, limits: list[tuple[str, int]]) -> DataFrame:
    """(check_name, n_violations, passed) for the checks that must pass before a reload truncates.

    'primary_key:id' counts candidates whose id is NULL or shared; 'max_length:<c>' counts
    values longer than the column's VARCHAR length; 'type:created_at' counts created_at text
    that is not a real ``yyyy-MM-dd HH:mm:ss`` datetime.
    """
    per_id = candidates.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    pk = per_id.agg(F.sum(F.when(F.col("id").isNull() | (F.col("n") > 1), F.col("n")).otherwise(0))
                    .cast("bigint").alias("n")).select(F.lit("primary_key:id").alias("check_name"),
                                                       F.coalesce("n", F.lit(0).cast("bigint")).alias("n_violations"))
    exprs = [F.count(F.when(char_count(F.col(f"`{c}`")) > n, 1)).alias(f"max_length:{c}") for c, n in limits]
    exprs.append(F.count(F.when(F.col("created_at").isNotNull() & parse_datetime_text("created_at").isNull(), 1))
                 .alias("type:created_at"))
    agg = candidates.agg(*exprs)
    names = agg.columns
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
    rest = agg.select(F.expr(f"stack({len(names)}, {pairs}) AS (check_name, n_violations)"))
    return pk.unionByName(rest).withColumn("passed", F.col("n_violations") == 0)


def validate_before_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The checks a reload must pass, with violation counts, for the load's candidates."""
    return reload_checks(load_staged(spark, tables_dir), target_varchar_limits(spark, tables_dir))
