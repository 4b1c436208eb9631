"""Single steps of the migration, each run over the user tables.

These are the building blocks of the jobs, applied on their own so that each can be
checked and reused: mapping, dropping and renaming columns, trimming, timestamp parsing
and formatting, required-field filtering, quarantine, exact and keyed dedup, conforming
to the target, audit defaults, windowed extracts and point-in-time snapshots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.text import is_missing, strip_spaces
from ferry.functions.timestamps import iso_to_datetime_text, parse_iso_millis_z
from ferry.operators import audit, columns, dedup, filters
from ferry.plans import migrate as mig
from ferry.plans.specs import declared_columns
from ferry.session import use_utc
from ferry.sources.tables import read_table
from ferry.spec import RAW_FILE_COLUMNS, RAW_TO_STANDARD, STANDARD_COLUMNS, USERS

# Instant a run is stamped with when a job takes no explicit time.
LOAD_TIME = audit.utc("2025-01-02T00:00:00Z")
# Window of the monthly incremental run: (since, until].
WINDOW_SINCE = audit.utc("2024-06-01T00:00:00Z")
WINDOW_UNTIL = audit.utc("2024-07-01T00:00:00Z")
# Instant of the point-in-time snapshot.
SNAPSHOT_AT = audit.utc("2024-07-01T00:00:00Z")


def _raw(spark, tables_dir):
    use_utc(spark)
    return read_table(spark, tables_dir, "user_raw")


def _staged(spark, tables_dir):
    use_utc(spark)
    return read_table(spark, tables_dir, "user_staged")


def map_raw_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw layer columns selected, renamed and ordered by the mapping list."""
    return columns.map_schema(_raw(spark, tables_dir), RAW_TO_STANDARD)


def drop_unused_columns(spark: SparkSession, tables_dir: str,
                        names=("created_date", "LAST_LOGIN", "no_such_column")) -> DataFrame:
    """Raw rows without the named columns (matched regardless of case, absent names ignored)."""
    return columns.drop_columns(_raw(spark, tables_dir), names)


def rename_raw_columns(spark: SparkSession, tables_dir: str,
                       names=None) -> DataFrame:
    """Raw rows with columns renamed by a map (source names regardless of case)."""
    names = names or {"USERNAME": "user_name", "email": "Email", "nickname": "alias"}
    return columns.rename_columns(_raw(spark, tables_dir), names)


def trim_key_and_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardized rows with id and user_name stripped of leading and trailing spaces."""
    return columns.trim_columns(_staged(spark, tables_dir), USERS.trimmed)


def parse_iso_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with the three timestamp columns parsed strictly (bad text to NULL)."""
    return _raw(spark, tables_dir).withColumns(
        {c: parse_iso_millis_z(c) for c in ("last_login", "created_at", "last_modified")})


def format_created_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardized rows with created_at in the target's datetime text."""
    return _staged(spark, tables_dir).withColumn("created_at", iso_to_datetime_text("created_at"))


def filter_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardized rows whose trimmed id and user_name are both present."""
    trimmed = columns.trim_columns(_staged(spark, tables_dir), USERS.trimmed)
    return filters.filter_required(trimmed, USERS.required)


def dedup_exact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows over the twelve file columns."""
    return dedup.dedup_rows(_raw(spark, tables_dir).select(*RAW_FILE_COLUMNS))


def dedup_latest_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One standardized row per trimmed id: newest last_modified, ties by the other columns."""
    staged = _staged(spark, tables_dir).withColumn("id", strip_spaces("id"))
    return dedup.dedup_by_key(staged, ["id"], mig.version_order())


def quarantine(std: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined) of standardized rows after trimming and timestamp formatting."""
    trimmed = columns.trim_columns(std, USERS.trimmed)
    formatted = trimmed.withColumn("created_at", iso_to_datetime_text("created_at"))
    return filters.split_required(formatted, USERS.required)


def stage_counts(raw: DataFrame) -> DataFrame:
    """Rows after each stage of the migration, from one pass over the distinct rows.

    The distinct rows are aggregated once (carrying how many raw rows each stands for);
    one global aggregate then yields every count, including the distinct trimmed keys
    that survive the filter, which is the row count of the keyed dedup.
    """
    std = columns.drop_columns(columns.map_schema(raw, RAW_TO_STANDARD), USERS.dropped)
    distinct = std.groupBy(*STANDARD_COLUMNS).agg(F.count(F.lit(1)).alias("__n"))
    key = strip_spaces("id")
    ok = ~is_missing(key) & ~is_missing(strip_spaces("user_name"))
    totals = distinct.agg(
        F.sum("__n").cast("bigint").alias("read"),
        F.count(F.lit(1)).cast("bigint").alias("exact_dedup"),
        F.count(F.when(ok, 1)).cast("bigint").alias("required"),
        F.count_distinct(F.when(ok, key)).cast("bigint").alias("key_dedup"),
    )
    return totals.select(F.expr(
        "stack(4, 'read', read, 'exact_dedup', exact_dedup, 'required', required, "
        "'key_dedup', key_dedup) AS (stage, n_rows)"))


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows after read, exact dedup, required-field filter and keyed dedup of the raw layer."""
    return stage_counts(_raw(spark, tables_dir))


def conform_to_target_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardized rows narrowed to the target's writable columns, with the target's types."""
    staged = _staged(spark, tables_dir)
    target = [c for c in declared_columns(spark, tables_dir, "target") if c[0] != "last_modified"]
    converters = {name: parse_iso_millis_z(name) for name, dtype, _ in target if dtype == "timestamp"}
    return columns.conform(staged, [(n, t) for n, t, _ in target], converters)


def fill_audit_defaults(spark: SparkSession, tables_dir: str, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """Rows of the older source shape given the audit columns they lack, set to ``now``."""
    v1 = mig.v1_source(spark, tables_dir)
    return audit.fill_defaults(v1, declared_columns(spark, tables_dir, "source"), now)


def extract_window(source: DataFrame, since: dt.datetime, until: dt.datetime,
                   column: str = "last_modified") -> DataFrame:
    """Rows with ``since < column <= until``; NULL never qualifies. Pushed into the scan."""
    c = F.col(column)
    return source.filter((c > audit.instant(since)) & (c <= audit.instant(until)))


def incremental_extract_window(spark: SparkSession, tables_dir: str,
                               since: dt.datetime = WINDOW_SINCE,
                               until: dt.datetime = WINDOW_UNTIL) -> DataFrame:
    """Source rows modified in (since, until], all columns and types unchanged."""
    use_utc(spark)
    return extract_window(read_table(spark, tables_dir, "user_source"), since, until)


def point_in_time(raw: DataFrame, at: dt.datetime) -> DataFrame:
    """The migration over the raw versions whose last_modified is at or before ``at``."""
    version = parse_iso_millis_z("last_modified")
    return mig.migrate(raw.filter(version.isNotNull() & (version <= audit.instant(at))))


def point_in_time_snapshot(spark: SparkSession, tables_dir: str, at: dt.datetime = SNAPSHOT_AT) -> DataFrame:
    """Each user's cleaned row as it stood at ``at``."""
    return point_in_time(_raw(spark, tables_dir), at)


def replace_staged_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardized rows with key and name trimmed and created_at in the target's form, in one step."""
    return columns.replace_columns(_staged(spark, tables_dir), {
        "id": strip_spaces("id"),
        "user_name": strip_spaces("user_name"),
        "created_at": iso_to_datetime_text("created_at")})
