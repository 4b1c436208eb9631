"""The raw-to-target transformation of user rows, as one lazy plan.

Order of the steps: map (rename), drop, exact dedup, trim key and name, rewrite
``created_at`` in the target's datetime form, drop rows without key or name, keep the
newest version per key, narrow to the target's columns.

Plan shape: the exact dedup of the standardize step is implied by the keyed dedup here,
because the keyed dedup orders candidates by every output column; copies tie completely
and give the same survivor. ``migrate`` therefore plans a single shuffle (on the trimmed
key), with a partial per-key limit applied before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.timestamps import (
    iso_to_datetime_text,
    parse_iso_millis_z,
    render_date,
    render_iso_millis_z,
)
from ferry.operators.columns import drop_columns, map_schema, trim_columns
from ferry.operators.dedup import dedup_by_key, dedup_rows
from ferry.operators.filters import filter_required
from ferry.plans.stages import Stage, apply_stages, run_stage, run_traced
from ferry.session import use_utc
from ferry.sources.tables import read_table
from ferry.spec import USERS, MigrationSpec


def render_as_text(df: DataFrame) -> DataFrame:
    """Every column as the text a headed delimited export carries.

    Integers in decimal, dates ``yyyy-MM-dd``, timestamps ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in
    UTC with the fraction cut to milliseconds; strings unchanged; NULL stays NULL.
    """
    out = []
    for field in df.schema.fields:
        name, kind = field.name, field.dataType.typeName()
        c = F.col(f"`{name}`")
        if kind in ("timestamp", "timestamp_ntz"):
            c = render_iso_millis_z(c)
        elif kind == "date":
            c = render_date(c)
        elif kind != "string":
            c = c.cast("string")
        out.append(c.alias(name))
    return df.select(*out)


def standardize(raw: DataFrame, spec: MigrationSpec = USERS, strict: bool = False) -> DataFrame:
    """Raw layer rows to standardized rows: map, drop the unused columns, remove exact copies."""
    mapped = run_stage("map", map_schema, raw, spec.mappings, strict)
    dropped = run_stage("drop", drop_columns, mapped, spec.dropped)
    return run_stage("exact_dedup", dedup_rows, dropped)


def version_order(spec: MigrationSpec = USERS):
    """Newest parsed version time first; NULL or unparseable last."""
    return [parse_iso_millis_z(spec.version_column).desc_nulls_last()]


def load_stages(spec: MigrationSpec = USERS) -> list[Stage]:
    """From standardized rows to those that lack neither key nor name (all row-local)."""
    ts = spec.reformatted_timestamp
    return [("trim", lambda d: trim_columns(d, spec.trimmed)),
            ("format", lambda d: d.withColumn(ts, iso_to_datetime_text(ts))),
            ("required", lambda d: filter_required(d, spec.required))]


def latest_stages(spec: MigrationSpec = USERS) -> list[Stage]:
    """One row per key (newest version, ties by every other column ascending, NULLs last) with the target's columns."""
    return [("key_dedup", lambda d: dedup_by_key(d, spec.key, version_order(spec))),
            ("conform", lambda d: d.select(*spec.load_columns))]


def migration_stages(spec: MigrationSpec = USERS, strict: bool = False) -> list[Stage]:
    """All stages from raw rows to those the target receives."""
    return [("map", lambda d: map_schema(d, spec.mappings, strict)), ("drop", lambda d: drop_columns(d, spec.dropped)),
            *load_stages(spec), *latest_stages(spec)]


def prepare_for_load(std: DataFrame, spec: MigrationSpec = USERS) -> DataFrame:
    """Trim key and name, rewrite the timestamp, drop rows lacking key or name."""
    return apply_stages(std, load_stages(spec))


def clean_for_load(std: DataFrame, spec: MigrationSpec = USERS) -> DataFrame:
    """Standardized rows to the rows the target receives."""
    return apply_stages(std, [*load_stages(spec), *latest_stages(spec)])


def migrate(raw: DataFrame, spec: MigrationSpec = USERS, strict: bool = False) -> DataFrame:
    """The whole raw-to-target transformation (see the module docstring for the plan shape)."""
    return apply_stages(raw, migration_stages(spec, strict))


def write_migrated(raw: DataFrame, folder: str, spec: MigrationSpec = USERS, strict: bool = False) -> None:
    """Migrate raw rows into parquet files in a new ``folder``; an error on the way names the stage."""
    run_traced(raw, migration_stages(spec, strict), lambda rows: rows.write.parquet(folder))


def migrate_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: the rows the target receives from the raw user layer."""
    use_utc(spark)
    return migrate(read_table(spark, tables_dir, "user_raw"))


def migrate_source_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed source table rendered as its export would be, then migrated, with no files between."""
    use_utc(spark)
    return migrate(render_as_text(read_table(spark, tables_dir, "user_source")))


def v1_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older source table shape: the first ten columns, without the two audit columns."""
    src = read_table(spark, tables_dir, "user_source")
    return src.select(*src.columns[:10])


def migrate_v1_source(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Migrate the older source shape; the missing audit columns become typed NULLs (strict: raise)."""
    use_utc(spark)
    return migrate(render_as_text(v1_source(spark, tables_dir)), strict=strict)


def migrate_v1_source_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target rows from the older source shape; created_at is NULL throughout."""
    return migrate_v1_source(spark, tables_dir, strict=False)
