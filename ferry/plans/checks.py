"""Constraint checks and data-quality jobs over the user tables.

Column lists come from the column specification table, so a new declared column is
checked without code changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ferry.operators import constraints, quality
from ferry.plans import migrate as mig
from ferry.plans.specs import declared
from ferry.plans.steps import LOAD_TIME, map_raw_schema
from ferry.session import run_folder, use_utc
from ferry.sources.tables import read_table
from ferry.spec import RAW_TO_STANDARD

TYPED = ("INT", "DATE", "TIMESTAMP")
STANDARD_NAME = {src: dst for src, _, dst, _ in RAW_TO_STANDARD}


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the source's mandatory columns as they arrive in the raw layer."""
    use_utc(spark)
    cols = [r["column_name"] for r in declared(spark, tables_dir, "source") if r["not_null"]]
    return constraints.count_nulls(read_table(spark, tables_dir, "user_raw"), cols)


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardized id values that are NULL or repeated (exact text)."""
    use_utc(spark)
    return constraints.repeated_keys(read_table(spark, tables_dir, "user_staged").select("id"), ["id"], primary=True)


def check_unique_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Email values held by more than one migrated row (UNIQUE: NULLs never clash)."""
    rows = mig.migrate_users(spark, tables_dir).select("Email")
    return constraints.repeated_keys(rows, ["Email"], primary=False)


def target_varchar_limits(spark: SparkSession, tables_dir: str) -> list[tuple[str, int]]:
    return [(r["column_name"], int(r["max_length"])) for r in declared(spark, tables_dir, "target")
            if r["declared_type"] == "VARCHAR" and r["max_length"] is not None]


def check_varchar_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target VARCHAR column, standardized values longer than its declared length."""
    use_utc(spark)
    return constraints.count_too_long(read_table(spark, tables_dir, "user_staged"),
                                      target_varchar_limits(spark, tables_dir))


def source_typed_columns(spark: SparkSession, tables_dir: str) -> list[tuple[str, str]]:
    return [(r["column_name"], r["declared_type"]) for r in declared(spark, tables_dir, "source")
            if r["declared_type"] in TYPED]


def check_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source INT, DATE or TIMESTAMP column, raw text values not valid for the type."""
    use_utc(spark)
    return constraints.count_invalid_types(read_table(spark, tables_dir, "user_raw"),
                                           source_typed_columns(spark, tables_dir))


def raw_ruleset(spark: SparkSession, tables_dir: str) -> list:
    """Column count, completeness of mandatory columns, uniqueness of key and unique columns."""
    specs = declared(spark, tables_dir, "source")
    rules: list = [quality.ColumnCount(0)]
    rules += [quality.IsComplete(STANDARD_NAME.get(r["column_name"], r["column_name"])) for r in specs if r["not_null"]]
    rules += [quality.IsUnique(STANDARD_NAME.get(r["column_name"], r["column_name"]))
              for r in specs if r["is_primary_key"] or r["is_unique"]]
    return rules


def quality_ruleset_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw-layer ruleset evaluated on mapped raw rows (before any dedup)."""
    return quality.evaluate(map_raw_schema(spark, tables_dir), raw_ruleset(spark, tables_dir))


def row_rules(spark: SparkSession, tables_dir: str, present: list[str]) -> list[quality.RowRule]:
    """Row-level rules: target NOT NULL and VARCHAR(n), source INT/DATE/TIMESTAMP validity."""
    target = declared(spark, tables_dir, "target")
    rules = [quality.not_null_rule(r["column_name"]) for r in target
             if r["not_null"] and r["column_name"] in present]
    rules += [quality.max_length_rule(c, n) for c, n in target_varchar_limits(spark, tables_dir) if c in present]
    rules += [quality.type_rule(c, t) for c, t in source_typed_columns(spark, tables_dir) if c in present]
    return rules


def quality_row_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mapped raw row with the row-level rules it fails."""
    mapped = map_raw_schema(spark, tables_dir)
    return quality.row_outcomes(mapped, row_rules(spark, tables_dir, mapped.columns))


def quality_profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact profile of every mapped raw column."""
    mapped = map_raw_schema(spark, tables_dir)
    return quality.profile(mapped, mapped.columns)


def quality_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass profile of every mapped raw column with approximate distinct counts."""
    mapped = map_raw_schema(spark, tables_dir)
    return quality.profile_approx(mapped, mapped.columns)


def approx_text_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length quantiles (0.5, 0.9, 0.99) of every mapped raw column."""
    mapped = map_raw_schema(spark, tables_dir)
    return quality.length_quantiles(mapped, mapped.columns)


def publish_raw_quality(spark: SparkSession, tables_dir: str, location: str,
                        context: str = "raw_layer_quality", evaluated_at: dt.datetime = LOAD_TIME,
                        best_effort: bool = True) -> DataFrame:
    """Evaluate the raw-layer ruleset and append the results under ``context`` at ``location``."""
    return quality.publish(quality_ruleset_evaluate(spark, tables_dir), context, location, evaluated_at, best_effort)


def quality_publish_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish this run's raw-layer quality results to a results folder of this run."""
    return publish_raw_quality(spark, tables_dir, run_folder(spark, "quality_results"))
