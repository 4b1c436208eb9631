"""Reports over the raw layer's deliveries and version history.

Each raw row is one delivered version of an account. These reports make a delivery's
problems visible before a load: keys spelled several ways, late versions, re-sent files,
per-file defects, and each key's history. All aggregate with map-side partial aggregation;
where an order within a key is needed, rows are first reduced per (key, file) or spread
over range partitions, so one very frequent key does not end up in one task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.functions.sketches import approx_distinct
from ferry.functions.text import is_missing, strip_spaces
from ferry.functions.timestamps import parse_iso_millis_z
from ferry.functions.validity import is_valid_iso_timestamp
from ferry.operators.audit import instant, utc
from ferry.operators.columns import drop_columns, map_schema
from ferry.operators.dedup import dedup_by_key, dedup_rows
from ferry.plans import migrate as mig
from ferry.plans.ordering import sequence_within_key
from ferry.session import use_utc
from ferry.sources.tables import read_table
from ferry.spec import LOAD_COLUMNS, RAW_FILE_COLUMNS, USERS

# Attribute columns whose changes between versions are reported, in report order.
ATTRIBUTES = ("username", "email", "age", "city", "country", "status", "phone")
# Landing times of the deliveries to withdraw, [since, until).
WITHDRAWN_SINCE = utc("2024-07-01T00:00:00Z")
WITHDRAWN_UNTIL = utc("2024-07-08T00:00:00Z")


def _raw(spark, tables_dir):
    use_utc(spark)
    return read_table(spark, tables_dir, "user_raw")


def trimmed_key() -> F.Column:
    return strip_spaces("id")


def key_collisions(raw: DataFrame) -> DataFrame:
    """Trimmed keys reached from at least two distinct raw spellings."""
    key = trimmed_key()
    spellings = (raw.filter(~is_missing(key)).groupBy(key.alias("id_key"), F.col("id").alias("spelling"))
                 .agg(F.count(F.lit(1)).alias("n")))
    out = spellings.groupBy("id_key").agg(F.count(F.lit(1)).alias("n_spellings"), F.sum("n").alias("n_rows"))
    return out.filter(F.col("n_spellings") >= 2).select(
        F.col("id_key").alias("id"), F.col("n_spellings").cast("bigint"), F.col("n_rows").cast("bigint"))


def key_collision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed raw keys that arrive under two or more spellings, with spelling and row counts."""
    return key_collisions(_raw(spark, tables_dir))


def email_clashes(migrated: DataFrame) -> DataFrame:
    """Emails equal after trimming spaces and lower-casing, held by two or more ids.

    Migrated rows are one per id, so the ids per email are a plain count; only the
    spellings need a distinct count.
    """
    norm = F.lower(strip_spaces("Email"))
    rows = migrated.filter(F.col("Email").isNotNull()).select("id", "Email", norm.alias("email_normalized"))
    out = rows.groupBy("email_normalized").agg(F.count(F.lit(1)).alias("n_ids"),
                                               F.count_distinct("Email").alias("n_spellings"))
    return out.filter(F.col("n_ids") >= 2).select(
        "email_normalized", F.col("n_ids").cast("bigint"), F.col("n_spellings").cast("bigint"))


def case_insensitive_email_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails of migrated rows that clash once trimmed and lower-cased."""
    return email_clashes(mig.migrate_users(spark, tables_dir))


def late_versions(raw: DataFrame) -> DataFrame:
    """Raw rows that landed after a strictly newer version of the same key had landed.

    Versions are first reduced to the newest per (key, landing time); the running maximum
    over earlier landings is taken on that summary, whose size per key is the number of
    deliveries holding the key, not its number of rows.
    """
    key = trimmed_key()
    rows = (raw.select(key.alias("key"), "file_name", "landed_at",
                       parse_iso_millis_z("last_modified").alias("version"))
            .filter(~is_missing("key") & F.col("version").isNotNull()))
    per_landing = rows.groupBy("key", "landed_at").agg(F.max("version").alias("newest_here"))
    earlier = Window.partitionBy("key").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    seen = per_landing.withColumn("newest_seen", F.max("newest_here").over(earlier)).drop("newest_here")
    late = rows.join(seen, ["key", "landed_at"]).filter(F.col("version") < F.col("newest_seen"))
    return late.select(F.col("key").alias("id"), "file_name", "landed_at",
                       F.col("version").alias("last_modified"), "newest_seen")


def late_version_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw versions that landed after a newer version of the same key had landed."""
    return late_versions(_raw(spark, tables_dir))


def version_history(raw: DataFrame) -> DataFrame:
    """Per trimmed key: rows, distinct versions, files and the range of valid version times."""
    key = trimmed_key()
    version = parse_iso_millis_z("last_modified")
    rows = raw.filter(~is_missing(key)).select(
        key.alias("id"), F.struct(*RAW_FILE_COLUMNS).alias("row"), "file_name", version.alias("version"))
    return rows.groupBy("id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("row").cast("bigint").alias("n_versions"),
        F.count_distinct("file_name").cast("bigint").alias("n_files"),
        F.min("version").alias("first_modified"),
        F.max("version").alias("last_modified"),
    )


def version_history_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trimmed key: rows, distinct versions, files and first/last valid version time."""
    return version_history(_raw(spark, tables_dir))


def changed_columns(raw: DataFrame) -> DataFrame:
    """For each key's successive distinct versions, the attribute columns that changed."""
    distinct = dedup_rows(raw.select(*RAW_FILE_COLUMNS))
    rows = (distinct.withColumn("key", trimmed_key())
            .withColumn("version", parse_iso_millis_z("last_modified"))
            .filter(~is_missing("key") & F.col("version").isNotNull()))
    order = [F.col("version").asc()] + [F.col(c).asc_nulls_last() for c in (*ATTRIBUTES, "created_at")]
    seq = sequence_within_key(rows, "key", order, ATTRIBUTES, slice_by=F.to_date("version"))
    names = F.array(*[F.when(F.col("has_prev") & ~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c))
                      for c in ATTRIBUTES])
    return seq.select(F.col("key").alias("id"), F.col("seq").alias("version_no"),
                      F.col("version").alias("last_modified"),
                      F.filter(names, lambda x: x.isNotNull()).alias("changed"))


def changed_columns_per_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key and distinct version, the attribute columns changed from the previous version."""
    return changed_columns(_raw(spark, tables_dir))


def resent_rows(raw: DataFrame) -> DataFrame:
    """Per file: rows, rows already delivered by an earlier-landed file, and whether all were.

    Copies are first counted per (row, file); the earliest landing of each distinct row is
    a window over that summary, whose size per row is the number of files holding it.
    """
    per_file = raw.groupBy(*RAW_FILE_COLUMNS, "file_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("landed_at").alias("landed_at"))
    first = Window.partitionBy(*RAW_FILE_COLUMNS)
    marked = per_file.withColumn("first_landed", F.min("landed_at").over(first))
    out = marked.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sum(F.when(F.col("first_landed") < F.col("landed_at"), F.col("n")).otherwise(0)).cast("bigint")
        .alias("n_repeated"))
    return out.withColumn("fully_repeated", F.col("n_repeated") == F.col("n_rows"))


def resend_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: rows, rows already delivered earlier, and whether all were."""
    return resent_rows(_raw(spark, tables_dir))


def delivery_counts(raw: DataFrame) -> DataFrame:
    """Per file: landing time, rows, distinct trimmed keys, rows lacking key or name, bad created_at."""
    key = trimmed_key()
    missing = is_missing(key) | is_missing(strip_spaces("username"))
    bad_created = F.col("created_at").isNotNull() & ~is_valid_iso_timestamp("created_at")
    return raw.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct(F.when(~is_missing(key), key)).cast("bigint").alias("n_keys"),
        F.count(F.when(missing, 1)).cast("bigint").alias("n_missing_required"),
        F.count(F.when(bad_created, 1)).cast("bigint").alias("n_bad_created_at"),
    )


def file_delivery_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: landing time, rows, keys, rows lacking key or name, bad created_at."""
    return delivery_counts(_raw(spark, tables_dir))


def approx_keys_per_file(raw: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per file, an HLL-sketch estimate of distinct trimmed keys (one pass, no shuffle of keys)."""
    key = trimmed_key()
    return raw.groupBy("file_name").agg(
        approx_distinct(F.when(~is_missing(key), key), lg_k).alias("n_keys_approx"))


def approx_distinct_keys_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file, a sketch estimate of its distinct trimmed keys."""
    return approx_keys_per_file(_raw(spark, tables_dir))


def delivery_days(raw: DataFrame) -> DataFrame:
    """Per UTC calendar day from the first to the last landing: files, re-sent files, rows, keys.

    Days without any delivery appear with zeros, so a missed delivery is visible before a
    load. The calendar comes from the landing range (it grows with time, not with rows).
    """
    key = trimmed_key()
    rows = raw.select(F.to_date("landed_at").alias("landing_day"), "file_name", key.alias("key"))
    per_day = rows.groupBy("landing_day").agg(
        F.count_distinct("file_name").alias("n_files"),
        F.count_distinct(F.when(F.col("file_name").endswith("_resend.csv"), F.col("file_name"))).alias("n_resent"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.when(~is_missing("key"), F.col("key"))).alias("n_keys"))
    span = rows.agg(F.min("landing_day").alias("lo"), F.max("landing_day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("landing_day"))
    zero = F.lit(0).cast("bigint")
    return calendar.join(per_day, "landing_day", "left").select(
        "landing_day",
        F.coalesce(F.col("n_files").cast("bigint"), zero).alias("n_files"),
        F.coalesce(F.col("n_resent").cast("bigint"), zero).alias("n_resent_files"),
        F.coalesce(F.col("n_rows").cast("bigint"), zero).alias("n_rows"),
        F.coalesce(F.col("n_keys").cast("bigint"), zero).alias("n_keys"))


def delivery_days_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day: files, re-sent files, rows and keys, zeros on days without deliveries."""
    return delivery_days(_raw(spark, tables_dir))


def manifest_check(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """(file_name, expected_rows, delivered_rows, status): delivered files against the sender's counts.

    Status is ``unannounced``, ``complete``, ``missing``, ``short`` or ``over``. Both inputs are counted in one
    aggregation, so a large file is reduced to one row per task before the shuffle.
    """
    delivered = raw.select("file_name", F.lit(None).cast("bigint").alias("expected"), F.lit(1).cast("bigint").alias("n"))
    announced = manifest.select("file_name", F.col("n_rows").cast("bigint").alias("expected"), F.lit(0).cast("bigint").alias("n"))
    files = delivered.unionByName(announced).groupBy("file_name").agg(
        F.max("expected").alias("expected_rows"), F.sum("n").alias("delivered_rows"))
    expected, arrived = F.col("expected_rows"), F.col("delivered_rows")
    status = (F.when(expected.isNull(), "unannounced").when(arrived == expected, "complete")
              .when(arrived == 0, "missing").when(arrived < expected, "short").otherwise("over"))
    return files.withColumn("status", status)


def delivery_manifest_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file delivered or announced: expected and delivered rows, and whether they agree."""
    return manifest_check(_raw(spark, tables_dir), read_table(spark, tables_dir, "delivery_manifest"))


def periods(raw: DataFrame) -> DataFrame:
    """(id, valid_from, valid_to, values): the periods during which each user's cleaned values held.

    Versions without a valid time are left out. Successive versions with equal values are one
    period, and the last one of a user has no ``valid_to``.
    """
    prepared = mig.prepare_for_load(drop_columns(map_schema(raw, USERS.mappings), USERS.dropped))
    versions = prepared.withColumn("valid_from", parse_iso_millis_z("last_modified")).filter("valid_from is not null")
    distinct = dedup_by_key(versions, ["id", "valid_from"], mig.version_order())
    values = [c for c in LOAD_COLUMNS if c != "id"]
    by_time = [F.col("valid_from").asc()]
    repeats = F.col("has_prev") & reduce(and_, [F.col(c).eqNullSafe(F.col(f"prev_{c}")) for c in values])
    # Per user and day: the versions that change a value, each with the time of the day's next change.
    daily = sequence_within_key(distinct.withColumn("day", F.to_date("valid_from")), ["id", "day"], by_time, values)
    next_today = F.lead("valid_from").over(Window.partitionBy("id", "day").orderBy(*by_time))
    changes = daily.filter(~repeats).select("id", "valid_from", *values, "day", F.col("has_prev").alias("not_first"),
                                            next_today.alias("next_today"))
    # Other days matter only to a day's first and last change. Only those meet per user; the others stay apart by day.
    apart = F.when(F.col("not_first") & F.col("next_today").isNotNull(), F.col("day"))
    ordered = sequence_within_key(changes.withColumn("apart", apart), ["id", "apart"], by_time, values)
    # A day's first change may only repeat the values of an earlier day. The period then lasts until the day's next change.
    known = ordered.withColumn("starts", F.col("not_first") | ~repeats)
    known = known.withColumn("change", F.when(F.col("starts"), F.col("valid_from")).otherwise(F.col("next_today")))
    later = F.lead("change").over(Window.partitionBy("id", "apart").orderBy(*by_time))
    ended = known.filter("change IS NOT NULL").withColumn("valid_to", F.coalesce("next_today", later))
    return ended.filter("starts").select("id", "valid_from", "valid_to", *values)


def build_user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's cleaned values with the periods during which they held."""
    return periods(_raw(spark, tables_dir))


def withdrawal(raw: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """(id, op, values): target rows that change once the files landed in [since, until) are withdrawn.

    ``op`` is ``update`` with the values to go back to, or ``delete`` with NULLs for users that no other
    file delivered.
    """
    values = [c for c in LOAD_COLUMNS if c != "id"]
    gone = F.coalesce((F.col("landed_at") >= instant(since)) & (F.col("landed_at") < instant(until)), F.lit(False))
    before = mig.migrate(raw).select("id", F.struct(*values).alias("before"))
    after = mig.migrate(raw.filter(~gone)).select("id", F.struct(*values).alias("after"))
    changed = before.join(after, "id", "left").filter(~F.col("before").eqNullSafe(F.col("after")))
    op = F.when(F.col("after").isNull(), "delete").otherwise("update")
    return changed.select("id", op.alias("op"), "after.*")


def back_out_deliveries(spark: SparkSession, tables_dir: str, since: dt.datetime = WITHDRAWN_SINCE,
                        until: dt.datetime = WITHDRAWN_UNTIL) -> DataFrame:
    """The changes that take one week's deliveries back out of the target."""
    return withdrawal(_raw(spark, tables_dir), since, until)
