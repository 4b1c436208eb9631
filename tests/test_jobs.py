"""Jobs end to end: the validated reload, the sequence's failure handling, reruns, brute-force checks."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ferry.plans import accounts, checks, history, migrate, steps, target
from ferry.session import run_folder
from tests.conftest import tables_dir

NOW = dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc)


def test_incremental_merge_rerun_changes_nothing(spark):
    folder = tables_dir("sf0.01")
    once = target.incremental_migrate_window(spark, folder)
    src = spark.read.parquet(f"{folder}/user_source.parquet")
    twice = target.incremental_migrate(src, once, steps.WINDOW_SINCE, steps.WINDOW_UNTIL, NOW)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_update_with_identical_values_keeps_last_modified(spark):
    folder = tables_dir("sf0.01")
    cur = spark.read.parquet(f"{folder}/user_target.parquet")
    same = cur.select("id", "user_name", "Email", "age", "city", "country", "status", "phone",
                      F.lit(1).cast("bigint").alias("change_id"), F.lit(NOW).alias("requested_at"))
    out = target.apply_change_requests(cur, same, NOW)
    assert out.filter(F.col("last_modified") == F.lit(NOW)).count() == 0


def test_stage_counts_never_rise(spark):
    counts = {r.stage: r.n_rows for r in steps.stage_row_counts(spark, tables_dir("sf0.01")).collect()}
    assert counts["read"] >= counts["exact_dedup"] >= counts["required"] >= counts["key_dedup"]
    assert counts["key_dedup"] == migrate.migrate_users(spark, tables_dir("sf0.01")).count()


def test_quarantine_and_kept_rows_cover_the_deduplicated_rows(spark):
    raw = spark.read.parquet(f"{tables_dir('sf0.01')}/user_raw.parquet")
    std = migrate.standardize(raw)
    kept, quarantined = steps.quarantine(std)
    assert kept.count() + quarantined.count() == std.count()


def test_phone_components_match_union_find(spark):
    src = spark.read.parquet(f"{tables_dir('sf0.01')}/user_source.parquet")
    got = {r.id: r.component_id for r in accounts.phone_components(src).collect()}
    groups = defaultdict(list)
    import re
    for r in src.select("id", "phone").collect():
        digits = re.sub(r"[^0-9]", "", re.sub(r" ext\..*$", "", r.phone)) if r.phone is not None else ""
        groups[digits[-9:] if len(digits) >= 9 else ("solo", r.id)].append(r.id)
    for members in groups.values():
        for m in members:
            assert got[m] == min(members)


def test_near_duplicates_match_brute_force(spark):
    src = spark.read.parquet(f"{tables_dir('sf0.01')}/user_source.parquet")
    got = {(r.id_a, r.id_b): r.similarity for r in accounts.fuzzy_duplicate_accounts(spark, tables_dir("sf0.01")).collect()}
    import re
    rows = src.select("id", "city", "username").collect()
    by_city = defaultdict(list)
    for r in rows:
        if r.city is None:
            continue
        name = re.sub(r"[0-9]", "", r.username.strip(" ").lower())
        sh = {name[i:i + 3] for i in range(len(name) - 2)}
        if sh:
            by_city[r.city].append((r.id, sh))
    expected = {}
    for items in by_city.values():
        for i, (a, sa) in enumerate(items):
            for b, sb in items[i + 1:]:
                j = len(sa & sb) / len(sa | sb)
                if j >= 0.8:
                    expected[(min(a, b), max(a, b))] = j
    assert set(got) == set(expected)
    for k, v in got.items():
        assert v == pytest.approx(expected[k])


def test_approximate_keys_per_file_within_five_percent(spark):
    folder = tables_dir("sf0.1")
    approx = {r.file_name: r.n_keys_approx for r in history.approx_distinct_keys_per_file(spark, folder).collect()}
    exact = {r.file_name: r.n_keys for r in history.file_delivery_counts(spark, folder).collect()}
    for name, n in exact.items():
        assert abs(approx[name] - n) <= 0.05 * n


def test_approximate_profile_within_five_percent(spark):
    folder = tables_dir("sf0.1")
    approx = {(r.column_name, r.metric): r.value for r in checks.quality_profile_approx(spark, folder).collect()}
    exact = {(r.column_name, r.metric): r.value for r in checks.quality_profile_columns(spark, folder).collect()}
    for key, value in exact.items():
        if key[1] == "distinct_count":
            assert abs(approx[key] - value) <= 0.05 * value
        else:
            assert approx[key] == value


def test_length_quantiles_on_raw_within_one_percent(spark):
    folder = tables_dir("sf0.01")
    raw = checks.map_raw_schema(spark, folder)
    out = checks.approx_text_length_quantiles(spark, folder).collect()
    lengths = defaultdict(list)
    for r in raw.collect():
        for c in raw.columns:
            if r[c] is not None:
                lengths[c].append(len(r[c]))
    for r in out:
        vals = sorted(lengths[r.column_name])
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.length_at_q]
        assert ranks and min(abs(k - r.q * n) for k in ranks) <= 0.01 * n + 1


def test_publish_results_appends_under_context(spark):
    folder = tables_dir("sf0.001")
    location = run_folder(spark, "pub")
    first = checks.publish_raw_quality(spark, folder, location).count()
    checks.publish_raw_quality(spark, folder, location, evaluated_at=NOW + dt.timedelta(days=1))
    stored = spark.read.parquet(location)
    assert stored.count() == 2 * first
    assert os.path.isdir(location.replace("file:", "") + "/context=raw_layer_quality")


def test_near_duplicates_of_every_length_meet_on_few_keys(spark):
    import random
    draw = random.Random(5)
    parts = ["bel", "bri", "fin", "lum", "ola", "ros", "tev", "vin", "å", "🙂", "."]
    names = ["".join(draw.choices(parts, k=draw.randint(1, 9))) for _ in range(150)]
    names += [n + draw.choice(parts) for n in names] + [n[1:] for n in names] + names[:40]
    rows = [(i, f" {n}{i} ", draw.choice(["A", "B"])) for i, n in enumerate(names)]
    source = spark.createDataFrame(rows, "id bigint, username string, city string").cache()
    shingles = {i: {n[k:k + 3] for k in range(len(n) - 2)} for i, n in enumerate(names)}
    for threshold in (0.5, 0.8, 1.0):
        alike = {(a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) for a, _, c in rows for b, _, d in rows
                 if a < b and c == d and shingles[a] and shingles[b]}
        got = {(r.id_a, r.id_b): r.similarity for r in accounts.near_duplicate_names(source, threshold).collect()}
        assert got == pytest.approx({pair: s for pair, s in alike.items() if s >= threshold})
    # 2,000 names that all hold one passage, each with others around it, are not compared pair by pair.
    many = [(i, "A", "".join(draw.choices(parts[:8], k=2)) + "quax" + "".join(draw.choices(parts[:8], k=3))) for i in range(2000)]
    keys = accounts._meeting_keys(spark.createDataFrame(many, "name_id bigint, city string, norm string"), 0.8)
    sizes = [r["count"] for r in keys.groupBy("key").count().collect()]
    assert sum(n * (n - 1) // 2 for n in sizes) < 2000 * 1999 // 2 / 10
