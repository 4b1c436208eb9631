"""Operators on small hand-made rows, with odd values, against brute-force answers."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ferry.operators import audit, columns, constraints, dedup, filters
from ferry.plans.ordering import sequence_within_key

UTC = dt.timezone.utc
NOW = dt.datetime(2025, 1, 2, tzinfo=UTC)


def test_map_schema_fills_missing_columns_or_raises(spark):
    df = spark.createDataFrame([("1", "a")], "ID string, username string")
    out = columns.map_schema(df, [("id", "string", "id", "string"), ("username", "string", "user_name", "string"),
                                  ("created_at", "string", "created_at", "string")])
    assert out.columns == ["id", "user_name", "created_at"]
    assert out.collect()[0].asDict() == {"id": "1", "user_name": "a", "created_at": None}
    with pytest.raises(columns.MissingColumnsError):
        columns.map_schema(df, [("created_at", "string", "created_at", "string")], strict=True)


def test_drop_and_rename_ignore_case_and_absent_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, Last_Login int, c int")
    assert columns.drop_columns(df, ["LAST_LOGIN", "nope"]).columns == ["a", "c"]
    assert columns.rename_columns(df, {"A": "x", "nope": "y"}).columns == ["x", "Last_Login", "c"]


def test_dedup_rows_treats_nulls_as_equal_and_is_idempotent(spark):
    rows = [("1", None), ("1", None), ("1", ""), (" 1", None)]
    df = spark.createDataFrame(rows, "a string, b string")
    once = dedup.dedup_rows(df)
    assert once.count() == 3
    assert sorted(map(tuple, dedup.dedup_rows(once).collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_dedup_by_key_is_independent_of_partitioning(spark):
    rows = [(k % 7, v, t) for k in range(200) for v, t in [("b", 1), ("a", 1), ("c", None)]]
    df = spark.createDataFrame(rows, "k int, v string, t int")
    order = [F.col("t").desc_nulls_last()]
    first = sorted(map(tuple, dedup.dedup_by_key(df.repartition(1), ["k"], order).collect()))
    second = sorted(map(tuple, dedup.dedup_by_key(df.repartition(11, "v"), ["k"], order).collect()))
    assert first == second == [(k, "a", 1) for k in range(7)]


def test_split_required_partitions_rows(spark):
    rows = [("1", "a"), (None, "a"), ("", "a"), ("2", None), ("3", ""), ("4", "\t")]
    df = spark.createDataFrame(rows, "id string, user_name string")
    kept, quarantined = filters.split_required(df, ["id", "user_name"])
    assert sorted(r.id for r in kept.collect()) == ["1", "4"]
    reasons = Counter(r.reason for r in quarantined.collect())
    assert reasons == {"missing_id": 2, "missing_user_name": 2}


def test_unique_and_primary_key_semantics(spark):
    df = spark.createDataFrame([(None,), (None,), ("7",), ("7",), ("8",)], "id string")
    unique = {r.id: r.n_rows for r in constraints.repeated_keys(df, ["id"], primary=False).collect()}
    primary = {r.id: r.n_rows for r in constraints.repeated_keys(df, ["id"], primary=True).collect()}
    assert unique == {"7": 2}
    assert primary == {"7": 2, None: 2}
    single_null = spark.createDataFrame([(None,), ("1",)], "id string")
    assert constraints.repeated_keys(single_null, ["id"], primary=True).count() == 1


def test_length_and_type_counts(spark):
    df = spark.createDataFrame([("x" * 50, "7"), ("x" * 51, "7.5"), (None, "x"), ("é" * 50, None)],
                               "name string, age string")
    too_long = constraints.count_too_long(df, [("name", 50)]).collect()
    assert [(r.column_name, r.max_length, r.n_violations) for r in too_long] == [("name", 50, 1)]
    bad = constraints.count_invalid_types(df, [("age", "INT")]).collect()
    assert [(r.column_name, r.n_invalid) for r in bad] == [("age", 2)]


def test_fill_defaults_fills_only_absent_columns(spark):
    df = spark.createDataFrame([(1, None)], "id bigint, created_at timestamp")
    declared = [("id", "bigint", None), ("created_at", "timestamp", "CURRENT_TIMESTAMP"),
                ("last_modified", "timestamp", "CURRENT_TIMESTAMP"), ("phone", "string", None)]
    row = audit.fill_defaults(df, declared, NOW).collect()[0]
    assert row.created_at is None
    assert row.last_modified.replace(tzinfo=UTC) == NOW.replace(tzinfo=UTC) or row.last_modified == NOW.replace(tzinfo=None)
    assert row.phone is None


def test_apply_changes_moves_last_modified_only_on_real_change(spark):
    then = dt.datetime(2024, 1, 1)
    current = spark.createDataFrame([("1", "a", None, then, then), ("2", "b", "x", then, then)],
                                    "id string, user_name string, city string, created_at timestamp, last_modified timestamp")
    changes = spark.createDataFrame([("1", "a", None), ("2", "b", "y"), ("9", "z", None)],
                                    "id string, user_name string, city string")
    out = {r.id: r for r in audit.apply_changes(current, changes, "id", ["user_name", "city"], NOW).collect()}
    assert set(out) == {"1", "2"}
    assert out["1"].last_modified == then
    assert out["2"].city == "y" and out["2"].last_modified != then and out["2"].created_at == then
    again = audit.apply_changes(current, changes, "id", ["user_name", "city"], NOW)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.values()))


def test_sequence_within_key_matches_a_window_with_a_hot_key(spark):
    rows = [("hot", i, f"v{i % 5}") for i in range(3000)] + [(f"k{j}", i, f"v{i}") for j in range(50) for i in range(4)]
    rows += [("odd", 0, None), ("odd", 1, None), ("odd", 2, "x")]
    df = spark.createDataFrame(rows, "key string, t int, v string")
    got = sequence_within_key(df, "key", [F.col("t").asc()], ["v"], slice_by=F.floor(F.col("t") / 100))
    result = {(r.key, r.t): (r.seq, r.has_prev, r.prev_v) for r in got.collect()}
    by_key = {}
    for k, t, v in sorted(rows, key=lambda r: (r[0], r[1])):
        by_key.setdefault(k, []).append((t, v))
    for k, items in by_key.items():
        for i, (t, v) in enumerate(items):
            prev = items[i - 1][1] if i else None
            assert result[(k, t)] == (i + 1, i > 0, prev), (k, t)
