import pytest
from pyspark.sql import functions as F

from ferry import reference_sql
from ferry.operators.columns import MissingColumnsError
from ferry.plans import migrate as m
from ferry.plans.stages import StageError
from tests.conftest import assert_same_rows, duck, tables_dir


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_migrate_users_matches_reference_sql(spark, scale):
    folder = tables_dir(scale)
    got = m.migrate_users(spark, folder)
    assert got.columns == ["id", "user_name", "Email", "age", "city", "country", "status", "phone", "created_at"]
    assert_same_rows(got, duck(reference_sql.load("ferry.plans", "migrate_users"), folder))


def test_migrate_users_on_odd_rows(spark):
    import os
    from tests.conftest import DATA_DIR
    folder = os.path.join(DATA_DIR, "odd")
    assert_same_rows(m.migrate_users(spark, folder), duck(reference_sql.load("ferry.plans", "migrate_users"), folder))


def test_migrate_plans_one_shuffle_after_a_partial_per_key_limit(spark):
    df = m.migrate_users(spark, tables_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    below_shuffle = plan[plan.index("Exchange"):]
    assert "WindowGroupLimit" in below_shuffle and "Partial" in below_shuffle
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    read_schema = plan[plan.index("ReadSchema: struct<"):].split(">")[0]
    assert "file_name" not in read_schema and "last_login" not in read_schema


def test_key_holding_a_third_of_rows_keeps_one_survivor(spark):
    # Made-up rows: one key carries a third of all versions.
    cols = ", ".join(f"{c} string" for c in ["id", "username", "email", "age", "city", "country", "created_date",
                                             "status", "phone", "last_login", "created_at", "last_modified"])
    rows = [("100" if i % 3 == 0 else f"k{i}", f"u{i}", None, None, None, None, None, None, None, None, None,
             f"2024-01-01T00:00:{i % 60:02d}.{i % 1000:03d}Z") for i in range(3000)]
    out = m.migrate(spark.createDataFrame(rows, cols).repartition(8))
    hot = out.filter(F.col("id") == "100").collect()
    assert len(hot) == 1 and hot[0]["user_name"] == "u2997"
    assert out.count() == 1 + 2000


def test_survivor_does_not_depend_on_partitioning(spark):
    raw = spark.read.parquet(tables_dir("sf0.01") + "/user_raw.parquet")
    a = m.migrate(raw.repartition(1)).toPandas().sort_values("id").reset_index(drop=True)
    b = m.migrate(raw.repartition(13, "email")).toPandas().sort_values("id").reset_index(drop=True)
    assert a.equals(b)


def test_edge_rows(spark):
    # Hand-made rows covering padding, blanks, tabs, leading zeros and bad timestamps.
    cols = ["id", "username", "email", "age", "city", "country", "created_date", "status", "phone",
            "last_login", "created_at", "last_modified", "file_name", "landed_at"]
    base = ["x@e", "1", "c", "k", "2024-01-01", "ACTIVE", None, None]
    rows = [
        ("7", "a", *base, "2023-05-06T07:08:09.987Z", "2024-01-01T00:00:00.000Z"),
        (" 7 ", "b", *base, "2023-05-06T07:08:09Z", "2024-02-01T00:00:00.000Z"),
        ("07", "c", *base, "2023-02-30T07:08:09.987Z", "2024-01-01T00:00:00.000Z"),
        ("8", "   ", *base, None, "2024-01-01T00:00:00.000Z"),
        ("  ", "d", *base, None, "2024-01-01T00:00:00.000Z"),
        (None, "e", *base, None, "2024-01-01T00:00:00.000Z"),
        ("9", "\t", *base, "2023-05-06T07:08:09.987Z", None),
        ("10", "old", *base, "2023-05-06T07:08:09.987Z", "2024-01-01T00:00:00.000Z"),
        ("10", "", *base, "2023-05-06T07:08:09.987Z", "2024-03-01T00:00:00.000Z"),
    ]
    df = spark.createDataFrame([(*r, "f.csv", None) for r in rows],
                               ", ".join(f"{c} string" for c in cols[:-1]) + ", landed_at timestamp")
    out = {r["id"]: r.asDict() for r in m.migrate(df).collect()}
    assert set(out) == {"7", "07", "9", "10"}
    assert out["7"]["user_name"] == "b" and out["7"]["created_at"] is None
    assert out["07"]["created_at"] is None
    assert out["9"]["user_name"] == "\t"
    assert out["10"]["user_name"] == "old"
    ok = m.migrate(df.filter(F.col("id") == "7").limit(1)).collect()
    assert ok[0]["created_at"] == "2023-05-06 07:08:09"


def test_v1_source_fills_audit_columns_with_nulls(spark):
    out = m.migrate_v1_source_users(spark, tables_dir("sf0.001"))
    assert out.filter(F.col("created_at").isNotNull()).count() == 0
    assert out.count() == m.migrate_source_users(spark, tables_dir("sf0.001")).count()
    with pytest.raises(StageError) as err:
        m.migrate_v1_source(spark, tables_dir("sf0.001"), strict=True)
    assert err.value.stage == "map"
    assert isinstance(err.value.__cause__, MissingColumnsError)
    assert "created_at" in str(err.value)


def test_typed_source_keeps_every_created_at(spark):
    out = m.migrate_source_users(spark, tables_dir("sf0.001"))
    src = spark.read.parquet(tables_dir("sf0.001") + "/user_source.parquet")
    expected = src.filter(F.btrim("username", F.lit(" ")) != "").count()
    assert out.count() == expected
    nulls_src = src.filter(F.btrim("username", F.lit(" ")) != "").filter(F.col("created_at").isNull()).count()
    assert out.filter(F.col("created_at").isNull()).count() == nulls_src


def test_rows_differing_only_in_dropped_columns_collapse(spark):
    cols = ", ".join(f"{c} string" for c in ["id", "username", "email", "age", "city", "country", "created_date",
                                             "status", "phone", "last_login", "created_at", "last_modified"])
    base = ["7", "a", "e", "1", "c", "k"]
    rows = [(*base, "2024-01-01", "ACTIVE", None, "2024-01-01T00:00:00.000Z", None, None),
            (*base, "2023-12-31", "ACTIVE", None, None, None, None)]
    assert m.standardize(spark.createDataFrame(rows, cols)).count() == 1


def test_window_excludes_since_and_includes_until(spark):
    import datetime as dt
    from ferry.plans.steps import extract_window
    utc = dt.timezone.utc
    since, until = dt.datetime(2024, 6, 1, tzinfo=utc), dt.datetime(2024, 7, 1, tzinfo=utc)
    stamps = [since, since + dt.timedelta(microseconds=1), until, until + dt.timedelta(microseconds=1), None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(stamps)], "id int, last_modified timestamp")
    assert sorted(r.id for r in extract_window(df, since, until).collect()) == [1, 2]
