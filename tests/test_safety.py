"""Values and rows that must survive failures, typed input and line breaks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ferry.functions import timestamps, validity
from ferry.operators.columns import map_schema, replace_columns
from ferry.operators.filters import filter_required
from ferry.plans import incremental
from ferry.plans.accounts import phone_link_key
from ferry.plans.ordering import sequence_within_key
from ferry.session import run_folder
from tests.conftest import tables_dir


def test_text_with_a_final_line_break_is_not_valid(spark):
    row = spark.createDataFrame([("42\n", "2024-01-02\n", "2024-01-02T03:04:05.678Z\n", "2024-01-02 03:04:05\n",
                                  "0123456789 ext.12\n345")], "i string, d string, t string, s string, p string")
    found = row.select(validity.is_valid_int64("i"), validity.is_valid_date("d"), validity.is_valid_iso_timestamp("t"),
                       timestamps.parse_datetime_text("s"), phone_link_key(F.col("p"))).first()
    assert tuple(found) == (False, False, False, None, "123456789")


def test_typed_input_keeps_times_and_numeric_keys(spark):
    df = spark.createDataFrame([(7, dt.datetime(2024, 1, 2, 3, 4, 5, 678901)), (None, None)], "id bigint, at timestamp")
    text = map_schema(df, [("at", "timestamp", "created", "string")]).collect()
    assert text[0].created.endswith(":05.678Z") and "T" in text[0].created
    assert [r.id for r in filter_required(df, ["id"]).collect()] == [7]


def test_sequence_keeps_rows_that_differ_in_other_columns(spark):
    df = spark.range(5000).selectExpr("'hot' AS key", "id DIV 10 AS t", "id AS extra", "CAST(id % 3 AS string) AS v")
    found = sequence_within_key(df, "key", [F.col("t").asc(), F.col("extra").asc()], ["v"], slice_by=F.floor(F.col("t") / 50))
    assert found.select("extra", "seq").filter("seq = extra + 1").count() == 5000


def test_deliveries_of_other_runs_stay(spark):
    folder, root = tables_dir("sf0.001"), run_folder(spark, "runs")
    source = spark.read.parquet(f"{folder}/user_source.parquet")
    runs = spark.read.parquet(f"{folder}/extract_runs.parquet").filter("status = 'SUCCEEDED'")
    first = incremental.deliver_runs(runs.filter("run_id % 2 = 0"), source, root)
    assert set(source.columns) < set(first.columns)
    half = first.count()
    assert incremental.deliver_runs(runs.filter("run_id % 2 = 1"), source, root).count() > half


def test_replace_columns_in_place(spark):
    df = spark.createDataFrame([(1, " a ", "x")], "id int, name string, city string")
    found = replace_columns(df, {"name": F.trim("name"), "city": F.upper("city")})
    assert found.columns == df.columns and tuple(found.first()) == (1, "a", "X")
