"""Column expressions on hand-made values, including malformed ones."""

import datetime as dt

from pyspark.sql import functions as F

from ferry.functions import (
    is_valid_date,
    is_valid_int64,
    is_valid_iso_timestamp,
    iso_to_datetime_text,
    parse_datetime_text,
    parse_iso_millis_z,
    strip_spaces,
)

UTC = dt.timezone.utc


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_iso_parse_accepts_only_the_layer_form(spark):
    values = ["2023-05-06T07:08:09.987Z", "2023-05-06T07:08:09Z", "2023-05-06T07:08:09.987654Z",
              "2023-05-06T07:08:09.987+05:30", "2023-05-06 07:08:09.987Z", "2023-02-30T07:08:09.987Z",
              "2024-01-01T24:00:00.000Z", "", "not-a-date", None, "2024-02-29T23:59:59.999Z"]
    got = _one(spark, values, lambda c: F.unix_micros(parse_iso_millis_z(c)))
    assert got[0] == int(dt.datetime(2023, 5, 6, 7, 8, 9, 987000, tzinfo=UTC).timestamp() * 1_000_000)
    assert got[1:10] == [None] * 9
    assert got[10] is not None


def test_iso_parse_ignores_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _one(spark, ["2023-05-06T07:08:09.987Z"], lambda c: F.unix_micros(parse_iso_millis_z(c)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [1683356889987000]


def test_datetime_text_drops_the_fraction_without_rounding(spark):
    got = _one(spark, ["2023-05-06T07:08:09.987Z", "2023-05-06T07:08:09.999Z", "2023-02-30T00:00:00.000Z", None],
               iso_to_datetime_text)
    assert got == ["2023-05-06 07:08:09", "2023-05-06 07:08:09", None, None]


def test_datetime_text_parses_back(spark):
    got = _one(spark, ["2023-05-06 07:08:09", "2023-05-06T07:08:09", "2023-02-30 00:00:00"],
               lambda c: F.unix_micros(parse_datetime_text(c)))
    assert got == [1683356889000000, None, None]


def test_strip_spaces_keeps_tabs_and_no_break_spaces(spark):
    got = _one(spark, ["  7 ", "\t7", "7 ", "   ", None, " a b "], strip_spaces)
    assert got == ["7", "\t7", "7 ", "", None, "a b"]


def test_int_validity(spark):
    got = _one(spark, ["7", " 7\t", "+7", "-0", "007", "7.5", "x", "", None, "9223372036854775807",
                       "9223372036854775808"], is_valid_int64)
    assert got == [True, True, True, True, True, False, False, False, None, True, False]


def test_date_and_timestamp_validity(spark):
    assert _one(spark, ["2024-02-29", "2023-02-29", "2023-2-1", None], is_valid_date) == [True, False, False, None]
    assert _one(spark, ["2024-01-01T00:00:00.000Z", "2024-01-01T00:00:00Z", None],
                is_valid_iso_timestamp) == [True, False, None]
