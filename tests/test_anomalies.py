"""Deliveries that depart from earlier ones."""

import datetime as dt

from ferry.plans.anomalies import delivery_anomalies

SCHEMA = "file_name string, landed_at timestamp, city string, code string"


def delivery(day, rows):
    return [(f"day{day:02}.csv", dt.datetime(2024, 1, 1) + dt.timedelta(days=day), *row) for row in rows]


def usual(day):
    """Made-up rows: one city in ten is missing, and codes have four digits."""
    return [(None if i % 10 == day % 3 else "Oslo", f"{1000 + i}") for i in range(40)]


def test_only_deliveries_unlike_earlier_ones_are_reported(spark):
    rows = [r for day in range(20) if day not in (12, 15) for r in delivery(day, usual(day))]
    rows += delivery(12, [(None, code) for _, code in usual(12)])
    rows += delivery(15, [(city, f" {code}") for city, code in usual(15)])
    found = delivery_anomalies(spark.createDataFrame(rows, SCHEMA), ["city", "code"]).collect()
    assert {(r.file_name, r.column_name, r.measure) for r in found} == {
        ("day12.csv", "city", "missing"), ("day15.csv", "code", "padded"),
        ("day15.csv", "code", "digits_only"), ("day15.csv", "code", "longer_than_4")}
    missing = next(r for r in found if r.measure == "missing")
    assert (missing.value, missing.usual) == (1.0, 0.1)


def test_first_deliveries_and_single_odd_rows_are_no_anomaly(spark):
    rows = [r for day in range(14) for r in delivery(day, usual(day))]
    rows += delivery(14, [("Åre", "1000"), *usual(14)[1:]]) + delivery(3, [("x", None)] * 40)
    assert delivery_anomalies(spark.createDataFrame(rows, SCHEMA), ["city", "code"]).count() == 0
    assert delivery_anomalies(spark.createDataFrame([], SCHEMA), ["city", "code"]).count() == 0
