"""Readers and writers: delimited files keep every value, single-file delivery, JDBC, catalog tables."""

import datetime as dt
import os

import pytest

from ferry.sources import  delimited, fs
from tests.conftest import tables_dir

# Made-up values for the test: separators, quotes, line breaks, padding and non-Latin text.
ODD = ["plain", "a,b", 'say "hi"', "line\nbreak", "cr\r\nlf", "  padded  ", "\ttab", "nbsp ", "",
       None, "007", "Ωμέγα", "кириллица", '"', ",", " ", '""']


def _rows(spark):
    return spark.createDataFrame([(str(i), v, v) for i, v in enumerate(ODD)], "id string, a string, b string")


def test_round_trip_keeps_every_value(spark, scratch):
    df = _rows(spark)
    delimited.csv_sink(df.repartition(3), f"{scratch}/out")
    back = delimited.csv_scan(spark, f"{scratch}/out", columns=["id", "a", "b"])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert len([f for f in fs.list_files(spark, f"{scratch}/out") if "part-" in f]) > 1


def test_header_order_mismatch_is_refused(spark, scratch):
    df = _rows(spark)
    delimited.csv_sink(df.coalesce(1), f"{scratch}/in/one")
    delimited.csv_sink(df.select("b", "a", "id").coalesce(1), f"{scratch}/in/two")
    paths = [f"{scratch}/in/one", f"{scratch}/in/two"]
    with pytest.raises(Exception):
        delimited.csv_scan(spark, paths, columns=["id", "a", "b"]).collect()
    matches = {r.header_matches for r in delimited.header_matches(spark, paths, ["id", "a", "b"]).collect()}
    assert matches == {True, False}
    with pytest.raises(delimited.HeaderMismatchError):
        delimited.csv_scan_checked(spark, paths, ["id", "a", "b"])
    assert delimited.csv_scan_checked(spark, paths[0], ["id", "a", "b"]).count() == len(ODD)


def test_named_delivery_is_one_file_replacing_the_last(spark, scratch):
    df = _rows(spark)
    folder = f"{scratch}/named"
    path = delimited.csv_sink_named(df.repartition(4), folder, "users.csv")
    path = delimited.csv_sink_named(df.repartition(4), folder, "users.csv")
    files = [p.rsplit("/", 1)[-1] for p in fs.list_files(spark, folder)]
    assert [f for f in files if not f.startswith(".")] == ["users.csv"]
    back = delimited.csv_scan(spark, path, columns=["id", "a", "b"])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    empty = delimited.csv_sink_named(df.limit(0), folder, "empty.csv")
    with open(empty.replace("file:", ""), encoding="utf-8") as fh:
        assert fh.read().strip() == "id,a,b"


def test_named_delivery_is_written_and_read_in_parts(spark, scratch, monkeypatch):
    joined = []
    join = delimited._join_files
    monkeypatch.setattr(delimited, "_join_files", lambda s, parts, to: (joined.extend(parts), join(s, parts, to, 10)))
    df = _rows(spark).repartition(4)
    expected = sorted(map(tuple, df.collect()), key=str)
    delimited.csv_sink_named(df.limit(3), f"{scratch}/named", "users.csv")
    path = delimited.csv_sink_named(df, f"{scratch}/named", "users.csv")
    assert len(joined) > 5
    whole = delimited.csv_scan(spark, path, columns=["id", "a", "b"])
    assert sorted(map(tuple, whole.collect()), key=str) == expected
    for size in (7, 40, 1000):
        back = delimited.csv_scan_named(spark, path, ["id", "a", "b"], split_bytes=size)
        assert sorted(map(tuple, back.collect()), key=str) == expected
        assert back.rdd.getNumPartitions() > 1 or size == 1000
    with pytest.raises(delimited.HeaderMismatchError):
        delimited.csv_scan_named(spark, path, ["id", "b", "a"])


def test_recursive_scan_tags_files_and_adds_no_folder_columns(spark, scratch):
    df = _rows(spark)
    delimited.csv_sink(df.coalesce(1), f"{scratch}/tree/2024/01/02")
    delimited.csv_sink(df.coalesce(1), f"{scratch}/tree/2024/02/03")
    back = delimited.with_file_name(delimited.csv_scan(spark, f"{scratch}/tree", columns=["id", "a", "b"],
                                                       recursive=True))
    assert back.columns == ["id", "a", "b", "file_name"]
    assert back.count() == 2 * len(ODD)
    assert back.select("file_name").distinct().count() == 2


DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
