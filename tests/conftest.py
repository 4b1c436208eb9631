import datetime
import os
import tempfile

import duckdb
import pytest

from ferry.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.01") -> str:
    return os.path.join(DATA_DIR, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("ferry-tests", master="local[*]",
                            conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not (sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(sql: str, folder: str):
    """Run DuckDB SQL over every parquet table of ``folder`` registered as a view; pandas result."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None:
        return None
    try:
        import pandas as pd
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "to_pydatetime"):
        value = value.to_pydatetime()
    if isinstance(value, datetime.date) and not isinstance(value, datetime.datetime):
        value = datetime.datetime(value.year, value.month, value.day)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        value = value.replace(tzinfo=None)
    if isinstance(value, float) and value.is_integer():
        return int(value)
    return value


def rows_of(pdf, columns):
    return sorted((tuple(_norm(v) for v in rec) for rec in pdf[list(columns)].itertuples(index=False)),
                  key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(df, expected_pdf, float_tol=None):
    """The Spark result equals the expected rows as a multiset (columns by name)."""
    got = df.toPandas()
    assert list(got.columns) == list(expected_pdf.columns), (list(got.columns), list(expected_pdf.columns))
    a, b = rows_of(got, got.columns), rows_of(expected_pdf, got.columns)
    assert len(a) == len(b), (len(a), len(b))
    if float_tol is None:
        assert a == b
    else:
        for ra, rb in zip(a, b):
            for va, vb in zip(ra, rb):
                if isinstance(va, float) or isinstance(vb, float):
                    assert abs(va - vb) <= float_tol, (ra, rb)
                else:
                    assert va == vb, (ra, rb)
