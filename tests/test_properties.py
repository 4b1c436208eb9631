"""Property tests: the migration equals a plain-Python statement of its rules on generated rows,
whatever the partitioning, and deduplication is idempotent."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ferry.operators.dedup import dedup_rows
from ferry.plans.migrate import migrate
from ferry.spec import RAW_FILE_COLUMNS

# Made-up pieces for generated rows: padded, tab-led and zero-led keys, blank names, good and bad timestamps.
IDS = ["1", " 1", "1 ", "01", "\t1", "2", "", "  ", None]
NAMES = ["a", "b", " a ", "", "   ", "\t", "é", None]
TEXT = ["x", "X", "", None, "ü"]
STAMPS = ["2024-01-01T00:00:00.000Z", "2024-01-01T00:00:00.001Z", "2024-03-01T10:00:00.999Z",
          "2024-02-30T00:00:00.000Z", "2024-01-01T00:00:00Z", "2024-01-01 00:00:00.000Z", "", None]
SHAPE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$")

row = st.tuples(st.sampled_from(IDS), st.sampled_from(NAMES), st.sampled_from(TEXT), st.sampled_from(TEXT),
                st.sampled_from(STAMPS), st.sampled_from(STAMPS))


def _parse(text):
    if text is None or not SHAPE.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%fZ")
    except ValueError:
        return None


def _expected(rows):
    """The migration's rules, row by row, in plain Python."""
    std = {(i, n, e, "30", c, "k", "ACTIVE", None, ca, lm) for i, n, e, c, ca, lm in rows}
    prepared = []
    for i, n, e, age, c, k, s, p, ca, lm in std:
        i = i.strip(" ") if i is not None else None
        n = n.strip(" ") if n is not None else None
        parsed = _parse(ca)
        ca = parsed.strftime("%Y-%m-%d %H:%M:%S") if parsed else None
        if i and n:
            prepared.append((i, n, e, age, c, k, s, p, ca, lm))
    best = {}
    for r in prepared:
        v = _parse(r[9])
        sort = ((v is None, -(v - dt.datetime(1970, 1, 1)).total_seconds() if v else 0),
                *[(x is None, x or "") for x in r[1:10]])
        if r[0] not in best or sort < best[r[0]][0]:
            best[r[0]] = (sort, r)
    return sorted(r[:9] for _, r in best.values())


def _frame(spark, rows):
    data = [(i, n, e, "30", c, "k", "2024-01-01", "ACTIVE", None, None, ca, lm) for i, n, e, c, ca, lm in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in RAW_FILE_COLUMNS))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_migration_matches_its_rules_under_any_partitioning(spark, rows):
    df = _frame(spark, rows)
    expected = _expected(rows)
    for parts in (1, 5):
        got = sorted(tuple(r) for r in migrate(df.repartition(parts)).collect())
        assert got == expected


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_exact_dedup_is_idempotent(spark, rows):
    once = dedup_rows(_frame(spark, rows))
    twice = dedup_rows(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert once.count() == len({tuple(r) for r in _frame(spark, rows).collect()})
