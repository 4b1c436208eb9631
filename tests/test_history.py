"""User histories: periods that last over days, several changes in a day, copies, and odd rows."""

import random

from pyspark.sql import functions as F

from ferry.plans import history
from ferry.plans.ordering import sequence_within_key
from ferry.spec import RAW_FILE_COLUMNS

SCHEMA = ", ".join(f"{c} string" for c in RAW_FILE_COLUMNS)


def _versions(spark, rows):
    """Raw rows of made-up (id, username, city, last_modified); the other columns are NULL."""
    given = [dict(zip(("id", "username", "city", "last_modified"), r)) for r in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_FILE_COLUMNS) for r in given], SCHEMA)


def _periods(rows):
    """The same periods, one user after the other in plain Python."""
    users = {}
    for key, name, city, at in rows:
        if (key or "").strip(" ") and (name or "").strip(" ") and at and at.endswith("Z"):
            users.setdefault(key.strip(" "), {}).setdefault(at, []).append((name.strip(" "), city))
    found = []
    for key, versions in users.items():
        starts = []
        for at in sorted(versions):
            values = min(versions[at], key=lambda v: (v[0], v[1] is None, v[1] or ""))
            if not starts or starts[-1][1:] != values:
                starts.append((at, *values))
        ends = [s[0] for s in starts[1:]] + [None]
        found += [(key, start[0], end, *start[1:]) for start, end in zip(starts, ends)]
    return sorted(found, key=str)


def test_periods_match_a_plain_walk_over_each_user(spark):
    pick = random.Random(7)
    rows = [(pick.choice(["1", " 1", "2", "3", "4 ", "", None]), pick.choice(["ann", "ann ", "bob", "", None]),
             pick.choice(["Rome", "Rome", None, ""]),
             pick.choice([f"2024-01-{pick.randint(1, 28):02}T{pick.randint(0, 5):02}:00:00.000Z"] * 20 + ["soon", "", None]))
            for _ in range(1500)]
    rows += [("still", "eve", None, f"2024-02-{d:02}T{h:02}:00:00.000Z") for d in range(1, 20) for h in (1, 2, 3)]
    rows += rows[:300]
    shown = [F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'") for c in ("valid_from", "valid_to")]
    got = history.periods(_versions(spark, rows)).select("id", *shown, "user_name", "city")
    assert sorted(map(tuple, got.collect()), key=str) == _periods(rows)


def test_a_history_needs_three_shuffles_and_no_join(spark):
    plan = history.periods(_versions(spark, [("1", "ann", "Rome", "2024-01-01T00:00:00.000Z")]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3 and plan.count("Exchange") == 3
    assert "Join" not in plan


def test_a_key_of_several_columns_gives_the_same_sequence_with_and_without_slices(spark):
    rows = [(k, day, t, v) for k in ("a", None) for day in (1, None) for t, v in ((1, "x"), (2, None), (3, "y"))]
    df = spark.createDataFrame(rows, "k string, day int, t int, v string")
    found = [sequence_within_key(df, ["k", "day"], [F.col("t").asc()], ["v"], slice_by=s) for s in (None, F.col("t"))]
    plain, sliced = [sorted(map(tuple, d.select("k", "day", "t", "seq", "has_prev", "prev_v").collect()), key=str) for d in found]
    assert plain == sliced and {r[2:] for r in plain} == {(1, 1, False, None), (2, 2, True, "x"), (3, 3, True, None)}
