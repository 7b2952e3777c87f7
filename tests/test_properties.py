"""Operators against brute-force Python versions on small invented rows, NULLs and repeats included."""

import datetime as dt
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from fieldbook.operators.merge import latest_per_key
from fieldbook.plans import weather as W

small = st.one_of(st.none(), st.integers(0, 3))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(small, small, small, st.sampled_from(["a", "b", None])), min_size=0, max_size=30))
def test_latest_per_key_matches_brute_force(spark, rows):
    # made-up (key, order, tie-break, payload) rows
    df = spark.createDataFrame(rows, "k int, o int, t int, v string")
    got = sorted((tuple(r) for r in latest_per_key(df, ["k"], ["o", "t", "v"]).collect()), key=str)

    def rank(row):
        return tuple((x is not None, x if x is not None else 0) for x in row[1:])

    best = {}
    for row in rows:
        if row[0] not in best or rank(row) > rank(best[row[0]]):
            best[row[0]] = row
    assert got == sorted(best.values(), key=str)


stations = st.sampled_from(["000001", "999999", "A00001", None])
days = st.one_of(st.none(), st.dates(dt.date(1999, 12, 30), dt.date(2000, 1, 2)))
visibility = st.one_of(st.none(), st.integers(0, 400))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(stations, days, visibility), min_size=0, max_size=40))
def test_low_visibility_days_matches_brute_force(spark, rows):
    # made-up observations: station, date, visibility
    df = spark.createDataFrame(rows, "WeatherStation string, ObservationDate date, VisibilityDistance int")
    got = {(r[0], r[1]): r[2] for r in W.low_visibility_days(df).collect()}
    pairs = {(s, d) for s, d, v in rows if v is not None and v < 200}
    want = defaultdict(int)
    for s, d in pairs:
        want[(s, d.year if d else None)] += 1 if s is not None else 0
    assert got == dict(want)
