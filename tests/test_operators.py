"""Generic operators on small made-up frames."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from crashlake.functions.keys import encode_natural_key, surrogate_key
from crashlake.operators.dedup import dedup_by_key, earliest_by_key, latest_by_key
from crashlake.operators.joins import bounded_broadcast, lookup_optional, lookup_required, reject_unmatched
from crashlake.operators.series import fill_daily_gaps, longest_streaks, rolling_day_sum


def _d(day: int) -> dt.date:
    return dt.date(2019, 1, day)


def test_dedup_survivor_is_fixed_and_whole(spark):
    df = spark.createDataFrame(
        [("a", "x", None, 1.0), ("a", "x", 5, None), ("a", "x", 5, 2.0), (None, "x", 1, 1.0), (None, "x", 0, 1.0)],
        "k1 string, k2 string, v int, w double",
    )
    once = {(r.k1, r.k2): (r.v, r.w) for r in dedup_by_key(df, ["k1", "k2"]).collect()}
    # NULLs sort last, and both attributes come from the same row.
    assert once == {("a", "x"): (5, 2.0), (None, "x"): (0, 1.0)}
    again = {(r.k1, r.k2): (r.v, r.w) for r in dedup_by_key(df.repartition(3), ["k1", "k2"]).collect()}
    assert again == once


def test_latest_and_earliest_versions(spark):
    df = spark.createDataFrame(
        [("A-1", 1, "old"), ("A-1", 3, "new"), ("A-1", 2, "mid"), ("A-2", 7, "only")], "id string, t int, v string"
    )
    assert {r.id: r.v for r in latest_by_key(df, ["id"], "t").collect()} == {"A-1": "new", "A-2": "only"}
    assert {r.id: r.v for r in earliest_by_key(df, ["id"], "t").collect()} == {"A-1": "old", "A-2": "only"}


def test_lookups(spark):
    fact = spark.createDataFrame([("x", "S"), ("y", "S"), (None, "S")], "city string, state string")
    dim = spark.createDataFrame([(1, "x", "S"), (2, "y", "T")], "id int, name string, code string")
    pairs = [("city", "name"), ("state", "code")]
    assert [r.id for r in lookup_required(fact, dim, pairs, ["id"]).collect()] == [1]
    assert sorted((r.city, r.id) for r in lookup_optional(fact, dim, pairs, ["id"]).collect()
                  if r.city) == [("x", 1), ("y", None)]
    assert sorted(str(r.city) for r in reject_unmatched(fact, dim, pairs).collect()) == ["None", "y"]


def _hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_broadcast_only_below_bound(spark):
    assert _hinted(bounded_broadcast(spark.range(3), 5))
    assert not _hinted(bounded_broadcast(spark.range(10), 5))


def test_day_series(spark):
    daily = spark.createDataFrame(
        [("A", _d(1), 2), ("A", _d(2), 1), ("A", _d(5), 4), ("B", _d(3), 1), ("B", _d(4), 1), ("B", _d(5), 1)],
        "g string, day date, n long",
    )
    filled = {(r.g, r.day): r.n for r in fill_daily_gaps(daily, ["g"], "day", "n").collect()}
    assert len(filled) == 10 and filled[("A", _d(3))] == 0 and filled[("B", _d(1))] == 0
    rolled = {(r.g, r.day): r.total for r in rolling_day_sum(daily, ["g"], "day", "n", 3, "total").collect()}
    assert rolled[("A", _d(2))] == 3 and rolled[("A", _d(5))] == 4 and rolled[("B", _d(5))] == 3
    streaks = {r.g: (r.active_days, r.longest_streak, r.streak_start) for r in
               longest_streaks(daily.select("g", "day"), ["g"], "day").collect()}
    assert streaks == {"A": (3, 2, _d(1)), "B": (3, 3, _d(3))}


text = st.one_of(st.none(), st.text(alphabet="ab:~1ñ ", max_size=4))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(text, text), min_size=1, max_size=40, unique=True))
def test_key_encoding_is_injective(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    rows = df.select(encode_natural_key("a", "b").alias("e"), surrogate_key("a", "b").alias("k")).collect()
    assert len({r.e for r in rows}) == len(pairs)
    assert len({r.k for r in rows}) == len(pairs)
    assert all(r.k is not None and r.k >= 0 for r in rows)
