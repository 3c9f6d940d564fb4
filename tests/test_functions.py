"""Parsing and key functions on hand-written odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crashlake.functions.keys import surrogate_key, surrogate_key_if_complete
from crashlake.functions.parsing import fold_name, parse_local_timestamp, parse_number, parse_whole_number


def _one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_parse_local_timestamp(spark):
    values = [
        "2016-02-08 05:46:00",
        "2018-06-03 08:38:00.000000000",
        "2018-06-03 08:38:00.123456789",
        "2018-06-03 08:38:00.5",
        "2018-03-11 02:30:00",  # inside a daylight-saving gap in US zones
        "2019-02-30 08:15:00",
        "2018-06-03 24:00:00",
        "unknown",
        " 2018-06-03 08:38:00",
        "2018-06-03",
        None,
    ]
    got = _one_col(spark, values, parse_local_timestamp)
    assert got == [
        dt.datetime(2016, 2, 8, 5, 46),
        dt.datetime(2018, 6, 3, 8, 38),
        dt.datetime(2018, 6, 3, 8, 38, 0, 123456),
        dt.datetime(2018, 6, 3, 8, 38, 0, 500000),
        dt.datetime(2018, 3, 11, 2, 30),
        None, None, None, None, None, None,
    ]


def test_parse_local_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _one_col(spark, ["2018-03-11 02:30:00"], parse_local_timestamp)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2018, 3, 11, 2, 30)]


def test_parse_numbers(spark):
    values = ["3", "3.0", "0", "2.5", "N/A", "NaN", "Infinity", "", "-1", "1e1", "0.01", None]
    assert _one_col(spark, values, parse_whole_number) == [3, 3, 0, None, None, None, None, None, -1, 10, None, None]
    doubles = _one_col(spark, values, parse_number)
    assert doubles == [3.0, 3.0, 0.0, 2.5, None, None, None, None, -1.0, 10.0, 0.01, None]


def test_fold_name(spark):
    got = _one_col(spark, ["  Cañon Vista ", "HARLOW BAY", "harlow bay\t", None], fold_name)
    assert got == ["cañon vista", "harlow bay", "harlow bay", None]


@pytest.mark.parametrize(
    "city,state,key",
    [
        ("Springfield", "IL", 297698850372201313),
        (None, "a", 338131164386971491),
        ("a", None, 973718620730183499),
        ("Cañon", "CO", 27810023293273488),
    ],
)
def test_surrogate_key_vectors(spark, city, state, key):
    df = spark.createDataFrame([(city, state)], "c string, s string")
    assert df.select(surrogate_key("c", "s")).first()[0] == key


def test_surrogate_key_separates_parts(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "c"), ("", "c")], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert len(set(keys)) == 4
    partial = df.select(surrogate_key_if_complete("x", "y")).collect()
    assert partial[2][0] is None and partial[3][0] is not None
    assert df.select(F.min(surrogate_key("x", "y"))).first()[0] >= 0


def test_text_that_is_almost_a_value_gives_null(spark):
    from crashlake.functions.parsing import parse_local_timestamp, parse_number, parse_whole_number

    row = spark.range(1).select(
        parse_local_timestamp(F.lit("2019-12-31 23:59:60")), parse_local_timestamp(F.lit("2019-12-31 23:59:59\n")),
        parse_number(F.lit("3.5\n")), parse_whole_number(F.lit("2.9999999999"))).first()
    assert list(row) == [None] * 4
