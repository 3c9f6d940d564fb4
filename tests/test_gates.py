"""Quality gates: passing and failing cases."""

from __future__ import annotations

import datetime as dt

import pytest

from crashlake.operators.quality import (
    GateFailed,
    key_report,
    object_count_report,
    raise_on_failure,
    row_count_report,
)
from tests.rawzone import LISTING_SCHEMA


def test_min_rows_gate(spark):
    six = spark.range(6)
    assert row_count_report({"t": six}, 6).first().passed is True
    assert row_count_report({"t": six}, 7).first().passed is False
    empty = spark.range(0)
    report = row_count_report({"t": empty}, 1)
    assert report.first().observed == 0
    with pytest.raises(GateFailed):
        raise_on_failure(report)


def test_object_count_gate(spark):
    t = dt.datetime(2020, 1, 1)
    keys = [
        ("accidents/", 0), ("accidents/_SUCCESS", 0), ("accidents/.a.csv.crc", 12),
        ("accidents/a.csv", 10), ("accidents/b.csv", 10), ("accidents/c.csv", 10),
        ("Accidents/d.csv", 10), ("demographics/census.json", 99),
    ]
    listing = spark.createDataFrame([(k, "b", s, t, "e", "STANDARD") for k, s in keys], LISTING_SCHEMA)
    for expected, passed in [(6, True), (3, False), (7, False)]:
        row = {r.dataset: r for r in object_count_report(listing, {"accidents": expected, "demographics": 1}).collect()}
        assert row["accidents"].objects == 6
        assert row["accidents"].data_files == 3
        assert row["accidents"].passed is passed
        assert row["demographics"].passed is True
    missing = object_count_report(listing, {"weather": 0}).first()
    assert (missing.objects, missing.passed) == (0, True)


def test_key_report_counts_violations(spark):
    dim = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k bigint")
    fact = spark.createDataFrame([(1,), (3,), (None,), (3,)], "k bigint")
    rows = {(r.table_name, r.check_name): r.violations for r in key_report(
        [("dim", dim, "k")], [("fact", fact, "k", dim, "k")]).collect()}
    assert rows == {("dim", "pk_null"): 1, ("dim", "pk_duplicate"): 2,
                    ("fact", "fk_null"): 1, ("fact", "fk_orphan"): 2}


def test_refresh_stops_at_first_failed_gate(spark, tmp_path):
    from crashlake.plans import operations
    from tests.rawzone import edge_zone

    raw = edge_zone(spark, str(tmp_path / "raw"))
    with pytest.raises(GateFailed) as failure:
        operations.refresh_lake(spark, raw, minimum=4, lake_root=str(tmp_path / "lake"))
    assert "cities" in str(failure.value)
    assert [r.table_name for r in failure.value.rows] == ["cities", "weather_conditions", "accidents"]
