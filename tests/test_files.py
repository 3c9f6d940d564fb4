"""CSV and JSON round trips, capped parts and partitioned overwrites."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from crashlake.plans.accident_lake import ACCIDENT_RECORDS_SCHEMA, CENSUS_RECORDS_SCHEMA
from crashlake.plans.landing import land_accidents, land_census
from crashlake.sources.files import (
    scan_csv,
    scan_json,
    split_csv,
    write_csv_parts,
    write_partitioned,
)
from tests.helpers import assert_same_rows
from tests.rawzone import accident, census

# Made-up text with the characters that break naive CSV handling.
TRICKY = [
    'Lane "A", blocked',
    "two\nlines, and a comma",
    "  leading and trailing spaces  ",
    "dash – and ünïcode",
    'ends with a quote "',
    "back\\slash",
]


def _tricky_records(spark, n=25):
    rows = []
    for i in range(n):
        rows.append(accident(
            id=f"A-{i}", description=TRICKY[i % len(TRICKY)], zipcode="01234" if i % 2 else "00501-0001",
            city=None if i % 7 == 0 else "Cañon Vista", state="CO",
            landed_at=dt.datetime(2020, 1, 1, 0, 0, i, 123456),
        ))
    rows.append(rows[3])  # an exact repeat
    return spark.createDataFrame(rows, ACCIDENT_RECORDS_SCHEMA)


def test_csv_round_trip_keeps_every_value(spark, work):
    records = _tricky_records(spark)
    landed = land_accidents(records.repartition(2), work, cap=10)
    assert landed.columns == records.columns
    assert_same_rows(landed.collect(), records.collect())


def test_csv_cap_and_header_in_every_part(spark, work):
    records = _tricky_records(spark).repartition(2)
    write_csv_parts(records, work, 10)
    parts = glob.glob(f"{work}/part-*.csv")
    assert len(parts) >= 3
    for p in parts:
        per_file = scan_csv(spark, p, schema=ACCIDENT_RECORDS_SCHEMA).count()
        assert 0 < per_file <= 10
        with open(p, encoding="utf-8") as fh:
            assert fh.readline().startswith("id,source,severity")


def test_reordered_header_is_an_error(spark, work):
    spark.createDataFrame([("1", "x")], "a string, b string").write.option("header", True).csv(f"{work}/one")
    spark.createDataFrame([("y", "2")], "b string, a string").write.option("header", True).csv(f"{work}/two")
    with pytest.raises(Exception, match="(?i)header|schema|CSV"):
        scan_csv(spark, [f"{work}/one", f"{work}/two"], schema="a string, b string").collect()


def test_split_one_large_csv(spark, work):
    records = _tricky_records(spark)
    records.coalesce(1).write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False,
                                      ignoreTrailingWhiteSpace=False,
                                      timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS").csv(f"{work}/single")
    parts = split_csv(spark, f"{work}/single", f"{work}/parts", schema=ACCIDENT_RECORDS_SCHEMA, max_records=10)
    assert_same_rows(parts.collect(), records.collect())
    counts = parts.groupBy(F.col("_metadata.file_path")).count().collect()
    assert max(r["count"] for r in counts) <= 10


def test_json_layouts_read_alike(spark, work):
    rows = [census("Springfield", "IL"), census("Dayton", "OH", number_of_veterans=None)]
    df = spark.createDataFrame(rows, CENSUS_RECORDS_SCHEMA)
    lines = land_census(df, f"{work}/lines")
    as_dicts = [json.loads(x) for x in df.toJSON().collect()]
    os.makedirs(f"{work}/array")
    with open(f"{work}/array/one_line.json", "w") as fh:
        json.dump(as_dicts, fh)
    os.makedirs(f"{work}/pretty")
    with open(f"{work}/pretty/pretty.json", "w") as fh:
        json.dump(as_dicts, fh, indent=2)
    one_line = scan_json(spark, f"{work}/array", schema=CENSUS_RECORDS_SCHEMA)
    pretty = scan_json(spark, f"{work}/pretty", schema=CENSUS_RECORDS_SCHEMA, multi_line=True)
    for other in (one_line, pretty):
        assert sorted(other.collect()) == sorted(lines.collect())


def test_partitioned_overwrite_replaces_whole_table(spark, work):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        two = spark.createDataFrame([(1, 2019, 1), (2, 2019, 2)], "v int, year int, month int")
        write_partitioned(two, work, ["year", "month"])
        write_partitioned(two.where("month = 2"), work, ["year", "month"])
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    back = spark.read.parquet(work).collect()
    assert [(r.v, r.month) for r in back] == [(2, 2)]


def test_leading_zeros_survive(spark, work):
    records = _tricky_records(spark, 4)
    back = land_accidents(records, work).select("zipcode").collect()
    assert sorted(r.zipcode for r in back) == sorted(r.zipcode for r in records.select("zipcode").collect())
