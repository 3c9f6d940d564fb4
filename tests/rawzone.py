"""Builds small raw zones from hand-written rows (all values made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from crashlake.plans.accident_lake import (
    ACCIDENT_RECORD_COLUMNS,
    ACCIDENT_RECORDS_SCHEMA,
    CENSUS_RECORDS_SCHEMA,
)

LISTING_SCHEMA = (
    "object_key string, bucket string, size_bytes bigint, last_modified timestamp_ntz, "
    "etag string, storage_class string"
)
LANDED = dt.datetime(2020, 1, 1, 0, 0, 0)


def accident(**kw) -> tuple:
    row = {c: None for c in ACCIDENT_RECORD_COLUMNS}
    row.update({"source_file": "accidents/part-0.csv", "landed_at": LANDED})
    row.update(kw)
    return tuple(row[c] for c in ACCIDENT_RECORD_COLUMNS)


def census(city, state_code, state="State", race="r1", total=70000, **kw) -> tuple:
    fields = {
        "city": city, "state": state, "median_age": 35.0, "male_population": None,
        "female_population": None, "total_population": total, "number_of_veterans": 100,
        "foreign_born": None, "average_household_size": 2.5, "state_code": state_code,
        "race": race, "count": 1000,
    }
    fields.update(kw)
    rid = f"{city}-{state_code}-{race}-{total}"
    return (rid, "census", fields, dt.datetime(2019, 7, 3))


def write_raw_zone(spark: SparkSession, folder: str, accidents, censuses, listing=()) -> str:
    spark.createDataFrame(list(accidents), ACCIDENT_RECORDS_SCHEMA).write.parquet(
        f"{folder}/accident_records.parquet"
    )
    spark.createDataFrame(list(censuses), CENSUS_RECORDS_SCHEMA).write.parquet(
        f"{folder}/census_records.parquet"
    )
    spark.createDataFrame(list(listing), LISTING_SCHEMA).write.parquet(f"{folder}/landed_objects.parquet")
    return folder


def edge_zone(spark: SparkSession, folder: str) -> str:
    """Census: Springfield IL (two races), Springfield MO, Dayton OH without
    veterans.  Accidents cover duplicates, unknown and mis-cased cities,
    an invalid start time, NULL weather parts and a daylight-saving gap."""
    w = dict(weather_condition="Rain", wind_direction="SW")
    rows = [
        accident(id="A-1", start_time="2016-02-08 05:46:00", city="Springfield", state="IL", airport_code="KSPI", **w),
        accident(id="A-1", start_time="2016-02-08 05:46:00", city="Springfield", state="IL", airport_code="KSPI", **w),
        accident(id="A-2", start_time="2016-02-29 23:59:59", city="Springfield", state="IL", airport_code="KSPI", **w),
        accident(id="A-3", start_time="2019-12-31 23:59:59", city="Springfield", state="MO",
                 weather_condition="Clear", wind_direction=None, airport_code="KSGF"),
        accident(id="A-4", start_time="2017-01-01 00:00:00", city="Smallville", state="KS",
                 weather_condition="Snow", wind_direction="N", airport_code="KXXX"),
        accident(id="A-5", start_time="2017-01-01 00:00:00", city="dayton", state="OH", airport_code="KDAY", **w),
        accident(id="A-6", start_time="unknown", city="Dayton", state="OH", airport_code="KDAY", **w),
        accident(id="A-7", start_time="2018-06-01 12:00:00", city=None, state="OH"),
        accident(id="A-8", start_time="2018-03-11 02:30:00", city="Dayton", state="OH",
                 weather_condition="rain", wind_direction="SW", airport_code="KDAY"),
    ]
    cens = [
        census("Springfield", "IL", "Illinois", race="r1"),
        census("Springfield", "IL", "Illinois", race="r2"),
        census("Springfield", "MO", "Missouri"),
        census("Dayton", "OH", "Ohio", number_of_veterans=None),
    ]
    return write_raw_zone(spark, folder, rows, cens)
