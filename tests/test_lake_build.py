"""The lake build on hand-written edge rows, and its invariants."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from crashlake.plans import accident_lake as lake
from crashlake.plans import audits, operations
from tests.rawzone import edge_zone


def test_edge_rows(spark, work):
    raw = edge_zone(spark, f"{work}/raw")
    root = f"{work}/lake"
    assert lake.build_cities(spark, raw, root).count() == 3
    assert lake.build_weather_conditions(spark, raw, root).count() == 6
    fact = lake.build_accidents_fact(spark, raw, root)
    cities = lake.read_cities(spark, root)
    weather = lake.read_weather(spark, root)
    assert fact.count() == 6
    assert sorted(r.accident_id for r in fact.collect()) == ["A-1", "A-1", "A-2", "A-3", "A-6", "A-8"]
    assert fact.where(F.col("weather_condition_id").isNull()).count() == 1
    parts = {(r.year, r.month) for r in fact.select("year", "month").distinct().collect()}
    assert parts == {(2016, 2), (2019, 12), (None, None), (2018, 3)}
    a8 = fact.where(F.col("accident_id") == "A-8").first()
    assert a8.start_time == dt.date(2018, 3, 11)
    rejects = audits.unmatched_accidents(spark, raw).collect()
    assert sorted((r.id, r.reason) for r in rejects) == [
        ("A-4", "unknown city"), ("A-5", "unknown city"), ("A-7", "no city")
    ]
    # Every fact key resolves to its natural key in the stored dimensions.
    joined = fact.join(weather, "weather_condition_id").where(F.col("accident_id") == "A-8").first()
    assert (joined.condition, joined.wind_direction, joined.airport_code) == ("rain", "SW", "KDAY")
    dayton = cities.where(F.col("city_name") == "Dayton").first()
    assert dayton.number_of_veterans is None
    assert os.path.isdir(f"{root}/accidents/year=__HIVE_DEFAULT_PARTITION__")


def test_rebuild_is_identical_and_replaces(spark, work):
    raw = edge_zone(spark, f"{work}/raw")
    root = f"{work}/lake"
    first = operations.refresh_lake(spark, raw, lake_root=root).collect()
    fact1 = sorted(lake.read_fact(spark, root).collect())
    weather1 = sorted(lake.read_weather(spark, root).collect())
    second = operations.refresh_lake(spark, raw, lake_root=root).collect()
    assert first == second
    assert sorted(lake.read_fact(spark, root).collect()) == fact1
    assert sorted(lake.read_weather(spark, root).collect()) == weather1
    assert {r.table_name: r.observed for r in second} == {"cities": 3, "weather_conditions": 6, "accidents": 6}


def test_input_partitioning_does_not_change_keys(spark, work):
    raw = edge_zone(spark, f"{work}/raw")
    records = lake.RawZone.read(spark, raw).records
    census = lake.RawZone.read(spark, raw).census
    a = sorted(lake.fact_from_view(lake.accident_view(records, lake.cities_from_census(census))).collect())
    b = sorted(
        lake.fact_from_view(
            lake.accident_view(records.repartition(5), lake.cities_from_census(census.repartition(3)))
        ).collect()
    )
    assert a == b


def test_fact_plus_rejects_equals_raw(spark, data_dir):
    raw = f"{data_dir}/sf0.001"
    star = lake.Star.build(spark, raw)
    total = star.raw.records.count()
    assert star.fact.count() + audits.unmatched_accidents(spark, raw).count() == total
    keys = star.cities.groupBy("city_id").count().where("count > 1").count()
    assert keys == 0


def test_enrichment_from_published_tables_matches(spark, work):
    raw = edge_zone(spark, f"{work}/raw")
    root = f"{work}/lake"
    operations.refresh_lake(spark, raw, lake_root=root)
    from tests.helpers import assert_same_rows

    assert_same_rows(lake.read_enriched(spark, root).collect(), lake.Star.build(spark, raw).enriched.collect())


def test_describe_raw_schemas(spark, data_dir):
    rows = {(r.table_name, r.column_name): r for r in audits.describe_table_schema(spark, f"{data_dir}/sf0.001").collect()}
    assert len(rows) == 31 + 4 + 6
    fields = rows[("census_records", "fields")]
    assert fields.position == 3 and fields.nullable is True
    assert fields.data_type == (
        "struct<city:string,state:string,median_age:double,male_population:bigint,"
        "female_population:bigint,total_population:bigint,number_of_veterans:bigint,"
        "foreign_born:bigint,average_household_size:double,state_code:string,race:string,count:bigint>"
    )
    assert rows[("accident_records", "landed_at")].data_type == "timestamp_ntz"
    assert rows[("landed_objects", "size_bytes")].data_type == "bigint"
