"""Landed CSV and JSON files: header mapping, file gates and parallel splits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashlake.operators.quality import GateFailed, list_data_files
from crashlake.plans import landed_files
from crashlake.plans.accident_lake import RawZone, publish_lake, read_cities, read_fact, read_weather
from crashlake.sources.files import CSV_OPTIONS, scan_csv_by_header, split_csv
from tests.rawzone import edge_zone


def rows(df):
    return sorted(map(str, df.collect()))


def test_lake_from_files_equals_the_lake_from_tables(spark, work):
    raw = RawZone.read(spark, edge_zone(spark, f"{work}/raw"))
    headers = {c: h for h, c in landed_files.CSV_HEADERS.items()}
    named = raw.records.select(*(F.col(c).alias(headers.get(c, c)) for c in raw.records.columns))
    # Two deliveries with different column orders.
    named.where("ID < 'A-4'").coalesce(1).write.options(**CSV_OPTIONS).csv(f"{work}/zone/accidents")
    named.where("ID >= 'A-4'").select(*reversed(named.columns)).coalesce(1).write.mode("append").options(**CSV_OPTIONS).csv(f"{work}/zone/accidents")
    raw.census.coalesce(1).write.json(f"{work}/zone/demographics")

    expected = {"accidents": 2, "demographics": 1}
    fact = landed_files.refresh_lake_from_files(spark, f"{work}/zone", f"{work}/lake", expected)
    want = publish_lake(spark, raw, f"{work}/other")
    assert rows(fact) == rows(want["accidents"]) and fact.count() == 6
    assert rows(read_cities(spark, f"{work}/lake")) == rows(want["cities"])
    assert rows(read_weather(spark, f"{work}/lake")) == rows(want["weather_conditions"])

    # A further file, or a missing folder, stops the job before it writes.
    raw.census.coalesce(1).write.mode("append").json(f"{work}/zone/demographics")
    before = rows(list_data_files(spark, f"{work}/lake"))
    with pytest.raises(GateFailed):
        landed_files.refresh_lake_from_files(spark, f"{work}/zone", f"{work}/lake", expected)
    with pytest.raises(GateFailed):
        landed_files.refresh_lake_from_files(spark, f"{work}/nowhere", f"{work}/lake", expected)
    assert rows(list_data_files(spark, f"{work}/lake")) == before and read_fact(spark, f"{work}/lake").count() == 6


def test_file_without_a_header(spark, work):
    spark.createDataFrame([("1", "x")], "ID string, City string").write.options(**CSV_OPTIONS).csv(work)
    assert scan_csv_by_header(spark, work, {"City": "city"}).collect()[0].city == "x"
    with pytest.raises(ValueError):
        scan_csv_by_header(spark, work, {"ID": "id", "State": "state"})


def test_one_large_file_is_cut_in_parallel(spark, work):
    """Quoted line feeds, quotes and commas at every range border; all texts
    are made up."""
    text = F.concat(F.lit('a "quoted, part"\n\n'), F.repeat(F.lit('line\n"x",'), (F.col("id") % 40).cast("int")), F.lit("\r\nend "), F.col("id"))
    table = spark.range(5000).select(F.col("id").cast("string").alias("id"), F.when(F.col("id") % 7 > 0, text).alias("text"), F.lit(" é ").alias("last"))
    table.coalesce(1).write.options(**CSV_OPTIONS).csv(f"{work}/one")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        ranges = spark.read.text(f"{work}/one").select("_metadata.file_block_start").distinct().count()
        parts = split_csv(spark, f"{work}/one", f"{work}/parts", table.schema, max_records=100)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert ranges > 5
    assert rows(parts) == rows(table)
    assert parts.groupBy(F.col("_metadata.file_path")).count().agg(F.max("count")).first()[0] <= 100

    table.limit(0).coalesce(1).write.options(**CSV_OPTIONS).csv(f"{work}/none")
    if list_data_files(spark, f"{work}/none").count():
        assert split_csv(spark, f"{work}/none", f"{work}/no-parts", table.schema).count() == 0
