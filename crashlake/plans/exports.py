"""Versions of the accidents: their history, and load-ready exports."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crashlake.functions.keys import surrogate_key, surrogate_key_if_complete
from crashlake.operators.dedup import latest_by_key
from crashlake.operators.joins import lookup_optional
from crashlake.plans.accident_lake import (
    ACCIDENT_RECORD_COLUMNS, CITY_KEY, LAKE_INPUT_COLUMNS, MEASURES, STAR_SCHEMA_SQL, WEATHER_TRIPLE, RawZone, accident_view,
    cities_from_census, weather_from_records, with_typed_columns,
)
from crashlake.session import job_root
from crashlake.sources.files import scan_parquet, table_path, write_parquet, write_partitioned

EXPORTED = ["cities", "weather_conditions", "accidents"]


def version_history(records: DataFrame) -> DataFrame:
    """Every raw column of each distinct (id, landed_at), with ``version`` from
    1, ``valid_from``, ``valid_to`` (null for the latest) and the names of the
    columns that differ from the version before.

    At any time the rows with ``valid_from`` up to it and ``valid_to`` after it
    or null hold each id landed by then once.
    """
    compared = sorted(set(ACCIDENT_RECORD_COLUMNS) - {"id", "source_file", "landed_at"})
    order = Window.partitionBy("id").orderBy("landed_at")
    # Rows meet by id, so repeats and versions need only one shuffle.
    versions = records.repartition("id").dropDuplicates(["id", "landed_at"]).withColumns({
        "version": F.row_number().over(order), "valid_to": F.lead("landed_at").over(order), "_before": F.lag(F.struct(*compared)).over(order)})
    changed = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in compared)))
    return versions.withColumns({
        "valid_from": F.col("landed_at"), "changed_columns": F.when(F.col("version") > 1, changed).otherwise(F.array().cast("array<string>"))}).drop("_before")


def accident_version_history(spark: SparkSession, raw_dir: str, out: str | None = None) -> DataFrame:
    """Write the version history with every raw column; return its main columns."""
    out = out or table_path(job_root(spark, raw_dir, "accident_versions"), "history")
    write_parquet(version_history(RawZone.read(spark, raw_dir).records), out)
    return spark.read.parquet(out).select(
        "id", "version", "valid_from", "valid_to", "severity", "start_time", "end_time", "city", "state", "changed_columns")


def export_tables(raw: RawZone) -> dict[str, DataFrame]:
    """The star schema with typed columns and one row per accident id, its
    latest landed version; that one must lie in a census city."""
    cities = cities_from_census(raw.census)
    latest = latest_by_key(raw.records, ["id"], "landed_at")
    accidents = accident_view(latest, cities, cities_bound=raw.census).select(
        F.col("id").alias("accident_id"), "datetime", "severity", "distance", "description",
        *(m for m in MEASURES if m != "distance"), "city_id", "weather_condition_id")
    return {"cities": cities, "weather_conditions": weather_from_records(raw.records), "accidents": accidents}


def read_export(spark: SparkSession, out: str, table: str) -> DataFrame:
    """A table of the export that was completed last."""
    current = spark.read.parquet(table_path(out, "current")).first().export
    return spark.read.parquet(table_path(out, f"{current}/{table}"))


def export_lake_for_warehouse(spark: SparkSession, raw_dir: str, out: str | None = None) -> DataFrame:
    """Export the three lake tables for a warehouse; return the accidents.

    Each export has a folder of its own.  The table ``current`` names the valid
    one and is written last, so readers see all tables of one export, and a job
    that stops midway leaves the one before in place.
    """
    out = out or job_root(spark, raw_dir, "warehouse_export")
    export = f"export-{uuid.uuid4().hex}"
    for name, table in export_tables(RawZone.read(spark, raw_dir)).items():
        write_parquet(table, table_path(out, f"{export}/{name}"))
    write_parquet(spark.createDataFrame([(export,)], "export string").coalesce(1), table_path(out, "current"))
    return read_export(spark, out, "accidents")


#: Columns of an exported accident besides its id.
EXPORTED_VALUES = ["datetime", "severity", "distance", "description", *(m for m in MEASURES if m != "distance"), "city_id", "weather_condition_id"]


def load_date(landed_at: str = "landed_at") -> Column:
    """The first monthly load that has a record: the next first of a month."""
    return F.to_date(F.add_months(F.trunc(F.to_date(landed_at), "month"), 1))


def accident_changes(raw: RawZone) -> DataFrame:
    """What each monthly load changes in the exported accidents.

    One row per ``load_date`` and ``accident_id`` whose exported row differs
    from that of the load before: ``change`` is insert, update or delete.  An
    accident is deleted when its new version lies in no census city.  Only the
    last version within a month counts, so the window over one accident sees
    at most a row a month.
    """
    records = raw.records.select(*LAKE_INPUT_COLUMNS, "landed_at").withColumn("load_date", load_date())
    latest = latest_by_key(records, ["id", "load_date"], "landed_at")
    known = lookup_optional(latest, cities_from_census(raw.census), CITY_KEY, carry=["city_id"], dim_bound=raw.census)
    typed = with_typed_columns(known.withColumn("weather_condition_id", surrogate_key_if_complete(*WEATHER_TRIPLE)))
    now = F.when(F.col("city_id").isNotNull(), F.struct(*EXPORTED_VALUES))
    states = typed.select("load_date", F.col("id").alias("accident_id"), now.alias("now"))
    states = states.withColumn("before", F.lag("now").over(Window.partitionBy("accident_id").orderBy("load_date")))
    change = F.when(F.col("before").isNull(), "insert").when(F.col("now").isNull(), "delete").otherwise("update")
    return states.where(~F.col("now").eqNullSafe(F.col("before"))).select("load_date", change.alias("change"), "accident_id", "now.*")


def weather_additions(raw: RawZone) -> DataFrame:
    """Each weather combination with the load that has it first."""
    first = raw.records.groupBy(*WEATHER_TRIPLE).agg(F.min("landed_at").alias("landed_at"))
    return first.select(
        load_date().alias("load_date"), surrogate_key(*WEATHER_TRIPLE).alias("weather_condition_id"),
        F.col("weather_condition").alias("condition"), "wind_direction", "airport_code")


def export_lake_changes(spark: SparkSession, raw_dir: str, out: str | None = None, load: dt.date | None = None) -> DataFrame:
    """Write what each monthly load changes for the warehouse; return the
    accidents' changes.

    ``accidents`` and ``weather_conditions`` under ``out`` have a folder for
    each load.  With ``load`` only that load is written, from the records that
    had landed by then, and its earlier files are replaced; otherwise all are.
    """
    out = out or job_root(spark, raw_dir, "warehouse_changes")
    raw = RawZone.read(spark, raw_dir)
    tables = {"accidents": accident_changes(raw), "weather_conditions": weather_additions(raw)}
    for name, table in tables.items():
        if load is None:
            write_partitioned(table, table_path(out, name), ["load_date"])
        else:  # the folder is named, so a load without changes clears it too
            write_parquet(table.where(F.col("load_date") == load).drop("load_date"), table_path(out, f"{name}/load_date={load}"))
    return scan_parquet(spark, table_path(out, "accidents"), tables["accidents"].schema).select(tables["accidents"].columns)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_COMPARED = sorted(set(ACCIDENT_RECORD_COLUMNS) - {"id", "source_file", "landed_at"})

ACCIDENT_VERSION_HISTORY_SQL = f"""
WITH once AS (SELECT DISTINCT * FROM accident_records),
versions AS (
    SELECT *, row_number() OVER o AS version, lead(landed_at) OVER o AS valid_to,
           {", ".join(f"lag({c}) OVER o AS p_{c}" for c in _COMPARED)}
    FROM once WINDOW o AS (PARTITION BY id ORDER BY landed_at))
SELECT id, CAST(version AS INTEGER) AS version, landed_at AS valid_from, valid_to, severity, start_time, end_time, city, state,
       CASE WHEN version = 1 THEN [] ELSE list_filter([{", ".join(f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END" for c in _COMPARED)}], lambda x: x IS NOT NULL) END AS changed_columns
FROM versions
"""

EXPORT_LAKE_FOR_WAREHOUSE_SQL = STAR_SCHEMA_SQL + """
SELECT id AS accident_id, datetime, sev AS severity, p_distance AS distance, description, p_temperature AS temperature,
       p_wind_speed AS wind_speed, p_humidity AS humidity, p_pressure AS pressure, p_visibility AS visibility,
       p_precipitation AS precipitation, city_id, weather_condition_id
FROM (SELECT DISTINCT * FROM view) v
WHERE (id, landed_at) IN (SELECT (id, max(landed_at)) FROM accident_records GROUP BY id)
"""

# The whole table at every load, compared with the one before.
EXPORT_LAKE_CHANGES_SQL = STAR_SCHEMA_SQL + """
, loads AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(landed_at)) + INTERVAL 1 MONTH, date_trunc('month', max(landed_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS load_date
    FROM accident_records),
versions AS (
    SELECT DISTINCT load_date, id, landed_at FROM loads JOIN accident_records ON landed_at < load_date
    QUALIFY landed_at = max(landed_at) OVER (PARTITION BY load_date, id)),
rows AS (
    SELECT DISTINCT id, landed_at, {'datetime': datetime, 'severity': sev, 'distance': p_distance, 'description': description, 'temperature': p_temperature,
        'wind_speed': p_wind_speed, 'humidity': p_humidity, 'pressure': p_pressure, 'visibility': p_visibility, 'precipitation': p_precipitation,
        'city_id': city_id, 'weather_condition_id': weather_condition_id} AS r FROM view),
tables AS (SELECT load_date, id, r FROM versions JOIN rows USING (id, landed_at)),
changes AS (
    SELECT coalesce(n.load_date, CAST(o.load_date + INTERVAL 1 MONTH AS DATE)) AS load_date, coalesce(n.id, o.id) AS accident_id, n.r AS new, o.r AS old, n.id IS NULL AS gone, o.id IS NULL AS fresh
    FROM tables n FULL JOIN tables o ON n.id = o.id AND n.load_date = o.load_date + INTERVAL 1 MONTH)
SELECT load_date, CASE WHEN fresh THEN 'insert' WHEN gone THEN 'delete' ELSE 'update' END AS change, accident_id, unnest(new)
FROM changes WHERE load_date <= (SELECT max(load_date) FROM loads) AND (fresh OR gone OR new IS DISTINCT FROM old)
"""
