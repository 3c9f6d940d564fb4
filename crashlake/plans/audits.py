"""Landing checks, reconciliations and validation of the raw accident zone.

These answer "what did the build drop, and why" and "is the raw zone sound".
All are single-pass aggregations or lookups against the small city
dimension; nothing is collected to the driver except fixed-size reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.functions.parsing import DECIMAL_NUMBER_PATTERN, fold_name
from crashlake.operators.joins import bounded_broadcast
from crashlake.operators.quality import (
    describe_schema,
    is_data_file,
    key_report,
    preview_rows,
    profile_columns,
)
from crashlake.plans.accident_lake import (
    ACCIDENT_RECORD_COLUMNS,
    MEASURES,
    STAR_SCHEMA_SQL,
    WEATHER_TRIPLE,
    RawZone,
    Star,
    census_fields,
    cities_from_census,
    typed_columns,
    unmatched_records,
)
from crashlake.session import job_root
from crashlake.sources.files import table_path


def _matched_flag(records: DataFrame, cities: DataFrame, cities_bound: DataFrame) -> DataFrame:
    """Raw rows with ``matched``: does (city, state) name a census city?"""
    keys = cities.select(
        F.col("city_name").alias("city"), F.col("state_code").alias("state"), F.lit(True).alias("matched")
    ).distinct()
    flagged = records.join(bounded_broadcast(keys, bound=cities_bound), ["city", "state"], "left")
    return flagged.withColumn("matched", F.coalesce("matched", F.lit(False)))


def unmatched_accidents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw rows dropped by the fact build, with the reason."""
    raw = RawZone.read(spark, raw_dir)
    dropped = unmatched_records(raw.records, cities_from_census(raw.census), raw.census)
    reason = F.when(F.col("city").isNull(), "no city").otherwise("unknown city")
    return dropped.select("id", "city", "state", "landed_at", reason.alias("reason"))


def city_name_near_misses(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Unmatched spellings that match a census city once case and outer
    white space are ignored."""
    raw = RawZone.read(spark, raw_dir)
    dropped = unmatched_records(raw.records, cities_from_census(raw.census), raw.census).where(
        F.col("city").isNotNull()
    )
    spellings = dropped.groupBy("city", "state").agg(F.count(F.lit(1)).alias("records"))
    census = (
        census_fields(raw.census)
        .where(F.col("state_code").isNotNull())
        .groupBy(fold_name("city").alias("folded"), F.col("state_code").alias("state"))
        .agg(F.min("city").alias("census_city"))
    )
    return spellings.withColumn("folded", fold_name("city")).join(
        bounded_broadcast(census, bound=raw.census), ["folded", "state"], "inner"
    ).select("city", "state", "census_city", "records")


def duplicate_accident_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ids found in more than one raw row: exact repeats or revisions."""
    records = RawZone.read(spark, raw_dir).records
    return (
        records.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("landed_at").alias("versions"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("rows") > 1)
    )


def dedupe_exact_duplicate_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One copy of each distinct raw row (all columns compared)."""
    return RawZone.read(spark, raw_dir).records.distinct()


def census_attribute_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Census cities whose race records disagree on city-level attributes."""
    fields = census_fields(RawZone.read(spark, raw_dir).census)
    attrs = F.struct(
        "state", "total_population", "average_household_size", "median_age",
        "number_of_veterans", "male_population", "female_population", "foreign_born",
    )
    return (
        fields.groupBy("city", "state_code")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct(attrs).alias("variants"))
        .where(F.col("variants") > 1)
    )


def late_arrival_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per accident month: records, records landed two or more months after
    the accident month, and the longest lag in months."""
    records = RawZone.read(spark, raw_dir).records
    dt = typed_columns()["datetime"]
    typed = records.select(dt.alias("dt"), "landed_at").where(F.col("dt").isNotNull())
    lag = (F.year("landed_at") * 12 + F.month("landed_at")) - (F.year("dt") * 12 + F.month("dt"))
    return (
        typed.withColumn("lag", lag)
        .groupBy(F.year("dt").alias("year"), F.month("dt").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("lag") >= 2).alias("late_records"),
            F.max("lag").cast("int").alias("max_lag_months"),
        )
    )


def profile_raw_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """NULL count, exact distinct count and longest text per raw column."""
    return profile_columns(RawZone.read(spark, raw_dir).records)


def reconcile_landed_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw-zone data files against the files accident rows cite."""
    raw = RawZone.read(spark, raw_dir)
    listed = raw.listing.where(
        F.col("object_key").startswith("accidents/") & is_data_file()
    ).select("object_key", "size_bytes", F.lit(True).alias("listed"))
    cited = raw.records.groupBy(F.col("source_file").alias("object_key")).agg(
        F.count(F.lit(1)).alias("records")
    )
    both = listed.join(cited, "object_key", "full")
    listed_flag = F.coalesce("listed", F.lit(False))
    records = F.coalesce("records", F.lit(0)).cast("bigint")
    status = (
        F.when(listed_flag & (records > 0), "ok")
        .when(listed_flag, "unreferenced")
        .otherwise("unlisted")
    )
    return both.select(
        "object_key", listed_flag.alias("listed"), records.alias("records"), "size_bytes", status.alias("status")
    )


def reconcile_fact_with_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per accident month: raw rows, rows kept in the fact, rows dropped."""
    raw = RawZone.read(spark, raw_dir)
    flagged = _matched_flag(raw.records, cities_from_census(raw.census), raw.census)
    dt = typed_columns()["datetime"]
    complete = F.col("weather_condition").isNotNull() & F.col("wind_direction").isNotNull() & F.col("airport_code").isNotNull()
    return (
        flagged.groupBy(F.year(dt).alias("year"), F.month(dt).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if("matched").alias("fact_rows"),
            F.count_if(F.col("matched") & ~complete).alias("null_weather_rows"),
        )
        .select("year", "month", "raw_rows", "fact_rows",
                (F.col("raw_rows") - F.col("fact_rows")).alias("dropped_rows"), "null_weather_rows")
    )


def unreferenced_weather_conditions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weather triples no fact row refers to, with the reason."""
    raw = RawZone.read(spark, raw_dir)
    flagged = _matched_flag(raw.records, cities_from_census(raw.census), raw.census)
    triples = flagged.groupBy(*WEATHER_TRIPLE).agg(F.max(F.col("matched").cast("int")).alias("used"))
    has_null = F.col("weather_condition").isNull() | F.col("wind_direction").isNull() | F.col("airport_code").isNull()
    return triples.where(has_null | (F.col("used") == 0)).select(
        F.col("weather_condition").alias("condition"),
        "wind_direction",
        "airport_code",
        F.when(has_null, "null component").otherwise("only in dropped records").alias("reason"),
    )


# ---------------------------------------------------------------------------
# Validation


VALIDATION_INPUTS = ("_severity", "_datetime", "_bad_measure")


def with_validation_inputs(records: DataFrame) -> DataFrame:
    """Parse what the rules test once, in its own projection, so each rule
    reads a column instead of re-parsing inside a conditional branch."""
    bad_measure = None
    for raw_col in MEASURES.values():
        c = F.col(raw_col)
        bad = c.isNotNull() & ~c.rlike(DECIMAL_NUMBER_PATTERN)
        bad_measure = bad if bad_measure is None else (bad_measure | bad)
    t = typed_columns()
    return records.withColumns({
        "_severity": t["severity"],
        "_datetime": t["datetime"],
        "_bad_measure": bad_measure,
    })


def validation_reasons() -> F.Column:
    """Sorted names of the rules a row breaks (empty when clean); reads the
    columns added by ``with_validation_inputs``."""
    sev = F.col("_severity")
    return F.array_compact(
        F.array(
            F.when(F.col("city").isNull(), F.lit("city")),
            F.when(F.col("_bad_measure"), F.lit("measure")),
            F.when(sev.isNull() | ~sev.between(1, 4), F.lit("severity")),
            F.when(F.col("_datetime").isNull(), F.lit("start_time")),
        )
    )


def with_reasons(records: DataFrame) -> DataFrame:
    """``records`` plus the ``reasons`` array of the rules each row breaks."""
    return with_validation_inputs(records).withColumn("reasons", validation_reasons()).drop(*VALIDATION_INPUTS)


def split_valid(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reasons``)."""
    checked = with_reasons(records)
    clean = checked.where(F.size("reasons") == 0).drop("reasons")
    quarantine = checked.where(F.size("reasons") > 0).select("id", "landed_at", "source_file", "reasons")
    return clean, quarantine


QUARANTINE_COLUMNS = ["id", "landed_at", "source_file", "reasons"]


def validate_accident_records(
    spark: SparkSession, raw_dir: str, out_root: str | None = None
) -> DataFrame:
    """Validate every raw row in one pass and store the outcome.

    One table, ``validated``, holds every row with its reasons, in two
    partitions: ``outcome=clean`` is the clean set and
    ``outcome=quarantine`` the quarantine, each row kept whole so it can be
    repaired and replayed.  Returns the quarantine as stored.
    """
    out_root = out_root or job_root(spark, raw_dir, "validation")
    records = RawZone.read(spark, raw_dir).records
    checked = with_reasons(records).withColumn(
        "outcome", F.when(F.size("reasons") == 0, "clean").otherwise("quarantine")
    )
    path = table_path(out_root, "validated")
    checked.write.mode("overwrite").partitionBy("outcome").parquet(path)
    return read_quarantine(spark, path)


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """The clean rows of a validated table, raw columns only."""
    return spark.read.parquet(path).where(F.col("outcome") == "clean").drop("reasons", "outcome")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined rows of a validated table with their reasons."""
    return spark.read.parquet(path).where(F.col("outcome") == "quarantine").select(*QUARANTINE_COLUMNS)


# ---------------------------------------------------------------------------
# Keys and inspection


def check_fact_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Primary- and foreign-key checks over the three star tables."""
    star = Star.build(spark, raw_dir)
    cities, weather, fact = star.cities, star.weather, star.fact
    return key_report(
        primary=[
            ("cities", cities, "city_id"),
            ("weather_conditions", weather, "weather_condition_id"),
            ("accidents", fact, "accident_id"),
        ],
        foreign=[
            ("accidents", fact, "city_id", cities, "city_id"),
            ("accidents", fact, "weather_condition_id", weather, "weather_condition_id"),
        ],
    )


def preview_accidents(spark: SparkSession, raw_dir: str, n: int = 20) -> DataFrame:
    """The first n raw rows by id (as text) and landed_at."""
    records = RawZone.read(spark, raw_dir).records.select(
        "id", "landed_at", "city", "state", "start_time", "severity"
    )
    return preview_rows(records, n, order=["id", "landed_at"])


def describe_table_schema(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Column positions, names, types and nullability of the raw tables."""
    raw = RawZone.read(spark, raw_dir)
    return describe_schema(
        spark,
        {"accident_records": raw.records, "census_records": raw.census, "landed_objects": raw.listing},
    )



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries above whose result is fully
# determined; tests compare the jobs with these.

UNMATCHED_ACCIDENTS_SQL = STAR_SCHEMA_SQL + """
SELECT r.id, r.city, r.state, r.landed_at,
       CASE WHEN r.city IS NULL THEN 'no city' ELSE 'unknown city' END AS reason
FROM accident_records r
WHERE NOT EXISTS (SELECT 1 FROM cities c WHERE c.city_name = r.city AND c.state_code = r.state)
"""

CITY_NAME_NEAR_MISSES_SQL = STAR_SCHEMA_SQL + """
, dropped AS (
    SELECT r.city, r.state, count(*) AS records FROM accident_records r
    WHERE r.city IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM cities c WHERE c.city_name = r.city AND c.state_code = r.state)
    GROUP BY r.city, r.state)
, folded AS (
    SELECT lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS f, state_code, min(city) AS census_city
    FROM census WHERE state_code IS NOT NULL GROUP BY 1, 2)
SELECT d.city, d.state, f.census_city, d.records
FROM dropped d JOIN folded f
  ON lower(regexp_replace(d.city, '^\\s+|\\s+$', '', 'g')) = f.f AND d.state = f.state_code
"""

DUPLICATE_ACCIDENT_IDS_SQL = """
SELECT id, count(*) AS rows, count(DISTINCT landed_at) AS versions,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM accident_records GROUP BY id HAVING count(*) > 1
"""

DEDUPE_EXACT_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM accident_records"

CENSUS_ATTRIBUTE_CONFLICTS_SQL = """
SELECT fields.city AS city, fields.state_code AS state_code, count(*) AS records,
       count(DISTINCT (fields.state, fields.total_population, fields.average_household_size,
                       fields.median_age, fields.number_of_veterans, fields.male_population,
                       fields.female_population, fields.foreign_born)) AS variants
FROM census_records GROUP BY 1, 2 HAVING variants > 1
"""

LATE_ARRIVAL_REPORT_SQL = STAR_SCHEMA_SQL + """
, lags AS (SELECT year, month,
                  (year(landed_at) * 12 + month(landed_at)) - (year * 12 + month) AS lag
           FROM typed WHERE datetime IS NOT NULL)
SELECT year, month, count(*) AS records, count(*) FILTER (WHERE lag >= 2) AS late_records,
       CAST(max(lag) AS INTEGER) AS max_lag_months
FROM lags GROUP BY year, month
"""

RECONCILE_LANDED_FILES_SQL = """
WITH listed AS (
    SELECT object_key, size_bytes FROM landed_objects
    WHERE starts_with(object_key, 'accidents/') AND size_bytes > 0
      AND regexp_extract(object_key, '([^/]*)$', 1) <> ''
      AND NOT starts_with(regexp_extract(object_key, '([^/]*)$', 1), '_')
      AND NOT starts_with(regexp_extract(object_key, '([^/]*)$', 1), '.')),
cited AS (SELECT source_file AS object_key, count(*) AS records FROM accident_records GROUP BY 1)
SELECT coalesce(l.object_key, c.object_key) AS object_key, l.object_key IS NOT NULL AS listed,
       coalesce(c.records, 0) AS records, l.size_bytes,
       CASE WHEN l.object_key IS NOT NULL AND coalesce(c.records, 0) > 0 THEN 'ok'
            WHEN l.object_key IS NOT NULL THEN 'unreferenced' ELSE 'unlisted' END AS status
FROM listed l FULL OUTER JOIN cited c ON l.object_key = c.object_key
"""

RECONCILE_FACT_WITH_RAW_SQL = STAR_SCHEMA_SQL + """
, flagged AS (
    SELECT t.year, t.month,
           EXISTS (SELECT 1 FROM cities c WHERE c.city_name = t.city AND c.state_code = t.state) AS matched,
           t.weather_condition IS NULL OR t.wind_direction IS NULL OR t.airport_code IS NULL AS incomplete
    FROM typed t)
SELECT year, month, count(*) AS raw_rows, count(*) FILTER (WHERE matched) AS fact_rows,
       count(*) FILTER (WHERE NOT matched) AS dropped_rows,
       count(*) FILTER (WHERE matched AND incomplete) AS null_weather_rows
FROM flagged GROUP BY year, month
"""

UNREFERENCED_WEATHER_CONDITIONS_SQL = STAR_SCHEMA_SQL + """
SELECT w.condition, w.wind_direction, w.airport_code,
       CASE WHEN w.condition IS NULL OR w.wind_direction IS NULL OR w.airport_code IS NULL
            THEN 'null component' ELSE 'only in dropped records' END AS reason
FROM weather w
WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.weather_condition_id = w.weather_condition_id)
"""

VALIDATE_ACCIDENT_RECORDS_SQL = STAR_SCHEMA_SQL + """
, checks AS (
    SELECT id, landed_at, source_file,
           list_filter([
               CASE WHEN city IS NULL THEN 'city' END,
               CASE WHEN (distance_mi IS NOT NULL AND p_distance IS NULL)
                      OR (temperature_f IS NOT NULL AND p_temperature IS NULL)
                      OR (wind_speed_mph IS NOT NULL AND p_wind_speed IS NULL)
                      OR (humidity_pct IS NOT NULL AND p_humidity IS NULL)
                      OR (pressure_in IS NOT NULL AND p_pressure IS NULL)
                      OR (visibility_mi IS NOT NULL AND p_visibility IS NULL)
                      OR (precipitation_in IS NOT NULL AND p_precipitation IS NULL) THEN 'measure' END,
               CASE WHEN sev IS NULL OR sev NOT BETWEEN 1 AND 4 THEN 'severity' END,
               CASE WHEN datetime IS NULL THEN 'start_time' END], lambda x: x IS NOT NULL) AS reasons
    FROM typed)
SELECT id, landed_at, source_file, reasons FROM checks WHERE len(reasons) > 0
"""

CHECK_FACT_KEYS_SQL = STAR_SCHEMA_SQL + """
SELECT 'cities' AS table_name, 'city_id' AS column_name, 'pk_null' AS check_name,
       count(*) FILTER (WHERE city_id IS NULL) AS violations FROM cities
UNION ALL SELECT 'cities', 'city_id', 'pk_duplicate', count(*) - count(DISTINCT city_id) FROM cities
UNION ALL SELECT 'weather_conditions', 'weather_condition_id', 'pk_null',
       count(*) FILTER (WHERE weather_condition_id IS NULL) FROM weather
UNION ALL SELECT 'weather_conditions', 'weather_condition_id', 'pk_duplicate',
       count(*) - count(DISTINCT weather_condition_id) FROM weather
UNION ALL SELECT 'accidents', 'accident_id', 'pk_null', count(*) FILTER (WHERE accident_id IS NULL) FROM fact
UNION ALL SELECT 'accidents', 'accident_id', 'pk_duplicate', count(*) - count(DISTINCT accident_id) FROM fact
UNION ALL SELECT 'accidents', 'city_id', 'fk_null', count(*) FILTER (WHERE city_id IS NULL) FROM fact
UNION ALL SELECT 'accidents', 'city_id', 'fk_orphan', count(*) FROM fact f
       WHERE f.city_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cities c WHERE c.city_id = f.city_id)
UNION ALL SELECT 'accidents', 'weather_condition_id', 'fk_null',
       count(*) FILTER (WHERE weather_condition_id IS NULL) FROM fact
UNION ALL SELECT 'accidents', 'weather_condition_id', 'fk_orphan', count(*) FROM fact f
       WHERE f.weather_condition_id IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM weather w WHERE w.weather_condition_id = f.weather_condition_id)
"""

PREVIEW_ACCIDENTS_SQL = """
SELECT id, landed_at, city, state, start_time, severity FROM accident_records
ORDER BY id COLLATE "C", landed_at LIMIT 20
"""


def _profile_sql(columns: list[str]) -> str:
    parts = []
    for i, c in enumerate(columns, start=1):
        length = "NULL" if c == "landed_at" else f"max(length({c}))"
        parts.append(
            f"SELECT '{c}' AS column_name, {i} AS position, count(*) - count({c}) AS null_count, "
            f"count(DISTINCT {c}) AS distinct_count, CAST({length} AS INTEGER) AS max_length FROM accident_records"
        )
    return "\nUNION ALL\n".join(parts)


PROFILE_RAW_COLUMNS_SQL = _profile_sql(ACCIDENT_RECORD_COLUMNS)
