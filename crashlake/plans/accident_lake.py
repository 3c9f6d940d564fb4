"""The accident lake: raw zone in, checked Parquet star schema out.

Raw zone tables (given as '<raw_dir>/<name>.parquet'):

* ``accident_records``: landed accident CSV rows, every field kept as text.
* ``census_records``: city census rows, one per city and race, in a
  ``fields`` struct.
* ``landed_objects``: the object listing of the raw zone.

Lake tables (under a lake root folder):

* ``cities``: one row per (city, state_code) from the census, keyed by
  ``city_id``.
* ``weather_conditions``: one row per observed (condition, wind direction,
  airport code) triple over *all* accident rows, keyed by
  ``weather_condition_id``.
* ``accidents``: one row per accident row whose (city, state) is a census
  city, partitioned by ``year``/``month`` of the start date.

Both surrogate keys are hashes of the natural key (``functions.keys``).  The
fact therefore computes ``weather_condition_id`` from its own three columns
instead of joining the weather dimension, and the only join in the fact
build is the inner lookup against the small, count-checked city dimension,
which is broadcast: the fact is built in one pass over the raw rows with no
shuffle, whatever the skew of cities or states.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.functions.keys import surrogate_key, surrogate_key_if_complete
from crashlake.functions.parsing import (
    parse_local_timestamp,
    parse_number,
    parse_whole_number,
)
from crashlake.operators.columns import flatten_struct, rename_columns, replace_columns, select_columns
from crashlake.operators.dedup import dedup_by_key, distinct_combinations
from crashlake.operators.joins import lookup_optional, lookup_required, reject_unmatched
from crashlake.session import job_root
from crashlake.sources.files import (
    read_table,
    scan_parquet,
    table_path,
    write_parquet,
    write_partitioned,
)

# ---------------------------------------------------------------------------
# Schemas

ACCIDENT_RECORD_COLUMNS = [
    "id", "source", "severity", "start_time", "end_time", "start_lat", "start_lng",
    "distance_mi", "description", "street", "side", "city", "county", "state",
    "zipcode", "country", "timezone", "airport_code", "weather_timestamp",
    "temperature_f", "wind_chill_f", "humidity_pct", "pressure_in", "visibility_mi",
    "wind_direction", "wind_speed_mph", "precipitation_in", "weather_condition",
    "sunrise_sunset", "source_file", "landed_at",
]

ACCIDENT_RECORDS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in ACCIDENT_RECORD_COLUMNS[:-1]]
    + [T.StructField("landed_at", T.TimestampNTZType(), True)]
)

CENSUS_FIELDS_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("median_age", T.DoubleType()),
    T.StructField("male_population", T.LongType()),
    T.StructField("female_population", T.LongType()),
    T.StructField("total_population", T.LongType()),
    T.StructField("number_of_veterans", T.LongType()),
    T.StructField("foreign_born", T.LongType()),
    T.StructField("average_household_size", T.DoubleType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("race", T.StringType()),
    T.StructField("count", T.LongType()),
])

CENSUS_RECORDS_SCHEMA = T.StructType([
    T.StructField("recordid", T.StringType()),
    T.StructField("datasetid", T.StringType()),
    T.StructField("fields", CENSUS_FIELDS_SCHEMA),
    T.StructField("record_timestamp", T.TimestampNTZType()),
])

# The 19 raw columns a lake build reads.
LAKE_INPUT_COLUMNS = [
    "id", "severity", "start_time", "end_time", "distance_mi", "description", "city",
    "state", "timezone", "airport_code", "weather_timestamp", "temperature_f",
    "humidity_pct", "pressure_in", "visibility_mi", "wind_direction", "wind_speed_mph",
    "precipitation_in", "weather_condition",
]

# Raw (city, state) is matched to the census (city_name, state_code).
CITY_KEY = [("city", "city_name"), ("state", "state_code")]
WEATHER_TRIPLE = ["weather_condition", "wind_direction", "airport_code"]

# Fact measure name -> raw column.
MEASURES = {
    "distance": "distance_mi",
    "temperature": "temperature_f",
    "wind_speed": "wind_speed_mph",
    "humidity": "humidity_pct",
    "pressure": "pressure_in",
    "visibility": "visibility_mi",
    "precipitation": "precipitation_in",
}

CITIES_SCHEMA = T.StructType([
    T.StructField("city_id", T.LongType(), False),
    T.StructField("city_name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("total_population", T.LongType()),
    T.StructField("average_household_size", T.DoubleType()),
    T.StructField("median_age", T.DoubleType()),
    T.StructField("number_of_veterans", T.LongType()),
])

WEATHER_SCHEMA = T.StructType([
    T.StructField("weather_condition_id", T.LongType(), False),
    T.StructField("condition", T.StringType()),
    T.StructField("wind_direction", T.StringType()),
    T.StructField("airport_code", T.StringType()),
])

FACT_COLUMNS = [
    "accident_id", "year", "month", "start_time", "timezone", "severity", "distance",
    "description", "temperature", "wind_speed", "humidity", "pressure", "visibility",
    "precipitation", "city_id", "weather_condition_id",
]

FACT_SCHEMA = T.StructType([
    T.StructField("accident_id", T.StringType()),
    T.StructField("start_time", T.DateType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("distance", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("temperature", T.StringType()),
    T.StructField("wind_speed", T.StringType()),
    T.StructField("humidity", T.StringType()),
    T.StructField("pressure", T.StringType()),
    T.StructField("visibility", T.StringType()),
    T.StructField("precipitation", T.StringType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("weather_condition_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])

PARTITION_COLUMNS = ["year", "month"]

# ---------------------------------------------------------------------------
# Typed values


def typed_columns(severity_source: str = "severity") -> dict[str, Column]:
    """Parsed values of a raw accident row, by output name.

    datetime / end_datetime: zone-free local timestamps (NULL when the text
    is not a valid 'yyyy-MM-dd HH:mm:ss[.fraction]'); start_date, year and
    month follow datetime; severity is the whole-number reading of the text;
    the seven measures are decimal readings of their text.  For use where
    one or two values are needed; ``with_typed_columns`` adds them all.
    """
    dt = parse_local_timestamp("start_time")
    cols = {
        "datetime": dt,
        "end_datetime": parse_local_timestamp("end_time"),
        "start_date": F.to_date(dt),
        "year": F.year(dt),
        "month": F.month(dt),
        "severity": parse_whole_number(severity_source),
    }
    for name, raw in MEASURES.items():
        cols[name] = parse_number(raw)
    return cols


def with_typed_columns(df: DataFrame, severity_source: str = "severity") -> DataFrame:
    """``df`` plus every typed column; the start time is parsed once and
    its date parts are read from the parsed value."""
    parsed = {
        "datetime": parse_local_timestamp("start_time"),
        "end_datetime": parse_local_timestamp("end_time"),
        "severity": parse_whole_number(severity_source),
    }
    for name, raw in MEASURES.items():
        parsed[name] = parse_number(raw)
    df = replace_columns(df, parsed)
    return replace_columns(df, {
        "start_date": F.to_date("datetime"),
        "year": F.year("datetime"),
        "month": F.month("datetime"),
    })


def conform_types(records: DataFrame) -> DataFrame:
    """One typed row per raw row (repeats kept): id plus the parsed values."""
    names = list(typed_columns().keys())
    return with_typed_columns(records).select("id", *names)


# ---------------------------------------------------------------------------
# Dimensions


def census_fields(census_records: DataFrame) -> DataFrame:
    """The members of the census ``fields`` envelope as columns."""
    return flatten_struct(census_records, "fields")


def cities_from_census(census_records: DataFrame) -> DataFrame:
    """The city dimension: one row per exact (city, state_code), race dropped.

    When a city's records disagree, all attributes come from the one record
    that sorts first by (state, total_population, average_household_size,
    median_age, number_of_veterans), NULLs last, so a rebuild picks the same.
    """
    attrs = ["state", "total_population", "average_household_size", "median_age", "number_of_veterans"]
    fields = census_fields(census_records).select("city", "state_code", *attrs)
    one = dedup_by_key(fields, ["city", "state_code"], order=attrs)
    return rename_columns(
        one,
        {
            "city_id": surrogate_key("city", "state_code"),
            "city_name": "city",
            "state": "state",
            "state_code": "state_code",
            "total_population": "total_population",
            "average_household_size": "average_household_size",
            "median_age": "median_age",
            "number_of_veterans": "number_of_veterans",
        },
    )


def weather_from_records(records: DataFrame) -> DataFrame:
    """The weather dimension: one row per distinct raw weather triple.

    Every raw row counts, including rows later dropped from the fact, and a
    NULL component is a value of its own.
    """
    triples = distinct_combinations(records, WEATHER_TRIPLE)
    return rename_columns(
        triples,
        {
            "weather_condition_id": surrogate_key(*WEATHER_TRIPLE),
            "condition": "weather_condition",
            "wind_direction": "wind_direction",
            "airport_code": "airport_code",
        },
    )


# ---------------------------------------------------------------------------
# The fact


def accident_view(
    records: DataFrame, cities: DataFrame, cities_bound: DataFrame | None = None
) -> DataFrame:
    """Raw accident rows in census cities, with keys and parsed values.

    Carries the 19 raw columns a lake build reads (raw severity text as
    ``severity_text``), the matched ``city_id``, ``city_name`` and
    ``state_code``, the ``weather_condition_id`` and the typed columns of
    ``typed_columns``.  Analytical queries aggregate this; Catalyst prunes it
    to the columns each one needs.
    """
    lake_input = select_columns(records, LAKE_INPUT_COLUMNS)
    matched = lookup_required(lake_input, cities, CITY_KEY, carry=["city_id"], dim_bound=cities_bound)
    matched = matched.withColumnRenamed("severity", "severity_text").withColumns({
        "city_name": F.col("city"),
        "state_code": F.col("state"),
        "weather_condition_id": surrogate_key_if_complete(*WEATHER_TRIPLE),
    })
    return with_typed_columns(matched, severity_source="severity_text")


def fact_from_view(view: DataFrame) -> DataFrame:
    """The 16 published fact columns; measures keep their raw text."""
    mapping: dict[str, str | Column] = {
        "accident_id": "id",
        "year": "year",
        "month": "month",
        "start_time": "start_date",
        "timezone": "timezone",
        "severity": "severity_text",
    }
    for name in ["distance", "description", "temperature", "wind_speed", "humidity",
                 "pressure", "visibility", "precipitation"]:
        mapping[name] = MEASURES.get(name, name)
    mapping["city_id"] = "city_id"
    mapping["weather_condition_id"] = "weather_condition_id"
    return rename_columns(view, mapping)


def enrich_view(view: DataFrame) -> DataFrame:
    """Fact rows with city and weather attributes, for analysts without joins.

    The weather attributes are those of the referenced weather row: the raw
    triple when the row has a weather key, all NULL otherwise.
    """
    has_key = F.col("weather_condition_id").isNotNull()
    return view.select(
        F.col("id").alias("accident_id"),
        F.col("start_date").alias("start_time"),
        "year",
        "month",
        "severity",
        "city_name",
        "state_code",
        F.when(has_key, F.col("weather_condition")).alias("condition"),
        F.when(has_key, F.col("wind_direction")).alias("wind_direction"),
        F.when(has_key, F.col("airport_code")).alias("airport_code"),
    )


def enrich_published(fact: DataFrame, cities: DataFrame, weather: DataFrame) -> DataFrame:
    """The same denormalisation over published tables, by key lookups.

    Both lookups are left joins against size-checked, broadcast dimensions;
    a fact row without a weather key keeps NULL weather attributes.  The
    parsed severity is read from the fact's severity text.
    """
    with_city = lookup_optional(fact, cities, [("city_id", "city_id")], carry=["city_name", "state_code"])
    with_weather = lookup_optional(
        with_city,
        weather,
        [("weather_condition_id", "weather_condition_id")],
        carry=["condition", "wind_direction", "airport_code"],
    )
    return with_weather.select(
        "accident_id", "start_time", "year", "month",
        parse_whole_number("severity").alias("severity"),
        "city_name", "state_code", "condition", "wind_direction", "airport_code",
    )


def read_enriched(spark: SparkSession, lake_root: str) -> DataFrame:
    """``accidents_enriched`` computed from a published lake."""
    return enrich_published(read_fact(spark, lake_root), read_cities(spark, lake_root), read_weather(spark, lake_root))


def unmatched_records(
    records: DataFrame, cities: DataFrame, cities_bound: DataFrame | None = None
) -> DataFrame:
    """Raw rows the fact build drops: (city, state) is no census city."""
    return reject_unmatched(records, cities, CITY_KEY, dim_bound=cities_bound)


# ---------------------------------------------------------------------------
# Raw zone and star schema, as lazy DataFrames


class RawZone:
    """The raw tables of one raw-zone folder, each opened on first use, so a
    job touches only the tables it reads."""

    def __init__(self, spark: SparkSession, raw_dir: str):
        self.spark = spark
        self.raw_dir = raw_dir

    @classmethod
    def read(cls, spark: SparkSession, raw_dir: str) -> RawZone:
        return cls(spark, raw_dir)

    @cached_property
    def records(self) -> DataFrame:
        return read_table(self.spark, self.raw_dir, "accident_records")

    @cached_property
    def census(self) -> DataFrame:
        return read_table(self.spark, self.raw_dir, "census_records")

    @cached_property
    def listing(self) -> DataFrame:
        return read_table(self.spark, self.raw_dir, "landed_objects")


@dataclass
class Star:
    """Lazily built star schema over a raw zone (nothing is written)."""

    raw: RawZone
    cities: DataFrame
    view: DataFrame

    @classmethod
    def build(cls, spark: SparkSession, raw_dir: str) -> Star:
        """The city dimension is distilled from the census inside each query
        and broadcast; its size check counts the census rows, which bound
        the cities and need no aggregation to count."""
        raw = RawZone.read(spark, raw_dir)
        cities = cities_from_census(raw.census)
        return cls(raw=raw, cities=cities, view=accident_view(raw.records, cities, cities_bound=raw.census))

    @property
    def fact(self) -> DataFrame:
        return fact_from_view(self.view)

    @property
    def weather(self) -> DataFrame:
        return weather_from_records(self.raw.records)

    @property
    def enriched(self) -> DataFrame:
        return enrich_view(self.view)


# ---------------------------------------------------------------------------
# Publishing


def lake_path(lake_root: str, table: str) -> str:
    return table_path(lake_root, table)


def read_cities(spark: SparkSession, lake_root: str) -> DataFrame:
    return scan_parquet(spark, lake_path(lake_root, "cities"), CITIES_SCHEMA)


def read_weather(spark: SparkSession, lake_root: str) -> DataFrame:
    return scan_parquet(spark, lake_path(lake_root, "weather_conditions"), WEATHER_SCHEMA)


def read_fact(spark: SparkSession, lake_root: str) -> DataFrame:
    """The published fact from its root, partition columns recovered."""
    return scan_parquet(spark, lake_path(lake_root, "accidents"), FACT_SCHEMA).select(*FACT_COLUMNS)


def publish_cities(spark: SparkSession, census_records: DataFrame, lake_root: str) -> DataFrame:
    write_parquet(cities_from_census(census_records), lake_path(lake_root, "cities"))
    return read_cities(spark, lake_root)


def publish_weather(spark: SparkSession, records: DataFrame, lake_root: str) -> DataFrame:
    write_parquet(weather_from_records(records), lake_path(lake_root, "weather_conditions"))
    return read_weather(spark, lake_root)


def publish_fact(spark: SparkSession, records: DataFrame, lake_root: str) -> DataFrame:
    """Build the fact against the *published* cities and replace the table."""
    cities = read_cities(spark, lake_root)
    fact = fact_from_view(accident_view(records, cities))
    write_partitioned(fact, lake_path(lake_root, "accidents"), PARTITION_COLUMNS)
    note_versions(records, lake_root)
    return read_fact(spark, lake_root)


VERSIONS_SCHEMA = "id string, landed_at timestamp_ntz, source_file string"


def note_versions(records: DataFrame, lake_root: str) -> None:
    """Keep beside the fact when each record landed and from which file, so a
    late batch can't replace newer versions.

    A rebuild of the fact starts the notes anew.  Records that don't tell when
    they landed leave none.
    """
    if "landed_at" in records.columns:
        records.select("id", "landed_at", "source_file").write.mode("append").parquet(lake_path(lake_root, "accidents/_versions"))


def publish_lake(spark: SparkSession, raw: RawZone, lake_root: str) -> dict[str, DataFrame]:
    """Write cities, weather conditions and, last, the fact."""
    cities = publish_cities(spark, raw.census, lake_root)
    weather = publish_weather(spark, raw.records, lake_root)
    fact = publish_fact(spark, raw.records, lake_root)
    return {"cities": cities, "weather_conditions": weather, "accidents": fact}


# ---------------------------------------------------------------------------
# Jobs over a raw-zone folder


def build_cities(spark: SparkSession, raw_dir: str, lake_root: str | None = None) -> DataFrame:
    """Build and publish the city dimension; return it as stored."""
    lake_root = lake_root or job_root(spark, raw_dir, "lake")
    return publish_cities(spark, RawZone.read(spark, raw_dir).census, lake_root)


def build_weather_conditions(
    spark: SparkSession, raw_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Build and publish the weather dimension; return it as stored."""
    lake_root = lake_root or job_root(spark, raw_dir, "lake")
    return publish_weather(spark, RawZone.read(spark, raw_dir).records, lake_root)


def build_accidents_fact(
    spark: SparkSession, raw_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish cities, then the partitioned fact built against them."""
    lake_root = lake_root or job_root(spark, raw_dir, "lake")
    raw = RawZone.read(spark, raw_dir)
    publish_cities(spark, raw.census, lake_root)
    return publish_fact(spark, raw.records, lake_root)


def conform_accident_types(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw accident rows with their documented types."""
    return conform_types(RawZone.read(spark, raw_dir).records)


def accidents_enriched(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each fact row with its city and weather attributes."""
    return Star.build(spark, raw_dir).enriched


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating the lake's tables over the raw
# tables, registered as views under their own names.  Tests compare the
# Spark jobs with queries built on this WITH clause.


def _sql_key_part(col: str) -> str:
    return f"(CASE WHEN {col} IS NULL THEN '~' ELSE CAST(length({col}) AS VARCHAR) || ':' || {col} END)"


def _sql_surrogate_key(*cols: str) -> str:
    encoded = " || ".join(_sql_key_part(c) for c in cols)
    return f"CAST('0x' || substr(md5({encoded}), 1, 15) AS BIGINT)"


def _sql_timestamp(col: str) -> str:
    frac = f"rpad(substr(coalesce(nullif(regexp_extract({col}, '\\.(\\d+)$', 1), ''), '0'), 1, 6), 6, '0')"
    return (
        f"CASE WHEN regexp_matches({col}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?$') "
        f"THEN try_strptime(substr({col}, 1, 19) || '.' || {frac}, '%Y-%m-%d %H:%M:%S.%f') END"
    )


def _sql_number(col: str, sql_type: str = "DOUBLE") -> str:
    return (
        f"CASE WHEN regexp_matches({col}, '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$') "
        f"THEN try_cast({col} AS {sql_type}) END"
    )


STAR_SCHEMA_SQL = f"""
WITH census AS (
    SELECT fields.city AS city, fields.state AS state, fields.state_code AS state_code,
           fields.total_population AS total_population,
           fields.average_household_size AS average_household_size,
           fields.median_age AS median_age, fields.number_of_veterans AS number_of_veterans
    FROM census_records
),
cities AS (
    SELECT {_sql_surrogate_key('city', 'state_code')} AS city_id, city AS city_name, state, state_code,
           total_population, average_household_size, median_age, number_of_veterans
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY city, state_code
            ORDER BY state ASC NULLS LAST, total_population ASC NULLS LAST,
                     average_household_size ASC NULLS LAST, median_age ASC NULLS LAST,
                     number_of_veterans ASC NULLS LAST) AS rn
        FROM census) ranked
    WHERE rn = 1
),
weather AS (
    SELECT {_sql_surrogate_key('weather_condition', 'wind_direction', 'airport_code')} AS weather_condition_id,
           weather_condition AS condition, wind_direction, airport_code
    FROM (SELECT DISTINCT weather_condition, wind_direction, airport_code FROM accident_records) t
),
parsed AS (
    SELECT r.*,
           {_sql_timestamp('start_time')} AS datetime,
           {_sql_timestamp('end_time')} AS end_datetime,
           {_sql_number('severity', 'DECIMAL(38,9)')} AS sev_dec,
           {_sql_number('distance_mi')} AS p_distance,
           {_sql_number('temperature_f')} AS p_temperature,
           {_sql_number('wind_speed_mph')} AS p_wind_speed,
           {_sql_number('humidity_pct')} AS p_humidity,
           {_sql_number('pressure_in')} AS p_pressure,
           {_sql_number('visibility_mi')} AS p_visibility,
           {_sql_number('precipitation_in')} AS p_precipitation
    FROM accident_records r
),
typed AS (
    SELECT *, CAST(datetime AS DATE) AS start_date,
           CAST(year(datetime) AS INTEGER) AS year, CAST(month(datetime) AS INTEGER) AS month,
           CASE WHEN sev_dec = floor(sev_dec) THEN try_cast(sev_dec AS INTEGER) END AS sev
    FROM parsed
),
view AS (
    SELECT t.*, c.city_id, c.city_name, c.state_code,
           CASE WHEN t.weather_condition IS NOT NULL AND t.wind_direction IS NOT NULL
                     AND t.airport_code IS NOT NULL
                THEN {_sql_surrogate_key('t.weather_condition', 't.wind_direction', 't.airport_code')} END
               AS weather_condition_id
    FROM typed t JOIN cities c ON t.city = c.city_name AND t.state = c.state_code
),
fact AS (
    SELECT id AS accident_id, year, month, start_date AS start_time, timezone, severity,
           distance_mi AS distance, description, temperature_f AS temperature,
           wind_speed_mph AS wind_speed, humidity_pct AS humidity, pressure_in AS pressure,
           visibility_mi AS visibility, precipitation_in AS precipitation, city_id, weather_condition_id
    FROM view
),
enriched AS (
    SELECT id AS accident_id, start_date AS start_time, year, month, sev AS severity, city_name, state_code,
           CASE WHEN weather_condition_id IS NOT NULL THEN weather_condition END AS condition,
           CASE WHEN weather_condition_id IS NOT NULL THEN wind_direction END AS wind_direction,
           CASE WHEN weather_condition_id IS NOT NULL THEN airport_code END AS airport_code
    FROM view
)
"""

BUILD_CITIES_SQL = STAR_SCHEMA_SQL + "SELECT * FROM cities"
BUILD_WEATHER_CONDITIONS_SQL = STAR_SCHEMA_SQL + "SELECT * FROM weather"
BUILD_ACCIDENTS_FACT_SQL = STAR_SCHEMA_SQL + "SELECT * FROM fact"
ACCIDENTS_ENRICHED_SQL = STAR_SCHEMA_SQL + "SELECT * FROM enriched"
CONFORM_ACCIDENT_TYPES_SQL = STAR_SCHEMA_SQL + """
SELECT id, datetime, end_datetime, start_date, year, month, sev AS severity,
       p_distance AS distance, p_temperature AS temperature, p_wind_speed AS wind_speed,
       p_humidity AS humidity, p_pressure AS pressure, p_visibility AS visibility,
       p_precipitation AS precipitation
FROM typed
"""
