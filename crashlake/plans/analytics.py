"""Analytical queries over the accident star schema.

Each query is a plain aggregation plan over ``Star.view`` (fact rows with
parsed values) or the raw records.  Aggregations combine map-side before
their shuffle, so a city or state holding a large share of the rows is
reduced in every task first.  Window functions run only after rows have been
reduced to one per (group, day) or one per group, so no window partition
grows with the number of accidents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlake.functions.parsing import parse_number
from crashlake.operators.joins import match_keys
from crashlake.operators.series import fill_daily_gaps, longest_streaks, rolling_day_sum
from crashlake.plans.accident_lake import (
    STAR_SCHEMA_SQL,
    WEATHER_TRIPLE,
    RawZone,
    Star,
    census_fields,
)

def _severe() -> F.Column:
    return F.col("severity").isin(3, 4)


def _severe_share() -> F.Column:
    """Share of severe rows among rows with a parsed severity (NULL if none)."""
    return F.try_divide(F.count_if(_severe()), F.count("severity"))


def _mean_severity() -> F.Column:
    return F.avg("severity")


# ---------------------------------------------------------------------------
# Star-schema aggregates


def state_year_condition_counts(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("state_code", "year", "condition").agg(
        F.count(F.lit(1)).alias("accidents"), _mean_severity().alias("mean_severity")
    )


def accidents_by_state_year_condition(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Accidents and mean severity per state, year and weather condition."""
    return state_year_condition_counts(Star.build(spark, raw_dir).enriched)


def monthly_accident_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly totals with severe accidents and mean severity."""
    view = Star.build(spark, raw_dir).view
    return (
        view.where(F.col("year").isNotNull())
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("accidents"),
            F.count_if(_severe()).alias("severe_accidents"),
            _mean_severity().alias("mean_severity"),
        )
    )


def accidents_per_100k_by_city(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Accidents per 100,000 residents for every census city, zero included."""
    star = Star.build(spark, raw_dir)
    counts = star.view.groupBy("city_name", "state_code").agg(F.count(F.lit(1)).alias("accidents"))
    population = (
        census_fields(star.raw.census)
        .groupBy(F.col("city").alias("city_name"), "state_code")
        .agg(F.max("total_population").alias("population"))
    )
    cities = star.cities.select("city_name", "state_code")
    # NULL-safe on the dimension side: a census city without a state code is
    # still listed (with no accidents, as NULL never matches a fact row).
    with_pop = cities.join(
        population,
        (cities.city_name.eqNullSafe(population.city_name))
        & (cities.state_code.eqNullSafe(population.state_code)),
        "left",
    ).select(cities.city_name, cities.state_code, population.population)
    out = with_pop.join(counts, ["city_name", "state_code"], "left")
    return out.select(
        "city_name",
        "state_code",
        F.coalesce("accidents", F.lit(0)).cast("bigint").alias("accidents"),
        F.col("population").cast("bigint"),
        (F.coalesce("accidents", F.lit(0)) * 100000 / F.col("population")).alias("per_100k"),
    )


def top_cities_by_state(spark: SparkSession, raw_dir: str, k: int = 5) -> DataFrame:
    """The k cities with most accidents in each state (ties by name)."""
    counts = (
        Star.build(spark, raw_dir)
        .view.groupBy("state_code", "city_name")
        .agg(F.count(F.lit(1)).alias("accidents"))
    )
    w = Window.partitionBy("state_code").orderBy(F.desc("accidents"), F.asc("city_name"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("state_code", "rank", "city_name", "accidents")
    )


def severity_mix_by_condition(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of each severity 1-4 within each weather condition."""
    counts = (
        Star.build(spark, raw_dir)
        .enriched.where(F.col("severity").between(1, 4))
        .groupBy("condition", "severity")
        .agg(F.count(F.lit(1)).alias("accidents"))
    )
    total = F.sum("accidents").over(Window.partitionBy("condition"))
    return counts.withColumn("share", F.col("accidents") / total)


def weather_measures_by_condition(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean weather measurements per raw weather condition label."""
    view = Star.build(spark, raw_dir).view
    return view.groupBy("weather_condition").agg(
        F.count(F.lit(1)).alias("accidents"),
        F.avg("temperature").alias("avg_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.avg("visibility").alias("avg_visibility"),
        F.avg("wind_speed").alias("avg_wind_speed"),
        F.avg("precipitation").alias("avg_precipitation"),
    )


def accidents_by_hour_of_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Accidents and mean severity per local hour (no zone conversion)."""
    view = Star.build(spark, raw_dir).view
    return (
        view.where(F.col("datetime").isNotNull())
        .groupBy(F.hour("datetime").alias("hour"))
        .agg(F.count(F.lit(1)).alias("accidents"), _mean_severity().alias("mean_severity"))
    )


def accidents_by_weekday_and_severity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Accidents per ISO weekday (1 = Monday) and parsed severity."""
    view = Star.build(spark, raw_dir).view
    return (
        view.where(F.col("start_date").isNotNull())
        .groupBy((F.weekday("start_date") + 1).alias("weekday"), "severity")
        .agg(F.count(F.lit(1)).alias("accidents"))
    )


def state_month_pivot(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per state and year, with counts in twelve month columns.

    The month values are listed, so the pivot needs no extra job to find them.
    """
    view = Star.build(spark, raw_dir).view
    pivot = (
        view.where(F.col("year").isNotNull())
        .groupBy("state_code", "year")
        .pivot("month", list(range(1, 13)))
        .agg(F.count(F.lit(1)))
    )
    months = [F.coalesce(F.col(str(m)), F.lit(0)).cast("bigint").alias(f"m{m:02d}") for m in range(1, 13)]
    out = pivot.select("state_code", "year", *months)
    return out.withColumn("total", sum((F.col(f"m{m:02d}") for m in range(1, 13)), F.lit(0)).cast("bigint"))


def state_city_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """City counts with state subtotals and a grand total (level 0, 1, 2)."""
    view = Star.build(spark, raw_dir).view
    rolled = view.rollup("state_code", "city_name").agg(
        F.count(F.lit(1)).alias("accidents"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return rolled.select(level.alias("level"), "state_code", "city_name", "accidents")


def year_over_year_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Yearly counts per state with the change against the previous year."""
    view = Star.build(spark, raw_dir).view
    yearly = (
        view.where(F.col("year").isNotNull())
        .groupBy("state_code", "year")
        .agg(F.count(F.lit(1)).alias("accidents"))
    )
    prev = yearly.select(
        "state_code", (F.col("year") + 1).alias("year"), F.col("accidents").alias("prev_accidents")
    )
    out = yearly.join(prev, ["state_code", "year"], "left").withColumn(
        "prev_accidents", F.coalesce("prev_accidents", F.lit(0)).cast("bigint")
    )
    change = F.when(
        F.col("prev_accidents") != 0,
        (F.col("accidents") - F.col("prev_accidents")) * 100 / F.col("prev_accidents"),
    )
    return out.select("state_code", "year", "accidents", "prev_accidents", change.alias("change_pct"))


def _daily_city_counts(view: DataFrame) -> DataFrame:
    return (
        view.where(F.col("start_date").isNotNull())
        .groupBy("city_name", "state_code", F.col("start_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("day_accidents"))
    )


def rolling_28_day_counts_by_city(spark: SparkSession, raw_dir: str, days: int = 28) -> DataFrame:
    """Per city and accident day: that day's and the trailing 28 days' counts."""
    daily = _daily_city_counts(Star.build(spark, raw_dir).view)
    rolled = rolling_day_sum(daily, ["city_name", "state_code"], "day", "day_accidents", days, "accidents_28d")
    return rolled.select(
        "city_name", "state_code", "day", "day_accidents", F.col("accidents_28d").cast("bigint")
    )


def accident_streaks_by_city(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per city, the longest run of consecutive days with an accident."""
    daily = _daily_city_counts(Star.build(spark, raw_dir).view).select("city_name", "state_code", "day")
    return longest_streaks(daily, ["city_name", "state_code"], "day")


def daily_state_counts_filled(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gap-free daily counts per state, zero on days without accidents."""
    view = Star.build(spark, raw_dir).view
    daily = (
        view.where(F.col("start_date").isNotNull())
        .groupBy("state_code", F.col("start_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("accidents"))
    )
    return fill_daily_gaps(daily, ["state_code"], "day", "accidents")


def city_severity_rank(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Dense rank of cities within each state by mean severity, highest first."""
    view = Star.build(spark, raw_dir).view
    per_city = (
        view.groupBy("state_code", "city_name")
        .agg(
            F.count(F.lit(1)).alias("accidents"),
            F.count("severity").alias("_rated"),
            _mean_severity().alias("mean_severity"),
        )
        .where(F.col("_rated") > 0)
    )
    w = Window.partitionBy("state_code").orderBy(F.desc("mean_severity"))
    return per_city.select(
        "state_code",
        "city_name",
        "accidents",
        "mean_severity",
        F.dense_rank().over(w).cast("int").alias("severity_rank"),
    )


def wet_vs_dry_severity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Accidents and severe share per state for wet, dry and unknown roads."""
    view = Star.build(spark, raw_dir).view
    cls = (
        F.when(F.col("precipitation").isNull(), "unknown")
        .when(F.col("precipitation") > 0, "wet")
        .when(F.col("precipitation") == 0, "dry")
        .otherwise("unknown")
    )
    return view.groupBy("state_code", cls.alias("precip_class")).agg(
        F.count(F.lit(1)).alias("accidents"), _severe_share().alias("severe_share")
    )


def visibility_band(col: str = "visibility") -> F.Column:
    v = F.col(col)
    return (
        F.when(v.isNull(), "unknown")
        .when(v < 1, "0-1")
        .when(v < 3, "1-3")
        .when(v < 7, "3-7")
        .when(v < 10, "7-10")
        .otherwise("10+")
    )


def visibility_band_severity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Accidents and severe share per visibility band."""
    view = Star.build(spark, raw_dir).view
    return view.groupBy(visibility_band().alias("band")).agg(
        F.count(F.lit(1)).alias("accidents"), _severe_share().alias("severe_share")
    )


def airport_accident_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per weather station: accidents, conditions seen, cities and dates."""
    view = Star.build(spark, raw_dir).view
    return (
        view.where(F.col("airport_code").isNotNull())
        .groupBy("airport_code")
        .agg(
            F.count(F.lit(1)).alias("accidents"),
            F.count_distinct("weather_condition").alias("conditions"),
            F.count_distinct("city_name", "state_code").alias("cities"),
            F.min("start_date").alias("first_date"),
            F.max("start_date").alias("last_date"),
        )
    )


def weather_by_airport_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly accidents per weather station, by the date of the accident."""
    view = Star.build(spark, raw_dir).view.where(F.col("airport_code").isNotNull() & F.col("year").isNotNull())
    return view.groupBy("airport_code", "year", "month").agg(F.count(F.lit(1)).alias("accidents"))


def rank_correlations(rows: DataFrame, outcome: str, traits: list[str]) -> DataFrame:
    """Spearman's correlation of ``outcome`` with each trait, over the rows that
    have both: ``trait``, ``rows`` and ``rank_correlation`` (null if one side has
    fewer than two different values).

    Each trait is ranked in one task, so rows are to be entities of a bounded
    dimension, such as cities.
    """
    pairs = rows.where(F.col(outcome).isNotNull()).select(
        F.col(outcome).alias("outcome"),
        F.explode(F.array(*(F.struct(F.lit(t).alias("trait"), F.col(t).cast("double").alias("value")) for t in traits))).alias("t"),
    ).select("outcome", "t.*").withColumn("known", F.col("value").isNotNull())

    def mean_rank(column: str) -> F.Column:
        among = Window.partitionBy("trait", "known")
        ties = F.count(F.lit(1)).over(Window.partitionBy("trait", "known", column))
        return F.when(F.col("known"), F.rank().over(among.orderBy(column)) + (ties - 1) / 2.0)

    ranked = pairs.select("trait", "value", mean_rank("outcome").alias("a"), mean_rank("value").alias("b"))
    return ranked.groupBy("trait").agg(
        F.count("value").alias("rows"),
        F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")).alias("rank_correlation"))


def accident_rate_by_demographics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Which traits of a city's population go with a high accident rate."""
    rates = accidents_per_100k_by_city(spark, raw_dir).select("city_name", "state_code", "per_100k")
    measures = ["total_population", "median_age", "average_household_size", "number_of_veterans"]
    figures = census_fields(RawZone.read(spark, raw_dir).census).groupBy("city", "state_code").agg(*(F.max(c).alias(c) for c in measures))
    figures = figures.withColumn("veterans_share", F.try_divide("number_of_veterans", "total_population"))
    same_city = match_keys(rates, figures, [("city_name", "city"), ("state_code", "state_code")], null_safe=True)
    return rank_correlations(rates.join(figures, same_city), "per_100k", [*measures[:3], "veterans_share"]).withColumnRenamed("rows", "cities")


def clearance_duration_by_severity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean, median and longest minutes of traffic impact per severity.

    The exact median keeps one counter per distinct duration value of a
    group, so its memory follows the number of distinct durations, not rows.
    """
    view = Star.build(spark, raw_dir).view
    # Wall-clock difference of two zone-free timestamps; no zone is applied.
    minutes = F.timestamp_diff("MICROSECOND", F.col("datetime"), F.col("end_datetime")) / 60_000_000.0
    rows = view.where(
        F.col("datetime").isNotNull()
        & F.col("end_datetime").isNotNull()
        & (F.col("end_datetime") >= F.col("datetime"))
    ).select("severity", minutes.alias("minutes"))
    return rows.groupBy("severity").agg(
        F.count(F.lit(1)).alias("accidents"),
        F.avg("minutes").alias("mean_minutes"),
        F.percentile("minutes", 0.5).alias("median_minutes"),
        F.max("minutes").alias("max_minutes"),
    )


def lane_blocked_share_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of accidents whose description reports blocked or closed lanes."""
    view = Star.build(spark, raw_dir).view
    text = F.lower(F.col("description"))
    blocking = text.contains("blocked") | text.contains("closed")
    return (
        view.groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("accidents"),
            F.count_if(F.coalesce(blocking, F.lit(False))).alias("blocking"),
        )
        .withColumn("share", F.col("blocking") / F.col("accidents"))
    )


def weather_key_null_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per raw state, the share of fact rows without a weather key."""
    view = Star.build(spark, raw_dir).view
    return (
        view.groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.count_if(F.col("weather_condition_id").isNull()).alias("null_weather_rows"),
        )
        .withColumn("share", F.col("null_weather_rows") / F.col("fact_rows"))
    )


# ---------------------------------------------------------------------------
# Approximate and sampled queries over the raw records


def approx_distinct_airports_by_state(
    spark: SparkSession, raw_dir: str, lg_config_k: int = 14
) -> DataFrame:
    """Per state: exact record count and an HLL sketch estimate of airports.

    The DataSketches HLL sketch (2^lg_config_k buckets, about 0.8% relative
    error at the default, exact for small sets) is built map-side and merged,
    so the shuffle carries one sketch of a few kilobytes per state and task
    whatever the number of rows.
    """
    records = RawZone.read(spark, raw_dir).records
    sketch = F.hll_sketch_agg("airport_code", lg_config_k)
    return records.groupBy("state").agg(
        F.count(F.lit(1)).alias("records"),
        F.hll_sketch_estimate(sketch).cast("double").alias("airports_estimate"),
    )


def approx_temperature_quantiles_by_condition(
    spark: SparkSession, raw_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Median and 90th-percentile temperature per raw weather condition.

    Quantile sketches with rank error about 1/accuracy, merged map-side.
    """
    records = RawZone.read(spark, raw_dir).records
    temps = records.select(
        "weather_condition", parse_number("temperature_f").alias("t")
    ).where(F.col("t").isNotNull())
    q = F.percentile_approx("t", [0.5, 0.9], accuracy)
    return temps.groupBy("weather_condition").agg(
        F.count(F.lit(1)).alias("readings"), q.alias("_q")
    ).select(
        "weather_condition",
        "readings",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
    )


def heavy_hitter_weather_triples(spark: SparkSession, raw_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent complete weather triples with their counts.

    Counts are exact: the number of distinct triples is bounded by the
    station and label vocabulary, so the map-side combined aggregate is as
    cheap as a sketch, and the top k is taken without a global sort.
    """
    records = RawZone.read(spark, raw_dir).records
    complete = records.where(
        F.col("weather_condition").isNotNull()
        & F.col("wind_direction").isNotNull()
        & F.col("airport_code").isNotNull()
    )
    counts = complete.groupBy(*WEATHER_TRIPLE).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), *[F.asc(c) for c in WEATHER_TRIPLE]).limit(k)
    return top.select(
        F.col("weather_condition").alias("condition"),
        "wind_direction",
        "airport_code",
        F.col("n").cast("double").alias("records_estimate"),
    )


def stratified_accident_sample(
    spark: SparkSession, raw_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Each raw row kept independently with probability ``fraction``.

    A hash of the seed and the row's place in its file decides, so there is no
    shuffle, every state is sampled at the same rate, and the same seed over the
    same files repeats the sample however they are split into tasks.
    """
    records = RawZone.read(spark, raw_dir).records
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return records.filter(F.pmod(place, F.lit(1 << 30)) < fraction * (1 << 30)).select(
        "id", "landed_at", "state", "city", "start_time", "severity"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries whose result is fully determined,
# built on the lake's WITH clause; tests compare the jobs above with these.

_SEVERE_SQL = "count(*) FILTER (WHERE sev IN (3, 4))"
_SEVERE_SHARE_SQL = f"CAST({_SEVERE_SQL} AS DOUBLE) / nullif(count(sev), 0)"

ACCIDENTS_BY_STATE_YEAR_CONDITION_SQL = STAR_SCHEMA_SQL + """
SELECT state_code, year, condition, count(*) AS accidents, avg(severity) AS mean_severity
FROM enriched GROUP BY state_code, year, condition
"""

MONTHLY_ACCIDENT_COUNTS_SQL = STAR_SCHEMA_SQL + f"""
SELECT year, month, count(*) AS accidents, {_SEVERE_SQL} AS severe_accidents, avg(sev) AS mean_severity
FROM view WHERE year IS NOT NULL GROUP BY year, month
"""

ACCIDENTS_PER_100K_BY_CITY_SQL = STAR_SCHEMA_SQL + """
, counts AS (SELECT city_name, state_code, count(*) AS n FROM view GROUP BY city_name, state_code)
, pop AS (SELECT city, state_code, max(total_population) AS population FROM census GROUP BY city, state_code)
SELECT c.city_name, c.state_code, coalesce(n.n, 0) AS accidents, p.population,
       coalesce(n.n, 0) * 100000.0 / p.population AS per_100k
FROM cities c
LEFT JOIN pop p ON c.city_name IS NOT DISTINCT FROM p.city AND c.state_code IS NOT DISTINCT FROM p.state_code
LEFT JOIN counts n ON c.city_name = n.city_name AND c.state_code = n.state_code
"""

TOP_CITIES_BY_STATE_SQL = STAR_SCHEMA_SQL + """
SELECT state_code, rank, city_name, accidents FROM (
    SELECT state_code, city_name, count(*) AS accidents,
           row_number() OVER (PARTITION BY state_code ORDER BY count(*) DESC, city_name ASC) AS rank
    FROM view GROUP BY state_code, city_name) t
WHERE rank <= 5
"""

SEVERITY_MIX_BY_CONDITION_SQL = STAR_SCHEMA_SQL + """
SELECT condition, severity, count(*) AS accidents,
       count(*) * 1.0 / sum(count(*)) OVER (PARTITION BY condition) AS share
FROM enriched WHERE severity BETWEEN 1 AND 4 GROUP BY condition, severity
"""

WEATHER_MEASURES_BY_CONDITION_SQL = STAR_SCHEMA_SQL + """
SELECT weather_condition, count(*) AS accidents, avg(p_temperature) AS avg_temperature,
       avg(p_humidity) AS avg_humidity, avg(p_visibility) AS avg_visibility,
       avg(p_wind_speed) AS avg_wind_speed, avg(p_precipitation) AS avg_precipitation
FROM view GROUP BY weather_condition
"""

ACCIDENTS_BY_HOUR_OF_DAY_SQL = STAR_SCHEMA_SQL + """
SELECT CAST(hour(datetime) AS INTEGER) AS hour, count(*) AS accidents, avg(sev) AS mean_severity
FROM view WHERE datetime IS NOT NULL GROUP BY 1
"""

ACCIDENTS_BY_WEEKDAY_AND_SEVERITY_SQL = STAR_SCHEMA_SQL + """
SELECT CAST(isodow(start_date) AS INTEGER) AS weekday, sev AS severity, count(*) AS accidents
FROM view WHERE start_date IS NOT NULL GROUP BY 1, 2
"""

STATE_MONTH_PIVOT_SQL = STAR_SCHEMA_SQL + """
SELECT state_code, year,
""" + ",\n".join(f"       count(*) FILTER (WHERE month = {m}) AS m{m:02d}" for m in range(1, 13)) + """,
       count(*) AS total
FROM view WHERE year IS NOT NULL GROUP BY state_code, year
"""

STATE_CITY_ROLLUP_SQL = STAR_SCHEMA_SQL + """
SELECT 0 AS level, state_code, city_name, count(*) AS accidents FROM view GROUP BY state_code, city_name
UNION ALL
SELECT 1, state_code, NULL, count(*) FROM view GROUP BY state_code
UNION ALL
SELECT 2, NULL, NULL, count(*) FROM view
"""

YEAR_OVER_YEAR_BY_STATE_SQL = STAR_SCHEMA_SQL + """
, yearly AS (SELECT state_code, year, count(*) AS accidents FROM view WHERE year IS NOT NULL GROUP BY 1, 2)
SELECT a.state_code, a.year, a.accidents, coalesce(b.accidents, 0) AS prev_accidents,
       CASE WHEN coalesce(b.accidents, 0) <> 0 THEN (a.accidents - b.accidents) * 100.0 / b.accidents END AS change_pct
FROM yearly a LEFT JOIN yearly b ON a.state_code = b.state_code AND b.year = a.year - 1
"""

ROLLING_28_DAY_COUNTS_BY_CITY_SQL = STAR_SCHEMA_SQL + """
, daily AS (SELECT city_name, state_code, start_date AS day, count(*) AS day_accidents
            FROM view WHERE start_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT city_name, state_code, day, day_accidents,
       sum(day_accidents) OVER (PARTITION BY city_name, state_code ORDER BY day
                                RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW) AS accidents_28d
FROM daily
"""

ACCIDENT_STREAKS_BY_CITY_SQL = STAR_SCHEMA_SQL + """
, days AS (SELECT DISTINCT city_name, state_code, start_date AS day FROM view WHERE start_date IS NOT NULL)
, runs AS (SELECT city_name, state_code, day,
                  day - CAST(row_number() OVER (PARTITION BY city_name, state_code ORDER BY day) AS INTEGER) AS anchor
           FROM days)
, streaks AS (SELECT city_name, state_code, anchor, count(*) AS len, min(day) AS start FROM runs GROUP BY 1, 2, 3)
SELECT city_name, state_code, sum(len) AS active_days, CAST(max(len) AS INTEGER) AS longest_streak,
       arg_min(start, -len * 100000000 + epoch(start) / 86400) AS streak_start
FROM streaks GROUP BY city_name, state_code
"""

DAILY_STATE_COUNTS_FILLED_SQL = STAR_SCHEMA_SQL + """
, rows AS (SELECT state_code, start_date AS day FROM view WHERE start_date IS NOT NULL)
, bounds AS (SELECT min(day) AS lo, max(day) AS hi FROM rows)
, cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds)
, states AS (SELECT DISTINCT state_code FROM rows)
, counts AS (SELECT state_code, day, count(*) AS n FROM rows GROUP BY 1, 2)
SELECT s.state_code, c.day, coalesce(n.n, 0) AS accidents
FROM states s CROSS JOIN cal c LEFT JOIN counts n ON n.state_code = s.state_code AND n.day = c.day
"""

CITY_SEVERITY_RANK_SQL = STAR_SCHEMA_SQL + """
SELECT state_code, city_name, accidents, mean_severity,
       CAST(dense_rank() OVER (PARTITION BY state_code ORDER BY mean_severity DESC) AS INTEGER) AS severity_rank
FROM (SELECT state_code, city_name, count(*) AS accidents, avg(sev) AS mean_severity, count(sev) AS rated
      FROM view GROUP BY 1, 2) t
WHERE rated > 0
"""

WET_VS_DRY_SEVERITY_SQL = STAR_SCHEMA_SQL + f"""
SELECT state_code,
       CASE WHEN p_precipitation > 0 THEN 'wet' WHEN p_precipitation = 0 THEN 'dry' ELSE 'unknown' END AS precip_class,
       count(*) AS accidents, {_SEVERE_SHARE_SQL} AS severe_share
FROM view GROUP BY 1, 2
"""

VISIBILITY_BAND_SEVERITY_SQL = STAR_SCHEMA_SQL + f"""
SELECT CASE WHEN p_visibility IS NULL THEN 'unknown' WHEN p_visibility < 1 THEN '0-1'
            WHEN p_visibility < 3 THEN '1-3' WHEN p_visibility < 7 THEN '3-7'
            WHEN p_visibility < 10 THEN '7-10' ELSE '10+' END AS band,
       count(*) AS accidents, {_SEVERE_SHARE_SQL} AS severe_share
FROM view GROUP BY 1
"""

AIRPORT_ACCIDENT_PROFILE_SQL = STAR_SCHEMA_SQL + """
SELECT airport_code, count(*) AS accidents, count(DISTINCT weather_condition) AS conditions,
       count(DISTINCT (city_name, state_code)) AS cities, min(start_date) AS first_date, max(start_date) AS last_date
FROM view WHERE airport_code IS NOT NULL GROUP BY airport_code
"""

WEATHER_BY_AIRPORT_MONTH_SQL = STAR_SCHEMA_SQL + """
SELECT airport_code, year, month, count(*) AS accidents
FROM view WHERE airport_code IS NOT NULL AND year IS NOT NULL GROUP BY ALL
"""

ACCIDENT_RATE_BY_DEMOGRAPHICS_SQL = f"""
WITH rates AS ({ACCIDENTS_PER_100K_BY_CITY_SQL}),
figures AS (
    SELECT fields.city AS city, fields.state_code AS code, max(fields.total_population) AS total_population, max(fields.median_age) AS median_age,
           max(fields.average_household_size) AS average_household_size,
           max(fields.number_of_veterans) / max(fields.total_population) AS veterans_share
    FROM census_records GROUP BY ALL),
pairs AS (
    SELECT per_100k, unnest(['total_population', 'median_age', 'average_household_size', 'veterans_share']) AS trait,
           unnest([total_population::DOUBLE, median_age, average_household_size, veterans_share]) AS value
    FROM rates JOIN figures ON city_name IS NOT DISTINCT FROM city AND state_code IS NOT DISTINCT FROM code WHERE per_100k IS NOT NULL),
ranked AS (
    SELECT p.trait, (SELECT count(*) FILTER (q.per_100k < p.per_100k) + count(*) FILTER (q.per_100k = p.per_100k) / 2.0
                     FROM pairs q WHERE q.trait = p.trait AND q.value IS NOT NULL) AS a,
           (SELECT count(*) FILTER (q.value < p.value) + count(*) FILTER (q.value = p.value) / 2.0 FROM pairs q WHERE q.trait = p.trait) AS b
    FROM pairs p WHERE p.value IS NOT NULL)
SELECT trait, count(*) AS cities, CASE WHEN count(DISTINCT a) > 1 AND count(DISTINCT b) > 1 THEN corr(a, b) END AS rank_correlation
FROM ranked GROUP BY trait
"""

CLEARANCE_DURATION_BY_SEVERITY_SQL = STAR_SCHEMA_SQL + """
, d AS (SELECT sev, (epoch_us(end_datetime) - epoch_us(datetime)) / 60000000.0 AS minutes
        FROM view WHERE datetime IS NOT NULL AND end_datetime IS NOT NULL AND end_datetime >= datetime)
SELECT sev AS severity, count(*) AS accidents, avg(minutes) AS mean_minutes,
       quantile_cont(minutes, 0.5) AS median_minutes, max(minutes) AS max_minutes
FROM d GROUP BY sev
"""

LANE_BLOCKED_SHARE_BY_STATE_SQL = STAR_SCHEMA_SQL + """
SELECT state, count(*) AS accidents,
       count(*) FILTER (WHERE lower(description) LIKE '%blocked%' OR lower(description) LIKE '%closed%') AS blocking,
       count(*) FILTER (WHERE lower(description) LIKE '%blocked%' OR lower(description) LIKE '%closed%') * 1.0 / count(*) AS share
FROM view GROUP BY state
"""

WEATHER_KEY_NULL_SHARE_SQL = STAR_SCHEMA_SQL + """
SELECT state, count(*) AS fact_rows, count(*) FILTER (WHERE weather_condition_id IS NULL) AS null_weather_rows,
       count(*) FILTER (WHERE weather_condition_id IS NULL) * 1.0 / count(*) AS share
FROM view GROUP BY state
"""
