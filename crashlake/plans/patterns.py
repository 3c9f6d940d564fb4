"""What changed in newly landed records, and under which circumstances
accidents are severe.

Both jobs count values first and go on with the counts, which depend on how
many different values there are and hardly on the number of accidents.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crashlake.functions.parsing import parse_local_timestamp, parse_whole_number
from crashlake.operators.dedup import latest_by_key
from crashlake.plans.accident_lake import STAR_SCHEMA_SQL, RawZone
from crashlake.session import job_root
from crashlake.sources.files import table_path, write_parquet

WATCHED = [
    "source", "severity", "side", "city", "county", "state", "country", "timezone", "airport_code", "wind_direction",
    "weather_condition", "sunrise_sunset",
]


def value_drift(records: DataFrame, columns: list[str], landed_at: str = "landed_at") -> DataFrame:
    """How the values of each column in a landing month differ from those of
    all months before it.

    ``distance`` is half the sum of differences between the two shares of each
    value.  Values that the month lacks add their earlier share, so only the
    month's own values need to be looked at.
    """
    month = F.trunc(F.to_date(landed_at), "month").alias("landed_month")
    before = Window.orderBy("landed_month").rowsBetween(Window.unboundedPreceding, -1)
    months = records.groupBy(month).agg(F.count("*").alias("records")).withColumn("earlier", F.sum("records").over(before))
    each = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns)))
    counts = records.select(month, each.alias("v")).groupBy("landed_month", "v.column_name", "v.value").agg(F.count("*").alias("n"))
    seen = F.coalesce(F.sum("n").over(before.partitionBy("column_name", "value")), F.lit(0))
    # Months are few: one row for each.
    shares = counts.withColumn("seen", seen).join(F.broadcast(months), "landed_month")
    old = F.col("seen") / F.col("earlier")
    missing, given = F.col("value").isNull(), F.col("value").isNotNull()
    drift = shares.groupBy("landed_month", "column_name", "records", "earlier").agg(
        F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(given & (F.col("seen") == 0), F.col("n")).otherwise(0)).alias("fresh"),
        ((1 + F.sum(F.abs(F.col("n") / F.col("records") - old) - old)) / 2).alias("distance"))
    drift = drift.withColumn("earlier_nulls", F.sum("nulls").over(before.partitionBy("column_name")))
    return drift.where("earlier is not null").select(
        "landed_month", "column_name", "records", (F.col("nulls") / F.col("records")).alias("null_share"),
        (F.col("earlier_nulls") / F.col("earlier")).alias("earlier_null_share"),
        F.try_divide("fresh", F.col("records") - F.col("nulls")).alias("new_value_share"), "distance")


def landing_drift_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each landed month against everything landed before it, by column."""
    return value_drift(RawZone.read(spark, raw_dir).records, WATCHED)


CIRCUMSTANCES = ["state", "side", "sunrise_sunset", "weather_condition", "wind_direction", "hour", "weekday"]


def frequent_patterns(cells: DataFrame, columns: list[str], share: float = 0.01) -> DataFrame:
    """Every combination of values of one or more ``columns`` that at least
    ``share`` of all cases fit, with its ``cases`` and ``hits``.

    ``cells`` has a row for each combination of all columns and is read a few
    times, so it should be stored.  Columns that a pattern leaves open are
    null.  A value that is too rare alone is too rare in any combination, and
    at most 1 / ``share`` values a column are not, so rare ones are blanked
    before cells are spread over their patterns.
    """
    least = math.ceil(share * (cells.agg(F.sum("cases")).first()[0] or 0) - 1e-6)
    each = F.explode(F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in columns)))
    common = cells.select(each.alias("v"), "cases").where("v.value is not null").groupBy("v.name", "v.value").agg(F.sum("cases").alias("cases"))
    values: dict[str, list[str]] = {c: [] for c in columns}
    for row in common.where(F.col("cases") >= least).collect():
        values[row.name].append(row.value)
    left = cells.select(*(F.when(F.col(c).cast("string").isin(values[c]), F.col(c)).alias(c) for c in columns), "cases", "hits")
    left = left.groupBy(*columns).agg(F.sum("cases").alias("cases"), F.sum("hits").alias("hits"))
    # Bit i of a pattern fixes column i; only columns with a value can be fixed.
    for i, c in enumerate(columns):
        bit = F.when(F.col(c).isNotNull(), F.array(F.lit(0), F.lit(1 << i))).otherwise(F.array(F.lit(0)))
        left = left.withColumn(f"_{i}", bit)
    for i, c in enumerate(columns):
        left = left.withColumn(f"_{i}", F.explode(f"_{i}")).withColumn(c, F.when(F.col(f"_{i}") > 0, F.col(c)))
    return left.groupBy(*columns).agg(F.sum("cases").alias("cases"), F.sum("hits").alias("hits")).where(
        (F.col("cases") >= least) & F.coalesce(*(F.col(c).cast("string") for c in columns)).isNotNull())


def severe_accident_patterns(spark: SparkSession, raw_dir: str, out: str | None = None) -> DataFrame:
    """Circumstances, alone and combined, with the share of severe accidents
    (3 or 4) and how far it lies above that of all accidents."""
    out = out or table_path(job_root(spark, raw_dir, "severe_patterns"), "cells")
    records = RawZone.read(spark, raw_dir).records.select("id", "landed_at", "severity", "start_time", *CIRCUMSTANCES[:5])
    latest = latest_by_key(records, ["id"], "landed_at").withColumns(
        {"level": parse_whole_number("severity"), "at": parse_local_timestamp("start_time")}).where("level between 1 and 4")
    cells = latest.withColumns({"hour": F.hour("at"), "weekday": F.weekday("at") + 1}).groupBy(*CIRCUMSTANCES).agg(
        F.count("*").alias("cases"), F.count_if(F.col("level") >= 3).alias("hits"))
    write_parquet(cells, out)
    cells = spark.read.parquet(out)
    usual = cells.agg(F.sum("hits") / F.sum("cases")).first()[0]
    share = F.col("hits") / F.col("cases")
    return frequent_patterns(cells, CIRCUMSTANCES).select(
        *CIRCUMSTANCES, F.col("cases").alias("accidents"), F.col("hits").alias("severe"), share.alias("severe_share"),
        F.try_divide(share, F.lit(usual).cast("double")).alias("lift"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

LANDING_DRIFT_REPORT_SQL = f"""
WITH v AS (
    {" UNION ALL ".join(f"SELECT CAST(date_trunc('month', landed_at) AS DATE) AS m, '{c}' AS c, {c} AS x FROM accident_records" for c in WATCHED)}),
months AS (SELECT DISTINCT m, c FROM v WHERE m > (SELECT min(m) FROM v)),
now AS (SELECT m, c, x, count(*) AS n FROM v GROUP BY ALL),
old AS (SELECT b.m, b.c, v.x, count(*) AS n FROM months b JOIN v ON v.c = b.c AND v.m < b.m GROUP BY ALL),
now_all AS (SELECT m, c, sum(n) AS n FROM now GROUP BY ALL),
old_all AS (SELECT m, c, sum(n) AS n FROM old GROUP BY ALL),
shares AS (
    SELECT b.m, b.c, k.x, coalesce(p.n, 0) AS p, coalesce(q.n, 0) AS q
    FROM months b JOIN (SELECT m, c, x FROM now UNION SELECT m, c, x FROM old) k USING (m, c)
    LEFT JOIN now p ON p.m = b.m AND p.c = b.c AND p.x IS NOT DISTINCT FROM k.x
    LEFT JOIN old q ON q.m = b.m AND q.c = b.c AND q.x IS NOT DISTINCT FROM k.x)
SELECT m AS landed_month, c AS column_name, CAST(n.n AS BIGINT) AS records,
       coalesce(sum(p) FILTER (x IS NULL), 0) / n.n AS null_share, coalesce(sum(q) FILTER (x IS NULL), 0) / o.n AS earlier_null_share,
       coalesce(sum(p) FILTER (x IS NOT NULL AND q = 0), 0) / nullif(coalesce(sum(p) FILTER (x IS NOT NULL), 0), 0) AS new_value_share,
       sum(abs(p / n.n - q / o.n)) / 2 AS distance
FROM shares JOIN now_all n USING (m, c) JOIN old_all o USING (m, c) GROUP BY m, c, n.n, o.n
"""

SEVERE_ACCIDENT_PATTERNS_SQL = STAR_SCHEMA_SQL + f"""
, used AS (
    SELECT state, side, sunrise_sunset, weather_condition, wind_direction, CAST(hour(datetime) AS INTEGER) AS hour, CAST(isodow(datetime) AS INTEGER) AS weekday, sev
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) AS n FROM typed) t WHERE n = 1 AND sev BETWEEN 1 AND 4),
total AS (SELECT count(*) AS n, count(*) FILTER (sev >= 3) / count(*) AS share FROM used),
cubed AS (
    SELECT {", ".join(CIRCUMSTANCES)}, count(*) AS accidents, count(*) FILTER (sev >= 3) AS severe,
           {" + ".join(f"grouping({c})" for c in CIRCUMSTANCES)} AS open
    FROM used GROUP BY CUBE ({", ".join(CIRCUMSTANCES)}))
SELECT {", ".join(CIRCUMSTANCES)}, accidents, severe, severe / accidents AS severe_share, severe / accidents / nullif(share, 0) AS lift
FROM cubed, total
WHERE accidents * 100 >= n AND open < 7 AND open = {" + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in CIRCUMSTANCES)}
"""
