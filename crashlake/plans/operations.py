"""Lake operations: refresh with gates, raw-zone gates, partition reads,
incremental month refresh, revision upserts and ad hoc SQL.

Writes that replace part of the fact follow one pattern, so that a restart
after a lost driver leaves the same table as one clean run:

1. write the new content of every touched month to a folder of its own;
2. replace exactly those months with a dynamic partition overwrite;
3. mark the folder, and with it the batch, as applied.

Each rewrite first finishes one that was stopped between these steps, and a
batch that is marked already changes nothing.  The folders lie inside the fact
table, so a rebuild of the table forgets them.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.operators.dedup import latest_by_key
from crashlake.operators.joins import match_keys
from crashlake.operators.quality import (
    GateFailed,
    list_data_files,
    object_count_report,
    raise_on_failure,
    row_count_report,
)
from crashlake.plans.accident_lake import (
    FACT_COLUMNS,
    FACT_SCHEMA,
    LAKE_INPUT_COLUMNS,
    PARTITION_COLUMNS,
    STAR_SCHEMA_SQL,
    VERSIONS_SCHEMA,
    RawZone,
    accident_view,
    fact_from_view,
    lake_path,
    note_versions,
    publish_lake,
    publish_weather,
    read_cities,
    read_fact,
    read_weather,
    weather_from_records,
)
from crashlake.session import job_root
from crashlake.sources.files import replace_partitions, scan_parquet, write_partitioned

#: What a merge reads of each version of an accident.
VERSION_COLUMNS = [*LAKE_INPUT_COLUMNS, "landed_at", "source_file"]

LAKE_TABLES = ["cities", "weather_conditions", "accidents"]

# Expected object counts per raw-zone dataset prefix for the monthly landing.
DEFAULT_EXPECTED_OBJECTS = {"accidents": 298, "demographics": 1}


def read_lake(spark: SparkSession, lake_root: str) -> dict[str, DataFrame]:
    """The three published tables, read from storage with declared schemas."""
    return {
        "cities": read_cities(spark, lake_root),
        "weather_conditions": read_weather(spark, lake_root),
        "accidents": read_fact(spark, lake_root),
    }


# ---------------------------------------------------------------------------
# Gates


def lake_quality_report(
    spark: SparkSession, lake_root: str, minimum: int | Mapping[str, int] = 1,
    expected_name: str = "expected",
) -> DataFrame:
    """(table_name, observed, expected, passed) for the stored lake tables."""
    return row_count_report(read_lake(spark, lake_root), minimum, expected_name)


def check_lake_quality(
    spark: SparkSession, lake_root: str, minimum: int | Mapping[str, int] = 1
) -> DataFrame:
    """Whether each published table holds a minimum number of rows.

    Only reads; ``gate_lake_quality`` is the step that raises.
    """
    return lake_quality_report(spark, lake_root, minimum)


def gate_lake_quality(
    spark: SparkSession, lake_root: str, minimum: int | Mapping[str, int] = 1
) -> DataFrame:
    """``check_lake_quality``, raising ``GateFailed`` if a table falls short."""
    report = check_lake_quality(spark, lake_root, minimum)
    raise_on_failure(report, "lake quality")
    return report


def refresh_lake(
    spark: SparkSession,
    raw_dir: str,
    minimum: int = 1,
    lake_root: str | None = None,
) -> DataFrame:
    """Rebuild cities, weather conditions and (last) the fact, then gate each
    stored table in that order, stopping at the first failure.

    Stable surrogate keys and whole-table overwrites make a rerun or a
    restart produce the same three tables.
    """
    lake_root = lake_root or job_root(spark, raw_dir, "lake")
    tables = publish_lake(spark, RawZone.read(spark, raw_dir), lake_root)
    # One job counts the three stored tables; the gates are then applied in
    # build order and the first failure stops the run with the full report.
    counted = {r.table_name: r for r in row_count_report(tables, minimum, "minimum").collect()}
    rows = [counted[name] for name in LAKE_TABLES]
    for row in rows:
        if not row.passed:
            raise GateFailed(f"row count gate on {row.table_name} failed: {row.asDict()}", rows)
    return spark.createDataFrame(rows, "table_name string, observed bigint, minimum bigint, passed boolean")


def check_raw_file_counts(
    spark: SparkSession,
    raw_dir: str,
    expected: Mapping[str, int] | None = None,
) -> DataFrame:
    """Object and data-file counts per dataset prefix against expectations.

    Returns the report; ``gate_raw_file_counts`` is the step that raises.
    """
    listing = RawZone.read(spark, raw_dir).listing
    return object_count_report(listing, expected or DEFAULT_EXPECTED_OBJECTS)


def gate_raw_file_counts(
    spark: SparkSession, raw_dir: str, expected: Mapping[str, int] | None = None
) -> DataFrame:
    """``check_raw_file_counts``, raising ``GateFailed`` on a mismatch."""
    report = check_raw_file_counts(spark, raw_dir, expected)
    raise_on_failure(report, "raw file count")
    return report


# ---------------------------------------------------------------------------
# Reading the published fact


def read_fact_month(spark: SparkSession, lake_root: str, year: int, month: int) -> DataFrame:
    """The fact rows of one year-month; the filter on partition columns
    prunes every other partition's files before any is opened."""
    fact = read_fact(spark, lake_root)
    return fact.where((F.col("year") == year) & (F.col("month") == month))


def fact_month_slice(spark: SparkSession, lake_root: str, year: int = 2019, month: int = 12) -> DataFrame:
    """One year-month of the published fact."""
    return read_fact_month(spark, lake_root, year, month)


def fact_partition_sizes(spark: SparkSession, lake_root: str) -> DataFrame:
    """Rows per published (year, month) partition, the NULL-date one included."""
    return read_fact(spark, lake_root).groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------------------
# Ad hoc SQL

DEFAULT_LAKE_SQL = """
SELECT c.state_code,
       a.year,
       count(*) AS accidents,
       count(DISTINCT a.city_id) AS cities,
       count_if(w.condition IS NOT NULL) AS with_weather
FROM accidents a
JOIN cities c ON a.city_id = c.city_id
LEFT JOIN weather_conditions w ON a.weather_condition_id = w.weather_condition_id
GROUP BY c.state_code, a.year
"""


def run_lake_sql(spark: SparkSession, lake_root: str, sql: str) -> DataFrame:
    """Register the published tables as temporary views and run ``sql``."""
    for name, df in read_lake(spark, lake_root).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def query_lake_sql(spark: SparkSession, lake_root: str, sql: str = DEFAULT_LAKE_SQL) -> DataFrame:
    """Analyst SQL over the three published tables."""
    return run_lake_sql(spark, lake_root, sql)


# ---------------------------------------------------------------------------
# Partial rewrites


def _path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _path_exists(spark: SparkSession, path: str) -> bool:
    p, store = _path(spark, path)
    return store.exists(p)


def _tag(*parts: object) -> str:
    return re.sub(r"[^0-9A-Za-z_-]+", "_", "-".join(str(p) for p in parts))


def source_tag(path: str) -> str:
    """A short name for a folder, to tell apart batches from different ones."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:10]


def _months(partitions: DataFrame) -> list[tuple[int | None, int | None]]:
    """The different (year, month) pairs, of which the calendar has few."""
    return [(r.year, r.month) for r in partitions.select(*PARTITION_COLUMNS).distinct().collect()]


def _touching(df: DataFrame, months: list[tuple[int | None, int | None]]) -> DataFrame:
    """Rows of ``df`` in the given months, NULL included.

    Literal values let the scan skip the files of all other months.
    """
    def same(name: str, value: int | None) -> Column:
        return F.col(name).isNull() if value is None else F.col(name) == value

    return df.where(reduce(Column.__or__, [same("year", y) & same("month", m) for y, m in months], F.lit(False)))


def _partition_dir(year: int | None, month: int | None) -> str:
    def value(v: int | None) -> str:
        return "__HIVE_DEFAULT_PARTITION__" if v is None else str(v)

    return f"year={value(year)}/month={value(month)}"


def _swaps(spark: SparkSession, lake_root: str) -> list[str]:
    """Folders of all partial rewrites since the fact was built."""
    p, store = _path(spark, lake_path(lake_root, "accidents/_swaps"))
    return sorted(str(f.getPath()) for f in store.listStatus(p)) if store.exists(p) else []


def _is_applied(spark: SparkSession, lake_root: str, tag: str) -> bool:
    own = [f for f in _swaps(spark, lake_root) if f.rsplit("/", 1)[-1].startswith(f"{tag}.")]
    return any(_path_exists(spark, f"{f}/_applied") for f in own)


def finish_rewrites(spark: SparkSession, lake_root: str) -> None:
    """Apply rewrites whose content is complete but that were stopped before
    they were marked; replacing a month twice gives the same month."""
    for folder in _swaps(spark, lake_root):
        if _path_exists(spark, f"{folder}/partitions/_SUCCESS") and not _path_exists(spark, f"{folder}/_applied"):
            _swap_in(spark, lake_root, folder)


def _swap_in(spark: SparkSession, lake_root: str, folder: str) -> None:
    """Replace the months listed in a rewrite's folder by its rows.

    A month left without rows is replaced by an empty data file, since a
    dynamic overwrite only replaces partitions it writes rows to.
    """
    staged = scan_parquet(spark, f"{folder}/rows", FACT_SCHEMA).select(*FACT_COLUMNS)
    fact_path = lake_path(lake_root, "accidents")
    replace_partitions(staged, fact_path, PARTITION_COLUMNS)
    listed = set(_months(spark.read.parquet(f"{folder}/partitions")))
    data_cols = [c for c in FACT_COLUMNS if c not in PARTITION_COLUMNS]
    empty = spark.createDataFrame([], FACT_SCHEMA).select(*data_cols).coalesce(1)
    for year, month in sorted(listed - set(_months(staged)), key=str):
        empty.write.mode("overwrite").parquet(f"{fact_path}/{_partition_dir(year, month)}")
    p, store = _path(spark, f"{folder}/_applied")
    store.create(p).close()


def _rewrite_partitions(
    spark: SparkSession, lake_root: str, tag: str, new_content: DataFrame, months: list[tuple[int | None, int | None]]
) -> DataFrame:
    """Write the new content of some months aside, then swap it in."""
    folder = lake_path(lake_root, f"accidents/_swaps/{tag}.{uuid.uuid4().hex}")
    write_partitioned(new_content.select(*FACT_COLUMNS), f"{folder}/rows", PARTITION_COLUMNS)
    # The list of months comes last: with it the content is complete.
    spark.createDataFrame(months, "year int, month int").coalesce(1).write.parquet(f"{folder}/partitions")
    _swap_in(spark, lake_root, folder)
    rows, store = _path(spark, f"{folder}/rows")
    store.delete(rows, True)
    return read_fact(spark, lake_root)


def add_new_weather(spark: SparkSession, batch: DataFrame, lake_root: str) -> None:
    """Append weather triples first seen in ``batch``; existing ids stay.

    The anti join against the stored table makes a repeated append add
    nothing.
    """
    stored = read_weather(spark, lake_root)
    new = weather_from_records(batch).join(
        stored.select("weather_condition_id"), "weather_condition_id", "left_anti"
    )
    new.write.mode("append").parquet(lake_path(lake_root, "weather_conditions"))


def apply_landing_batch(
    spark: SparkSession, batch: DataFrame, lake_root: str, batch_tag: str
) -> DataFrame:
    """Fold one landed batch of raw rows into a published lake.

    Only the (year, month) partitions the batch's fact rows fall into are
    rewritten (old rows plus the batch's); late rows land in their old
    months; other partitions keep their files.  New weather triples are
    appended; cities are unchanged.  A batch that was applied since the fact
    was built changes nothing.
    """
    finish_rewrites(spark, lake_root)
    if _is_applied(spark, lake_root, batch_tag):
        return read_fact(spark, lake_root)
    add_new_weather(spark, batch, lake_root)
    note_versions(batch, lake_root)
    cities = read_cities(spark, lake_root)
    batch_fact = fact_from_view(accident_view(batch, cities))
    months = _months(batch_fact)
    current = _touching(read_fact(spark, lake_root), months)
    return _rewrite_partitions(spark, lake_root, batch_tag, current.unionByName(batch_fact), months)


def incremental_month_refresh(
    spark: SparkSession,
    raw_dir: str,
    lake_root: str,
    previous_cutoff: str = "2019-07-01 00:00:00",
    cutoff: str = "2020-01-01 00:00:00",
) -> DataFrame:
    """Apply the raw rows landed in [previous_cutoff, cutoff) to a lake that
    holds the build of everything landed before ``previous_cutoff``."""
    records = RawZone.read(spark, raw_dir).records
    lo = F.lit(previous_cutoff).cast("timestamp_ntz")
    hi = F.lit(cutoff).cast("timestamp_ntz")
    batch = records.where((F.col("landed_at") >= lo) & (F.col("landed_at") < hi))
    return apply_landing_batch(spark, batch, lake_root, _tag("refresh", source_tag(raw_dir), previous_cutoff, cutoff))


def merge_latest_versions(
    spark: SparkSession, batch: DataFrame, lake_root: str, batch_tag: str
) -> DataFrame:
    """Upsert raw accident versions into the published fact.

    Each id of the batch ends up once, as its latest landed version, if that
    version is in a census city, and is removed otherwise.  Rows of ids the
    batch does not mention are untouched; only partitions that gain or lose
    rows are rewritten.  When each version landed is kept beside the fact, so
    an older batch that comes late replaces nothing newer.
    """
    finish_rewrites(spark, lake_root)
    if _is_applied(spark, lake_root, batch_tag):
        return read_fact(spark, lake_root)
    cities = read_cities(spark, lake_root)
    # Each step below reads these rows.  They are kept before they meet the notes,
    # since a write to the notes drops what was read from them.
    newest = latest = latest_by_key(batch.select(*VERSION_COLUMNS), ["id"], "landed_at").persist(StorageLevel.DISK_ONLY)
    versions = lake_path(lake_root, "accidents/_versions")
    if _path_exists(spark, versions):
        valid = spark.read.schema(VERSIONS_SCHEMA).parquet(versions).where(~_from_files(withdrawn_files(spark, lake_root)))
        known = valid.groupBy("id").agg(F.max("landed_at").alias("known_at"))
        latest = latest.join(known, "id", "left").where(
            F.col("known_at").isNull() | (F.col("landed_at") >= F.col("known_at"))).drop("known_at")
    # Equal times pass the test above, so a restart merges its batch again.
    note_versions(latest, lake_root)
    new_rows = fact_from_view(accident_view(latest, cities))
    fact = _replace_accidents(spark, lake_root, batch_tag, latest.select(F.col("id").alias("accident_id")), new_rows)
    newest.unpersist()
    return fact


def _replace_accidents(spark: SparkSession, lake_root: str, tag: str, ids: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Put ``new_rows`` in place of all fact rows of some accidents."""
    fact = read_fact(spark, lake_root)
    hit = fact.select("accident_id", *PARTITION_COLUMNS).join(ids, "accident_id", "left_semi")
    months = _months(hit.select(*PARTITION_COLUMNS).unionByName(new_rows.select(*PARTITION_COLUMNS)))
    kept = _touching(fact, months).join(ids, "accident_id", "left_anti")
    return _rewrite_partitions(spark, lake_root, tag, kept.unionByName(new_rows), months)


def withdrawn_files(spark: SparkSession, lake_root: str) -> list[str]:
    """The landed files that were taken out of the lake since the fact was
    built, each by an operator's call."""
    path = lake_path(lake_root, "accidents/_withdrawn")
    return [r.source_file for r in spark.read.parquet(path).distinct().collect()] if _path_exists(spark, path) else []


def _from_files(names: list[str]) -> Column:
    return F.coalesce(F.col("source_file").isin(names), F.lit(False))


def withdraw_landed_file(spark: SparkSession, raw_dir: str, lake_root: str, source_file: str) -> DataFrame:
    """Take one landed file back out of a lake that holds each accident once.

    Accidents whose latest version came from the file return to the latest one
    from elsewhere, or go if there is none or it lies in no census city.  Only
    the months of such accidents are rewritten.  Weather combinations seen only
    in the file go too; ids and cities stay.  All of it is worked out from the
    raw records, so a repeated or restarted call gives the same tables.  Files
    withdrawn earlier stay out.  Returns the accidents.
    """
    finish_rewrites(spark, lake_root)
    gone = withdrawn_files(spark, lake_root)
    if source_file not in gone:
        gone.append(source_file)
        note = spark.createDataFrame([(source_file,)], "source_file string")
        note.coalesce(1).write.mode("append").parquet(lake_path(lake_root, "accidents/_withdrawn"))
    records = RawZone.read(spark, raw_dir).records.select(*VERSION_COLUMNS)
    stays = ~_from_files(gone)
    # Ids of the file, with their latest version from elsewhere if the latest
    # of all isn't from there.
    own = records.where(F.col("source_file") == source_file).select("id").distinct()
    version = F.struct(*(F.col(c) for c in records.columns if c != "id"))
    changed = records.join(own, "id", "left_semi").groupBy("id").agg(
        F.max("landed_at").alias("newest"), F.max_by(version, F.when(stays, F.col("landed_at"))).alias("left"),
    ).where(F.col("left").isNull() | (F.col("left.landed_at") < F.col("newest"))).persist(StorageLevel.DISK_ONLY)
    back = changed.where(F.col("left").isNotNull()).select("id", "left.*")
    _replace_accidents(
        spark, lake_root, _tag("withdraw", source_tag(source_file)), changed.select(F.col("id").alias("accident_id")),
        fact_from_view(accident_view(back, read_cities(spark, lake_root))))
    changed.unpersist()
    publish_weather(spark, records.where(stays), lake_root)
    return read_fact(spark, lake_root)


def upsert_accident_revisions(
    spark: SparkSession,
    raw_dir: str,
    lake_root: str,
    landed_from: str | None = None,
    landed_until: str | None = None,
) -> DataFrame:
    """Merge the raw rows landed in [landed_from, landed_until) into the
    published fact, keeping each id once as its latest version."""
    records = RawZone.read(spark, raw_dir).records
    cond = F.lit(True)
    if landed_from:
        cond = cond & (F.col("landed_at") >= F.lit(landed_from).cast("timestamp_ntz"))
    if landed_until:
        cond = cond & (F.col("landed_at") < F.lit(landed_until).cast("timestamp_ntz"))
    batch = records.where(cond)
    return merge_latest_versions(
        spark, batch, lake_root, _tag("upsert", source_tag(raw_dir), landed_from or "start", landed_until or "end")
    )


__all__ = [
    "GateFailed",
    "check_lake_quality",
    "check_raw_file_counts",
    "fact_month_slice",
    "fact_partition_sizes",
    "gate_lake_quality",
    "gate_raw_file_counts",
    "incremental_month_refresh",
    "query_lake_sql",
    "refresh_lake",
    "upsert_accident_revisions",
    "withdraw_landed_file",
]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above with default parameters.

REFRESH_LAKE_SQL = STAR_SCHEMA_SQL + """
SELECT 'cities' AS table_name, count(*) AS observed, 1 AS minimum, count(*) >= 1 AS passed FROM cities
UNION ALL SELECT 'weather_conditions', count(*), 1, count(*) >= 1 FROM weather
UNION ALL SELECT 'accidents', count(*), 1, count(*) >= 1 FROM fact
"""

CHECK_LAKE_QUALITY_SQL = STAR_SCHEMA_SQL + """
SELECT 'cities' AS table_name, count(*) AS observed, 1 AS expected, count(*) >= 1 AS passed FROM cities
UNION ALL SELECT 'weather_conditions', count(*), 1, count(*) >= 1 FROM weather
UNION ALL SELECT 'accidents', count(*), 1, count(*) >= 1 FROM fact
"""

CHECK_RAW_FILE_COUNTS_SQL = """
WITH expected(dataset, expected) AS (VALUES ('accidents', 298), ('demographics', 1)),
objects AS (
    SELECT object_key, size_bytes, regexp_extract(object_key, '([^/]*)$', 1) AS name FROM landed_objects)
SELECT e.dataset,
       (SELECT count(*) FROM objects o WHERE starts_with(o.object_key, e.dataset || '/')) AS objects,
       (SELECT count(*) FROM objects o WHERE starts_with(o.object_key, e.dataset || '/')
            AND o.size_bytes > 0 AND o.name <> '' AND NOT starts_with(o.name, '_')
            AND NOT starts_with(o.name, '.')) AS data_files,
       e.expected,
       (SELECT count(*) FROM objects o WHERE starts_with(o.object_key, e.dataset || '/')) = e.expected AS passed
FROM expected e
"""

FACT_MONTH_SLICE_SQL = STAR_SCHEMA_SQL + "SELECT * FROM fact WHERE year = 2019 AND month = 12"

FACT_PARTITION_SIZES_SQL = STAR_SCHEMA_SQL + "SELECT year, month, count(*) AS rows FROM fact GROUP BY year, month"

QUERY_LAKE_SQL_SQL = STAR_SCHEMA_SQL + """
SELECT c.state_code, a.year, count(*) AS accidents, count(DISTINCT a.city_id) AS cities,
       count(*) FILTER (WHERE w.condition IS NOT NULL) AS with_weather
FROM fact a JOIN cities c ON a.city_id = c.city_id
LEFT JOIN weather w ON a.weather_condition_id = w.weather_condition_id
GROUP BY c.state_code, a.year
"""


# ---------------------------------------------------------------------------
# Partition files and compaction


def partition_file_report(spark: SparkSession, lake_root: str) -> DataFrame:
    """(year, month, files, bytes, rows) per stored partition of the fact.

    Files and bytes come from the storage listing (no file content is read);
    rows from the table itself, counted per partition.
    """
    fact_path = lake_path(lake_root, "accidents")
    listing = list_data_files(spark, fact_path).where(F.col("path").endswith(".parquet"))
    year = F.regexp_extract("path", r"/year=([^/]+)/", 1)
    month = F.regexp_extract("path", r"/month=([^/]+)/", 1)

    def value(c: F.Column) -> F.Column:
        return F.when(c != "__HIVE_DEFAULT_PARTITION__", c.cast("int"))

    files = listing.groupBy(value(year).alias("year"), value(month).alias("month")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")
    )
    rows = read_fact(spark, lake_root).groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
    cond = match_keys(files, rows, [("year", "year"), ("month", "month")], null_safe=True)
    return files.join(rows, cond, "left").select(
        files.year, files.month, "files", F.col("bytes").cast("bigint"),
        F.coalesce(rows.rows, F.lit(0)).cast("bigint").alias("rows"),
    )


def compact_fact_partitions(
    spark: SparkSession, lake_root: str, max_files: int = 8, small_bytes: int = 64 << 20
) -> DataFrame:
    """Rewrite the fact partitions holding more than ``max_files`` files that
    are smaller than ``small_bytes`` on average.

    Appends (streaming micro-batches, refresh batches) leave many small
    files per month; the chosen partitions are rewritten through the staged
    swap, with the rebalance hint sizing the new files, and every other
    partition keeps its files.  Rows are unchanged.  Returns the partition
    file report after compaction.  A fact written by the streaming file sink
    is refused: its readers follow the sink's commit log, which a batch
    rewrite would leave pointing at removed files.
    """
    if _path_exists(spark, lake_path(lake_root, "accidents/_spark_metadata")):
        raise ValueError(
            "the fact table is owned by a streaming file sink, whose commit log readers "
            "trust; compact a batch-published copy instead"
        )
    finish_rewrites(spark, lake_root)
    report = partition_file_report(spark, lake_root)
    crowded = _months(report.where((F.col("files") > max_files) & (F.col("bytes") < small_bytes * F.col("files"))))
    if crowded:
        _rewrite_partitions(spark, lake_root, "compaction", _touching(read_fact(spark, lake_root), crowded), crowded)
    return partition_file_report(spark, lake_root)


def fact_partition_files(spark: SparkSession, lake_root: str) -> DataFrame:
    """Files, bytes and rows per published fact partition."""
    return partition_file_report(spark, lake_root)
