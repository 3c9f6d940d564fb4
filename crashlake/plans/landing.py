"""Raw-zone landing: accident records as capped header CSV files, census
records as JSON Lines, each replacing its whole dataset prefix, then gated.

The CSV cap keeps every file small enough to be one parallel read task even
when quoted newlines force whole-file parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.operators.quality import GateFailed
from crashlake.plans.accident_lake import ACCIDENT_RECORDS_SCHEMA, RawZone
from crashlake.session import job_root
from crashlake.operators.quality import list_data_files
from crashlake.sources.files import file_record_counts, land_raw, split_csv, table_path

MAX_RECORDS_PER_FILE = 10_000


def land_accidents(records: DataFrame, zone_root: str, cap: int = MAX_RECORDS_PER_FILE) -> DataFrame:
    """Replace '<zone_root>/accidents' with header CSV parts of at most
    ``cap`` records, every column kept; return the landed rows read back."""
    return land_raw(records, zone_root, "accidents", fmt="csv", max_records=cap)


def land_census(census: DataFrame, zone_root: str) -> DataFrame:
    """Replace '<zone_root>/demographics' with JSON Lines; return it read back."""
    return land_raw(census, zone_root, "demographics", fmt="json")


def land_raw_accidents(
    spark: SparkSession, raw_dir: str, zone_root: str | None = None, cap: int = MAX_RECORDS_PER_FILE
) -> DataFrame:
    """Land all accident records into the raw zone's accidents prefix."""
    zone_root = zone_root or job_root(spark, raw_dir, "raw_zone")
    return land_accidents(RawZone.read(spark, raw_dir).records, zone_root, cap)


def land_raw_census(spark: SparkSession, raw_dir: str, zone_root: str | None = None) -> DataFrame:
    """Land all census records into the raw zone's demographics prefix."""
    zone_root = zone_root or job_root(spark, raw_dir, "raw_zone")
    return land_census(RawZone.read(spark, raw_dir).census, zone_root)


def landing_report(
    landed: DataFrame, prefix_path: str, expected_rows: int, cap: int | None, dataset: str
) -> tuple[str, int, int, bool]:
    """(dataset, records, files, passed) for one landed prefix.

    records are read back from the prefix; files counts the non-empty data
    files the storage listing shows under it; the largest per-file record
    count is checked against ``cap``.  Spark aggregates; one row returns.
    """
    spark = landed.sparkSession
    per_file = file_record_counts(landed).agg(
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
        F.max("records").alias("largest"),
    ).first()
    files = list_data_files(spark, prefix_path).agg(F.count(F.lit(1)).alias("n")).first()["n"]
    records, largest = int(per_file["records"]), per_file["largest"]
    passed = records == expected_rows and (cap is None or largest is None or largest <= cap)
    return (dataset, records, int(files), passed)


def load_raw_lake(
    spark: SparkSession, raw_dir: str, zone_root: str | None = None, cap: int = MAX_RECORDS_PER_FILE
) -> DataFrame:
    """Land accidents and census records, then gate both prefixes.

    Raises ``GateFailed`` after building the report when a prefix is short
    of records or holds a file over the cap.
    """
    zone_root = zone_root or job_root(spark, raw_dir, "raw_zone")
    raw = RawZone.read(spark, raw_dir)
    expected = raw.records.agg(F.count(F.lit(1)).alias("a")).first()["a"]
    expected_census = raw.census.agg(F.count(F.lit(1)).alias("c")).first()["c"]
    accidents = land_accidents(raw.records, zone_root, cap)
    census = land_census(raw.census, zone_root)
    rows = [
        landing_report(accidents, table_path(zone_root, "accidents"), expected, cap, "accidents"),
        landing_report(census, table_path(zone_root, "demographics"), expected_census, None, "demographics"),
    ]
    report = spark.createDataFrame(rows, "dataset string, records bigint, files bigint, passed boolean")
    failed = [r for r in rows if not r[3]]
    if failed:
        raise GateFailed(f"raw landing gate failed: {failed}", report.collect())
    return report


def split_accident_csv(
    spark: SparkSession, source_csv: str, out_dir: str, cap: int = MAX_RECORDS_PER_FILE
) -> DataFrame:
    """Cut one large accident CSV into capped parts with header and every
    column; return the parts read back with the raw record types."""
    return split_csv(spark, source_csv, out_dir, schema=ACCIDENT_RECORDS_SCHEMA, max_records=cap)



# Reference SQL (DuckDB): landing keeps every row and value of the input.
LAND_RAW_ACCIDENTS_SQL = "SELECT * FROM accident_records"
