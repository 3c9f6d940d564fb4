"""Quality gates and inspection operators.

Every gate returns a small report DataFrame (one row per check) computed by
Spark; ``raise_on_failure`` is the separate step that stops a job.  Counts
are aggregations, so only the report rows ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.operators.columns import quoted


class GateFailed(RuntimeError):
    """A quality gate did not pass; ``rows`` holds the full report."""

    def __init__(self, message: str, rows: list[Row]):
        super().__init__(message)
        self.rows = rows


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_count_report(
    tables: Mapping[str, DataFrame],
    minimum: int | Mapping[str, int] = 1,
    expected_name: str = "expected",
) -> DataFrame:
    """(table_name, observed, <expected_name>, passed) per table.

    observed is the exact row count; passed is observed >= minimum.  An empty
    table reports 0 and fails a minimum of 1.
    """
    parts = []
    for name, df in tables.items():
        m = minimum[name] if isinstance(minimum, Mapping) else minimum
        parts.append(
            df.agg(F.count(F.lit(1)).alias("observed")).select(
                F.lit(name).alias("table_name"),
                F.col("observed").cast("bigint"),
                F.lit(m).cast("bigint").alias(expected_name),
            )
        )
    report = _union_all(parts)
    return report.withColumn("passed", F.col("observed") >= F.col(expected_name))


def raise_on_failure(report: DataFrame, what: str = "quality gate") -> list[Row]:
    """Collect a gate report (one row per check) and raise if any row failed."""
    rows = report.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        raise GateFailed(f"{what} failed: {[r.asDict() for r in failed]}", rows)
    return rows


def is_data_file(key: str = "object_key", size: str = "size_bytes") -> F.Column:
    """A non-empty object whose file name does not start with '_' or '.'.

    Folder markers (keys ending in '/'), '_SUCCESS' and hidden checksum files
    are not data files.
    """
    name = F.regexp_extract(F.col(key), r"([^/]*)$", 1)
    return (F.col(size) > 0) & (F.length(name) > 0) & ~name.startswith("_") & ~name.startswith(".")


def object_count_report(
    listing: DataFrame,
    expected: Mapping[str, int],
    key: str = "object_key",
    size: str = "size_bytes",
) -> DataFrame:
    """Compare the objects listed under each dataset prefix with a count.

    (dataset, objects, data_files, expected, passed): objects counts every key
    starting with '<dataset>/'; data_files counts only data files; passed is
    objects == expected.  Keys compare case-sensitively.
    """
    spark = listing.sparkSession
    params = spark.createDataFrame(
        [(k, int(v)) for k, v in expected.items()],
        "dataset string, expected bigint",
    )
    prefixed = listing.where(F.col(key).contains("/")).select(
        F.substring_index(F.col(key), "/", 1).alias("dataset"),
        is_data_file(key, size).alias("is_data"),
    )
    # Only the datasets asked about are counted; the parameter list is the
    # broadcast side.
    counts = (
        prefixed.join(F.broadcast(params.select("dataset")), "dataset", "left_semi")
        .groupBy("dataset")
        .agg(F.count(F.lit(1)).alias("objects"), F.count_if("is_data").alias("data_files"))
    )
    return (
        params.join(counts, "dataset", "left")
        .select(
            "dataset",
            F.coalesce("objects", F.lit(0)).cast("bigint").alias("objects"),
            F.coalesce("data_files", F.lit(0)).cast("bigint").alias("data_files"),
            "expected",
        )
        .withColumn("passed", F.col("objects") == F.col("expected"))
    )


def list_data_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, length) of the non-empty data files under ``root``, recursively.

    Uses the binaryFile source with only path and length selected, so no file
    content is read.  Hidden and '_'-prefixed files are skipped by the source.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length")
        .where(F.col("length") > 0)
    )


def folder_file_report(spark: SparkSession, folders: Mapping[str, str], expected: Mapping[str, int]) -> DataFrame:
    """Compare the data files that storage holds in each folder with a count.

    ``folders`` maps a dataset to its folder.  (dataset, files, expected,
    passed), one row per dataset; a missing folder holds no files.
    """
    rows = []
    for dataset, folder in folders.items():
        try:
            files = list_data_files(spark, folder).count()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            files = 0
        rows.append((dataset, files, expected[dataset], files == expected[dataset]))
    return spark.createDataFrame(rows, "dataset string, files bigint, expected bigint, passed boolean")


def _key_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, key, n): rows per distinct value of each key column.

    The key columns are unpivoted in one pass, so a table with a primary key
    and several foreign keys is scanned once; counts combine map-side.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("key")) for c in cols])
    )
    return df.select(pairs.alias("p")).groupBy("p.column_name", "p.key").agg(F.count(F.lit(1)).alias("n"))


def key_report(
    primary: Sequence[tuple[str, DataFrame, str]],
    foreign: Sequence[tuple[str, DataFrame, str, DataFrame, str]],
) -> DataFrame:
    """Declared-key checks: (table_name, column_name, check_name, violations).

    primary: (table, frame, column) -> 'pk_null' and 'pk_duplicate' (rows minus
    distinct non-NULL keys).  foreign: (table, frame, column, dim, dim column)
    -> 'fk_null' and 'fk_orphan' (rows whose non-NULL key is absent from the
    dimension).  Each table's key columns are counted per distinct value in
    one pass; NULL and duplicate figures come from one small aggregate of
    those counts, and each orphan check joins one row per distinct key
    against the dimension's keys.
    """
    frames: dict[str, DataFrame] = {}
    pks: dict[str, list[str]] = {}
    fks: dict[str, list[tuple[str, DataFrame, str]]] = {}
    for table, df, col in primary:
        frames.setdefault(table, df)
        pks.setdefault(table, []).append(col)
    for table, df, col, dim, dim_col in foreign:
        frames.setdefault(table, df)
        fks.setdefault(table, []).append((col, dim, dim_col))

    parts = []
    for table, df in frames.items():
        pk_cols = pks.get(table, [])
        fk_specs = fks.get(table, [])
        counts = _key_counts(df, list(dict.fromkeys(pk_cols + [c for c, _, _ in fk_specs])))
        stats = counts.groupBy("column_name").agg(
            F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
            (F.sum("n") - F.count("key")).alias("duplicates"),
        )
        checks = [F.struct(F.lit(c).alias("column_name"), F.lit("pk_null").alias("check_name"), F.lit("nulls").alias("stat")) for c in pk_cols]
        checks += [F.struct(F.lit(c).alias("column_name"), F.lit("pk_duplicate").alias("check_name"), F.lit("duplicates").alias("stat")) for c in pk_cols]
        checks += [F.struct(F.lit(c).alias("column_name"), F.lit("fk_null").alias("check_name"), F.lit("nulls").alias("stat")) for c, _, _ in fk_specs]
        wanted = df.sparkSession.range(1).select(F.explode(F.array(*checks)).alias("c")).select("c.*")
        parts.append(
            wanted.join(F.broadcast(stats), "column_name", "left").select(
                F.lit(table).alias("table_name"),
                "column_name",
                "check_name",
                F.coalesce(F.when(F.col("stat") == "nulls", F.col("nulls")).otherwise(F.col("duplicates")), F.lit(0)).cast("bigint").alias("violations"),
            )
        )
        for col, dim, dim_col in fk_specs:
            dim_keys = dim.select(F.col(dim_col).cast("string").alias("key")).distinct()
            orphans = (
                counts.where((F.col("column_name") == col) & F.col("key").isNotNull())
                .join(dim_keys, "key", "left_anti")
                .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("fk_orphan"))
            )
            parts.append(_long_checks(orphans, table, col, ["fk_orphan"]))
    return _union_all(parts)


def _long_checks(agg: DataFrame, table: str, col: str, checks: Sequence[str]) -> DataFrame:
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).cast("bigint").alias("violations")) for c in checks])
    )
    return agg.select(stacked.alias("c")).select(
        F.lit(table).alias("table_name"),
        F.lit(col).alias("column_name"),
        "c.check_name",
        "c.violations",
    )


def describe_schema(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, position, column_name, data_type, nullable) per column.

    Positions are 1-based; data_type is Spark's lower-case type string.
    """
    rows = [
        (name, i + 1, f.name, f.dataType.simpleString(), bool(f.nullable))
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(
        rows,
        "table_name string, position int, column_name string, data_type string, nullable boolean",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """(column_name, position, null_count, distinct_count, max_length) per column.

    Exact counts.  Each row is unpivoted to (column, text) pairs and counted
    per pair, so repeated values collapse map-side before the one shuffle;
    the per-column figures then come from the (much smaller) pair counts.
    max_length counts characters of non-NULL values of string columns and is
    NULL for other types or when no value is present.
    """
    fields = df.schema.fields
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.col(quoted(f.name)).cast("string").alias("value"),
                )
                for i, f in enumerate(fields)
            ]
        )
    )
    counted = (
        df.select(pairs.alias("p"))
        .groupBy("p.position", "p.value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    stats = counted.groupBy("position").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.length("value")).alias("max_length"),
    )
    meta = df.sparkSession.createDataFrame(
        [(f.name, i + 1, isinstance(f.dataType, T.StringType)) for i, f in enumerate(fields)],
        "column_name string, position int, is_text boolean",
    )
    return F.broadcast(meta).join(stats, "position", "left").select(
        "column_name",
        "position",
        F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"),
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        F.when(F.col("is_text"), F.col("max_length")).cast("int").alias("max_length"),
    )


def preview_rows(df: DataFrame, n: int = 20, order: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order`` when given so the preview repeats."""
    if order:
        df = df.orderBy(*[F.col(quoted(c)).asc_nulls_last() for c in order])
    return df.limit(n)
