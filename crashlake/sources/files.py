"""File scans and sinks for the raw and analytics zones.

CSV is written and read with doubled quotes as the escape, white space kept,
and multi-line records allowed, so descriptions holding commas, quotes,
newlines or leading spaces survive a round trip unchanged.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps in CSV keep their microseconds.
CSV_TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": CSV_TIMESTAMP_NTZ_FORMAT,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as '<folder>/<name>.parquet'."""
    return spark.read.parquet(table_path(folder, f"{name}.parquet"))


def scan_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Header CSV files as one table.

    Without a schema every column is a nullable string named by the header.
    With a schema the header must name the same columns in the same order
    (``enforceSchema`` off), so files with reordered headers fail instead of
    being misread.  An empty field reads as NULL.  ``multi_line`` allows
    quoted newlines; each file is then read by one task, which is why large
    inputs are landed as many capped files.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower())
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)


def scan_json(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """JSON Lines (default) or whole-file JSON arrays (``multi_line``)."""
    reader = spark.read.option("multiLine", str(multi_line).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_parquet(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame:
    """A Parquet table root; ``year=``/``month=`` folders become columns.

    Give the schema for a table that may be empty: an empty partitioned table
    has no file to infer one from.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned table."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, cols: Sequence[str]) -> None:
    """Replace a whole table laid out as '<col>=<value>/...' folders.

    The rebalance hint lets adaptive execution give each partition value as
    many writer tasks as its size needs, so a large month is not written by
    one task and a small one does not scatter into tiny files.  The overwrite
    mode is pinned to static: the previous table goes away even if the
    session defaults to dynamic partition overwrite.
    """
    (
        df.hint("rebalance", *cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*cols)
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, cols: Sequence[str]) -> None:
    """Rewrite only the partitions present in ``df``; others keep their files."""
    (
        df.hint("rebalance", *cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def write_csv_parts(df: DataFrame, path: str, max_records: int) -> None:
    """Replace ``path`` with header CSV files of at most ``max_records`` rows.

    Every file carries the header and all columns; a record is never split
    across files.  The cap applies per writer task, so file names and file
    count depend on the input's partitioning.
    """
    (
        df.write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .option("maxRecordsPerFile", str(max_records))
        .csv(path)
    )


def land_raw(
    df: DataFrame,
    zone_root: str,
    prefix: str,
    fmt: str = "csv",
    max_records: int | None = None,
) -> DataFrame:
    """Replace '<zone_root>/<prefix>' with ``df`` in a raw format and return
    it read back with the same schema.

    CSV is written as header parts of at most ``max_records`` rows; JSON as
    JSON Lines.  Every column is kept and the whole prefix is replaced, so no
    stale object from an earlier landing survives.  In CSV an empty field is
    NULL, the raw zone's convention, so an empty string lands as NULL.
    """
    spark = df.sparkSession
    path = table_path(zone_root, prefix)
    if fmt == "csv":
        write_csv_parts(df, path, max_records or 0)
        return scan_csv(spark, path, schema=df.schema)
    if fmt == "json":
        writer = df.write.mode("overwrite").option("timestampNTZFormat", CSV_TIMESTAMP_NTZ_FORMAT)
        if max_records:
            writer = writer.option("maxRecordsPerFile", str(max_records))
        writer.json(path)
        return scan_json(spark, path, schema=df.schema)
    raise ValueError(f"unsupported raw format {fmt!r}")


def scan_csv_by_header(spark: SparkSession, folder: str, columns: Mapping[str, str]) -> DataFrame:
    """The CSV files of a folder as one table, its columns found by header.

    ``columns`` names the wanted headers and what to call them.  Files may order
    their columns differently and have further ones; a file without one of the
    wanted headers raises ``ValueError``.  Empty text is NULL.
    """
    lines = spark.read.text(folder, lineSep="\n").select("value", F.col("_metadata.file_path").alias("file"))
    named = reduce(Column.__and__, (F.contains("value", F.lit(h)) for h in columns))
    layouts = lines.where(named).groupBy("file").agg(F.first("value").alias("value")).groupBy("value").agg(F.collect_list("file").alias("files")).collect()
    if lines.select("file").distinct().count() != sum(len(layout.files) for layout in layouts):
        raise ValueError(f"files in {folder} lack one of the headers {sorted(columns)}")
    parts = []
    for layout in layouts:
        headers = next(csv.reader([layout.value.strip("\r\ufeff")]))
        schema = T.StructType([T.StructField(f"{i} {h}" if h not in columns else h, T.StringType()) for i, h in enumerate(headers)])
        if missing := set(columns) - set(headers):
            raise ValueError(f"files in {folder} lack the headers {sorted(missing)}")
        rows = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(
            folder if len(layouts) == 1 else [unquote(f) for f in layout.files])
        parts.append(rows.select(*(F.nullif(F.col(f"`{h}`"), F.lit("")).alias(name) for h, name in columns.items())))
    if not parts:
        return spark.createDataFrame([], T.StructType([T.StructField(name, T.StringType()) for name in columns.values()]))
    return reduce(DataFrame.unionByName, parts)


def split_csv(
    spark: SparkSession,
    source: str,
    out: str,
    schema: T.StructType | None = None,
    max_records: int = 10_000,
) -> DataFrame:
    """Cut large header CSV files into parts of at most ``max_records`` rows,
    each with the header, and return the parts read back.

    A line feed may stand inside a quoted field, so a byte range alone can't
    tell where its first record begins.  One pass counts the quotes of each
    range; carried forward, the counts tell whether a range begins inside a
    quoted field.  A second pass then cuts all ranges side by side.  Only the
    records that cross from one range to the next are put together afterwards.
    Records keep their bytes, since nothing is parsed.
    """
    lines = spark.read.text(source, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"))
    header = lines.where("at = 0").first()
    if header is None:
        raise ValueError(f"{source} has no header")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    # One row for each range of some hundred megabytes.
    inside, state = {}, {}
    for file, at, n in sorted(lines.groupBy("file", "at").agg(F.sum(quotes)).collect()):
        inside[file, at] = state.get(file, 0)
        state[file] = (inside[file, at] + n) % 2
    top = header.value

    def part(records: list[str]) -> str:
        return "\n".join([top, *records])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, records, open_, fresh = None, [], [], False

        def rows(*found: tuple) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], t) for i, t in enumerate(
                (pa.string(), pa.int64(), pa.bool_(), pa.string()))], names=["file", "at", "begins", "text"])

        def finish() -> Iterator[pa.RecordBatch]:
            if open_:
                yield rows((*place, fresh, "\n".join(open_)))
            if records:
                yield rows((None, None, None, part(records)))

        for batch in batches:
            odd = np.asarray(pc.count_substring(batch["value"], '"')) % 2
            for text, file, at, flips in zip(*(batch[c].to_pylist() for c in ("value", "file", "at")), odd.tolist()):
                if (file, at) != place:
                    yield from finish()
                    place, records, open_ = (file, at), [], []
                    quoted, fresh, header_next = inside[place], not inside[place], at == 0
                open_.append(text)
                quoted ^= flips
                if quoted:
                    continue
                if not fresh:  # the end of a record that an earlier range began
                    yield rows((*place, False, "\n".join(open_)))
                elif header_next:
                    header_next = False
                elif text or len(open_) > 1:
                    records.append("\n".join(open_))
                open_, fresh = [], True
                if len(records) == max_records:
                    yield rows((None, None, None, part(records)))
                    records = []
        yield from finish()

    found = lines.mapInArrow(cut, "file string, at long, begins boolean, text string").persist(StorageLevel.DISK_ONLY)
    # Pieces of records across ranges: at most two for each range.
    pieces: list[list[str]] = []
    for row in sorted(found.where("file is not null").collect(), key=lambda r: (r.file, r.at, r.begins)):
        if row.begins:
            pieces.append([])
        pieces[-1].append(row.text)
    whole = ["\n".join(p) for p in pieces]
    rest = [part(whole[i : i + max_records]) for i in range(0, len(whole), max_records)] or [top]
    parts = found.where("file is null").select("text").unionByName(spark.createDataFrame([(r,) for r in rest], "text string"))
    parts.write.mode("overwrite").option("maxRecordsPerFile", 1).text(out)
    found.unpersist()
    return scan_csv(spark, out, schema=schema)


def file_record_counts(df: DataFrame) -> DataFrame:
    """(file, records) for a DataFrame read from files."""
    return df.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("records")
    )
