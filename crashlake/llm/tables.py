"""Small helpers that the text operators share: samples, keys and stored
intermediate tables."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.session import checkpoint_root


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def fold(key: str, folds: int) -> Column:
    """The fold a row belongs to, from the checksum of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs a reread and
    every reader sees the same rows.
    """
    path = f"{checkpoint_root(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: The column that tells rows apart.
ROW = "_row"


def told_apart(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows with a column ``_row`` that is never null, doesn't repeat and
    orders them by ``key``.

    It is the key itself if every row has its own.  Otherwise rows are numbered
    in a stored table, so that each keeps its number however often it is read.
    """
    shared = docs.groupBy(key).count().filter(F.col(key).isNull() | (F.col("count") > 1))
    if shared.isEmpty():
        return docs.withColumn(ROW, F.col(key))
    # The first numbers only spread rows of the same key over many tasks.
    number = F.monotonically_increasing_id()
    return stored(docs.withColumn(ROW, number).repartitionByRange(key, ROW).sortWithinPartitions(key, ROW).withColumn(ROW, number), "rows")


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def sample_by_label(rows: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """About ``size`` rows of each label, chosen by a hash of their key, so the
    same table gives the same sample however it is split.

    Labels are few (languages, classes); rows without a label are left out.
    """
    rows = rows.filter(F.col(label).isNotNull())
    counts = rows.groupBy(label).count().collect()
    place = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) / (1 << 30)
    chosen = [(F.col(label) == value) & (place < size / n) for value, n in counts]
    return rows.filter(reduce(Column.__or__, chosen, F.lit(False)))
