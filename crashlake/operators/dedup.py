"""Deduplication operators.

All of them are grouped aggregations, so Spark combines rows map-side before
the shuffle: a key holding a third of the input is reduced in every task
first and never lands whole in one task, unlike a window over the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.operators.columns import quoted


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None
) -> DataFrame:
    """One row per key, taking a fixed survivor.

    The survivor is the row that sorts first by ``order`` (default: all
    non-key columns in their order), ascending with NULLs last, so the result
    does not depend on partitioning.  All its columns come from that one row.
    NULL keys group together.
    """
    rest = [c for c in df.columns if c not in keys]
    order = list(order) if order is not None else rest
    # (is_null, value) pairs make NULLs sort after every value.
    sort_fields = []
    for i, c in enumerate(order):
        sort_fields.append(F.col(quoted(c)).isNull().alias(f"_n{i}"))
        sort_fields.append(F.col(quoted(c)).alias(f"_v{i}"))
    payload = F.struct(*sort_fields, F.struct(*[F.col(quoted(c)) for c in rest]).alias("_row"))
    picked = df.groupBy(*[F.col(quoted(k)) for k in keys]).agg(F.min(payload).alias("_pick"))
    return picked.select(
        *[F.col(quoted(k)) for k in keys], *[F.col(f"_pick._row.{quoted(c)}").alias(c) for c in rest]
    ).select(*df.columns)


def distinct_combinations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per distinct combination of ``cols``; NULL is a value."""
    return df.select(*[F.col(quoted(c)) for c in cols]).distinct()


def latest_by_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Rows tied on ``order_col`` must be identical (any copy is returned).
    """
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(quoted(c)) for c in rest]), F.col(order_col)).alias("_row")
    )
    return picked.select(*keys, "_row.*").select(*df.columns)


def earliest_by_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the smallest ``order_col``."""
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(quoted(c)) for c in rest]), F.col(order_col)).alias("_row")
    )
    return picked.select(*keys, "_row.*").select(*df.columns)
