"""Day-series operators over per-group daily counts.

Each takes rows already reduced to one per (group, day), so a window never
holds more than one row per calendar day of a group, however many events a
hot group has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_daily_gaps(
    daily: DataFrame, groups: Sequence[str], day: str, value: str
) -> DataFrame:
    """Add a zero row for every group and every day without one.

    The calendar runs from the earliest to the latest day over all groups.
    The two bounds come back to the driver as one aggregate row; each group
    then expands its own calendar with ``sequence`` and an equi-join brings in
    the counts.
    """
    bounds = daily.agg(F.min(day).alias("lo"), F.max(day).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return daily.select(*groups, day, value).limit(0)
    calendar = daily.select(*groups).distinct().withColumn(
        day, F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"])))
    )
    return calendar.join(daily.select(*groups, day, value), [*groups, day], "left").select(
        *groups, day, F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value)
    )


def rolling_day_sum(
    daily: DataFrame, groups: Sequence[str], day: str, value: str, days: int, out: str
) -> DataFrame:
    """Sum of ``value`` over the ``days`` calendar days ending on each day."""
    w = (
        Window.partitionBy(*groups)
        .orderBy(F.unix_date(F.col(day)))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.withColumn(out, F.sum(value).over(w))


def longest_streaks(active: DataFrame, groups: Sequence[str], day: str) -> DataFrame:
    """Per group: active_days, longest_streak and streak_start.

    ``active`` holds one row per (group, day) with activity.  A streak is a
    maximal run of consecutive dates; subtracting a row number from each
    date gives the same anchor to every date of one run.  Of the longest
    streaks the earliest is reported.
    """
    w = Window.partitionBy(*groups).orderBy(day)
    runs = (
        active.withColumn("_anchor", F.date_sub(F.col(day), F.row_number().over(w)))
        .groupBy(*groups, "_anchor")
        .agg(F.count(F.lit(1)).alias("_len"), F.min(day).alias("_start"))
    )
    best = runs.groupBy(*groups).agg(
        F.sum("_len").alias("active_days"),
        F.min(F.struct((-F.col("_len")).alias("neg_len"), F.col("_start").alias("start"))).alias("_best"),
    )
    return best.select(
        *groups,
        F.col("active_days").cast("bigint"),
        (-F.col("_best.neg_len")).cast("int").alias("longest_streak"),
        F.col("_best.start").alias("streak_start"),
    )
