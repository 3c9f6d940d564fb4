"""Physical plan shape: pushdown, pruning, broadcast lookups, no Python in
the hot path."""

from __future__ import annotations

from crashlake.plans import accident_lake as lake
from crashlake.plans import operations


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_build_is_one_broadcast_join_without_python(spark, data_dir):
    star = lake.Star.build(spark, f"{data_dir}/sf0.001")
    plan = _plan(star.fact)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    # Only the columns the fact needs are read from the raw table.
    scan = [line for line in plan.split("\n") if "accident_records.parquet" in line][0]
    assert "source_file" not in scan and "zipcode" not in scan


def test_month_slice_prunes_partitions(spark, data_dir, work):
    raw = f"{data_dir}/sf0.001"
    operations.publish_lake(spark, lake.RawZone.read(spark, raw), work)
    sliced = operations.read_fact_month(spark, work, 2019, 12)
    plan = _plan(sliced)
    assert "PartitionFilters: [isnotnull(year" in plan
    assert "(year#" in plan and "= 2019)" in plan


def test_raw_scan_reads_only_needed_columns(spark, data_dir):
    from crashlake.plans import analytics

    df = analytics.lane_blocked_share_by_state(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "accident_records.parquet" in line][0]
    assert "description" in scan and "landed_at" not in scan and "zipcode" not in scan
