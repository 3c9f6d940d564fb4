"""Each job against the DuckDB SQL that states its result."""

from __future__ import annotations

import glob
import os

import pytest

from crashlake.plans import accident_lake, operations
from tests.conftest import duck_rows
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_over_the_published_lake_match_sql_and_only_read(spark, data_dir, folder, work):
    raw = f"{data_dir}/{folder}"
    if not os.path.isdir(raw):
        pytest.skip(f"{raw} is absent")
    accident_lake.publish_lake(spark, accident_lake.RawZone.read(spark, raw), work)
    files = {(p, os.path.getmtime(p)) for p in glob.glob(f"{work}/**/*.parquet", recursive=True)}
    for job, sql in [
        (operations.check_lake_quality, operations.CHECK_LAKE_QUALITY_SQL),
        (operations.fact_month_slice, operations.FACT_MONTH_SLICE_SQL),
        (operations.fact_partition_sizes, operations.FACT_PARTITION_SIZES_SQL),
        (operations.query_lake_sql, operations.QUERY_LAKE_SQL_SQL),
    ]:
        assert_same_rows(job(spark, work).collect(), duck_rows(raw, sql))
    assert sum(r.rows for r in operations.fact_partition_files(spark, work).collect()) > 0
    failed = operations.check_lake_quality(spark, work, minimum=10**9).collect()
    assert not any(r.passed for r in failed)
    with pytest.raises(operations.GateFailed):
        operations.gate_lake_quality(spark, work, minimum=10**9)
    assert files == {(p, os.path.getmtime(p)) for p in glob.glob(f"{work}/**/*.parquet", recursive=True)}
