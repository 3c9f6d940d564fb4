"""The command-line entry point."""

from __future__ import annotations

import pytest

from crashlake.__main__ import JOBS, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in JOBS)


def test_run_writes_result(spark, data_dir, work):
    out = f"{work}/monthly"
    assert main(["run", "monthly_accident_counts", "--raw", f"{data_dir}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["year", "month", "accidents", "severe_accidents", "mean_severity"]


def test_job_needing_a_lake_asks_for_it(data_dir):
    with pytest.raises(SystemExit):
        main(["run", "incremental_month_refresh", "--raw", f"{data_dir}/sf0.001"])
