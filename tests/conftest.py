"""Shared fixtures: one local Spark session and the test-data folder.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import uuid

import duckdb
import pytest
from pyspark.sql import SparkSession

from crashlake.session import use_checkpoint_dir_if_unset

RAW_TABLES = ["accident_records", "census_records", "landed_objects"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    use_checkpoint_dir_if_unset(session, str(tmp_path_factory.mktemp("checkpoints")))
    return session


@pytest.fixture
def work(tmp_path) -> str:
    """A fresh folder for one test's outputs."""
    return str(tmp_path / uuid.uuid4().hex[:8])


def duck_rows(sf_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()
