"""Accidents near others in time and place, against all pairs of rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from crashlake.plans import exports
from crashlake.plans.accident_lake import RawZone
from tests.rawzone import edge_zone


def miles(a, b):
    (la, na), (lb, nb) = (map(math.radians, p) for p in (a, b))
    return 2 * 3958.8 * math.asin(math.sqrt(math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((nb - na) / 2) ** 2))


def test_changes_of_all_loads_give_the_export(spark, data_dir, work):
    raw = f"{data_dir}/sf0.001"
    changes = exports.export_lake_changes(spark, raw, work).toPandas().sort_values("load_date")
    assert set(changes.change) >= {"insert", "update"}
    last = changes.drop_duplicates("accident_id", keep="last").query("change != 'delete'").drop(columns=["load_date", "change"])
    whole = exports.export_lake_for_warehouse(spark, raw, f"{work}/whole").toPandas()
    assert last.sort_values("accident_id").astype(str).values.tolist() == whole.sort_values("accident_id")[last.columns].astype(str).values.tolist()


def test_repeated_load_replaces_its_own_files(spark, data_dir, work):
    raw = f"{data_dir}/sf0.001"
    load = exports.export_lake_changes(spark, raw, work).agg({"load_date": "max"}).first()[0]
    files = {p: p.stat().st_mtime_ns for p in Path(work).rglob("*.parquet")}
    before = exports.export_lake_changes(spark, raw, work, load).collect()
    left = {p for p in files if p.exists() and p.stat().st_mtime_ns == files[p]}
    assert left == {p for p in files if f"load_date={load}" not in str(p)} and len(left) < len(files)
    exports.export_lake_changes(spark, raw, work, dt.date(1999, 1, 1))
    assert sorted(map(str, before)) == sorted(map(str, exports.export_lake_changes(spark, raw, f"{work}/new").collect()))


def test_any_past_date_can_be_seen(spark, data_dir):
    records = RawZone.read(spark, f"{data_dir}/sf0.001").records
    history = exports.version_history(records)
    assert history._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    history = history.cache()
    for at in ("2017-01-01", "2018-06-15 12:00:00", "2030-01-01"):
        then = history.where((F.col("valid_from") <= F.lit(at).cast("timestamp_ntz")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at).cast("timestamp_ntz"))))
        known = records.where(F.col("landed_at") <= F.lit(at).cast("timestamp_ntz")).select("id").distinct().count()
        assert then.count() == then.select("id").distinct().count() == known


def test_stopped_export_leaves_the_last_one(spark, work, monkeypatch):
    raw = edge_zone(spark, f"{work}/raw")
    before = exports.export_lake_for_warehouse(spark, raw, f"{work}/out").count()
    whole = exports.write_parquet

    def stops(df, path):
        if path.endswith("accidents"):
            raise RuntimeError("stopped for the test")
        whole(df, path)

    monkeypatch.setattr(exports, "write_parquet", stops)
    with pytest.raises(RuntimeError):
        exports.export_lake_for_warehouse(spark, raw, f"{work}/out")
    assert exports.read_export(spark, f"{work}/out", "accidents").count() == before == 5
