"""Incremental month refresh and revision upserts: results, untouched
partitions, reruns and landing order."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from crashlake.plans import accident_lake as lake
from crashlake.plans import operations
from tests.helpers import assert_same_rows
from tests.rawzone import accident, census, write_raw_zone

T0 = "2019-07-01 00:00:00"
T1 = "2020-01-01 00:00:00"


def _landed(y, m, d=1):
    return dt.datetime(y, m, d, 3, 0, 0)


def _zone(spark, folder):
    w = dict(weather_condition="Fair", wind_direction="N", airport_code="K1")
    rows = [
        accident(id="A-1", start_time="2018-12-05 08:00:00", city="Ashdale", state="CA", landed_at=_landed(2019, 1), **w),
        accident(id="A-2", start_time="2018-11-05 08:00:00", city="Ashdale", state="CA", severity="2", landed_at=_landed(2019, 1), **w),
        accident(id="A-3", start_time="2018-11-06 08:00:00", city="Nowhere", state="CA", landed_at=_landed(2019, 1), **w),
        accident(id="A-9", start_time="bad", city="Ashdale", state="CA", landed_at=_landed(2019, 2), **w),
        # landed in the refresh window: a late row for an old month, a new
        # month with a new weather triple, and a revision of A-2
        accident(id="A-4", start_time="2018-11-20 09:00:00", city="Ashdale", state="CA", landed_at=_landed(2019, 8), **w),
        accident(id="A-5", start_time="2019-07-04 10:00:00", city="Birchport", state="WA",
                 weather_condition="Snow", wind_direction="CALM", airport_code="K2", landed_at=_landed(2019, 8)),
        accident(id="A-2", start_time="2018-11-05 08:00:00", city="Ashdale", state="CA", severity="4", landed_at=_landed(2019, 9), **w),
        # landed after the window: a revision moving A-1 to an unknown city
        accident(id="A-1", start_time="2018-12-05 08:00:00", city="Ashdale ", state="CA", landed_at=_landed(2020, 3), **w),
    ]
    return write_raw_zone(spark, folder, rows, [census("Ashdale", "CA"), census("Birchport", "WA")])


def _publish_before(spark, raw, root, cutoff):
    zone = lake.RawZone.read(spark, raw)
    early = zone.records.where(F.col("landed_at") < F.lit(cutoff).cast("timestamp_ntz"))
    lake.publish_cities(spark, zone.census, root)
    lake.publish_weather(spark, early, root)
    lake.publish_fact(spark, early, root)


def _expected_fact(spark, raw, cutoff):
    zone = lake.RawZone.read(spark, raw)
    rows = zone.records.where(F.col("landed_at") < F.lit(cutoff).cast("timestamp_ntz"))
    return lake.fact_from_view(lake.accident_view(rows, lake.cities_from_census(zone.census))).collect()


def _files(root, part):
    return {(p, os.path.getmtime(p)) for p in glob.glob(f"{root}/accidents/{part}/*.parquet")}


def test_incremental_refresh(spark, work):
    raw = _zone(spark, f"{work}/raw")
    root = f"{work}/lake"
    _publish_before(spark, raw, root, T0)
    untouched = _files(root, "year=2018/month=12")
    old_weather = {r.weather_condition_id: r for r in lake.read_weather(spark, root).collect()}
    got = operations.incremental_month_refresh(spark, raw, root, T0, T1).collect()
    assert_same_rows(got, _expected_fact(spark, raw, T1))
    assert _files(root, "year=2018/month=12") == untouched
    new_weather = {r.weather_condition_id: r for r in lake.read_weather(spark, root).collect()}
    assert all(new_weather[k] == v for k, v in old_weather.items())
    assert {(r.condition, r.airport_code) for r in new_weather.values()} == {("Fair", "K1"), ("Snow", "K2")}
    # A rerun of the same batch changes nothing.
    again = operations.incremental_month_refresh(spark, raw, root, T0, T1).collect()
    assert_same_rows(again, got)
    assert lake.read_weather(spark, root).count() == len(new_weather)


def _latest_fact(spark, raw):
    zone = lake.RawZone.read(spark, raw)
    from crashlake.operators.dedup import latest_by_key

    latest = latest_by_key(zone.records, ["id"], "landed_at")
    return lake.fact_from_view(lake.accident_view(latest, lake.cities_from_census(zone.census))).collect()


def test_upsert_in_batches_equals_all_at_once(spark, work):
    raw = _zone(spark, f"{work}/raw")
    stepwise, at_once = f"{work}/stepwise", f"{work}/at_once"
    _publish_before(spark, raw, stepwise, T0)
    operations.upsert_accident_revisions(spark, raw, stepwise, None, T0)
    operations.upsert_accident_revisions(spark, raw, stepwise, T0, T1)
    got = operations.upsert_accident_revisions(spark, raw, stepwise, T1, None).collect()
    want = _latest_fact(spark, raw)
    assert_same_rows(got, want)
    ids = [r.accident_id for r in got]
    assert len(ids) == len(set(ids)) and "A-1" not in ids and "A-3" not in ids
    assert {r.accident_id: r.severity for r in got}["A-2"] == "4"
    # Re-merging the same records changes nothing.
    again = operations.upsert_accident_revisions(spark, raw, stepwise, T1, None).collect()
    assert_same_rows(again, want)
    _publish_before(spark, raw, at_once, "2000-01-01 00:00:00")
    assert_same_rows(operations.upsert_accident_revisions(spark, raw, at_once).collect(), want)


def test_compaction_rewrites_only_crowded_partitions(spark, work):
    raw = _zone(spark, f"{work}/raw")
    root = f"{work}/lake"
    _publish_before(spark, raw, root, "2030-01-01 00:00:00")
    before = sorted(lake.read_fact(spark, root).collect())
    # Append one-row files to one month to crowd it.
    nov = lake.read_fact(spark, root).where("year = 2018 AND month = 11")
    for _ in range(3):
        nov.limit(1).write.mode("append").partitionBy("year", "month").parquet(f"{root}/accidents")
    crowded_rows = sorted(lake.read_fact(spark, root).collect())
    untouched = _files(root, "year=2018/month=12")
    report = {(r.year, r.month): r for r in operations.compact_fact_partitions(spark, root, max_files=2).collect()}
    assert report[(2018, 11)].files <= 2
    # The partition of rows without a date is listed with NULL year and month.
    assert report[(None, None)].rows == 1
    assert sum(r.rows for r in report.values()) == len(crowded_rows)
    assert _files(root, "year=2018/month=12") == untouched
    after = sorted(lake.read_fact(spark, root).collect())
    assert after == crowded_rows and len(after) == len(before) + 3


def test_refresh_restarted_after_a_stop_right_after_the_swap(spark, work, monkeypatch):
    raw = _zone(spark, f"{work}/raw")
    root = f"{work}/lake"
    _publish_before(spark, raw, root, T0)
    real_swap = operations.replace_partitions

    def swap_then_stop(*args, **kwargs):
        real_swap(*args, **kwargs)
        raise RuntimeError("stopped right after the swap (simulated)")

    monkeypatch.setattr(operations, "replace_partitions", swap_then_stop)
    with pytest.raises(RuntimeError):
        operations.incremental_month_refresh(spark, raw, root, T0, T1)
    monkeypatch.setattr(operations, "replace_partitions", real_swap)
    # Recomputing the merge from the already swapped months would add the
    # batch twice; the restart reuses the complete staging instead.
    got = operations.incremental_month_refresh(spark, raw, root, T0, T1).collect()
    assert_same_rows(got, _expected_fact(spark, raw, T1))


def test_repeated_batches_keep_what_came_between(spark, work):
    raw = _zone(spark, f"{work}/raw")
    root = f"{work}/lake"
    _publish_before(spark, raw, root, T0)
    operations.incremental_month_refresh(spark, raw, root, T0, T1)
    operations.incremental_month_refresh(spark, raw, root, T1, "2021-01-01 00:00:00")
    want = operations.read_fact(spark, root).collect()
    assert_same_rows(operations.incremental_month_refresh(spark, raw, root, T0, T1).collect(), want)
    plan = operations._touching(operations.read_fact(spark, root), [(2018, 11), (None, None)])
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in text and "2018" in text


def test_older_batch_replaces_nothing_newer(spark, work):
    raw = _zone(spark, f"{work}/raw")
    root = f"{work}/lake"
    _publish_before(spark, raw, root, "2000-01-01 00:00:00")
    operations.upsert_accident_revisions(spark, raw, root, T0, None)
    got = operations.upsert_accident_revisions(spark, raw, root, None, T0).collect()
    assert_same_rows(got, _latest_fact(spark, raw))


def test_compaction_after_an_append_keeps_the_new_rows(spark, work):
    raw = _zone(spark, f"{work}/raw")
    root = f"{work}/lake"
    _publish_before(spark, raw, root, "2030-01-01 00:00:00")
    for _ in range(2):
        rows = lake.read_fact(spark, root).where("year = 2018 AND month = 11")
        rows.limit(1).write.mode("append").partitionBy("year", "month").parquet(f"{root}/accidents")
        n = lake.read_fact(spark, root).count()
        operations.compact_fact_partitions(spark, root, max_files=1)
        assert lake.read_fact(spark, root).count() == n


def test_older_batch_after_a_full_build_changes_nothing(spark, work):
    raw = _zone(spark, f"{work}/raw")
    root = f"{work}/lake"
    operations.refresh_lake(spark, raw, lake_root=root)
    operations.upsert_accident_revisions(spark, raw, root, T0, None)
    want = _latest_fact(spark, raw)
    got = operations.upsert_accident_revisions(spark, raw, root, None, T0).collect()
    assert_same_rows(got, want)


def _without(spark, raw, files):
    """The tables as if some files had never arrived."""
    from crashlake.operators.dedup import latest_by_key

    zone = lake.RawZone.read(spark, raw)
    records = zone.records.where(~F.col("source_file").isin(files))
    fact = lake.fact_from_view(lake.accident_view(latest_by_key(records, ["id"], "landed_at"), lake.cities_from_census(zone.census)))
    return fact.collect(), lake.weather_from_records(records).collect()


def test_withdrawn_files_leave_no_trace(spark, work, monkeypatch):
    fair, snow = ({"weather_condition": c, "wind_direction": "N", "airport_code": "K1"} for c in ("Fair", "Snow"))
    here = {"city": "Ashdale", "state": "CA"}
    rows = [
        accident(id="A-1", start_time="2018-11-05 08:00:00", severity="2", source_file="a", landed_at=_landed(2019, 1), **here, **fair),
        accident(id="A-1", start_time="2018-12-05 08:00:00", severity="3", source_file="b", landed_at=_landed(2019, 2), **here, **fair),
        accident(id="A-1", start_time="2018-12-05 08:00:00", severity="4", source_file="c", landed_at=_landed(2019, 3), **here, **snow),
        accident(id="A-2", start_time="2018-10-05 08:00:00", source_file="c", landed_at=_landed(2019, 3), **here, **fair),
        accident(id="A-3", start_time="2018-09-05 08:00:00", source_file="a", landed_at=_landed(2019, 1), **here, **fair),
        accident(id="A-4", start_time="2018-08-05 08:00:00", source_file="b", landed_at=_landed(2019, 2), **here, **fair),
        accident(id="A-4", start_time="2018-08-05 08:00:00", city="Nowhere", state="CA", source_file="c", landed_at=_landed(2019, 3), **fair),
        accident(id="A-3", start_time="2018-09-05 08:00:00", source_file="c", landed_at=_landed(2018, 1), **here, **fair),
    ]
    raw = write_raw_zone(spark, f"{work}/raw", rows, [census("Ashdale", "CA")])
    root = f"{work}/lake"
    operations.refresh_lake(spark, raw, lake_root=root)
    operations.upsert_accident_revisions(spark, raw, root)
    untouched = _files(root, "year=2018/month=9")

    real = operations.publish_weather

    def stops(*args):
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(operations, "publish_weather", stops)
    with pytest.raises(RuntimeError):
        operations.withdraw_landed_file(spark, raw, root, "c")
    monkeypatch.setattr(operations, "publish_weather", real)
    for files in (["c"], ["c", "c"], ["c", "b"], ["c", "b", "unknown"]):
        fact, weather = _without(spark, raw, files)
        assert_same_rows(operations.withdraw_landed_file(spark, raw, root, files[-1]).collect(), fact)
        assert_same_rows(lake.read_weather(spark, root).collect(), weather)
    assert {r.accident_id: r.severity for r in fact} == {"A-1": "2", "A-3": None}
    assert _files(root, "year=2018/month=9") == untouched


def _counted(spark, df):
    """The rows, and how many of them were read so far."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), seen


def test_merge_reads_its_batch_once(spark, work):
    zone = lake.RawZone.read(spark, _zone(spark, f"{work}/raw"))
    root = f"{work}/lake"
    lake.publish_cities(spark, zone.census, root)
    lake.publish_weather(spark, zone.records, root)
    lake.publish_fact(spark, zone.records.limit(0), root)
    batch, seen = _counted(spark, zone.records)
    got = operations.merge_latest_versions(spark, batch, root, "all").collect()
    assert sorted(r.accident_id for r in got) == ["A-2", "A-4", "A-5", "A-9"]
    assert seen.value == zone.records.count()


def test_withdrawal_reads_the_records_once_for_each_question(spark, work, monkeypatch):
    """Which ids the file has, what is left of them, and which weather."""
    raw, root = _zone(spark, f"{work}/raw"), f"{work}/lake"
    lake.publish_lake(spark, lake.RawZone.read(spark, raw), root)
    zone = lake.RawZone.read(spark, raw)
    rows, name = zone.records.count(), zone.records.first().source_file
    zone.records, seen = _counted(spark, zone.records)
    monkeypatch.setattr(lake.RawZone, "read", lambda *_: zone)
    operations.withdraw_landed_file(spark, raw, root, name)
    assert seen.value == 3 * rows
