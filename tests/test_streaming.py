"""Streaming jobs over a landing folder, run, stopped and started again as
new batches land (all rows made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from crashlake.plans import accident_lake as lake
from crashlake.plans.accident_lake import ACCIDENT_RECORDS_SCHEMA
from crashlake.streaming import jobs
from tests.helpers import assert_same_rows
from tests.rawzone import accident, census, write_raw_zone

W = dict(weather_condition="Fair", wind_direction="N", airport_code="K1")


def _t(day, hour=3):
    return dt.datetime(2019, 3, day, hour, 0, 0)


BATCH_1 = [
    accident(id="A-1", start_time="2019-02-01 08:00:00", city="Ashdale", state="CA", severity="2", landed_at=_t(1), **W),
    accident(id="A-2", start_time="2019-02-01 09:00:00", city="Nowhere", state="CA", severity="3", landed_at=_t(1, 4),
             weather_condition="Snow", wind_direction="N", airport_code="K9"),
    accident(id="A-3", start_time="unknown", city="Ashdale", state="CA", severity="9", landed_at=_t(1, 5)),
]
BATCH_2 = [
    accident(id="A-1", start_time="2019-02-01 08:00:00", city="Ashdale", state="CA", severity="4", landed_at=_t(2), **W),
    accident(id="A-4", start_time="2019-02-03 10:00:00", city="Ashdale", state="CA", severity="2", landed_at=_t(2, 4),
             weather_condition="Rain", wind_direction="S", airport_code="K1"),
    accident(id="A-4", start_time="2019-02-03 10:00:00", city="Ashdale", state="CA", severity="2", landed_at=_t(2, 4),
             weather_condition="Rain", wind_direction="S", airport_code="K1"),
    accident(id="A-5", start_time="2019-01-15 07:00:00", city="Ashdale", state="CA", severity="1", landed_at=_t(2, 5),
             temperature_f="N/A", **W),
]


def _land(spark, landing, n, rows):
    spark.createDataFrame(rows, ACCIDENT_RECORDS_SCHEMA).coalesce(1).write.parquet(f"{landing}/b{n}")


def _all_rows(spark):
    return spark.createDataFrame(BATCH_1 + BATCH_2, ACCIDENT_RECORDS_SCHEMA)


def test_fact_append_survives_restart(spark, work):
    raw = write_raw_zone(spark, f"{work}/raw", [], [census("Ashdale", "CA")])
    root, landing, ckpt = f"{work}/lake", f"{work}/landing", f"{work}/ckpt"
    lake.publish_cities(spark, lake.RawZone.read(spark, raw).census, root)
    _land(spark, landing, 1, BATCH_1)
    assert jobs.stream_fact_append(spark, f"{landing}/*", root, ckpt).count() == 2
    _land(spark, landing, 2, BATCH_2)
    got = jobs.stream_fact_append(spark, f"{landing}/*", root, ckpt).collect()
    cities = lake.read_cities(spark, root)
    want = lake.fact_from_view(lake.accident_view(_all_rows(spark), cities)).collect()
    assert_same_rows(got, want)
    weather = {(r.condition, r.airport_code) for r in lake.read_weather(spark, root).collect()}
    assert weather == {("Fair", "K1"), ("Snow", "K9"), (None, None), ("Rain", "K1")}
    # A further run with nothing new adds nothing.
    assert jobs.stream_fact_append(spark, f"{landing}/*", root, ckpt).count() == len(want)


def test_dedup_keeps_first_version_across_restarts(spark, work):
    landing, out, ckpt = f"{work}/landing", f"{work}/out", f"{work}/ckpt"
    _land(spark, landing, 1, BATCH_1)
    jobs.stream_dedup_accident_ids(spark, f"{landing}/*", out, ckpt)
    _land(spark, landing, 2, BATCH_2)
    got = jobs.stream_dedup_accident_ids(spark, f"{landing}/*", out, ckpt).collect()
    assert sorted(r.id for r in got) == ["A-1", "A-2", "A-3", "A-4", "A-5"]
    assert {r.id: r.severity for r in got}["A-1"] == "2"


def test_daily_counts_update_old_dates(spark, work):
    landing, out, ckpt = f"{work}/landing", f"{work}/out", f"{work}/ckpt"
    _land(spark, landing, 1, BATCH_1)
    first = {(r.state, r.day): r.records for r in jobs.stream_daily_counts_by_state(spark, f"{landing}/*", out, ckpt).collect()}
    assert first == {("CA", dt.date(2019, 2, 1)): 2}
    _land(spark, landing, 2, BATCH_2)
    got = {(r.state, r.day): r.records for r in jobs.stream_daily_counts_by_state(spark, f"{landing}/*", out, ckpt).collect()}
    assert got == {("CA", dt.date(2019, 2, 1)): 3, ("CA", dt.date(2019, 2, 3)): 2, ("CA", dt.date(2019, 1, 15)): 1}


def test_quarantine_matches_batch_validation(spark, work):
    from crashlake.plans.audits import split_valid

    landing, out, ckpt = f"{work}/landing", f"{work}/out", f"{work}/ckpt"
    _land(spark, landing, 1, BATCH_1)
    jobs.stream_quarantine_bad_records(spark, f"{landing}/*", out, ckpt)
    _land(spark, landing, 2, BATCH_2)
    got = jobs.stream_quarantine_bad_records(spark, f"{landing}/*", out, ckpt).collect()
    clean, quarantine = split_valid(_all_rows(spark))
    assert_same_rows(got, quarantine.collect())
    assert [r.reasons for r in got if r.id == "A-3"] == [["severity", "start_time"]]
    assert spark.read.parquet(f"{out}/clean").count() == clean.count()


def test_watermark_drops_rows_for_closed_hours(spark, work):
    landing, out, ckpt = f"{work}/landing", f"{work}/out", f"{work}/ckpt"
    early = [accident(id=f"E-{i}", start_time="2019-02-01 08:10:00", state="CA", landed_at=_t(1)) for i in range(2)]
    later = [accident(id="L-1", start_time="2019-02-05 09:00:00", state="CA", landed_at=_t(2))]
    too_late = [accident(id="X-1", start_time="2019-02-01 08:20:00", state="CA", landed_at=_t(3)),
                accident(id="X-2", start_time="2019-02-05 12:00:00", state="CA", landed_at=_t(3))]
    for n, rows in enumerate([early, later, too_late]):
        _land(spark, landing, n, rows)
        got = jobs.stream_watermarked_hourly_counts(spark, f"{landing}/*", out, ckpt, lateness="1 day")
    closed = {(r.hour_start, r.records) for r in got.collect()}
    assert (dt.datetime(2019, 2, 1, 8), 2) in closed
    assert got.where(F.col("hour_start") == dt.datetime(2019, 2, 1, 8)).count() == 1


def test_fact_merge_mode_is_exact_and_compactable(spark, work):
    from crashlake.plans import operations

    raw = write_raw_zone(spark, f"{work}/raw", [], [census("Ashdale", "CA")])
    root, landing, ckpt = f"{work}/lake", f"{work}/landing", f"{work}/ckpt"
    lake.publish_cities(spark, lake.RawZone.read(spark, raw).census, root)
    _land(spark, landing, 1, BATCH_1)
    jobs.stream_fact_append(spark, f"{landing}/*", root, ckpt, mode="merge")
    _land(spark, landing, 2, BATCH_2)
    got = jobs.stream_fact_append(spark, f"{landing}/*", root, ckpt, mode="merge").collect()
    want = lake.fact_from_view(lake.accident_view(_all_rows(spark), lake.read_cities(spark, root))).collect()
    assert_same_rows(got, want)
    weather = {(r.condition, r.airport_code) for r in lake.read_weather(spark, root).collect()}
    assert weather == {("Fair", "K1"), ("Snow", "K9"), (None, None), ("Rain", "K1")}
    compacted = operations.compact_fact_partitions(spark, root, max_files=0).collect()
    assert sum(r.rows for r in compacted) == len(want)


def test_dashboard_counts_follow_revisions(spark, work):
    landing, out, ckpt = f"{work}/landing", f"{work}/out", f"{work}/ckpt"
    late = accident(id="A-1", start_time="2019-02-01 08:00:00", state="CA", severity="1", landed_at=_t(1, 1))
    for n, (rows, want) in enumerate([
        (BATCH_1, {("CA", 2019, 2, 2): 1, ("CA", 2019, 2, 3): 1, ("CA", None, None, 9): 1}),
        (BATCH_2, {("CA", 2019, 2, 4): 1, ("CA", 2019, 2, 3): 1, ("CA", None, None, 9): 1, ("CA", 2019, 2, 2): 1, ("CA", 2019, 1, 1): 1}),
        ([late, *BATCH_1], None),  # older versions and repeats change nothing
    ]):
        _land(spark, landing, n, rows)
        got = {tuple(r)[:4]: r.accidents for r in jobs.stream_dashboard_counts(spark, f"{landing}/*", out, ckpt).collect()}
        last = want = want or last
        assert got == want
