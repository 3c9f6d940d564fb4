"""Approximate, sampled and learned queries against brute-force answers."""

from __future__ import annotations

import math

import pytest

from crashlake.plans import analytics, models
from tests.conftest import duck_rows

TYPED_TEMPERATURE = (
    "CASE WHEN regexp_matches(temperature_f, '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$') "
    "THEN try_cast(temperature_f AS DOUBLE) END"
)


@pytest.fixture(scope="module")
def raw(data_dir) -> str:
    return f"{data_dir}/sf0.01"


def test_distinct_airports_within_five_percent(spark, raw):
    exact = dict(duck_rows(raw, "SELECT state, count(DISTINCT airport_code) FROM accident_records GROUP BY 1"))
    records = dict(duck_rows(raw, "SELECT state, count(*) FROM accident_records GROUP BY 1"))
    got = analytics.approx_distinct_airports_by_state(spark, raw).collect()
    assert {r.state for r in got} == set(exact)
    for r in got:
        assert r.records == records[r.state]
        assert abs(r.airports_estimate - exact[r.state]) <= 0.05 * exact[r.state]


def test_temperature_quantiles_within_rank_error(spark, raw):
    values = duck_rows(raw, f"SELECT weather_condition, {TYPED_TEMPERATURE} AS t FROM accident_records")
    by_cond: dict = {}
    for cond, t in values:
        if t is not None:
            by_cond.setdefault(cond, []).append(t)
    got = analytics.approx_temperature_quantiles_by_condition(spark, raw).collect()
    assert {r.weather_condition for r in got} == set(by_cond)
    for r in got:
        temps = by_cond[r.weather_condition]
        n = len(temps)
        assert r.readings == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            below = sum(1 for t in temps if t <= v)
            above = sum(1 for t in temps if t >= v)
            assert below >= (q - 0.01) * n and above >= (1 - q - 0.01) * n


def test_heavy_hitters_rule(spark, raw):
    counts = dict(
        ((c, w, a), n)
        for c, w, a, n in duck_rows(
            raw,
            "SELECT weather_condition, wind_direction, airport_code, count(*) FROM accident_records "
            "WHERE weather_condition IS NOT NULL AND wind_direction IS NOT NULL AND airport_code IS NOT NULL "
            "GROUP BY 1, 2, 3",
        )
    )
    k = 20
    kth = sorted(counts.values(), reverse=True)[k - 1]
    got = analytics.heavy_hitter_weather_triples(spark, raw, k).collect()
    assert len(got) == k
    returned = {(r.condition, r.wind_direction, r.airport_code): r.records_estimate for r in got}
    for triple, n in counts.items():
        if n > 1.02 * kth:
            assert triple in returned
    for triple, est in returned.items():
        assert counts[triple] >= 0.98 * kth
        assert abs(est - counts[triple]) <= 0.02 * counts[triple]


def test_stratified_sample_bounds_and_repeat(spark, raw):
    f = 0.01
    per_state = dict(duck_rows(raw, "SELECT state, count(*) FROM accident_records GROUP BY 1"))
    a = analytics.stratified_accident_sample(spark, raw, f, seed=7).collect()
    b = analytics.stratified_accident_sample(spark, raw, f, seed=7).collect()
    assert sorted(a) == sorted(b)
    got: dict = {}
    for r in a:
        got[r.state] = got.get(r.state, 0) + 1
    for state, n in per_state.items():
        bound = 4 * math.sqrt(n * f * (1 - f)) + 1
        assert abs(got.get(state, 0) - n * f) <= bound
    raw_rows = duck_rows(raw, "SELECT id, landed_at, state, city, start_time, severity FROM accident_records")
    assert set(tuple(r) for r in a) <= set(raw_rows)


def test_severity_classifier_beats_base_rate(spark, raw, tmp_path):
    scored = models.severity_classifier(spark, raw, model_path=str(tmp_path / "model"))
    labels = dict(
        ((i, t), s)
        for i, t, s in duck_rows(
            raw,
            "SELECT DISTINCT id, landed_at, CASE WHEN try_cast(severity AS DOUBLE) IN (3, 4) THEN 1.0 ELSE 0.0 END "
            "FROM accident_records WHERE try_cast(severity AS DOUBLE) IN (1, 2, 3, 4) "
            "AND try_strptime(substr(start_time, 1, 19), '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2019-01-01' "
            "AND try_strptime(substr(start_time, 1, 19), '%Y-%m-%d %H:%M:%S') < TIMESTAMP '2020-01-01'",
        )
    )
    base = duck_rows(
        raw,
        "SELECT avg(s) FROM (SELECT DISTINCT id, landed_at, CASE WHEN try_cast(severity AS DOUBLE) IN (3, 4) "
        "THEN 1.0 ELSE 0.0 END AS s FROM accident_records WHERE try_cast(severity AS DOUBLE) IN (1, 2, 3, 4) "
        "AND try_strptime(substr(start_time, 1, 19), '%Y-%m-%d %H:%M:%S') < TIMESTAMP '2019-01-01')",
    )[0][0]
    rows = scored.collect()
    assert len(rows) == len(labels)
    assert all(0.0 <= r.p_severe <= 1.0 for r in rows)
    mse = sum((r.p_severe - float(labels[(r.id, r.landed_at)])) ** 2 for r in rows) / len(rows)
    mse_base = sum((float(base) - float(y)) ** 2 for y in labels.values()) / len(labels)
    assert mse < mse_base
    # The saved pipeline scores the same rows the same way later.
    from crashlake.plans.accident_lake import RawZone

    examples = models.severity_examples(RawZone.read(spark, raw).records).where("year = 2019")
    again = {(r.id, r.landed_at): r.p_severe for r in models.score_severity(spark, str(tmp_path / "model"), examples).collect()}
    assert all(abs(again[(r.id, r.landed_at)] - r.p_severe) < 1e-12 for r in rows)


def test_forecast_beats_repeating_last_year(spark, raw):
    from crashlake.plans.accident_lake import STAR_SCHEMA_SQL

    actual = {
        (s, y, m): n
        for s, y, m, n in duck_rows(
            raw, STAR_SCHEMA_SQL + "SELECT state_code, year, month, count(*) FROM view "
            "WHERE year BETWEEN 2016 AND 2019 GROUP BY 1, 2, 3"
        )
    }
    fitted_states = {s for (s, y, _m) in actual if y <= 2018}
    got = models.monthly_count_forecast(spark, raw).collect()
    assert {(r.state_code, r.month) for r in got} == {(s, m) for s in fitted_states for m in range(1, 13)}
    err = sum(abs(r.forecast - actual.get((r.state_code, 2019, r.month), 0)) for r in got)
    naive = sum(
        abs(actual.get((s, 2018, m), 0) - actual.get((s, 2019, m), 0)) for s in fitted_states for m in range(1, 13)
    )
    assert all(r.forecast >= 0 for r in got)
    assert err <= naive


def test_hotspots_cover_every_located_row(spark, raw):
    located = duck_rows(
        raw,
        "SELECT count(*) FROM accident_records WHERE try_cast(start_lat AS DOUBLE) IS NOT NULL "
        "AND try_cast(start_lng AS DOUBLE) IS NOT NULL",
    )[0][0]
    got = models.hotspot_clusters(spark, raw, k=5).collect()
    assert len(got) == 5
    assert sum(r.accidents for r in got) == located


def test_sample_does_not_depend_on_file_splits(spark, raw):
    def sample(split_bytes):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        rows = analytics.stratified_accident_sample(spark, raw, 0.1).collect()
        return sorted(map(str, rows))

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        whole, split = sample("128m"), sample("64k")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert whole and whole == split
