"""Command-line entry point: run a lake job against a raw-zone folder.

    python -m crashlake list
    python -m crashlake run refresh_lake --raw s3a://bucket/raw --lake s3a://bucket/lake
    python -m crashlake run monthly_accident_counts --raw DIR --out DIR/monthly
    python -m crashlake sql --lake DIR "SELECT year, count(*) FROM accidents GROUP BY year"

``run`` writes the job's result as Parquet to ``--out`` when given, and
otherwise prints its first rows.  Jobs that publish tables write under
``--lake`` when the job takes a lake folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crashlake.plans import accident_lake, analytics, audits, exports, landing, models, nearby, operations, patterns
from crashlake.session import build_session

# Jobs that take (spark, raw_dir, ...), or (spark, lake_root, ...) if they only
# read the published lake, and return a DataFrame.
JOBS: dict[str, Callable[..., DataFrame]] = {
    f.__name__: f
    for f in [
        accident_lake.build_cities,
        accident_lake.build_weather_conditions,
        accident_lake.build_accidents_fact,
        accident_lake.conform_accident_types,
        accident_lake.accidents_enriched,
        operations.refresh_lake,
        operations.check_lake_quality,
        operations.gate_lake_quality,
        operations.check_raw_file_counts,
        operations.gate_raw_file_counts,
        operations.fact_month_slice,
        operations.fact_partition_sizes,
        operations.fact_partition_files,
        operations.query_lake_sql,
        operations.incremental_month_refresh,
        operations.upsert_accident_revisions,
        operations.withdraw_landed_file,
        landing.land_raw_accidents,
        landing.land_raw_census,
        landing.load_raw_lake,
        analytics.accidents_by_state_year_condition,
        analytics.monthly_accident_counts,
        analytics.accidents_per_100k_by_city,
        analytics.top_cities_by_state,
        analytics.severity_mix_by_condition,
        analytics.weather_measures_by_condition,
        analytics.accidents_by_hour_of_day,
        analytics.accidents_by_weekday_and_severity,
        analytics.state_month_pivot,
        analytics.state_city_rollup,
        analytics.year_over_year_by_state,
        analytics.rolling_28_day_counts_by_city,
        analytics.city_severity_rank,
        analytics.wet_vs_dry_severity,
        analytics.visibility_band_severity,
        analytics.airport_accident_profile,
        analytics.weather_by_airport_month,
        analytics.accident_rate_by_demographics,
        analytics.clearance_duration_by_severity,
        analytics.lane_blocked_share_by_state,
        analytics.daily_state_counts_filled,
        analytics.accident_streaks_by_city,
        analytics.weather_key_null_share,
        analytics.approx_distinct_airports_by_state,
        analytics.approx_temperature_quantiles_by_condition,
        analytics.heavy_hitter_weather_triples,
        analytics.stratified_accident_sample,
        nearby.secondary_accidents,
        nearby.repair_missing_weather,
        nearby.peak_active_accidents,
        exports.accident_version_history,
        nearby.recover_unmatched_accidents,
        exports.export_lake_for_warehouse,
        exports.export_lake_changes,
        patterns.landing_drift_report,
        patterns.severe_accident_patterns,
        audits.check_fact_keys,
        audits.unreferenced_weather_conditions,
        audits.unmatched_accidents,
        audits.city_name_near_misses,
        audits.duplicate_accident_ids,
        audits.dedupe_exact_duplicate_rows,
        audits.census_attribute_conflicts,
        audits.late_arrival_report,
        audits.profile_raw_columns,
        audits.reconcile_landed_files,
        audits.reconcile_fact_with_raw,
        audits.validate_accident_records,
        audits.preview_accidents,
        audits.describe_table_schema,
        models.hotspot_clusters,
        models.severity_classifier,
        models.monthly_count_forecast,
    ]
}


def run_job(spark: SparkSession, name: str, raw: str | None, lake: str | None) -> DataFrame:
    job = JOBS[name]
    params = inspect.signature(job).parameters
    if "raw_dir" not in params:  # it reads the published lake only
        if not lake:
            raise SystemExit(f"{name} needs --lake")
        return job(spark, lake)
    if not raw:
        raise SystemExit(f"{name} needs --raw")
    kwargs = {"lake_root": lake} if lake and "lake_root" in params else {}
    if "lake_root" in params and params["lake_root"].default is inspect.Parameter.empty and not lake:
        raise SystemExit(f"{name} needs --lake")
    return job(spark, raw, **kwargs)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crashlake", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a raw-zone folder")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--raw", help="raw-zone folder with the *.parquet tables")
    run.add_argument("--lake", help="lake folder for jobs that publish or read tables")
    run.add_argument("--out", help="write the result here as Parquet instead of printing it")
    sql = sub.add_parser("sql", help="run SQL over a published lake")
    sql.add_argument("--lake", required=True)
    sql.add_argument("query")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:45s} {doc}")
        return 0
    spark = build_session()
    if args.command == "sql":
        operations.run_lake_sql(spark, args.lake, args.query).show(100, truncate=False)
        return 0
    result = run_job(spark, args.job, args.raw, args.lake)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
