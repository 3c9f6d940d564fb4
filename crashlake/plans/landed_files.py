"""The lake built from landed files: accident CSV and census JSON folders."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crashlake.operators.quality import folder_file_report, raise_on_failure
from crashlake.plans.accident_lake import CENSUS_RECORDS_SCHEMA, LAKE_INPUT_COLUMNS, publish_lake
from crashlake.sources.files import scan_csv_by_header, scan_json, table_path

ACCIDENTS, CENSUS = "accidents", "demographics"

#: Headers that aren't the capitalised column name.
OTHER_HEADERS = {
    "id": "ID", "distance_mi": "Distance(mi)", "temperature_f": "Temperature(F)", "humidity_pct": "Humidity(%)", "pressure_in": "Pressure(in)",
    "visibility_mi": "Visibility(mi)", "wind_speed_mph": "Wind_Speed(mph)", "precipitation_in": "Precipitation(in)",
}
#: CSV header of each column that a lake build needs.
CSV_HEADERS = {OTHER_HEADERS.get(c, c.title()): c for c in LAKE_INPUT_COLUMNS}


@dataclass
class LandedFiles:
    """The raw tables as their files hold them."""

    records: DataFrame
    census: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, zone_root: str) -> LandedFiles:
        return cls(scan_csv_by_header(spark, table_path(zone_root, ACCIDENTS), CSV_HEADERS),
                   scan_json(spark, table_path(zone_root, CENSUS), CENSUS_RECORDS_SCHEMA))


def gate_landed_files(spark: SparkSession, zone_root: str, expected: Mapping[str, int]) -> DataFrame:
    """Raise ``GateFailed`` unless the accidents and demographics folders hold
    as many data files as expected; returns the counts."""
    report = folder_file_report(spark, {name: table_path(zone_root, name) for name in (ACCIDENTS, CENSUS)}, expected)
    raise_on_failure(report, "landed file count")
    return report


def refresh_lake_from_files(spark: SparkSession, zone_root: str, lake_root: str, expected: Mapping[str, int]) -> DataFrame:
    """Rebuild all lake tables from the landed files of a raw zone.

    The file counts are checked before anything is written, so a short or
    doubled delivery leaves the tables as they were.  Returns the accidents.
    """
    gate_landed_files(spark, zone_root, expected)
    return publish_lake(spark, LandedFiles.read(spark, zone_root), lake_root)["accidents"]
