"""Queries for the cleaning job, its individual steps and its reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airshed.functions.values import all_of, non_negative_or_null, is_concentration
from airshed.operators import cleaning, cleaning_reports
from airshed.operators.datasets import valid_aqi_series
from airshed.operators.frames import deduplicate_readings
from airshed.operators.series import Series, join_stations
from airshed.plans.cleaning import clean_table, refresh_cleaned
from airshed.plans.ingest import load_readings
from airshed.queries import SNAPSHOT_TIME
from airshed.schemas import (
    MEASURES,
    PARTICULATES,
    POLLUTANTS,
    READING_KEY,
    STATION_TIME_KEY,
)
from airshed.sources.feature_store import as_readings
from airshed.sources.inputs import read_table
from airshed.workspace import Workspace


def _build_measure_series(readings: DataFrame, measures: tuple[str, ...]) -> Series:
    valid_readings = readings.where(all_of(map(is_concentration, measures)))
    return Series.of(valid_readings.selectExpr(*READING_KEY, *measures)).distinct()


def clean_readings(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run the cleaning job and return the cleaned table."""
    return clean_table(
        read_table(spark, data_dir, "readings"), Workspace.scratch(spark), now
    )


def approx_clean_readings(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run the cleaning job with approximate medians and percentiles, and return the cleaned table."""
    rules = cleaning.CleaningRules(exact=False)
    return clean_table(
        read_table(spark, data_dir, "readings"), Workspace.scratch(spark), now, rules
    )


def incremental_clean_refresh(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Clean the table, upsert the pending updates, and re-clean only the affected stations."""
    workspace = Workspace.scratch(spark)
    clean_table(
        as_readings(load_readings(read_table(spark, data_dir, "readings"), workspace)),
        workspace,
        now,
    )
    changed_stations = refresh_cleaned(
        read_table(spark, data_dir, "reading_updates"), workspace, now
    )
    flagged = join_stations(
        workspace.cleaned.read(),
        changed_stations.selectExpr("*", "true AS changed"),
        "left",
    )
    return flagged.selectExpr(
        *STATION_TIME_KEY, "aqi", *POLLUTANTS, "changed IS NOT NULL AS refreshed"
    )


def cleaning_audit(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count the rows removed by each cleaning step and grade the remaining data, per station."""
    flagged = cleaning.flag_invalid_readings(
        read_table(spark, data_dir, "readings"), now
    )
    return cleaning_reports.audit_cleaning(flagged.rows())


def cleaning_impact(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compare each station's row count, AQI and particulates before and after cleaning."""
    readings = read_table(spark, data_dir, "readings")
    return cleaning_reports.compare_before_and_after(
        readings, cleaning.clean(readings, now).rows()
    )


def iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings within their station's IQR fences for the AQI and both particulates."""
    measures = ("aqi", *PARTICULATES)
    series = _build_measure_series(read_table(spark, data_dir, "readings"), measures)
    return cleaning.remove_iqr_outliers(series, measures).rows()


def zscore_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings whose particulates are within three standard deviations of their station's mean."""
    series = _build_measure_series(
        read_table(spark, data_dir, "readings"), PARTICULATES
    )
    return cleaning.remove_zscore_outliers(series, PARTICULATES).rows()


def ratio_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings whose ratio between PM2.5 and AQI is in the middle 90% for their station."""
    valid_readings = read_table(spark, data_dir, "readings").where(
        is_concentration("pm25")
    )
    return cleaning.remove_ratio_outliers(
        valid_aqi_series(valid_readings, ["aqi", "pm25"])
    ).rows()


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and physically impossible values per station and sensor."""
    return cleaning_reports.count_range_violations(
        deduplicate_readings(read_table(spark, data_dir, "readings"))
    )


def low_variance_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's low-variance measures, which suggest a stuck sensor or placeholder values."""
    readings = deduplicate_readings(read_table(spark, data_dir, "readings"))
    return cleaning_reports.find_low_variance(readings, MEASURES)


def median_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-row rolling medians of every pollutant, both centred and trailing (no look-ahead)."""
    pollutant_exprs = (
        f"{non_negative_or_null(pollutant)} AS {pollutant}" for pollutant in POLLUTANTS
    )
    series = Series.of(
        read_table(spark, data_dir, "readings").selectExpr(
            *READING_KEY, *pollutant_exprs
        )
    ).distinct()
    centred = {f"{pollutant}_centred": pollutant for pollutant in POLLUTANTS}
    trailing = {f"{pollutant}_trailing": pollutant for pollutant in POLLUTANTS}
    return (
        cleaning.with_rolling_medians(series, centred, trailing)
        .rows()
        .drop(*POLLUTANTS)
    )
