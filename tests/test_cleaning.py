"""Tests for cleaning thresholds and the jobs that write the cleaned table."""

import pytest

from airshed.operators import cleaning
from airshed.operators.cleaning import REMOVED_BY, CleaningRules
from airshed.operators.features import engineer
from airshed.operators.series import Series
from airshed.plans.cleaning import clean_table
from airshed.queries.cleaning import approx_clean_readings
from airshed.queries.cleaning_sql import CLEAN_READINGS_SQL
from tests.builders import (
    NAN,
    NOW,
    get_column_values,
    frame,
    only,
    make_reading,
    series,
)
from tests.comparison import run_sql


def test_iqr_filter_keeps_boundary_values(spark):
    rows = [
        *series("beyond", aqi=[1, 2, 4, 9, 19.6]),
        *series("on", aqi=[1, 2, 4, 9, 19.5]),
        make_reading(0, "single"),
    ]
    filtered_df = cleaning.remove_iqr_outliers(
        Series.of(frame(spark, rows)), ["aqi"]
    ).rows()
    assert get_column_values(filtered_df, "aqi") == [1, 2, 4, 9, 1, 2, 4, 9, 19.5, 80]


def test_zscore_filter_applies_only_to_non_constant_series_over_thirty_rows(spark):
    pm25_by_station = {
        "30": [*[10] * 29, 900],
        "31": [*[10] * 30, 900],
        "constant": [0.1] * 31,
    }
    df = frame(
        spark,
        [
            row
            for station_id, values in pm25_by_station.items()
            for row in series(station_id, pm25=values)
        ],
    )
    filtered_df = cleaning.remove_zscore_outliers(Series.of(df), ["pm25"]).rows()
    assert dict(filtered_df.groupBy("station_id").count().collect()) == {
        "30": 30,
        "31": 30,
        "constant": 31,
    }


def test_invalid_rows_are_flagged_with_first_failed_step(spark):
    cases = [
        ({"aqi": 0, "pm25": None}, "invalid_aqi"),
        ({"aqi": 500}, "invalid_aqi"),
        ({"aqi": NAN}, "invalid_aqi"),
        ({"pm10": -1, "humidity": 101}, "missing_pm"),
        ({"humidity": 101, "datetime": NOW.replace(year=2030)}, "out_of_range"),
        ({"temperature": 61}, "out_of_range"),
        ({"so2": None}, "out_of_range"),
        ({"datetime": NOW.replace(microsecond=1)}, "future_rows"),
        ({"datetime": NOW, "aqi": 499, "humidity": 100, "dew_point": None}, None),
    ]
    df = frame(
        spark,
        [make_reading(0, str(i), **values) for i, (values, _) in enumerate(cases)],
    )
    assert get_column_values(
        cleaning.flag_invalid_readings(df, NOW).rows(), REMOVED_BY
    ) == [step for _, step in cases]


def test_rolling_median_averages_two_values_at_boundaries_and_skips_short_series(spark):
    df = frame(
        spark,
        [*series("long", pm25=[1, 2, 4, 9, 30]), *series("short", pm25=[1, 9, 2])],
    )
    smoothed_df = cleaning.with_rolling_medians(
        Series.of(df), {"centred": "pm25"}, {"trailing": "pm25"}
    ).rows()
    assert get_column_values(smoothed_df, "centred") == [1.5, 2, 4, 9, 19.5, 1, 9, 2]
    assert get_column_values(smoothed_df, "trailing") == [1, 1.5, 2, 4, 9, 1, 9, 2]


def test_missing_sensor_columns_are_skipped(spark):
    df = frame(spark, series(aqi=[80] * 26)).drop(
        "o3", "no2", "so2", "co", "temperature", "dew_point"
    )
    features_df = engineer(cleaning.clean(df, NOW, CleaningRules(centred=False))).rows()
    assert features_df.count() == 2
    assert {"pm25_lag_12", "pm_total", "visibility_index"} <= set(features_df.columns)
    assert not {"o3_lag_1", "heat_index", "respiratory_risk"} & set(features_df.columns)


def test_clean_table_reports_removed_rows_and_low_variance_sensors(spark, workspace):
    rows = series(aqi=[80, 80, 0], humidity=[50, 60, 70])
    assert clean_table(frame(spark, [*rows, rows[0]]), workspace, NOW).count() == 2
    (run_dir,) = (workspace.reports / "cleaning").finished("run")
    audit = only(spark.read.parquet((run_dir / "audit").path))
    assert (
        audit["repeated"],
        audit["invalid_aqi"],
        audit["retention_pct"],
        audit["grade"],
    ) == (1, 1, 50, "POOR")
    assert (
        only(spark.read.parquet((run_dir / "summary").path))["last_time"]
        == rows[1]["datetime"]
    )
    low_variance_measures = get_column_values(
        spark.read.parquet((run_dir / "low_variance").path), "measure", ["measure"]
    )
    assert (
        "pressure" in low_variance_measures and "humidity" not in low_variance_measures
    )


def test_approx_cleaning_closely_matches_exact_cleaning(spark, medium_tables):
    approx = approx_clean_readings(spark, medium_tables).toArrow()
    exact = run_sql(CLEAN_READINGS_SQL, medium_tables)
    approx_ids = set(approx["reading_id"].to_pylist())
    exact_ids = set(exact["reading_id"].to_pylist())
    assert approx.column_names == exact.column_names and len(approx_ids) == len(approx)
    assert len(approx_ids & exact_ids) / len(approx_ids | exact_ids) == pytest.approx(
        1, abs=0.02
    )


def test_approx_cleaning_removes_invalid_rows(spark):
    valid_rows = series(aqi=[80] * 40)
    invalid_rows = [
        valid_rows[0],
        make_reading(50, aqi=400),
        make_reading(51, pm25=NAN),
        make_reading(0, "blank", aqi=None),
    ]
    cleaned_df = cleaning.clean(
        frame(spark, valid_rows + invalid_rows), NOW, CleaningRules(exact=False)
    ).rows()
    assert get_column_values(cleaned_df, "reading_id") == [
        row["reading_id"] for row in valid_rows
    ]
