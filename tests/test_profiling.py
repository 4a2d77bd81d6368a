"""Tests for profiling reports with no SQL equivalent and the jobs that write them."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.operators.enrichment import add_derived_columns
from airshed.operators.profiling import quality
from airshed.plans.profiling import check_status, profile_table
from airshed.queries import profiling
from airshed.queries.profiling_sql import VALID_READINGS
from airshed.settings import MAX_SERIES_ROWS
from airshed.sources.feature_store import as_readings
from airshed.sources.inputs import read_table
from tests.builders import frame, only, series
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def valid(odd_tables):
    return run_sql(f"FROM {VALID_READINGS}", odd_tables).to_pandas()


def assert_near_rank(
    estimate: float, sorted_values: np.ndarray, quantile: float
) -> None:
    """Assert that the estimate is within 1% rank error of the exact quantile."""
    n = len(sorted_values)
    min_rank = max(math.floor((quantile - 0.01) * n), 1)
    max_rank = min(math.ceil((quantile + 0.01) * n) + 1, n)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_network_quantiles_are_within_rank_tolerance(spark, odd_tables, valid):
    summary = profiling.approx_quantile_summary(spark, odd_tables).collect()
    assert len(summary) == 12
    for row in summary:
        sorted_values = np.sort(valid[row.measure].dropna())
        assert (row.n_valid, row.min_value, row.max_value) == (
            len(sorted_values),
            sorted_values[0],
            sorted_values[-1],
        )
        for name in ("p05", "p25", "p50", "p75", "p95"):
            assert_near_rank(row[name], sorted_values, int(name[1:]) / 100)


def test_outlier_counts_are_exact_for_approx_iqr_bounds(
    spark, odd_tables, valid, configure
):
    configure(MAX_SERIES_ROWS.name, 150)
    profile = profiling.approx_outlier_profile(spark, odd_tables).collect()
    assert {row.station_id for row in profile} == set(
        valid.dropna(subset="aqi").station_id
    )
    for row in profile:
        sorted_values = np.sort(
            valid[valid.station_id == row.station_id][row.measure].dropna()
        )
        assert_near_rank(row.q1, sorted_values, 0.25)
        assert_near_rank(row.q3, sorted_values, 0.75)
        is_outlier = (sorted_values < row.lower_bound - 1e-9) | (
            sorted_values > row.upper_bound + 1e-9
        )
        assert (row.n_valid, row.n_outliers) == (len(sorted_values), is_outlier.sum())


def test_readiness_at_each_threshold(spark):
    expected = {
        122: ("EXCELLENT", None, None),
        92: ("GOOD", None, None),
        82: ("LIMITED", None, None),
        81: ("INSUFFICIENT", "shorter_horizon", 2),
        67: ("INSUFFICIENT", "shorter_horizon", 1),
        43: ("INSUFFICIENT", "single_step", None),
        10: ("INSUFFICIENT", "collect_more", None),
    }
    df = frame(
        spark, [row for n in expected for row in series(str(n), aqi=[-1, *[80] * n])]
    )
    actual = quality.with_readiness(quality.compute_coverage(df)).collect()
    assert {
        row.valid_rows: (row.status, row.advice, row.advised_days) for row in actual
    } == expected


def test_status_job_uses_interval_and_reports_missing_values(spark, workspace):
    df = frame(spark, series(o3=[None, *[1] * 24]))
    assert (
        only(check_status(df, workspace, interval_hours=12, horizon_days=2))[
            "usable_rows"
        ]
        == 21
    )
    (run_dir,) = (workspace.reports / "status").finished("run")
    missing = only(spark.read.parquet((run_dir / "missing_values").path))
    assert (missing["column_name"], missing["null_pct"]) == ("o3", 4)


def test_overview_counts_rows_and_columns_by_type(spark, odd_tables):
    overview_df = profiling.data_overview(spark, odd_tables).where(
        "station_id = 'copies'"
    )
    counts = dict(overview_df.select("item", "amount").collect())
    assert [
        counts[item] for item in ("rows", "columns", "numeric_columns", "double")
    ] == [90, 18, 15, 14]


def test_overview_counts_all_feature_families_in_enriched_readings(spark):
    families_df = quality.overview(
        add_derived_columns(frame(spark, series(aqi=[80])))
    ).where("section = 'family'")
    expected = {"pollutant": 7, "weather": 5, "temporal": 7, "engineered": 4}
    assert dict(families_df.select("item", "amount").collect()) == expected


def test_profiling_empty_feature_table_logs_warning(workspace, caplog):
    readings_df = as_readings(workspace.features.read(), with_derived=True)
    assert profile_table(readings_df, workspace).count() == 0
    assert "no readings yet" in caplog.text
    (run_dir,) = (workspace.reports / "profile").finished("run")
    assert {
        "overview",
        "repeats",
        "monthly_trend",
        "collinear_pairs",
        "outliers",
    } <= set(run_dir.names())


def test_profile_uses_at_most_six_scans_without_codegen_fallback(
    spark, small_tables, workspace, configure
):
    configure("spark.sql.codegen.fallback", "false")
    readings_df = read_table(spark, small_tables, "readings")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    summary_df = profile_table(
        readings_df.mapInArrow(count_rows, readings_df.schema), workspace
    )
    (n_rows,) = summary_df.select(F.sum("n_rows")).first()
    assert n_rows == readings_df.count() and rows_read.value <= 6 * n_rows
