"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from airshed.queries import features, ingest, profiling, results
from airshed.sources.inputs import read_table


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query", [features.current_conditions, features.engineered_features]
)
def test_short_series_feature_pipeline_uses_one_scan_and_one_shuffle(
    spark, small_tables, query
):
    plan = get_executed_plan(query(spark, small_tables))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert not re.search("Python|Arrow|SinglePartition", plan)


def test_report_scan_prunes_unused_columns(spark, small_tables):
    (scanned_columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_executed_plan(profiling.hourly_pattern(spark, small_tables)),
    )
    assert re.findall(r"(\w+)#", scanned_columns) == ["station_id", "datetime", "aqi"]


def test_latest_row_window_limit_is_applied_before_shuffle(spark, small_tables):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(results.forecast_inputs(spark, small_tables)),
    )


@pytest.mark.parametrize(
    "query", [results.trend_adjusted_forecast, ingest.feature_table_upsert]
)
def test_queries_use_only_equi_joins(spark, small_tables, query):
    assert not re.search(
        "Cartesian|NestedLoop", get_executed_plan(query(spark, small_tables))
    )
