"""Tests for converting model outputs into published forecasts and registry entries."""

import json

import numpy as np
import pytest
from airshed.plans.publishing import (
    export_results,
    register_runs,
    get_current_forecasts,
)
from airshed.queries.results import results_export
from airshed.queries.results_sql import RESULTS_EXPORT_SQL
from airshed.sources.registry import metric
from tests.builders import NOW, at, get_column_values, frame, only, write_tables
from tests.comparison import assert_same_rows, run_sql

STATION_DAY_KEYS = ["station_id", "forecast_day"]


def build_training_runs(spark, *run_ids: int):
    rows = [
        {
            "run_id": i,
            "station_id": "a",
            "trained_at": at(-i),
            "run_mode": "multi",
            "horizon": 3,
        }
        for i in run_ids
    ]
    return frame(spark, rows, "training_runs")


def build_model_scores(spark, *run_ids: int):
    models = [
        {
            "model_name": "Tight",
            "r2": 0.85,
            "rmse": 2.0,
            "mae": 1.0,
            "cv_r2_mean": 0.8,
            "day_outputs": [50, None, 201],
        },
        {"model_name": "Loose", "r2": 0.95, "rmse": 40.0, "mae": 30.0},
    ]
    return frame(
        spark,
        [{"run_id": i, **model} for i in run_ids for model in models],
        "model_scores",
    )


def test_export_is_idempotent_and_readable_by_dashboard(spark, workspace):
    for run_ids in ([1], [1, 2]):
        export_results(
            build_model_scores(spark, *run_ids),
            build_training_runs(spark, *run_ids),
            workspace,
        )
    documents_df = workspace.documents.read()
    first_document, _ = map(
        json.loads, get_column_values(documents_df, "body", ["run_id"])
    )
    assert ["cv_r2_mean" in model for model in first_document["model_comparison"]] == [
        False,
        True,
    ]
    expected_last_day = {
        "day": 3,
        "date": "2024-01-03",
        "aqi": 201,
        "category": "Very Unhealthy",
    }
    assert first_document["predictions_next_3_days"]["Tight"][-1] == expected_last_day
    forecasts_df = get_current_forecasts(documents_df, workspace).select(
        "run_id", "model_name", "is_fallback", "forecast_day"
    )
    assert sorted(forecasts_df.collect()) == [
        (1, "Tight", True, 1),
        (1, "Tight", True, 3),
    ]


def test_run_with_many_models_round_trips_through_json(spark, tmp_path):
    run = {
        "run_id": 1,
        "station_id": "a",
        "trained_at": NOW,
        "run_mode": "single",
        "horizon": 1,
    }
    models = [
        {"run_id": 1, "model_name": f"m{i}", "r2": i % 97 / 97, "day_outputs": [i]}
        for i in range(20_000)
    ]
    tables = write_tables(tmp_path, training_runs=[run], model_scores=models)
    assert_same_rows(results_export(spark, tables), run_sql(RESULTS_EXPORT_SQL, tables))


def test_malformed_documents_are_reported(spark, workspace):
    documents_df = frame(
        spark,
        [{"run_id": 7, "station_id": "a", "published_at": NOW, "body": "{"}],
        "result_documents",
    )
    assert get_current_forecasts(documents_df, workspace).count() == 0
    (run_dir,) = (workspace.reports / "documents").finished("run")
    assert only(spark.read.parquet((run_dir / "unreadable").path))["run_id"] == 7


def test_registration_is_idempotent_and_increments_versions_in_training_order(
    spark, workspace
):
    existing_entry = {
        "entry_id": 5,
        "station_id": "a",
        "model_name": "aqi_tight",
        "model_version": 7,
        "artifact_path": "p",
    }
    workspace.registry.adopt(frame(spark, [existing_entry], "model_registry"))
    for run_ids in ([1, 2], [1, 2, 3]):
        register_runs(
            build_model_scores(spark, *run_ids),
            build_training_runs(spark, *run_ids),
            workspace,
        )
    entries_df = workspace.registry.entries()
    assert get_column_values(entries_df, "run_id", ["model_version"]) == [None, 2, 1, 3]
    assert len(set(get_column_values(entries_df, "entry_id", ["entry_id"]))) == 4
    latest_entry = only(
        entries_df.where("model_version = 10").selectExpr(
            "description", f"{metric('rank')} AS rank"
        )
    )
    assert latest_entry["rank"] == 1 and "multi-step" in latest_entry["description"]
