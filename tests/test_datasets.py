"""Tests for splits, folds, sequences and scaling, using series small enough to verify by hand."""

import pytest
from airshed.operators import datasets
from airshed.operators.ranks import LENGTH_COL, POSITION_COL
from airshed.operators.series import Series
from airshed.queries.features import feature_catalog
from airshed.queries.features_sql import ENGINEERED_FEATURES_SQL
from tests.builders import get_column_values, frame, series
from tests.comparison import run_sql


def test_holds_out_last_20_percent_of_labelled_rows(spark):
    df = frame(spark, [*series("a", aqi=range(1, 103)), *series("b", aqi=[1, 2])])
    samples_df = datasets.sensor_samples(df).rows()
    assert get_column_values(samples_df, "data_split") == ["train"] * 80 + [
        "test"
    ] * 21 + ["latest", "test", "latest"]
    assert get_column_values(samples_df, "label") == [*range(2, 103), None, 2, None]


def test_daily_target_offsets_use_collection_interval():
    targets = datasets.daily_targets(days=2, interval_hours=6, measures=["aqi"])
    assert [(target.name, target.rows_ahead) for target in targets] == [
        ("aqi_d1", 4),
        ("aqi_d2", 8),
    ]


def test_expanding_folds_assign_remainder_to_first_training_window(spark):
    numbered = Series.of(
        frame(spark, [*series("a", aqi=range(20)), *series("short", aqi=range(5))])
    ).numbered()
    folds = (
        numbered.transform(
            lambda df: datasets.expand_folds(df, POSITION_COL, LENGTH_COL)
        )
        .rows()
        .collect()
    )
    for fold, validation_start in enumerate((5, 8, 11, 14, 17), start=1):
        fold_rows = sorted(
            (row.aqi, row.fold_role) for row in folds if row.fold == fold
        )
        assert fold_rows == [
            (i, "fit" if i < validation_start else "validate")
            for i in range(validation_start + 3)
        ]


def test_sequence_window_excludes_current_row_and_stays_within_split(spark):
    samples = datasets.sensor_samples(frame(spark, series(aqi=range(1, 13))))
    windows_df = datasets.with_sequences(samples, ["aqi"], length=2).rows()
    assert get_column_values(windows_df, "aqi") == [3, 4, 5, 6, 7, 8, 11]
    assert get_column_values(windows_df, "past_features") == [
        [[i - 2], [i - 1]] for i in (3, 4, 5, 6, 7, 8, 11)
    ]


def test_catalog_groups_features_by_name_and_reports_statistics(spark, odd_tables):
    catalog = {row.feature: row for row in feature_catalog(spark, odd_tables).collect()}
    assert len(catalog) == 184 and not {"aqi", "hour", "month", "reading_id"} & set(
        catalog
    )
    assert sum("lag" in row.feature_groups for row in catalog.values()) == 30
    assert catalog["co_rolling_mean_3"].feature_groups == "rolling,interaction"
    assert catalog["hour_sin"].is_engineered and not catalog["pm25_raw"].is_engineered
    features_pdf = run_sql(ENGINEERED_FEATURES_SQL, odd_tables).to_pandas()
    for name, row in catalog.items():
        expected = features_pdf[name].agg(["count", "mean", "min", "max"]).tolist()
        assert [
            row.n_rows,
            row.mean_value,
            row.min_value,
            row.max_value,
        ] == pytest.approx(expected, abs=1e-7)
