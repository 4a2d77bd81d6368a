"""Feature engineering queries for individual feature groups and the full feature set."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airshed.functions.air_quality import category_name
from airshed.operators import features
from airshed.operators.cleaning import clean
from airshed.operators.dashboard import latest_conditions
from airshed.operators.datasets import candidate_feature_columns
from airshed.operators.frames import (
    ColumnExprs,
    deduplicate_readings,
    nullify_non_finite,
    with_columns,
)
from airshed.operators.rolling import rolling_steps
from airshed.operators.selection import catalog_features
from airshed.operators.series import Series
from airshed.queries import SNAPSHOT_TIME
from airshed.schemas import MEASURES, READING_KEY
from airshed.sources.inputs import read_table

_TRACKED = tuple(features.LAGS)


def _compute_reading_features(readings: DataFrame, exprs: ColumnExprs) -> DataFrame:
    return with_columns(
        nullify_non_finite(deduplicate_readings(readings)), exprs
    ).selectExpr(*READING_KEY, *exprs)


def _build_tracked_series(readings: DataFrame) -> Series:
    return Series.of(
        nullify_non_finite(readings.selectExpr(*READING_KEY, *_TRACKED))
    ).distinct()


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar features, cyclical encodings, and weekend, rush-hour and night flags per reading."""
    return _compute_reading_features(
        read_table(spark, data_dir, "readings"), features.TIME_FEATURES
    )


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ratios, products and row-wise pollutant statistics per reading."""
    return _compute_reading_features(
        read_table(spark, data_dir, "readings"), features.interaction_exprs(MEASURES)
    )


def health_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's health category, visibility and respiratory indices, and ozone and smog alerts."""
    category_item, *other_items = features.HEALTH_FEATURES.items()
    exprs = dict([category_item, ("category", category_name("aqi")), *other_items])
    return _compute_reading_features(read_table(spark, data_dir, "readings"), exprs)


def lag_and_change_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag and rate-of-change features for AQI and each pollutant."""
    series = _build_tracked_series(read_table(spark, data_dir, "readings"))
    return (
        series.with_windows(*features.lag_and_change_steps(features.LAGS))
        .rows()
        .drop(*_TRACKED)
    )


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean, standard deviation, minimum and maximum of AQI and each pollutant."""
    series = _build_tracked_series(read_table(spark, data_dir, "readings"))
    return (
        series.with_windows(*rolling_steps(features.ROLLING_WINDOW_SIZES))
        .rows()
        .drop(*_TRACKED)
    )


def engineered_features(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute all features for the cleaned readings, dropping rows with any null feature."""
    return features.engineer(clean(read_table(spark, data_dir, "readings"), now)).rows()


def feature_catalog(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """List each candidate model feature with its groups and value range in the engineered data."""
    cleaned_df = clean(read_table(spark, data_dir, "readings"), now)
    features_df = features.engineer(cleaned_df).rows()
    return catalog_features(
        features_df, candidate_feature_columns(features_df), original=cleaned_df.columns
    )


def feature_yield(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count rows per station after cleaning and feature engineering, and flag whether enough remain to train."""
    readings = read_table(spark, data_dir, "readings")
    return features.count_rows_by_stage(readings, clean(readings, now))


def current_conditions(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the latest cleaned, complete reading for each station with its health category."""
    return latest_conditions(clean(read_table(spark, data_dir, "readings"), now))
