"""Training sets: labels, splits, folds, scaling, sequences and feature selection."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airshed.functions.values import all_of, is_concentration
from airshed.models.scaling import Scaler
from airshed.operators import datasets
from airshed.operators.datasets import LABELLED_CONDITION, TRAIN_CONDITION
from airshed.operators.ranks import LENGTH_COL, POSITION_COL
from airshed.operators.selection import score_features, selected_names
from airshed.operators.series import lead
from airshed.plans.training import label_rows
from airshed.queries import SNAPSHOT_TIME
from airshed.schemas import READING_KEY, SENSORS
from airshed.sources.inputs import read_table
from airshed.sources.scratch import stage
from airshed.workspace import Workspace


def single_step_labels(
    spark: SparkSession, data_dir: str, horizon: int = 1
) -> DataFrame:
    """Label readings with the AQI ``horizon`` rows ahead and assign a chronological train/test split."""
    series = datasets.valid_aqi_series(read_table(spark, data_dir, "readings"), ["aqi"])
    targets = [
        *datasets.next_aqi(horizon),
        datasets.Target("label_time", "datetime", horizon),
    ]
    labelled_df = datasets.with_labels(series, targets).where(LABELLED_CONDITION).rows()
    return labelled_df.selectExpr(
        *READING_KEY, "aqi", "label", "label_time", "data_split"
    )


def multi_step_labels(spark: SparkSession, data_dir: str, days: int = 3) -> DataFrame:
    """Build labels for AQI and four pollutants per forecast day, keeping rows where all labels are valid."""
    series = datasets.valid_aqi_series(
        read_table(spark, data_dir, "readings"), datasets.FORECAST_MEASURES
    )
    labels = {
        target.name: lead(target.measure, target.rows_ahead)
        for target in datasets.daily_targets(days)
    }
    labelled_series = series.with_windows(labels).where(
        all_of(map(is_concentration, labels))
    )
    return labelled_series.rows().selectExpr(*READING_KEY, *labels)


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign readings to five expanding-window cross-validation folds without look-ahead leakage."""
    series = datasets.valid_aqi_series(
        read_table(spark, data_dir, "readings"), []
    ).numbered()
    folds = series.transform(
        lambda df: datasets.expand_folds(df, POSITION_COL, LENGTH_COL)
    )
    return folds.rows().selectExpr("fold", *READING_KEY, "fold_role")


def standard_scale(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Standardise sensor samples using training-split statistics and save the scaler for inference."""
    samples_df = stage(
        datasets.sensor_samples(read_table(spark, data_dir, "readings"))
        .where(LABELLED_CONDITION)
        .rows()
    )
    scaler = Scaler.fit(samples_df.where(TRAIN_CONDITION), SENSORS)
    scaler.save(Workspace.scratch(spark).sensor_models.new_run(now).folder)
    scaled_exprs = (
        f"{expr} AS {sensor}_scaled"
        for sensor, expr in zip(SENSORS, scaler.scaled(), strict=True)
    )
    return samples_df.where(f"{scaler.n_rows} > 0").selectExpr(
        *READING_KEY, "data_split", "label", *scaled_exprs
    )


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor sample with its lookback window as input for a sequence model."""
    samples = datasets.sensor_samples(read_table(spark, data_dir, "readings"))
    sequence_length = datasets.get_sequence_length(
        samples.where(TRAIN_CONDITION).rows().count()
    )
    windows = datasets.with_sequences(samples, SENSORS, sequence_length)
    return windows.rows().selectExpr(
        *READING_KEY, "data_split", "label", "past_features"
    )


def training_set(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Build the training job's input: engineered rows with their split, label and candidate features."""
    df, feature_cols = label_rows(read_table(spark, data_dir, "readings"), now)
    return df.where(LABELLED_CONDITION).selectExpr(
        *READING_KEY, "data_split", "label", *feature_cols
    )


def select_features(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Score candidate features against the next-step AQI and save the names of the top 50."""
    df, feature_cols = label_rows(read_table(spark, data_dir, "readings"), now)
    scores_df = stage(score_features(df.where(TRAIN_CONDITION), feature_cols))
    Workspace.scratch(spark).models.new_run(now).save_features(
        selected_names(scores_df, feature_cols)
    )
    return scores_df
