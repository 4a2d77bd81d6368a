"""Streaming queries that replay a stored table in micro-batches and return the final output table."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airshed.plans.scoring import save_sensor_model_or_fallback
from airshed.queries import SNAPSHOT_TIME
from airshed.schemas import MEASURES, STATION_TIME_KEY
from airshed.sources.inputs import read_table, table_path
from airshed.streaming import feed, readings
from airshed.streaming.partitions import BUCKET_MONTH_PARTITIONING
from airshed.streaming.runner import StreamConfig, replay_as_stream
from airshed.workspace import Workspace

Stream = Callable[[DataFrame, Workspace, StreamConfig], StreamingQuery]


def _run_stream_to_completion(
    stream: Stream, workspace: Workspace, data_dir: str, table: str
) -> Workspace:
    source_df = replay_as_stream(workspace.spark, table, table_path(data_dir, table))
    stream(
        source_df, workspace, StreamConfig((workspace.root / "progress").path)
    ).awaitTermination()
    return workspace


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed as a stream, including late and duplicate responses, and return the feature table."""
    workspace = _run_stream_to_completion(
        feed.keep_feature_table, Workspace.scratch(spark), data_dir, "feed_payloads"
    )
    return workspace.features.read().selectExpr(
        *STATION_TIME_KEY,
        "source_id AS payload_id",
        *MEASURES,
        "total_imputed_features",
        "data_quality"
    )


def stream_daily_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed polls per station and day as feed responses arrive."""
    workspace = _run_stream_to_completion(
        feed.keep_daily_counts, Workspace.scratch(spark), data_dir, "feed_payloads"
    )
    return feed.daily_counts_table(workspace).read()


def stream_next_aqi(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Fit and save a model on the readings, then predict the next AQI for each incoming feed response."""
    workspace = Workspace.scratch(spark)
    save_sensor_model_or_fallback(
        read_table(spark, data_dir, "readings"), workspace.sensor_models, now
    )
    _run_stream_to_completion(
        feed.keep_predictions, workspace, data_dir, "feed_payloads"
    )
    return feed.predictions_table(workspace).read()


def stream_training_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which stations have enough valid history for training as readings arrive."""
    workspace = _run_stream_to_completion(
        readings.keep_readiness, Workspace.scratch(spark), data_dir, "readings"
    )
    return readings.readiness_table(workspace).read()


def stream_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag, change and rolling AQI features, updating them when late readings arrive."""
    workspace = _run_stream_to_completion(
        readings.keep_series_features, Workspace.scratch(spark), data_dir, "readings"
    )
    return (
        readings.series_features_table(workspace)
        .read()
        .drop(*BUCKET_MONTH_PARTITIONING)
    )


def stream_current_conditions(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Update each station's current conditions as its readings arrive."""
    stream = partial(readings.keep_conditions, clock=lambda: now)
    workspace = _run_stream_to_completion(
        stream, Workspace.scratch(spark), data_dir, "readings"
    )
    return readings.conditions_table(workspace).read().drop("color")
