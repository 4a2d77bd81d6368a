"""A lightweight model that predicts the next AQI from a single reading, for scoring data as it arrives."""

import logging
import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from airshed.functions.values import valid
from airshed.models.archive import ModelArchive, SavedRun
from airshed.models.breakpoints import BREAKPOINT_MODEL_NAME, BreakpointModel
from airshed.models.learners import Forest
from airshed.models.mllib import MllibModel, build_tree_estimator
from airshed.models.samples import SAMPLE_HASH, feature_array, to_samples
from airshed.operators.datasets import (
    LABELLED_CONDITION,
    next_aqi,
    valid_aqi_series,
    with_labels,
)
from airshed.operators.frames import with_columns
from airshed.operators.imputation import impute_with_stand_ins
from airshed.schemas import MEASURES, SENSORS
from airshed.sources.scratch import stage

log = logging.getLogger(__name__)

SENSOR_MODEL = "SensorForest"
# Small enough to be scored inside the JVM, row by row, with no shuffle.
SENSOR_FOREST = Forest(n_trees=20, max_depth=8, min_leaf_rows=5)
# MLlib caches each partition as one block of objects, many times the size of the source Parquet split.
MAX_SAMPLES_PER_TASK = 500_000


def fit_sensor_model(
    samples: DataFrame, archive: ModelArchive, now: datetime
) -> MllibModel | None:
    """Fit a model on the eleven sensor features and save it as a new run. Return None if there are no samples."""
    n_samples = samples.count()
    if not n_samples:
        log.warning("There are no labelled readings to fit the sensor model on.")
        return None
    n_tasks = math.ceil(n_samples / MAX_SAMPLES_PER_TASK)
    if n_tasks > 1:
        n_tasks = max(n_tasks, samples.sparkSession.sparkContext.defaultParallelism)
        samples = samples.selectExpr(
            "features", "actual", f"{SAMPLE_HASH} AS sample_hash"
        )
        samples = samples.repartition(n_tasks, "sample_hash").sortWithinPartitions(
            "sample_hash"
        )
    model = MllibModel.fit(
        SENSOR_MODEL, build_tree_estimator(SENSOR_FOREST, n_samples), samples
    )
    _save_as_best(model, SENSOR_MODEL, SENSORS, archive.new_run(now))
    return model


def save_sensor_model_or_fallback(
    readings: DataFrame, archive: ModelArchive, now: datetime
) -> None:
    """Save a model fitted to ``readings``, falling back to :class:`BreakpointModel` if there are no samples."""
    if not fit_sensor_model(build_imputed_samples(readings), archive, now):
        _save_as_best(
            BreakpointModel(), BREAKPOINT_MODEL_NAME, ["pm25"], archive.new_run(now)
        )


def _save_as_best(
    model: MllibModel | BreakpointModel,
    name: str,
    features: Sequence[str],
    run: SavedRun,
) -> None:
    run.save_features(features)
    model.save(run.folder / name)
    run.finish(name)


def build_imputed_samples(readings: DataFrame) -> DataFrame:
    """Build samples with the same imputation as the feed, so the model sees the placeholder values in training."""
    labelled = (
        with_labels(valid_aqi_series(readings, MEASURES), next_aqi())
        .where(LABELLED_CONDITION)
        .rows()
    )
    imputed = impute_with_stand_ins(
        with_columns(labelled, {sensor: valid(sensor) for sensor in SENSORS})
    )
    return stage(to_samples(imputed, feature_array(SENSORS), next_aqi()))


def score_with_saved_model(rows: DataFrame, archive: ModelArchive) -> DataFrame:
    """Add ``predicted`` to a batch or stream, using the latest run's best model and saved feature list."""
    run = archive.latest_run()
    return run.best_model().predict(
        with_columns(rows, {"features": feature_array(run.features())})
    )
