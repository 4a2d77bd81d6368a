"""The input schema shared by all models.

A sample row contains the reading key, its split metadata, a ``features`` array, a ``label_name`` and
the ``actual`` value of that label. A model returns the same row with ``features`` dropped and
``model_name`` and ``predicted`` added.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airshed.operators.datasets import Target, next_aqi, sensor_samples
from airshed.schemas import READING_KEY, SENSORS
from airshed.sources.scratch import stage

SAMPLE_COLUMNS = (*READING_KEY, "data_split", "sample_no", "n_train")
# Samples are sorted by this hash before any random sampling, so that models do not depend on input partitioning.
SAMPLE_HASH = f"xxhash64({', '.join(READING_KEY)})"


def feature_array(features: Sequence[str]) -> str:
    """Return a SQL expression that combines the given expressions into a float array."""
    return f"array({', '.join(f'float({feature})' for feature in features)})"


def to_samples(
    df: DataFrame,
    features_expr: str,
    targets: Sequence[Target],
    keep_columns: Sequence[str] = SAMPLE_COLUMNS,
) -> DataFrame:
    """Unpivot labelled rows into one sample per row and target. ``features_expr`` must evaluate to a float array."""
    stack_args = ", ".join(f"'{target.name}', {target.name}" for target in targets)
    return df.selectExpr(
        *keep_columns,
        f"{features_expr} AS features",
        f"stack({len(targets)}, {stack_args}) AS (label_name, actual)",
    )


def stage_sensor_samples(readings: DataFrame) -> DataFrame:
    """Build samples for predicting the next AQI from raw sensor values, and materialise them for reuse."""
    return stage(
        to_samples(sensor_samples(readings).rows(), feature_array(SENSORS), next_aqi())
    )
