"""Tests for model evaluation on held-out samples."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from airshed.models.learners import Boosting, Forest
from airshed.models.samples import stage_sensor_samples
from airshed.models.saved import load_model
from airshed.operators.datasets import TEST_CONDITION, next_aqi, sensor_samples
from airshed.operators.metrics import score_predictions
from airshed.queries.datasets_sql import SEQUENCE_WINDOWS_SQL, STANDARD_SCALE_SQL
from airshed.sources.inputs import read_table
from tests.comparison import run_sql

SMALL_LEARNERS = {
    "forest": Forest(n_trees=27, max_depth=5),
    "boosting": Boosting(4, max_depth=2, learning_rate=0.7),
}


@pytest.fixture(scope="module")
def samples(spark, small_tables):
    return stage_sensor_samples(read_table(spark, small_tables, "readings"))


@pytest.fixture(scope="module")
def expected(odd_tables) -> pd.DataFrame:
    """Return the sensor samples, labels and splits computed by the reference SQL."""
    return (
        run_sql(STANDARD_SCALE_SQL, odd_tables)
        .to_pandas()
        .sort_values(["station_id", "datetime", "reading_id"])
    )


def load_saved_ensembles(model_dir) -> list:
    return [
        load_model(model_dir / part.subfolder).fitted.stages[0]
        for part in load_model(model_dir).parts
    ]


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def get_labels_by_id(pdf: pd.DataFrame) -> dict:
    return dict(zip(pdf.reading_id, pdf.label, strict=True))


def test_metrics_match_mllib(samples):
    predictions_df = samples.where(TEST_CONDITION).selectExpr(
        "*", "double(features[0]) * 3 AS predicted"
    )
    metrics = score_predictions(predictions_df, []).first()
    for name in ("rmse", "mae", "r2"):
        evaluator = RegressionEvaluator(
            predictionCol="predicted", labelCol="actual", metricName=name
        )
        assert metrics[name] == pytest.approx(evaluator.evaluate(predictions_df))
