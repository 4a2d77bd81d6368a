"""Tests for the lightweight model that scores individual readings."""

from airshed.models.mllib import MllibModel
from airshed.plans import scoring
from tests.builders import NOW


def test_fit_splits_large_partition_to_limit_samples_per_task(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(scoring, "MAX_SAMPLES_PER_TASK", 200)
    original_fit, partition_sizes = MllibModel.fit, []

    def recording_fit(name, estimator, samples):
        partition_sizes.extend(
            samples.selectExpr("spark_partition_id() AS task")
            .toArrow()
            .to_pandas()
            .task.value_counts()
        )
        return original_fit(name, estimator, samples)

    monkeypatch.setattr(MllibModel, "fit", recording_fit)
    key_exprs = (
        "id AS reading_id",
        "'a' AS station_id",
        "TIMESTAMP_NTZ '2024-01-01' AS datetime",
    )
    samples_df = spark.range(0, 2000, 1, 1).selectExpr(
        *key_exprs, "array(float(id % 2)) AS features", "id % 2D AS actual"
    )
    scoring.fit_sensor_model(samples_df, workspace.sensor_models, NOW)
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 260
