"""Post-training queries: model evaluation, ranking, forecasting, publishing and registration."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airshed.functions.times import cyclical_encodings, period_flags
from airshed.functions.values import finite_or_null, valid
from airshed.operators import dashboard, forecasting, metrics, ranking, verification
from airshed.operators.frames import (
    NEWEST_FIRST,
    deduplicate_readings,
    first_row_per_key,
    with_columns,
)
from airshed.plans.publishing import (
    export_results,
    register_runs,
    get_current_forecasts,
)
from airshed.queries import SNAPSHOT_TIME
from airshed.schemas import FOLD_SCORES, SENSORS, STATION_KEY
from airshed.sources.documents import forecast_entries, unnest_documents
from airshed.sources.inputs import read_table
from airshed.sources.registry import get_best_entries, metric
from airshed.workspace import Workspace

_RUN_MODEL = ("run_id", "model_name")


def _read_holdout_predictions(
    spark: SparkSession, data_dir: str, condition: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, "holdout_predictions")
        .where(condition)
        .drop("datetime")
        .distinct()
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics per run and model from the logged test predictions."""
    return metrics.score_predictions(
        _read_holdout_predictions(spark, data_dir, "fold IS NULL"), _RUN_MODEL
    )


def fold_metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each logged model's metrics across validation folds."""
    folds_df = metrics.score_predictions(
        _read_holdout_predictions(spark, data_dir, "fold IS NOT NULL"),
        [*_RUN_MODEL, "fold"],
    )
    return metrics.summarise_folds(folds_df, _RUN_MODEL)


def model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's models by a weighted score of R2 and RMSE, and grade them against the target."""
    ranked_df = ranking.rank_models(read_table(spark, data_dir, "model_scores"))
    return ranked_df.selectExpr(
        *_RUN_MODEL, "performance_score", "model_rank", "grade", "meets_target"
    )


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's models for publication, using R2 only."""
    ranked_df = ranking.rank_for_publication(
        read_table(spark, data_dir, "model_scores")
    )
    error_exprs = (f"{finite_or_null(name)} AS {name}" for name in ("rmse", "mae"))
    return ranked_df.selectExpr(
        *_RUN_MODEL, "model_rank", "performance", "r2", *error_exprs
    )


def results_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one JSON document per scored run, then read them back as one row per run and model."""
    workspace = Workspace.scratch(spark)
    scores_df = read_table(spark, data_dir, "model_scores")
    runs_df = read_table(spark, data_dir, "training_runs")
    export_results(scores_df, runs_df, workspace)
    models_df = unnest_documents(workspace.documents.read(), forecasting.FORECAST_DAYS)
    summary_exprs = (
        "published_at AS generated_at",
        "rank AS model_rank",
        "performance",
        "best_model",
    )
    day_cols = (name for name in models_df.columns if name.startswith("day_"))
    return models_df.selectExpr(
        *_RUN_MODEL,
        *STATION_KEY,
        *summary_exprs,
        "rmse",
        "mae",
        "r2_score",
        *FOLD_SCORES,
        *day_cols,
    )


def model_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each scored run's best model to a copy of the existing registry and return the new entries."""
    workspace = Workspace.scratch(spark)
    workspace.registry.adopt(read_table(spark, data_dir, "model_registry"))
    scores_df = read_table(spark, data_dir, "model_scores")
    runs_df = read_table(spark, data_dir, "training_runs")
    register_runs(scores_df, runs_df, workspace)
    new_entries_df = workspace.registry.entries().where("run_id IS NOT NULL")
    return new_entries_df.selectExpr(
        "run_id",
        *STATION_KEY,
        "model_name AS registered_name",
        "model_version",
        *(
            f"{metric(name)} AS {name}"
            for name in ("rmse", "mae", "r2_score", "performance_score")
        ),
        "run_mode",
        f"int({metric('horizon')}) AS horizon",
    )


def best_registered_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registered model version with the highest R2 for each station."""
    return get_best_entries(read_table(spark, data_dir, "model_registry"))


def results_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each published document, flagging those that cannot be parsed."""
    return dashboard.document_status(read_table(spark, data_dir, "result_documents"))


def best_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's current forecast from its best model or a fallback, for the forecast page."""
    return get_current_forecasts(
        read_table(spark, data_dir, "result_documents"), Workspace.scratch(spark)
    )


def model_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's current model comparison with the top three flagged, for the model page."""
    return dashboard.published_comparison(
        read_table(spark, data_dir, "result_documents")
    )


def recent_trend(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute each station's recent AQI trend and the resulting daily forecast adjustment."""
    history_df = forecasting.known_history(read_table(spark, data_dir, "readings"), now)
    return forecasting.latest_trend(deduplicate_readings(history_df))


def forecast_inputs(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Project each station's latest reading into model inputs for the next three days."""
    history_df = forecasting.known_history(read_table(spark, data_dir, "readings"), now)
    latest_df = with_columns(
        first_row_per_key(history_df, STATION_KEY, NEWEST_FIRST),
        {name: valid(name) for name in SENSORS},
    )
    calendar_cols = {**cyclical_encodings("datetime"), **period_flags("datetime")}
    projected_df = forecasting.project_inputs(latest_df, SENSORS, now)
    return projected_df.selectExpr(
        *STATION_KEY,
        "forecast_day",
        "reading_id",
        "target_time",
        *SENSORS,
        *calendar_cols,
    )


def trend_adjusted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert logged model outputs to dated forecasts, adjusted by the trend as of each training run."""
    input_dfs = (
        read_table(spark, data_dir, name)
        for name in ("model_scores", "training_runs", "readings")
    )
    return forecasting.adjust_logged_outputs(*input_dfs).selectExpr(
        *_RUN_MODEL,
        "forecast_day",
        *STATION_KEY,
        "forecast_date",
        "trend",
        "aqi",
        "category",
    )


def forecast_verification(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Evaluate published forecasts against observed AQI, per station, model and forecast day."""
    forecasts_df = forecast_entries(
        read_table(spark, data_dir, "result_documents"), forecasting.FORECAST_DAYS
    )
    return verification.verify_forecasts(
        forecasts_df, read_table(spark, data_dir, "readings"), now
    )
