"""Jobs that publish and register previously scored runs, and read published results."""

import logging

from pyspark.sql import DataFrame

from airshed.operators.dashboard import published_forecast
from airshed.operators.forecasting import day_after, day_outputs
from airshed.operators.frames import cached, with_columns
from airshed.operators.ranking import rank_for_publication, rank_models
from airshed.sources.documents import compose_documents, parse_documents
from airshed.sources.reports import report_run
from airshed.workspace import Workspace

log = logging.getLogger(__name__)


def export_results(scores: DataFrame, runs: DataFrame, workspace: Workspace) -> None:
    """Publish the leaderboard and the unadjusted daily outputs of every scored run."""
    with cached(rank_for_publication(scores)) as leaderboard:
        forecast_exprs = {
            "aqi": "model_output",
            "forecast_date": day_after("trained_at"),
        }
        forecasts = with_columns(
            day_outputs(leaderboard).join(runs, "run_id"), forecast_exprs
        )
        workspace.documents.publish(compose_documents(runs, leaderboard, forecasts))


def register_runs(scores: DataFrame, runs: DataFrame, workspace: Workspace) -> None:
    """Register the best model of every scored run that is not registered yet."""
    best_models = rank_models(scores).where("model_rank = 1").join(runs, "run_id")
    with cached(
        with_columns(
            best_models, {"artifact_path": "concat('runs/', run_id, '/', model_name)"}
        )
    ) as best_models:
        workspace.registry.register(best_models)


def get_current_forecasts(documents: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each station's current forecast. Unreadable documents are skipped and listed in a report."""
    unreadable = (
        parse_documents(documents)
        .where("NOT readable")
        .select("run_id", "station_id", "published_at")
    )
    with report_run(workspace.reports / "documents") as report:
        report.write({"unreadable": unreadable.distinct()})
    log.info("Any unreadable documents are listed in %s.", report.folder.path)
    return published_forecast(documents)
