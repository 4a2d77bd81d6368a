"""The profiling and data status jobs, which report on the stored table without changing it."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from airshed.operators.profiling import (
    correlations,
    distributions,
    headline,
    patterns,
    quality,
)
from airshed.session import run_concurrently
from airshed.sources.reports import report_run
from airshed.sources.scratch import stage
from airshed.workspace import Workspace

log = logging.getLogger(__name__)


def _warn_if_empty(station_report: DataFrame) -> None:
    if station_report.isEmpty():
        log.warning(
            "The table holds no readings yet. Load the feed or a history first."
        )


def profile_table(readings: DataFrame, workspace: Workspace) -> DataFrame:
    """Write all profiling reports and return summary metrics for each station.

    All reports are derived from one key count and five aggregations of the readings, each of which reads
    only the columns it needs.
    """
    aggregations = (
        distributions.measure_figures,
        correlations.correlate_measures,
        quality.repeats,
        quality.station_totals,
        patterns.aqi_means,
    )
    measure_stats, correlation_matrix, duplicates, totals, means = run_concurrently(
        workspace.spark,
        [partial(stage, aggregation(readings)) for aggregation in aggregations],
    )
    with report_run(workspace.reports / "profile") as report:
        report.write(
            {
                "statistical_summary": distributions.summary(measure_stats),
                "correlations": correlation_matrix,
                "outliers": distributions.outliers(measure_stats),
                "repeats": duplicates,
                "overview": quality.overview(readings, totals),
                "quality_score": headline.quality_score(readings, totals),
                "missing_values": quality.missing_values(readings, totals),
                "category_distribution": distributions.category_distribution_from_means(
                    means
                ),
                "hourly_pattern": patterns.summarise_by_hour(means),
                "weekday_pattern": patterns.summarise_by_weekday(means),
                "monthly_pattern": patterns.summarise_by_month(means),
            }
        )
        report.write(
            {
                "monthly_trend": patterns.compute_monthly_trend(
                    report.tables["monthly_pattern"]
                ),
                "weekend_effect": patterns.compute_weekend_effect(
                    report.tables["weekday_pattern"]
                ),
                "time_of_day_pattern": patterns.summarise_by_time_of_day(
                    report.tables["hourly_pattern"]
                ),
                "aqi_correlations": correlations.rank_aqi_correlations(
                    report.tables["correlations"]
                ),
                "collinear_pairs": correlations.find_collinear_pairs(
                    report.tables["correlations"]
                ),
            }
        )
    _warn_if_empty(report.tables["quality_score"])
    log.info("The profile is in %s.", report.folder.path)
    return headline.build_station_summary(report.tables)


def check_status(
    readings: DataFrame,
    workspace: Workspace,
    interval_hours: float = 1,
    horizon_days: int = quality.HORIZON_DAYS,
) -> DataFrame:
    """Write per-station training readiness and missing value reports, and return the readiness report."""
    with report_run(workspace.reports / "status") as report:
        readiness = quality.with_readiness(
            quality.compute_coverage(readings), interval_hours, horizon_days
        )
        report.write(
            {"readiness": readiness, "missing_values": quality.missing_values(readings)}
        )
    _warn_if_empty(report.tables["readiness"])
    return report.tables["readiness"]
