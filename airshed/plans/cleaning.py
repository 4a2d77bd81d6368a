"""Jobs that build the cleaned table and refresh it incrementally."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from airshed.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean,
    flag_invalid_readings,
    smooth_valid_readings,
)
from airshed.operators.cleaning_reports import (
    audit_cleaning,
    describe_cleaned,
    find_low_variance,
)
from airshed.operators.frames import numeric_columns
from airshed.operators.series import join_stations
from airshed.plans.ingest import apply_updates
from airshed.schemas import COORDINATES, STATION_KEY
from airshed.sources.feature_store import as_readings
from airshed.sources.reports import report_run
from airshed.workspace import Workspace

log = logging.getLogger(__name__)


def clean_table(
    readings: DataFrame,
    workspace: Workspace,
    now: datetime,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean all stations' readings, overwrite the workspace's cleaned table, and return that table.

    Also report the rows removed by each step, summary statistics, and low-variance columns, which are not dropped.
    """
    with flag_invalid_readings(readings, now, rules).cached() as flagged, report_run(
        workspace.reports / "cleaning"
    ) as report:
        cleaned = workspace.cleaned.replace_all(
            smooth_valid_readings(flagged, rules).rows()
        )
        columns_to_check = numeric_columns(
            readings.drop("reading_id", "timestamp_unix", *COORDINATES)
        )
        report.write(
            {
                "audit": audit_cleaning(flagged.rows()),
                "summary": describe_cleaned(cleaned),
                "low_variance": find_low_variance(cleaned, columns_to_check),
            }
        )
    log.info("The cleaning reports are in %s.", report.folder.path)
    return cleaned


def refresh_cleaned(
    updates: DataFrame,
    workspace: Workspace,
    now: datetime,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert ``updates`` into the feature table, re-clean the affected stations, and return their keys.

    One new row shifts a station's quartiles, so all its cleaned rows are replaced; other stations' files
    are not rewritten.
    """
    changed_stations = apply_updates(updates, workspace).select(*STATION_KEY).distinct()
    histories = join_stations(as_readings(workspace.features.read()), changed_stations)
    workspace.cleaned.replace(changed_stations, clean(histories, now, rules).rows())
    return changed_stations
