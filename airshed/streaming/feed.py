"""Streaming jobs for the raw feed: ingestion, health monitoring and scoring."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airshed.functions.times import month_start
from airshed.functions.values import is_in
from airshed.operators.collection import count_outcomes, get_poll_outcomes
from airshed.operators.frames import with_columns
from airshed.operators.imputation import impute_with_stand_ins
from airshed.plans.ingest import ingest_feed
from airshed.plans.scoring import score_with_saved_model
from airshed.schemas import STATION_KEY
from airshed.sources.feed import ENVELOPE, decode_payloads, usable_readings
from airshed.sources.keyed_table import KeyedTable
from airshed.streaming.runner import StreamConfig
from airshed.workspace import Workspace

_STATION_DAY_KEY = [*STATION_KEY, "poll_date"]


def daily_counts_table(workspace: Workspace) -> KeyedTable:
    """Return the table of successful and failed poll counts per station and day."""
    schema = "station_id STRING, poll_date DATE, collected BIGINT, failed BIGINT, last_collected_at TIMESTAMP_NTZ"
    return KeyedTable(
        workspace.live / "daily_collection", _STATION_DAY_KEY
    ).create_if_absent(schema)


def predictions_table(workspace: Workspace) -> KeyedTable:
    """Return the table of next-AQI predictions, one per valid payload."""
    schema = "payload_id BIGINT, station_id STRING, datetime TIMESTAMP_NTZ, aqi DOUBLE, prediction DOUBLE"
    return KeyedTable(workspace.live / "next_aqi", ["payload_id"]).create_if_absent(
        schema
    )


def keep_feature_table(
    payloads: DataFrame, workspace: Workspace, progress: StreamConfig
) -> StreamingQuery:
    """Start a query that runs feed ingestion on each micro-batch."""
    return progress.start(payloads, lambda batch_df: ingest_feed(batch_df, workspace))


def keep_daily_counts(
    payloads: DataFrame, workspace: Workspace, progress: StreamConfig
) -> StreamingQuery:
    """Start a query that maintains :func:`daily_counts_table`.

    Duplicate payloads can arrive arbitrarily late. Tracking every ID in the state store would cause unbounded
    state growth, so poll outcomes are upserted into a table and counts are recomputed for the affected days.
    """
    polls_table = KeyedTable(
        workspace.live / "polls", ["payload_id"], partition_by=["poll_month"]
    )
    date_exprs = {
        "poll_date": "date(collected_at)",
        "poll_month": month_start("collected_at"),
    }

    def update_daily_counts(batch_df: DataFrame) -> None:
        upserted_df = polls_table.upsert(
            with_columns(get_poll_outcomes(batch_df).drop("copies"), date_exprs)
        )
        affected_months = [
            str(row.poll_month)
            for row in upserted_df.select("poll_month").distinct().collect()
        ]
        affected_keys_df = upserted_df.select(*_STATION_DAY_KEY).distinct()
        counts_df = count_outcomes(
            polls_table.read(is_in("poll_month", affected_months)), _STATION_DAY_KEY
        )
        daily_counts_table(workspace).upsert(
            counts_df.join(affected_keys_df, _STATION_DAY_KEY, "left_semi")
        )

    return progress.start(
        decode_payloads(payloads).select(*ENVELOPE, "reason"), update_daily_counts
    )


def keep_predictions(
    payloads: DataFrame, workspace: Workspace, progress: StreamConfig
) -> StreamingQuery:
    """Start a query that scores valid payloads with the saved sensor model and upserts into :func:`predictions_table`."""
    readings_df = with_columns(
        usable_readings(decode_payloads(payloads)), {"reported_aqi": "aqi"}
    )
    scored_df = score_with_saved_model(
        impute_with_stand_ins(readings_df), workspace.sensor_models
    ).selectExpr(
        "payload_id",
        *STATION_KEY,
        "datetime",
        "reported_aqi AS aqi",
        "greatest(predicted, 0) AS prediction"
    )
    return progress.start(
        scored_df,
        lambda batch_df: predictions_table(workspace).upsert(batch_df.distinct()),
    )
