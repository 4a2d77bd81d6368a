"""Streaming jobs for readings: training readiness, time series features and current conditions."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airshed.functions.values import all_of, finite_or_null, is_finite
from airshed.operators.cleaning import clean
from airshed.operators.dashboard import SHOWN_MEASURES, latest_conditions
from airshed.operators.features import LAGS, lag_windows
from airshed.operators.frames import (
    NEWEST_FIRST,
    aggregate,
    top_n_per_key,
    with_columns,
)
from airshed.operators.profiling.quality import compute_coverage, with_readiness
from airshed.operators.rolling import STATISTICS
from airshed.operators.series import Series, join_stations, rolling
from airshed.schemas import COORDINATES, READING_KEY, STATION_KEY, build_columns_ddl
from airshed.sources.keyed_table import KeyedTable
from airshed.sources.scratch import stage
from airshed.streaming.partitions import (
    BUCKET_PARTITIONING,
    BUCKET_MONTH_PARTITIONING,
    PARTITION_COLUMNS,
    Footprint,
    upsert_partitioned,
)
from airshed.streaming.runner import StreamConfig
from airshed.workspace import Workspace

_AQI_LAGS = lag_windows({"aqi": LAGS["aqi"]})
_AQI_ROLLING = {
    f"aqi_rolling_{name}_24": rolling(f"{name}(aqi)", 24) for name in STATISTICS
}
_AQI_WINDOWS = {**_AQI_LAGS, **_AQI_ROLLING}
# A reading falls within the window frames of at most this many later rows.
_MAX_LOOKBACK_ROWS = max(window.before for window in _AQI_WINDOWS.values())
_STATION_MONTH_KEY = (*STATION_KEY, "month_no")
# Current conditions only need these columns to be populated, so one flag that is null if any is missing can replace them.
_METADATA_COLUMNS = ("station_name", *COORDINATES, "dew_point")
_HAS_METADATA_EXPR = f"IF(station_name IS NOT NULL AND {all_of(map(is_finite, _METADATA_COLUMNS[1:]))}, true, NULL)"


def readiness_table(workspace: Workspace) -> KeyedTable:
    """Return the table of row counts and training readiness per station."""
    schema = (
        "station_id STRING, n_rows BIGINT, valid_rows BIGINT, mean_aqi DOUBLE, last_time TIMESTAMP_NTZ, "
        "usable_rows BIGINT, status STRING"
    )
    return KeyedTable(workspace.live / "readiness", STATION_KEY).create_if_absent(
        schema
    )


def series_features_table(workspace: Workspace) -> KeyedTable:
    """Return the table of each reading's AQI with its lags, first difference and rolling statistics."""
    feature_columns = ["aqi", *_AQI_LAGS, "aqi_diff_1", *_AQI_ROLLING]
    schema = f"reading_id BIGINT, station_id STRING, datetime TIMESTAMP_NTZ, {build_columns_ddl(feature_columns, 'DOUBLE')}"
    table = KeyedTable(
        workspace.live / "series_features", ["reading_id"], BUCKET_MONTH_PARTITIONING
    )
    return table.create_if_absent(
        f"{schema}, {build_columns_ddl(BUCKET_MONTH_PARTITIONING, 'INT')}"
    )


def _monthly_lookback_table(workspace: Workspace) -> KeyedTable:
    """Return the table of the latest rows per station and month, which covers the window lookback of later months."""
    schema = "reading_id BIGINT, station_id STRING, datetime TIMESTAMP_NTZ, aqi DOUBLE"
    table = KeyedTable(
        workspace.live / "month_ends", _STATION_MONTH_KEY, BUCKET_PARTITIONING
    )
    return table.create_if_absent(
        f"{schema}, {build_columns_ddl(BUCKET_MONTH_PARTITIONING, 'INT')}"
    )


def conditions_table(workspace: Workspace) -> KeyedTable:
    """Return the table of current conditions per station."""
    schema = (
        "station_id STRING, reading_id BIGINT, datetime TIMESTAMP_NTZ, "
        f"{build_columns_ddl(SHOWN_MEASURES, 'DOUBLE')}, category STRING, color STRING"
    )
    return KeyedTable(workspace.live / "conditions", STATION_KEY).create_if_absent(
        schema
    )


def keep_readiness(
    readings: DataFrame, workspace: Workspace, progress: StreamConfig
) -> StreamingQuery:
    """Start a streaming aggregation that maintains :func:`readiness_table`, with one state row per station."""
    table = readiness_table(workspace)
    readiness_df = with_readiness(compute_coverage(readings)).select(
        *table.schema.names
    )
    return progress.start(readiness_df, table.upsert, output_mode="update")


def _recompute_affected_features(
    incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Compute features for incoming readings and for existing readings whose windows now include one of them."""
    start_times_df = aggregate(incoming_df, STATION_KEY, {"since": "min(datetime)"})
    history_df = join_stations(
        existing_df.selectExpr(*READING_KEY, "aqi", "false AS is_new"), start_times_df
    )
    lookback_df = top_n_per_key(
        history_df.where("datetime < since"),
        STATION_KEY,
        NEWEST_FIRST,
        _MAX_LOOKBACK_ROWS,
    )
    affected_df = (
        history_df.where("datetime >= since")
        .unionByName(lookback_df.drop("place"))
        .drop("since")
    )
    merged_series = Series.of(
        stage(affected_df.unionByName(incoming_df.selectExpr("*", "true AS is_new")))
    )
    return (
        merged_series.transform(
            lambda df: aggregate(df, [*READING_KEY, "aqi"], {"is_new": "max(is_new)"})
        )
        .with_windows(
            {
                **_AQI_WINDOWS,
                "is_revised": rolling("max(is_new)", _MAX_LOOKBACK_ROWS + 1),
            }
        )
        .where("is_revised")
        .with_columns({"aqi_diff_1": "aqi - aqi_lag_1"})
        .drop("is_new", "is_revised")
        .rows()
    )


def _get_latest_readings_per_month(readings: DataFrame) -> DataFrame:
    """Return the latest distinct readings per station and month. Spark also applies the rank limit before the shuffle."""
    rank_expr = f"dense_rank() OVER (PARTITION BY {', '.join(_STATION_MONTH_KEY)} ORDER BY {NEWEST_FIRST})"
    with_month_df = with_columns(readings, {"month_no": PARTITION_COLUMNS["month_no"]})
    return (
        with_columns(with_month_df, {"place": rank_expr})
        .where(f"place <= {_MAX_LOOKBACK_ROWS}")
        .drop("place")
        .distinct()
    )


def keep_series_features(
    readings: DataFrame, workspace: Workspace, progress: StreamConfig
) -> StreamingQuery:
    """Start a query that keeps :func:`series_features_table` consistent with a full recompute, even with late data.

    Each micro-batch reads its stations' history from its earliest month onward, and only lookback rows for prior months.
    """
    features_table = series_features_table(workspace)
    lookback_table = _monthly_lookback_table(workspace)
    columns = (*READING_KEY, "aqi")

    def update_features(batch_df: DataFrame) -> None:
        filters = Footprint.of(batch_df)
        lookback_df = lookback_table.read(filters.stations)
        prior_months_df = lookback_df.where(f"NOT ({filters.months})").select(*columns)
        upsert_partitioned(
            features_table,
            _recompute_affected_features(
                batch_df,
                features_table.read(filters.months)
                .select(*columns)
                .union(prior_months_df),
            ),
        )
        upsert_partitioned(
            lookback_table,
            _get_latest_readings_per_month(
                lookback_df.where(filters.months).select(*columns).union(batch_df)
            ),
        )

    return progress.start(
        readings.selectExpr(*READING_KEY, f"{finite_or_null('aqi')} AS aqi"),
        update_features,
    )


def keep_conditions(
    readings: DataFrame,
    workspace: Workspace,
    progress: StreamConfig,
    clock: Callable[[], datetime] = datetime.now,
) -> StreamingQuery:
    """Start a query that maintains :func:`conditions_table`.

    Cleaning uses quantiles over the full history, so a new reading can change which older ones are filtered out.
    Each micro-batch therefore re-cleans the stored history of its stations and deletes the conditions of any
    station with no complete rows left. Readings are immutable, so the history stores each from its first batch
    only. Duplicates within that batch are handled by cleaning.
    """
    history_table = KeyedTable(
        workspace.live / "reading_history",
        ["reading_id"],
        BUCKET_PARTITIONING,
        write_once=True,
    )

    def update_conditions(batch_df: DataFrame) -> None:
        affected_stations_df = stage(batch_df.select(*STATION_KEY).distinct())
        station_filter = Footprint.of(batch_df).stations
        upsert_partitioned(
            history_table, history_table.unseen(batch_df, station_filter)
        )
        projected_df = with_columns(
            history_table.read(station_filter), {"is_described": _HAS_METADATA_EXPR}
        ).drop(*BUCKET_PARTITIONING, *_METADATA_COLUMNS)
        history_df = join_stations(projected_df, affected_stations_df)
        conditions_table(workspace).replace(
            affected_stations_df, latest_conditions(clean(history_df, clock()))
        )

    return progress.start(readings, update_conditions)
