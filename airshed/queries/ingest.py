"""Queries that ingest feed payloads, CSV history files and updates into the feature table."""

from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airshed.functions.times import epoch_seconds, month_start
from airshed.functions.values import valid
from airshed.operators.collection import audit_collection, slot_number
from airshed.operators.enrichment import DERIVED_COLUMNS, add_derived_columns
from airshed.operators.frames import (
    aggregate,
    deduplicate_readings,
    nullify_non_finite,
    union_all,
    with_columns,
)
from airshed.operators.imputation import impute_with_medians
from airshed.operators.series import Series
from airshed.plans import ingest
from airshed.queries import SNAPSHOT_TIME
from airshed.schemas import (
    COORDINATES,
    IMPUTED_FLAGS,
    MEASURES,
    READING_KEY,
    STATION_KEY,
    STATION_TIME_KEY,
)
from airshed.session import run_concurrently
from airshed.sources.feed import decode_payloads, rejected_payloads, usable_readings
from airshed.sources.history import audit_batches, history_rows, parse_histories
from airshed.sources.inputs import read_table
from airshed.workspace import Workspace

_IMPUTED = (*MEASURES, *IMPUTED_FLAGS, "total_imputed_features", "data_quality")


def feed_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid feed payloads into typed readings without imputing missing values."""
    readings = usable_readings(
        decode_payloads(read_table(spark, data_dir, "feed_payloads"))
    ).distinct()
    epoch_expr = f"{epoch_seconds('datetime')} AS timestamp_unix"
    return readings.selectExpr(
        "payload_id",
        *STATION_TIME_KEY,
        epoch_expr,
        "station_name",
        *COORDINATES,
        *MEASURES,
    )


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feed payloads and return them with their rejection reasons."""
    rejected_df = rejected_payloads(
        decode_payloads(read_table(spark, data_dir, "feed_payloads"))
    )
    return Workspace.scratch(spark).rejected_payloads.upsert(rejected_df).drop("body")


def feed_collection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed polls per station to identify failing or inactive feeds."""
    decoded_df = decode_payloads(read_table(spark, data_dir, "feed_payloads"))
    return audit_collection(decoded_df, read_table(spark, data_dir, "stations"))


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into an empty feature table and return the imputed measures with imputation flags."""
    workspace = Workspace.scratch(spark)
    ingest.ingest_feed(read_table(spark, data_dir, "feed_payloads"), workspace)
    return workspace.features.read().selectExpr(
        *STATION_TIME_KEY, *_IMPUTED, "aqi_category_numeric"
    )


def feed_backfill(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SNAPSHOT_TIME,
    days: int = 30,
    interval_hours: int = 12,
) -> DataFrame:
    """Backfill an empty feature table from archived payloads and return each sample with its time slot."""
    workspace = Workspace.scratch(spark)
    ingest.backfill_feed(
        read_table(spark, data_dir, "feed_payloads"),
        workspace,
        now,
        days,
        interval_hours,
    )
    slot_expr = (
        f"{slot_number('datetime', now - timedelta(days=days), interval_hours)} AS slot"
    )
    return workspace.features.read().selectExpr(
        *STATION_KEY, slot_expr, "datetime", *MEASURES, "total_imputed_features"
    )


def history_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded history files into typed, timestamped rows for validation before loading."""
    return history_rows(
        read_table(spark, data_dir, "history_files"),
        read_table(spark, data_dir, "history_lines"),
    )


def history_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows would load and which batches would fail for each history file."""
    files_df = read_table(spark, data_dir, "history_files")
    return audit_batches(
        files_df,
        parse_histories(files_df, read_table(spark, data_dir, "history_lines")),
    )


def history_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load history files into an empty feature table and return each row with its source file ID."""
    workspace = Workspace.scratch(spark)
    read_input = partial(read_table, spark, data_dir)
    ingest.load_histories(
        read_input("history_files"),
        read_input("history_lines"),
        read_input("stations"),
        workspace,
    )
    return workspace.features.read().selectExpr(
        *STATION_TIME_KEY,
        "source_id AS file_id",
        "station_name",
        *MEASURES,
        "aqi_category_numeric",
    )


def _with_source_count(workspace: Workspace) -> DataFrame:
    """Return the feature table with the number of loads that wrote each key. Initial-load rows need no shuffle."""
    df = workspace.features.read()
    writes_df = workspace.features.writes()
    join_keys = list(STATION_TIME_KEY)
    upserted_key_writes_df = writes_df.join(
        writes_df.where("origin <> 'stored'"), join_keys, "left_semi"
    )
    upserted_df = df.where("origin <> 'stored'").join(
        aggregate(upserted_key_writes_df, join_keys, {"n_sources": "int(count(*))"}),
        join_keys,
    )
    return with_columns(df.where("origin = 'stored'"), {"n_sources": "1"}).unionByName(
        upserted_df
    )


def feature_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings, upsert pending updates and report whether each key was kept, inserted or replaced."""
    workspace = Workspace.scratch(spark)
    ingest.load_readings(read_table(spark, data_dir, "readings"), workspace)
    ingest.apply_updates(read_table(spark, data_dir, "reading_updates"), workspace)
    outcome_expr = "IF(origin = 'stored', 'kept', IF(n_sources = 1, 'inserted', 'replaced')) AS outcome"
    merged_df = _with_source_count(workspace)
    return merged_df.selectExpr(
        *STATION_TIME_KEY, "station_name", *COORDINATES, *MEASURES, outcome_expr
    )


def feature_table_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store readings and updates as two versions of a table, and summarise versions 1 to 3 by month."""
    workspace_v1 = Workspace.scratch(spark)
    workspace_v2 = replace(workspace_v1, table_version=2)
    read_input = partial(read_table, spark, data_dir)
    run_concurrently(
        spark,
        [
            partial(ingest.load_readings, read_input("readings"), workspace_v1),
            partial(
                ingest.load_readings,
                read_input("reading_updates"),
                workspace_v2,
                "update",
                "update_id",
            ),
        ],
    )
    version_dfs = [
        with_columns(
            df, {"table_version": str(version), "month_start": month_start("datetime")}
        )
        for version in (1, 2, 3)
        if (df := workspace_v1.store.read(workspace_v1.table_name, version)) is not None
    ]
    agg_exprs = {
        "n_rows": "count(*)",
        "first_time": "min(datetime)",
        "last_time": "max(datetime)",
        "mean_aqi": f"avg({valid('aqi')})",
    }
    return aggregate(
        union_all(version_dfs),
        ["table_version", *STATION_KEY, "month_start"],
        agg_exprs,
    )


def rebuild_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the feature table from readings, history files and the feed, and return each row with its source."""
    workspace = Workspace.scratch(spark)
    source_tables = (
        "readings",
        "history_files",
        "history_lines",
        "stations",
        "feed_payloads",
    )
    ingest.rebuild(
        *(read_table(spark, data_dir, name) for name in source_tables), workspace
    )
    return _with_source_count(workspace).selectExpr(
        *STATION_TIME_KEY, *MEASURES, "origin", "n_sources"
    )


def quarantine_csv_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine updates with null keys to CSV and return the rows read back from it."""
    return ingest.quarantine_keyless(
        read_table(spark, data_dir, "reading_updates"), Workspace.scratch(spark)
    )


def impute_station_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with per-station medians or defaults and add imputation flags."""
    imputed_series = impute_with_medians(
        Series.of(read_table(spark, data_dir, "readings")).distinct()
    )
    return imputed_series.rows().selectExpr(*READING_KEY, *_IMPUTED)


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature table's derived columns for each reading."""
    readings = nullify_non_finite(
        deduplicate_readings(read_table(spark, data_dir, "readings"))
    )
    return add_derived_columns(readings).selectExpr(*READING_KEY, *DERIVED_COLUMNS)
