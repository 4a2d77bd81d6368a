"""Subcommand handlers. Each handler's docstring is used as its CLI help text."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from airshed.models.options import TrainingOptions
from airshed.operators import dashboard
from airshed.operators.cleaning import CleaningRules, clean
from airshed.operators.forecasting import FORECAST_DAYS
from airshed.operators.frames import create_literal_df
from airshed.operators.profiling.quality import HORIZON_DAYS
from airshed.operators.verification import verify_forecasts
from airshed.plans import ingest
from airshed.plans.cleaning import clean_table, refresh_cleaned
from airshed.plans.daily import run_daily_cycle
from airshed.plans.experiments import train_station_models
from airshed.plans.profiling import check_status, profile_table
from airshed.plans.publishing import get_current_forecasts
from airshed.plans.scoring import save_sensor_model_or_fallback
from airshed.plans.serving import forecast_with_registered
from airshed.plans.training import train
from airshed.queries.catalog import all_queries
from airshed.schemas import FEATURE_TABLE_SCHEMA
from airshed.sources.documents import forecast_entries
from airshed.sources.feature_store import as_readings
from airshed.sources.history import audit_batches, parse_histories, read_history_lines
from airshed.sources.inputs import read_input, read_table
from airshed.sources.registry import get_best_entries
from airshed.sources.storage import Folder
from airshed.streaming import feed, readings
from airshed.streaming.runner import StreamConfig, read_file_stream
from airshed.workspace import Workspace

# Maps each stream to the function that starts it and the input table that defines its source schema.
STREAMS = {
    "ingest": (feed.keep_feature_table, "feed_payloads"),
    "collection": (feed.keep_daily_counts, "feed_payloads"),
    "next-aqi": (feed.keep_predictions, "feed_payloads"),
    "readiness": (readings.keep_readiness, "readings"),
    "features": (readings.keep_series_features, "readings"),
    "conditions": (readings.keep_conditions, "readings"),
}


def _open_workspace(spark: SparkSession, args: Namespace) -> Workspace:
    return Workspace(Folder(spark, args.workspace), args.table, args.table_version)


def _load_readings(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.readings:
        return read_input(spark, "readings", args.readings, args.format)
    features_df = _open_workspace(spark, args).store.read(
        args.table, args.table_version
    )
    return as_readings(
        (
            create_literal_df(spark, [], FEATURE_TABLE_SCHEMA)
            if features_df is None
            else features_df
        ),
        args.with_derived,
    )


def _load_payloads(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_input(spark, "feed_payloads", args.source, args.format)


def _build_cleaning_rules(args: Namespace) -> CleaningRules:
    return CleaningRules(exact=not args.approximate, centred=not args.trailing)


def _build_training_options(args: Namespace) -> TrainingOptions:
    return TrainingOptions(
        mode=args.mode,
        horizon=args.horizon or (1 if args.mode == "single" else HORIZON_DAYS),
        interval_hours=args.interval_hours,
        engineer=args.engineer,
        tune=args.tune,
        n_trials=args.trials,
        validate=args.validate,
        register=args.register,
        register_all=args.register_all,
        target_r2=args.target_r2,
        sequence_models=tuple(args.sequence_models),
        rules=_build_cleaning_rules(args),
        noise_seed=args.noise_seed,
    )


def ingest_feed(spark: SparkSession, args: Namespace) -> None:
    """Load landed feed responses into the feature table."""
    ingest.ingest_feed(_load_payloads(spark, args), _open_workspace(spark, args))


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Load one archived feed response per station and interval."""
    ingest.backfill_feed(
        _load_payloads(spark, args),
        _open_workspace(spark, args),
        args.now,
        args.days,
        args.interval_hours,
    )


def load_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load CSV histories in batches and show what loaded."""
    files_df = read_input(spark, "history_files", args.files, args.format)
    if args.csv:
        lines_df = read_history_lines(files_df, args.csv)
    else:
        lines_df = read_input(spark, "history_lines", args.lines, args.format)
    if args.dry_run:
        return audit_batches(
            files_df, parse_histories(files_df, lines_df, args.batch_size)
        )
    stations_df = read_input(spark, "stations", args.stations, args.format)
    return ingest.load_histories(
        files_df, lines_df, stations_df, _open_workspace(spark, args), args.batch_size
    )


def load_readings(spark: SparkSession, args: Namespace) -> None:
    """Load a table of readings into the feature table."""
    ingest.load_readings(
        read_input(spark, "readings", args.source, args.format),
        _open_workspace(spark, args),
    )


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Merge new and corrected rows, and bring the cleaned table up to date if there is one."""
    updates_df = read_input(spark, "reading_updates", args.source, args.format)
    workspace = _open_workspace(spark, args)
    if workspace.cleaned.exists():
        refresh_cleaned(updates_df, workspace, args.now, _build_cleaning_rules(args))
    else:
        ingest.apply_updates(updates_df, workspace)


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Build the feature table from the readings, histories and feed in a folder of input tables."""
    table_names = (
        "readings",
        "history_files",
        "history_lines",
        "stations",
        "feed_payloads",
    )
    ingest.rebuild(
        *(read_table(spark, args.source, name) for name in table_names),
        _open_workspace(spark, args)
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the feature table's upserts into a single snapshot and print the obsolete folders."""
    table = _open_workspace(spark, args).features
    table.compact()
    print(*table.obsolete_folders(), sep="\n")


def clean_readings(spark: SparkSession, args: Namespace) -> None:
    """Write the cleaned table and its reports."""
    clean_table(
        _load_readings(spark, args),
        _open_workspace(spark, args),
        args.now,
        _build_cleaning_rules(args),
    )


def profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the profile reports and show the summary statistics."""
    return profile_table(_load_readings(spark, args), _open_workspace(spark, args))


def status(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show whether each station has enough history to train."""
    return check_status(
        _load_readings(spark, args),
        _open_workspace(spark, args),
        args.interval_hours,
        args.horizon_days,
    )


def train_models(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Train, rank, save, publish and register the forecast models, and show the ranking."""
    result = train(
        _load_readings(spark, args),
        _open_workspace(spark, args),
        args.now,
        _build_training_options(args),
    )
    output_columns = (
        "model_rank",
        "model_name",
        "rmse",
        "mae",
        "r2",
        "grade",
        "meets_target",
    )
    return (
        result.ranking.select(*output_columns).orderBy("model_rank") if result else None
    )


def train_stations(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit and save a separate model for every station, and show their errors."""
    return train_station_models(
        _load_readings(spark, args), _open_workspace(spark, args), args.now
    )


def train_sensor_model(spark: SparkSession, args: Namespace) -> None:
    """Fit and save the model that the next-aqi stream scores with."""
    save_sensor_model_or_fallback(
        _load_readings(spark, args),
        _open_workspace(spark, args).sensor_models,
        args.now,
    )


def forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Forecast with the best registered model, without training."""
    return forecast_with_registered(
        _open_workspace(spark, args).registry, _load_readings(spark, args), args.now
    ).forecasts


def daily(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Load the feed, retrain, publish, and show the published forecast."""
    return run_daily_cycle(
        _load_payloads(spark, args),
        _open_workspace(spark, args),
        args.now,
        _build_training_options(args),
    )


def show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the data behind one page of the dashboard."""
    workspace = _open_workspace(spark, args)
    page_loaders = {
        "conditions": lambda: dashboard.latest_conditions(
            clean(_load_readings(spark, args), args.now)
        ),
        "forecast": lambda: get_current_forecasts(
            workspace.documents.read(), workspace
        ),
        "models": lambda: dashboard.published_comparison(workspace.documents.read()),
        "results": lambda: dashboard.document_status(workspace.documents.read()),
        "registry": lambda: get_best_entries(workspace.registry.entries()),
        "verification": lambda: verify_forecasts(
            forecast_entries(workspace.documents.read(), FORECAST_DAYS),
            _load_readings(spark, args),
            args.now,
        ),
    }
    return page_loaders[args.page]()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from the files that land in a folder."""
    start_stream, table_name = STREAMS[args.stream]
    stream_df = read_file_stream(
        spark, table_name, args.source, args.files_per_batch, args.format
    )
    start_stream(
        stream_df, _open_workspace(spark, args), StreamConfig(args.progress, args.every)
    ).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a folder of input tables."""
    return all_queries()[args.name](spark, args.source)
