"""Argument parser definitions for the CLI subcommands."""

from argparse import ArgumentParser, BooleanOptionalAction, RawDescriptionHelpFormatter
from datetime import datetime

from airshed.cli import commands
from airshed.models.options import MODES
from airshed.models.sequences import RIDGE, SEQUENCE_MODELS
from airshed.operators.profiling.quality import HORIZON_DAYS
from airshed.operators.ranking import TARGET_R2
from airshed.plans.ingest import BACKFILL_DAYS, BACKFILL_INTERVAL_HOURS
from airshed.queries.catalog import all_queries
from airshed.sources.feature_store import DEFAULT_TABLE
from airshed.sources.history import BATCH_SIZE


def _add_workspace_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--workspace",
        required=True,
        help="shared folder for tables, reports and models",
    )
    parser.add_argument(
        "--table", default=DEFAULT_TABLE, help="name of the feature table"
    )
    parser.add_argument("--table-version", type=int, default=1)
    parser.add_argument(
        "--format",
        default="parquet",
        choices=("parquet", "orc", "json"),
        help="of input files",
    )
    parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="the present time",
    )


def _add_source_args(parser: ArgumentParser) -> None:
    parser.add_argument("source", help="file or folder to read")


def _add_readings_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--readings", help="a table of readings to use in place of the feature table"
    )


def _add_output_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="new folder for the whole result; otherwise its first rows are shown",
    )


def _add_training_args(parser: ArgumentParser) -> None:
    parser.add_argument("--mode", choices=MODES, default="single")
    parser.add_argument(
        "--horizon",
        type=int,
        help="rows ahead (single, default 1) or days (multi, default 3)",
    )
    parser.add_argument("--interval-hours", type=float, default=1)
    parser.add_argument("--target-r2", type=float, default=TARGET_R2)
    parser.add_argument(
        "--sequence-models", nargs="*", choices=SEQUENCE_MODELS, default=[RIDGE]
    )
    parser.add_argument(
        "--noise-seed", type=int, help="add repeatable noise to the forecast"
    )
    parser.add_argument(
        "--trials",
        type=int,
        help="tuning trials for each model (default: 15 forests, 20 boosted)",
    )
    parser.add_argument(
        "--register-all",
        action="store_true",
        help="register every model, not only the best",
    )
    for stage, default in {
        "engineer": True,
        "tune": False,
        "validate": True,
        "register": True,
    }.items():
        parser.add_argument(f"--{stage}", action=BooleanOptionalAction, default=default)


def _add_backfill_args(parser: ArgumentParser) -> None:
    parser.add_argument("--days", type=int, default=BACKFILL_DAYS)
    parser.add_argument("--interval-hours", type=int, default=BACKFILL_INTERVAL_HOURS)


def _add_history_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--files", required=True, help="table of the uploaded files with their stations"
    )
    parser.add_argument(
        "--stations", required=True, help="table of station names and positions"
    )
    parser.add_argument("--batch-size", type=int, default=BATCH_SIZE)
    parser.add_argument(
        "--dry-run", action="store_true", help="only show what would load"
    )
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--csv", help="folder of the CSV files themselves")
    source_group.add_argument("--lines", help="table of their numbered lines")


def _add_cleaning_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--approximate", action="store_true", help="estimate medians and percentiles"
    )
    parser.add_argument(
        "--trailing", action="store_true", help="smooth without reading the next row"
    )


def _enable_derived_columns(parser: ArgumentParser) -> None:
    parser.set_defaults(with_derived=True)


def _add_derived_feature_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--with-derived",
        action="store_true",
        help="offer the table's derived columns as features",
    )


def _add_readiness_args(parser: ArgumentParser) -> None:
    parser.add_argument("--interval-hours", type=float, default=1)
    parser.add_argument("--horizon-days", type=int, default=HORIZON_DAYS)


def _add_page_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "page",
        choices=(
            "conditions",
            "forecast",
            "models",
            "results",
            "registry",
            "verification",
        ),
    )


def _add_stream_args(parser: ArgumentParser) -> None:
    parser.add_argument("stream", choices=commands.STREAMS)
    parser.add_argument(
        "--progress", required=True, help="shared folder from which a restart resumes"
    )
    parser.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )
    parser.add_argument("--files-per-batch", type=int)


def _add_query_args(parser: ArgumentParser) -> None:
    queries = all_queries()
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    parser.epilog = "\n".join(
        f"{name:27}{query.__doc__.splitlines()[0]}" for name, query in queries.items()
    )
    parser.formatter_class = RawDescriptionHelpFormatter


# Maps each subcommand to its handler, followed by the functions that add its arguments.
SUBCOMMANDS = {
    "ingest-feed": (commands.ingest_feed, _add_source_args, _add_workspace_args),
    "backfill": (
        commands.backfill,
        _add_source_args,
        _add_workspace_args,
        _add_backfill_args,
    ),
    "load-history": (
        commands.load_history,
        _add_workspace_args,
        _add_history_args,
        _add_output_args,
    ),
    "load-readings": (commands.load_readings, _add_source_args, _add_workspace_args),
    "upsert": (
        commands.upsert,
        _add_source_args,
        _add_workspace_args,
        _add_cleaning_args,
    ),
    "rebuild": (commands.rebuild, _add_source_args, _add_workspace_args),
    "compact": (commands.compact, _add_workspace_args),
    "clean": (
        commands.clean_readings,
        _add_workspace_args,
        _add_readings_args,
        _add_cleaning_args,
    ),
    "profile": (
        commands.profile,
        _add_workspace_args,
        _add_readings_args,
        _enable_derived_columns,
        _add_output_args,
    ),
    "status": (
        commands.status,
        _add_workspace_args,
        _add_readings_args,
        _enable_derived_columns,
        _add_readiness_args,
        _add_output_args,
    ),
    "train": (
        commands.train_models,
        _add_workspace_args,
        _add_readings_args,
        _add_cleaning_args,
        _add_training_args,
        _add_derived_feature_args,
        _add_output_args,
    ),
    "train-stations": (
        commands.train_stations,
        _add_workspace_args,
        _add_readings_args,
        _add_output_args,
    ),
    "train-sensor-model": (
        commands.train_sensor_model,
        _add_workspace_args,
        _add_readings_args,
    ),
    "forecast": (
        commands.forecast,
        _add_workspace_args,
        _add_readings_args,
        _enable_derived_columns,
        _add_output_args,
    ),
    "daily": (
        commands.daily,
        _add_source_args,
        _add_workspace_args,
        _add_cleaning_args,
        _add_training_args,
        _add_output_args,
    ),
    "show": (
        commands.show,
        _add_page_args,
        _add_workspace_args,
        _add_readings_args,
        _add_output_args,
    ),
    "stream": (
        commands.stream,
        _add_stream_args,
        _add_source_args,
        _add_workspace_args,
    ),
    "query": (commands.query, _add_query_args, _add_source_args, _add_output_args),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets ``command`` to its handler."""
    parser = ArgumentParser(
        prog="airshed", description="Air-quality analytics on Apache Spark."
    )
    parser.set_defaults(output=None, with_derived=False)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *option_groups) in SUBCOMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for add_options in option_groups:
            add_options(subparser)
    return parser
