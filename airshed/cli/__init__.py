"""Command-line interface with one subcommand per job."""

import logging
from collections.abc import Sequence

from airshed.cli.arguments import build_parser
from airshed.session import build_session
from airshed.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and clean up its scratch tables on exit."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airshed").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        result_df = args.command(spark, args)
        if result_df is not None and args.output:
            result_df.write.parquet(args.output)
        elif result_df is not None:
            result_df.show(truncate=40)
