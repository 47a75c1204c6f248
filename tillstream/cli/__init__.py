"""Command-line interface with one subcommand per job."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillstream.cli import analyses, batch_jobs, stream_jobs
from tillstream.plans.scratch import scratch_scope

COMMANDS = {**batch_jobs.COMMANDS, **stream_jobs.COMMANDS, **analyses.COMMANDS}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tillstream", description="Jobs on card transactions."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        command.add_to(subparsers, name)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand in a session configured by `spark-submit` or Spark's defaults."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    spark = SparkSession.builder.appName(f"tillstream {name}").getOrCreate()
    with scratch_scope(spark):
        COMMANDS[name].run(spark, **options)
