"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from dailylake.cli.arguments import application_name, parse
from dailylake.session import start_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 1 if any logical date failed, else 0."""
    args = parse(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    if spark is not None:
        return args.run(spark, args) or 0
    with start_session(application_name(args)) as session:
        return args.run(session, args) or 0
