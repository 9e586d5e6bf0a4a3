"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from scorebook.cli.arguments import build_parser
from scorebook.cli.commands import CommandError
from scorebook.operators.conform import MissingColumnsError
from scorebook.session import build_session
from scorebook.sources.markers import ConcurrentWriteError
from scorebook.sources.tables import LoadOrderError

logger = logging.getLogger("scorebook")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code: 0 for success, 1 for rejected input or a failed check."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"scorebook {options.command}"
    )
    try:
        options.run(spark, options)
    except (
        CommandError,
        ConcurrentWriteError,
        LoadOrderError,
        MissingColumnsError,
    ) as error:
        logger.error("%s", error)
        return 1
    return 0
