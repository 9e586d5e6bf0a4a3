"""Applies one text operator to a corpus folder and writes its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from scorebook.llm import queries
from scorebook.session import build_session
from scorebook.sources.markers import Folder


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per operator. Omitted options use the job function's defaults."""
    parser = argparse.ArgumentParser("python -m scorebook.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable[..., DataFrame]
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "data_dir",
            metavar="corpus",
            help="the folder of the tables, such as documents.parquet",
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
        return subparser

    add_command("languages", queries.document_languages)
    add_command("toxicity", queries.toxicity_scores)
    add_command("fingerprints", queries.document_fingerprints)
    add_command("leaks", queries.benchmark_leaks)

    lines_parser = add_command("lines", queries.deduplicated_lines)
    lines_parser.add_argument(
        "--min-run", type=int, help="delete repeated runs of so many lines"
    )
    lines_parser.add_argument(
        "--min-words", type=int, help="and shorter runs that hold so many words"
    )

    near_duplicates_parser = add_command(
        "near-duplicates", queries.near_duplicate_groups
    )
    near_duplicates_parser.add_argument(
        "--threshold", type=float, help="the least similarity that links two documents"
    )

    secrets_parser = add_command("secrets", queries.secret_findings)
    secrets_parser.add_argument(
        "--ledger", help="a folder that remembers the scans from one run to the next"
    )

    likelihood_parser = add_command("likelihood", queries.text_likelihoods)
    likelihood_parser.add_argument("--vocabulary", help="a SentencePiece file")

    rates_parser = add_command("rates", queries.mixing_rates)
    rates_parser.add_argument(
        "--domain", help="the column of the documents from which domains are learned"
    )
    rates_parser.add_argument(
        "--flattening",
        type=float,
        help="1 keeps the present shares and 0 evens them out",
    )

    archive_parser = add_command("archive", queries.archived_pages)
    archive_parser.add_argument(
        "--archives", required=True, help="a new folder for the WARC files"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. Existing folders are never overwritten."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    spark = SparkSession.getActiveSession() or build_session(job.__name__)
    if Folder(spark, output_path).has("."):
        parser.error(f"{output_path} already exists")
    job(spark, **options).write.parquet(output_path)


if __name__ == "__main__":
    main()
