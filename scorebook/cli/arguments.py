"""The commands' arguments."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import date

from scorebook.cli import choices, commands
from scorebook.jobs.setup import PROFILE_TABLE, STATS_TABLE
from scorebook.plans.notices import DEFAULT_BUCKET
from scorebook.queries import available_queries, parameters
from scorebook.sources.catalog import DEFAULT_CATALOG

_DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}


def _assignment(text: str) -> tuple[str, str]:
    name, sign, value = text.partition("=")
    if not (name and sign):
        raise ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _snapshot(text: str) -> tuple[str, str, int | date]:
    view, state = _assignment(text)
    dataset, _, when = state.partition("@")
    if dataset not in choices.DATASETS:
        raise ArgumentTypeError(
            f"{dataset!r} is not one of {', '.join(choices.DATASETS)}"
        )
    return view, dataset, int(when) if when.isdigit() else date.fromisoformat(when)


_KEY_VALUE_ARG_OPTIONS = {"type": _assignment, "action": "append", "default": []}


def _dataset(parser: ArgumentParser) -> None:
    parser.add_argument("dataset", choices=choices.DATASETS)


def _tables(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("the curated tables")
    group.add_argument("--catalog", default=DEFAULT_CATALOG)
    group.add_argument("--database", default="scorebook")
    group.add_argument(
        "--location",
        help="the database's folder; by default in the session's warehouse",
    )
    group.add_argument("--stats-table", default=STATS_TABLE)
    group.add_argument("--metadata-table", default=PROFILE_TABLE)


def _feeds(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="the folder of the input feeds"
    )


def _raw_layer(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--raw",
        required=True,
        metavar="FOLDER",
        help="the raw layer, where extracts are landed",
    )


def _scope(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("the games to cover; by default all")
    group.add_argument("--season", help="such as 2024-25")
    group.add_argument("--season-type", help="such as 'Regular Season'")
    group.add_argument(
        "--date-to", **_DATE_ARG_OPTIONS, help="the last day whose games count"
    )
    group.add_argument(
        "--lines",
        metavar="FOLDER",
        help="read the table of 'store game-log' in place of the feed",
    )


def _run_date(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-date",
        **_DATE_ARG_OPTIONS,
        default=date.today(),
        help="the extract's day; by default today",
    )


def _renames(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rename",
        **_KEY_VALUE_ARG_OPTIONS,
        metavar="HEADER=COLUMN",
        help="bind a supplier's name in --input",
    )


def _then_publish(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--dashboard",
        metavar="FOLDER",
        help="refresh the dashboard there when the table changes",
    )


def _streaming(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--folder",
        required=True,
        help="where the stream keeps its checkpoint and its own tables",
    )
    parser.add_argument(
        "--interval",
        help="such as '1 minute'; by default, stop once the waiting input is done",
    )
    parser.add_argument("--files-per-batch", type=int, metavar="COUNT")
    parser.add_argument(
        "--bucket", default=DEFAULT_BUCKET, help="the bucket whose notices count"
    )


def _output(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, metavar="FOLDER")


def _answer(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write all rows as Parquet into this new folder",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="without --output, how many to print",
    )
    parser.add_argument(
        "--where",
        default="true",
        metavar="SQL",
        help="keep only the rows that meet this condition",
    )
    parser.add_argument(
        "--expect-none",
        action="store_true",
        help="fail if there is any row, to raise an alert",
    )


def _as_of(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--as-of",
        **_DATE_ARG_OPTIONS,
        default=date.max,
        help="use the tables as they stood on this day",
    )


def build_parser() -> ArgumentParser:
    """The parser of all commands. Its result's ``run`` is the function that carries the chosen one out."""
    parser = ArgumentParser("scorebook", description="Basketball statistics on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        run: Callable, *shared: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for add_arguments in shared:
            add_arguments(subparser)
        return subparser

    command(commands.setup, _tables)
    command(commands.extract, _dataset, _feeds, _raw_layer, _scope, _run_date)
    land = command(commands.land, _dataset, _raw_layer, _run_date, _renames)
    land.add_argument(
        "--input",
        required=True,
        metavar="FOLDER",
        help="the CSV files, nested ones too",
    )

    load = command(commands.load, _dataset, _tables, _run_date, _renames, _then_publish)
    source = load.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--input",
        metavar="FOLDER",
        help="load the CSV files under this folder as one extract",
    )
    source.add_argument(
        "--raw", metavar="FOLDER", help="load every waiting extract of this raw layer"
    )
    load.add_argument(
        "--strict",
        action="store_true",
        help="refuse an extract with a missing or repeated player id",
    )

    command(
        commands.refresh,
        _dataset,
        _feeds,
        _raw_layer,
        _tables,
        _scope,
        _run_date,
        _then_publish,
    )
    command(
        commands.watch, _dataset, _feeds, _raw_layer, _tables, _streaming, _then_publish
    )
    command(commands.stream, _feeds, _tables, _streaming).add_argument(
        "name", choices=choices.STREAMS
    )

    store = command(commands.store, _output)
    store.add_argument("name", choices=choices.STORES)
    source = store.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--data", metavar="FOLDER", help="the folder of the input feeds"
    )
    source.add_argument(
        "--uploads",
        metavar="FOLDER",
        help="for the upload tables: a folder with raw_metadata/ in it",
    )

    plays = command(commands.plays, _answer)
    plays.add_argument(
        "--input",
        required=True,
        metavar="FOLDER",
        help="the delivered logs, as Parquet",
    )
    plays.add_argument(
        "--folder", required=True, help="the folder of the play-by-play table"
    )

    command(commands.injuries, _feeds, _output)

    backfill = command(commands.backfill, _feeds, _output, _scope)
    backfill.add_argument("--first-day", **_DATE_ARG_OPTIONS, required=True)
    backfill.add_argument("--last-day", **_DATE_ARG_OPTIONS, required=True)

    command(commands.history, _dataset, _tables, _answer)
    command(commands.quarantine, _dataset, _tables, _answer)
    rollback = command(commands.rollback, _dataset, _tables, _answer, _then_publish)
    rollback.add_argument(
        "--run-date",
        **_DATE_ARG_OPTIONS,
        help="the extract to withdraw, if a late one was loaded last",
    )
    expired = command(commands.expired, _dataset, _tables)
    expired.add_argument(
        "--keep",
        type=int,
        required=True,
        metavar="VERSIONS",
        help="how many must stay readable",
    )

    command(commands.report, _tables, _as_of, _answer).add_argument(
        "name", choices=choices.REPORTS
    )
    command(commands.dashboard, _tables, _output, _as_of)
    target = command(
        commands.export, _dataset, _tables, _as_of
    ).add_mutually_exclusive_group(required=True)
    target.add_argument(
        "--output",
        metavar="FOLDER",
        help="write CSV files, superseding the folder's last export",
    )
    target.add_argument(
        "--merge-into",
        metavar="TABLE",
        help="upsert into a table whose format supports MERGE",
    )

    sql = command(commands.sql, _tables, _answer)
    sql.add_argument("statement")
    sql.add_argument(
        "--param",
        **_KEY_VALUE_ARG_OPTIONS,
        metavar="NAME=VALUE",
        help="the text to put in place of :NAME",
    )
    sql.add_argument(
        "--snapshot",
        **_KEY_VALUE_ARG_OPTIONS | {"type": _snapshot},
        metavar="VIEW=DATASET@WHEN",
        help="offer a table as it stood at a version number or on a day",
    )

    queries = available_queries()
    query = command(commands.query, _feeds, _answer)
    query.add_argument("name", choices=queries, metavar="NAME")
    query.add_argument(
        "--param",
        **_KEY_VALUE_ARG_OPTIONS,
        metavar="NAME=VALUE",
        help="replace one of the query's defaults",
    )
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "queries:\n" + "\n".join(map(_describe, queries.values()))
    return parser


def _describe(query: Callable) -> str:
    defaults = "".join(
        f" [{name}={value}]" for name, value in parameters(query).items()
    )
    return f"  {query.__name__:26} {query.__doc__}{defaults}"
