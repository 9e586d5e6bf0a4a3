"""CLI command handlers. Each handler's name is the command name, and its docstring is the help text."""

from __future__ import annotations

from argparse import Namespace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scorebook.cli.choices import DATASETS, REPORTS, STORES, STREAMS
from scorebook.jobs import extracts, loads, revisions, screening
from scorebook.jobs.dashboard import DashboardEdition
from scorebook.jobs.datasets import PROFILES, STATS
from scorebook.jobs.history import backfill_standings
from scorebook.jobs.injuries import store_injury_spells
from scorebook.jobs.rollback import roll_back_last_load
from scorebook.jobs.setup import create_tables
from scorebook.operators.lookup import semi_join
from scorebook.plans.folder import FeedFolder
from scorebook.plans.lines import Scope
from scorebook.plans.possessions import possessions, compute_team_efficiency
from scorebook.queries import available_queries, parameters
from scorebook.schemas import FEEDS
from scorebook.sources.catalog import CatalogTable, merge_into, register_version_views
from scorebook.sources.csv_files import export_csv, read_whole_files
from scorebook.sources.feeds import read_feed, stream_feed
from scorebook.sources.landing import LandingZone
from scorebook.streaming.arrivals import ArrivalLoader
from scorebook.streaming.scoreboard import LiveScores
from scorebook.streaming.scoring import CountryScoring


class CommandError(RuntimeError):
    """Raised when a command rejects its input or a check fails."""


def _setup_tables(spark: SparkSession, options: Namespace) -> dict[str, CatalogTable]:
    """Set up the tables and return them by dataset name. Also re-registers stored tables missing from the catalog."""
    table_names = (options.stats_table, options.metadata_table)
    tables = create_tables(
        spark, options.database, options.location, *table_names, catalog=options.catalog
    )
    return dict(zip(DATASETS, tables, strict=True))


def _get_table(spark: SparkSession, options: Namespace) -> CatalogTable:
    return _setup_tables(spark, options)[options.dataset]


def _read_game_log(spark: SparkSession, options: Namespace) -> DataFrame:
    return (
        revisions.read_lines(spark, options.lines)
        if options.lines
        else read_feed(spark, options.data, "game_log")
    )


def _build_scope(options: Namespace) -> Scope:
    return Scope(options.season, options.season_type, options.date_to)


def _publish(spark: SparkSession, options: Namespace) -> None:
    if options.dashboard:
        DashboardEdition(spark, options.dashboard).refresh(
            *_setup_tables(spark, options).values()
        )


def _output_result(df: DataFrame, options: Namespace) -> None:
    df = df.filter(options.where)
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)
    if options.expect_none and not df.isEmpty():
        raise CommandError("the answer has rows, and none were expected")


def setup(spark: SparkSession, options: Namespace) -> None:
    """Create the database and the two curated tables if they do not exist."""
    for table in _setup_tables(spark, options).values():
        print(f"{table.name} is at version {table.version().number} in {table.path}")


def extract(spark: SparkSession, options: Namespace) -> None:
    """Land a dataset's CSV extract for the games in scope."""
    game_log = _read_game_log(spark, options)
    job_args = (options.raw, _build_scope(options), options.run_date)
    if options.dataset == STATS.name:
        result = extracts.extract_stats(game_log, *job_args)
    else:
        result = extracts.extract_profiles(
            game_log, read_feed(spark, options.data, "profile_responses"), *job_args
        )
    print(result.extract.folder)


def land(spark: SparkSession, options: Namespace) -> None:
    """Land a supplier's CSV files in the raw layer as a single extract."""
    dataset = DATASETS[options.dataset]
    renames = dict(options.rename)
    print(
        extracts.land_folder(
            spark, dataset, options.input, options.raw, options.run_date, renames
        ).folder
    )


def load(spark: SparkSession, options: Namespace) -> None:
    """Load CSV extracts into their curated table, one version per extract."""
    dataset = DATASETS[options.dataset]
    table = _get_table(spark, options)
    if options.raw:
        landing_zone = LandingZone(spark, options.raw, dataset.name)
        results = loads.load_landed(table, dataset, landing_zone, strict=options.strict)
    else:
        results = loads.load_folder(
            spark,
            dataset,
            options.input,
            *table.name_parts,
            options.run_date,
            options.strict,
            dict(options.rename),
        )
    _publish(spark, options)
    if rejected_dates := [
        str(result.run_date)
        for result in results
        if result.outcome == screening.REFUSED
    ]:
        raise CommandError(f"refused the extracts of {', '.join(rejected_dates)}")


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Extract, land and load a dataset. Intended for scheduled runs."""
    game_log = _read_game_log(spark, options)
    job_args = (
        options.raw,
        _get_table(spark, options),
        {options.run_date: _build_scope(options)},
    )
    if options.dataset == STATS.name:
        extracts.refresh_stats(game_log, *job_args)
    else:
        extracts.refresh_profiles(
            game_log, read_feed(spark, options.data, "profile_responses"), *job_args
        )
    _publish(spark, options)


def watch(spark: SparkSession, options: Namespace) -> None:
    """Load a dataset's landed extracts as their object-store notifications arrive."""
    dataset = DATASETS[options.dataset]
    after_batch = partial(_publish, spark, options)
    landing_zone = LandingZone(spark, options.raw, dataset.name)
    loader = ArrivalLoader(
        options.folder,
        dataset,
        landing_zone,
        _get_table(spark, options),
        options.bucket,
        after_batch,
    )
    notifications = stream_feed(
        spark, options.data, "arrival_events", options.files_per_batch
    )
    loader.start(notifications, options.interval).awaitTermination()


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates a live table from its feed."""
    feed, job_factory = STREAMS[options.name]
    if feed == "arrival_events":
        job_factory = partial(job_factory, bucket=options.bucket)
    elif job_factory is CountryScoring:
        job_factory = partial(
            job_factory, profiles=_setup_tables(spark, options)[PROFILES.name].read()
        )
    elif job_factory is LiveScores:
        job_factory = partial(
            job_factory, games=read_feed(spark, options.data, "games")
        )
    source_df = stream_feed(spark, options.data, feed, options.files_per_batch)
    job_factory(spark, options.folder).start(
        source_df, options.interval
    ).awaitTermination()


def store(spark: SparkSession, options: Namespace) -> None:
    """Update a history or upload table from its feed."""
    feed, job = STORES[options.name]
    if options.data:
        job(read_feed(spark, options.data, feed), options.output)
    elif feed == "raw_files":
        job(read_whole_files(spark, options.uploads), options.output)
    else:
        raise CommandError(
            f"{options.name} is made from the feed {feed}, so it needs --data"
        )


def plays(spark: SparkSession, options: Namespace) -> None:
    """Merge play-by-play logs into their table and report possession metrics for those games."""
    input_df = spark.read.schema(FEEDS["plays"]).parquet(options.input)
    merged_df = revisions.load_plays(input_df, options.folder).read()
    _output_result(
        compute_team_efficiency(
            possessions(semi_join(merged_df, input_df.select("game_id")))
        ),
        options,
    )


def injuries(spark: SparkSession, options: Namespace) -> None:
    """Update the injury spells table from the injury reports."""
    feeds = FeedFolder(spark, options.data)
    store_injury_spells(
        feeds.feed("injury_reports"), feeds.feed("games"), feeds.lines, options.output
    )


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill the daily scoring standings for a date range."""
    game_log = _read_game_log(spark, options)
    backfill_standings(
        game_log,
        options.output,
        _build_scope(options),
        options.first_day,
        options.last_day,
    )


def history(spark: SparkSession, options: Namespace) -> None:
    """List a table's loads, newest first."""
    _output_result(
        loads.read_load_log(_get_table(spark, options)).orderBy(
            "version", ascending=False
        ),
        options,
    )


def quarantine(spark: SparkSession, options: Namespace) -> None:
    """List the records quarantined during a table's loads."""
    _output_result(
        screening.quarantine(
            _get_table(spark, options), DATASETS[options.dataset]
        ).read(),
        options,
    )


def rollback(spark: SparkSession, options: Namespace) -> None:
    """Roll back a table's latest load and list the affected players."""
    _output_result(
        roll_back_last_load(_get_table(spark, options), run_date=options.run_date),
        options,
    )
    _publish(spark, options)


def expired(spark: SparkSession, options: Namespace) -> None:
    """List the folders referenced only by a table's expired versions. Nothing is deleted."""
    for folder in _get_table(spark, options).expired_folders(options.keep):
        print(folder)


def dashboard(spark: SparkSession, options: Namespace) -> None:
    """Publish the dashboard datasets."""
    edition = DashboardEdition(spark, options.output)
    edition.refresh(*_setup_tables(spark, options).values(), as_of=options.as_of)
    edition.contents().show(truncate=False)


def export(spark: SparkSession, options: Namespace) -> None:
    """Export a table as CSV files or upsert it into another table with MERGE."""
    table = _get_table(spark, options)
    df = table.read(table.version_as_of(options.as_of))
    if options.output:
        export_csv(df, options.output)
    else:
        merge_into(df, options.merge_into, DATASETS[options.dataset].keys)


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run SQL against the curated tables and their historical snapshots."""
    tables = _setup_tables(spark, options)
    current_views = {table.name_parts[-1]: (table, None) for table in tables.values()}
    register_version_views(
        current_views
        | {view: (tables[dataset], as_of) for view, dataset, as_of in options.snapshot}
    )
    _output_result(spark.sql(options.statement, args=dict(options.param)), options)


def report(spark: SparkSession, options: Namespace) -> None:
    """Run a report on the stored curated tables."""
    stats, profiles = (
        table.read(table.version_as_of(options.as_of))
        for table in _setup_tables(spark, options).values()
    )
    _output_result(REPORTS[options.name](stats, profiles), options)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined report, check, model or trial job against a folder of feeds."""
    query_fn = available_queries()[options.name]
    params = parameters(query_fn)
    for name, raw_value in options.param:
        try:
            param_type = type(params[name])
            params[name] = (
                date.fromisoformat(raw_value)
                if param_type is date
                else param_type(raw_value)
            )
        except (KeyError, ValueError) as error:
            raise CommandError(
                f"{options.name} does not take {name}={raw_value}"
            ) from error
    _output_result(query_fn(spark, options.data, **params), options)
