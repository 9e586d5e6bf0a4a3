"""Extraction jobs that land raw CSV extracts, and scheduled refreshes that also load them."""

from __future__ import annotations

import datetime
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from scorebook.jobs.datasets import PROFILES, STATS, Dataset
from scorebook.jobs.loads import load_landed
from scorebook.jobs.screening import LoadResult
from scorebook.operators.concurrency import run_concurrently
from scorebook.plans.lines import ALL_GAMES, Scope, lines_in_scope, players_in_scope
from scorebook.plans.profiles import (
    failed_lookups,
    extract_found_profiles,
    look_up_profiles,
)
from scorebook.plans.totals import player_totals, rank_measures
from scorebook.schemas import PROFILE_COLUMNS, STATS_COLUMNS
from scorebook.sources.csv_files import SOURCE, read_csv
from scorebook.sources.feeds import read_feed
from scorebook.sources.landing import Extract, LandingZone
from scorebook.sources.scratch import materialize
from scorebook.sources.tables import VersionedTable


class ExtractionResult(NamedTuple):
    """A landed extract and the typed DataFrame it was written from."""

    extract: Extract
    rows: DataFrame


def extract_stats(
    game_log: DataFrame,
    output_folder: str,
    scope: Scope = ALL_GAMES,
    run_date: datetime.date | None = None,
) -> ExtractionResult:
    """Land the totals and ranks of every player in scope as the 64-column stats extract for ``run_date``."""
    ranked_df = materialize(
        rank_measures(player_totals(lines_in_scope(game_log, scope))).selectExpr(
            *STATS_COLUMNS
        )
    )
    zone = LandingZone(game_log.sparkSession, output_folder, STATS.name)
    return ExtractionResult(
        zone.publish(ranked_df, run_date or datetime.date.today()), ranked_df
    )


def extract_profiles(
    game_log: DataFrame,
    responses: DataFrame,
    output_folder: str,
    scope: Scope = ALL_GAMES,
    run_date: datetime.date | None = None,
) -> ExtractionResult:
    """Land the profiles of the players in scope as the 12-column profile extract for ``run_date``.

    A failed lookup does not fail the run; it is recorded in :func:`lookup_failures`. The returned rows
    also include each record's ``requested_id``.
    """
    spark = game_log.sparkSession
    run_date = run_date or datetime.date.today()
    lookups_df = materialize(
        look_up_profiles(players_in_scope(game_log, scope), responses)
    )
    lookup_failures(spark, output_folder, run_date).overwrite(
        failed_lookups(lookups_df)
    )

    # Two requests can return the same player. The load deduplicates by keeping the last record, so order matters.
    found_df = extract_found_profiles(lookups_df)
    records_df = found_df.orderBy("requested_id").select(*PROFILE_COLUMNS)
    return ExtractionResult(
        LandingZone(spark, output_folder, PROFILES.name).publish(records_df, run_date),
        found_df,
    )


def lookup_failures(
    spark: SparkSession, output_folder: str, run_date: datetime.date
) -> VersionedTable:
    """Return the table of failed profile lookups and their failure reasons for ``run_date``."""
    return VersionedTable(spark, f"{output_folder}/lookup_failures/{run_date}")


def land_folder(
    spark: SparkSession,
    dataset: Dataset,
    input_folder: str,
    output_folder: str,
    run_date: datetime.date,
    renames: Mapping[str, str] | None = None,
) -> Extract:
    """Land a supplier's CSV files as the extract for ``run_date``, in source order and with a single header."""
    records_df = (
        read_csv(spark, input_folder, dataset.columns, renames=renames)
        .orderBy(SOURCE)
        .drop(SOURCE)
    )
    return LandingZone(spark, output_folder, dataset.name).publish(records_df, run_date)


def land_archive(
    spark: SparkSession, data_dir: str, dataset: str, output_folder: str
) -> LandingZone:
    """Rebuild the raw layer by landing every extract in a dataset's archive unchanged."""
    zone = LandingZone(spark, output_folder, dataset)
    zone.publish_all(read_feed(spark, data_dir, f"raw_{dataset}"))
    return zone


def refresh_stats(
    game_log: DataFrame,
    raw_folder: str,
    table: VersionedTable,
    scopes_by_date: Mapping[datetime.date, Scope],
) -> list[LoadResult]:
    """Run the daily stats refresh: extract, land and load. Safe to rerun after a failure at any point.

    ``scopes_by_date`` maps each run date, usually just one, to its scope. Missed runs are backfilled
    together, and each still creates its own table version.
    """
    tasks = [
        partial(extract_stats, game_log, raw_folder, scope, run_date)
        for run_date, scope in scopes_by_date.items()
    ]
    extracts = [result.extract for result in run_concurrently(table.spark, tasks)]
    return load_landed(
        table, STATS, LandingZone(table.spark, raw_folder, STATS.name), extracts
    )


def refresh_profiles(
    game_log: DataFrame,
    responses: DataFrame,
    raw_folder: str,
    table: VersionedTable,
    scopes_by_date: Mapping[datetime.date, Scope],
) -> list[LoadResult]:
    """Run the weekly profile refresh, like :func:`refresh_stats`, using responses fetched through each run date."""

    def run_extraction(run_date: datetime.date) -> Extract:
        fetched_df = responses.filter(
            f"fetched_at < TIMESTAMP_NTZ '{run_date + datetime.timedelta(days=1)}'"
        )
        return extract_profiles(
            game_log, fetched_df, raw_folder, scopes_by_date[run_date], run_date
        ).extract

    extracts = run_concurrently(
        table.spark, [partial(run_extraction, run_date) for run_date in scopes_by_date]
    )
    return load_landed(
        table, PROFILES, LandingZone(table.spark, raw_folder, PROFILES.name), extracts
    )
