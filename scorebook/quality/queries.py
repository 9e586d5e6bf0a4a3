"""Entry points that run each data quality check against a feed folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from scorebook.plans.folder import FeedFolder
from scorebook.plans.lines import Scope
from scorebook.plans.notices import route_notifications
from scorebook.quality import timeliness, values
from scorebook.season import APRIL_REPORT, MARCH_REPORT, REGULAR_SEASON, SEASON
from scorebook.sources.scratch import new_folder


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that safe casting turns into null, per stats extract and numeric column."""
    return values.cast_failures(FeedFolder(spark, data_dir).feed("raw_stats"))


def stats_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid stats records and read them back as one row per box-score rule violation."""
    raw_stats = FeedFolder(spark, data_dir).feed("raw_stats")
    quarantined_df = values.quarantine_rule_breakers(
        raw_stats, new_folder(spark, "rule_breakers")
    ).read()
    return quarantined_df.select(
        "row_id", explode("broken_rules").alias("rule_name"), "run_date", "player_id"
    )


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams and games whose box-score totals do not match the official score."""
    feeds = FeedFolder(spark, data_dir)
    return values.reconcile_scores(feeds.lines, feeds.feed("games"))


def duplicate_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players stored under more than one player id."""
    return values.duplicate_players(FeedFolder(spark, data_dir).profiles)


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each curated table's rows by ingestion date and flag the stale dates."""
    feeds = FeedFolder(spark, data_dir)
    return timeliness.table_freshness(feeds.stats, feeds.profiles)


def totals_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded stats rows with fewer games played than an earlier load of the same season."""
    return timeliness.totals_regressions(FeedFolder(spark, data_dir).stats_by_load)


def missed_uploads(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 4, 1),
    last_day: date = APRIL_REPORT,
) -> DataFrame:
    """Return scheduled uploads that did not arrive, by default from 1 April 2024 to the April report date."""
    notifications = route_notifications(
        FeedFolder(spark, data_dir).feed("arrival_events")
    )
    return timeliness.missed_uploads(notifications, first_day, last_day)


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of days from game to publication for each season's lines and corrections."""
    return timeliness.feed_lateness(FeedFolder(spark, data_dir).feed("game_log"))


def restated_totals(
    spark: SparkSession,
    data_dir: str,
    season: str = SEASON,
    reported_on: date = MARCH_REPORT,
) -> DataFrame:
    """Return reported and current totals for players whose games or points were restated after a report."""
    game_log = FeedFolder(spark, data_dir).feed("game_log")
    return timeliness.restated_totals(
        game_log, Scope(season, REGULAR_SEASON, reported_on), reported_on
    )
