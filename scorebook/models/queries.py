"""Entry points that fit each model to a folder of feeds.

A model's report is logged and stored as JSON in a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scorebook.models import availability, games, ratings, seasons, styles, teams
from scorebook.models.fitting import FitResult
from scorebook.plans.folder import FeedFolder
from scorebook.season import MARCH_REPORT, PREVIOUS_SEASON, SEASON
from scorebook.sources.markers import MarkerLog
from scorebook.sources.scratch import new_folder

logger = logging.getLogger(__name__)


def _report_and_get_predictions(model_name: str, result: FitResult) -> DataFrame:
    spark = result.report.sparkSession
    report = [row.asDict() for row in result.report.collect()]
    report_dir = new_folder(spark, f"{model_name}_report")
    MarkerLog(spark, report_dir).add({"model": model_name, "report": report})
    logger.info("%s: %s (stored in %s)", model_name, report, report_dir)
    return result.predictions


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each team per season from its point margins and strength of schedule."""
    return ratings.team_strength(FeedFolder(spark, data_dir).feed("games"))


def opponent_adjusted_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's points per game, adjusted for the defences they faced."""
    feeds = FeedFolder(spark, data_dir)
    return ratings.opponent_adjusted_scoring(feeds.lines, feeds.feed("games"))


def adjusted_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's effect on points scored and conceded, controlling for the other nine on court."""
    return ratings.adjusted_plus_minus(FeedFolder(spark, data_dir).plays)


def similar_players(
    spark: SparkSession, data_dir: str, num_neighbours: int = 5
) -> DataFrame:
    """Find each player's nearest neighbours by per-game stats."""
    return styles.similar_players(FeedFolder(spark, data_dir).stats, num_neighbours)


def player_archetypes(
    spark: SparkSession, data_dir: str, num_clusters: int = 6
) -> DataFrame:
    """Cluster players by per-game stats and return each player's cluster ID as their archetype."""
    return _report_and_get_predictions(
        "archetypes", styles.archetypes(FeedFolder(spark, data_dir).stats, num_clusters)
    )


def position_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's listed position and the position predicted from their size and stats."""
    feeds = FeedFolder(spark, data_dir)
    return _report_and_get_predictions(
        "positions", styles.classify_positions(feeds.profiles, feeds.stats)
    )


def mvp_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each player's probability of receiving an MVP vote, training on earlier seasons' votes."""
    feeds = FeedFolder(spark, data_dir)
    return _report_and_get_predictions(
        "votes", seasons.forecast_votes(feeds.lines, feeds.feed("award_votes"))
    )


def player_development(
    spark: SparkSession,
    data_dir: str,
    last_season: str = PREVIOUS_SEASON,
    next_season: str = SEASON,
) -> DataFrame:
    """Return predicted and actual points per game for ``next_season``, forecast as of the end of ``last_season``."""
    lines = FeedFolder(spark, data_dir).lines
    return _report_and_get_predictions(
        "development", seasons.forecast_scoring(lines, last_season, next_season)
    )


def next_game_points(
    spark: SparkSession, data_dir: str, cutoff: date = MARCH_REPORT
) -> DataFrame:
    """Return predicted and actual points for each line after the cutoff date."""
    feeds = FeedFolder(spark, data_dir)
    return _report_and_get_predictions(
        "points", games.forecast_points(feeds.lines, feeds.feed("games"), cutoff)
    )


def injury_aware_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = MARCH_REPORT
) -> DataFrame:
    """Predict each player's probability of playing and expected points in their team's games after the cutoff date."""
    feeds = FeedFolder(spark, data_dir)
    result = availability.forecast_availability(
        feeds.lines, feeds.feed("games"), feeds.feed("injury_reports"), cutoff
    )
    return _report_and_get_predictions("availability", result)


def win_probability(
    spark: SparkSession, data_dir: str, cutoff: date = MARCH_REPORT
) -> DataFrame:
    """Predict the home team's win probability after each play, for games after the cutoff date."""
    feeds = FeedFolder(spark, data_dir)
    return _report_and_get_predictions(
        "wins", teams.forecast_wins(feeds.plays, feeds.feed("games"), cutoff)
    )
