"""Report entry points. Each reads a feed directory and derives the curated tables from the raw archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.plans import archive
from scorebook.plans.folder import FeedFolder
from scorebook.reports import (
    dashboard,
    estimates,
    form,
    lineups,
    slices,
    teammates,
    versions,
)

REGULARS_FROM_ABROAD = """
SELECT player_id, stats.player_name, profile.country, stats.gp, stats.pts_per_game
FROM player_stats AS stats
JOIN player_metadata AS profile USING (player_id)
WHERE stats.gp >= :min_games AND profile.country != :home_country
"""


def top_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who scores the most points per game, and from which country."""
    feeds = FeedFolder(spark, data_dir)
    return dashboard.top_scorer(feeds.stats, feeds.profiles)


def metric_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum of each rate in the stats table."""
    return dashboard.rate_maxima(FeedFolder(spark, data_dir).stats)


def rows_at_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum of each rate and all players tied at that value."""
    return dashboard.rows_at_max(FeedFolder(spark, data_dir).stats)


def leaderboard(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the top players for each rate, including ties."""
    return dashboard.leaderboard(FeedFolder(spark, data_dir).stats, places)


def enrich_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each player's scoring stats with their profile."""
    feeds = FeedFolder(spark, data_dir)
    return dashboard.enrich_profile(feeds.stats, feeds.profiles)


def totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return season totals and per-game averages for each player."""
    feeds = FeedFolder(spark, data_dir)
    return dashboard.totals_report(feeds.stats, feeds.profiles)


def efficiency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempts, accuracy and points per shot for players with at least one attempt."""
    feeds = FeedFolder(spark, data_dir)
    return dashboard.efficiency_report(feeds.stats, feeds.profiles)


def view_sql(
    spark: SparkSession,
    data_dir: str,
    min_games: int = 10,
    home_country: str = "Velmora",
) -> DataFrame:
    """Select international players with at least ``min_games`` games using parameterized SQL."""
    feeds = FeedFolder(spark, data_dir)
    parameters = {"min_games": min_games, "home_country": home_country}
    views = {"player_stats": feeds.ranked_stats, "player_metadata": feeds.profiles}
    return dashboard.run_sql(spark, REGULARS_FROM_ABROAD, parameters, views)


def player_filter(
    spark: SparkSession, data_dir: str, player_name: str = "Tavi Orrendal"
) -> DataFrame:
    """Return the points of players matching ``player_name`` in each version of the stats table."""
    raw_stats = FeedFolder(spark, data_dir).feed("raw_stats")
    stats_by_load = archive.stats_by_load(
        archive.find_records_by_player_name(raw_stats, player_name)
    )
    return versions.points_by_version(
        stats_by_load, raw_stats.select("run_date"), player_name
    )


def rerank_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute global ranks and count each player's stale stored ranks."""
    return versions.rerank(FeedFolder(spark, data_dir).rate_ranks)


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's change in games, points and scoring rank between extracts."""
    return versions.rank_movers(FeedFolder(spark, data_dir).stats_by_load)


def profile_at_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each loaded stats row with the player's profile as of its run date."""
    feeds = FeedFolder(spark, data_dir)
    return versions.profile_at_load(feeds.stats_by_load, feeds.profiles_by_load)


def slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate totals over a cube of team, country and position."""
    feeds = FeedFolder(spark, data_dir)
    return slices.slicer_cube(feeds.stats, feeds.profiles)


def slicer_leaderboards(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the top scorers for each team, country and position."""
    feeds = FeedFolder(spark, data_dir)
    return slices.slicer_leaderboards(feeds.stats, feeds.profiles, places)


def position_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's points, rebounds and assists percentiles within their position."""
    feeds = FeedFolder(spark, data_dir)
    return slices.position_percentiles(feeds.stats, feeds.profiles)


def draft_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate performance by draft year and pick band."""
    feeds = FeedFolder(spark, data_dir)
    return slices.draft_class_report(feeds.stats, feeds.profiles)


def efficiency_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players on each position's Pareto frontier of scoring and efficiency."""
    feeds = FeedFolder(spark, data_dir)
    return slices.efficiency_frontier(feeds.stats, feeds.profiles)


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the rates, age, height and weight."""
    feeds = FeedFolder(spark, data_dir)
    return slices.metric_correlations(feeds.stats, feeds.profiles)


def career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running career totals after each game and flag new career highs."""
    return form.career_totals(FeedFolder(spark, data_dir).lines)


def rolling_form(
    spark: SparkSession, data_dir: str, games: int = 5, days: int = 30
) -> DataFrame:
    """Compute rolling scoring stats after each game, over trailing windows of ``games`` and ``days``."""
    return form.rolling_form(FeedFolder(spark, data_dir).lines, games, days)


def scoring_streaks(
    spark: SparkSession, data_dir: str, min_points: int = 20, min_games: int = 3
) -> DataFrame:
    """Find streaks of consecutive high-scoring games."""
    return form.scoring_streaks(
        FeedFolder(spark, data_dir).lines, min_points, min_games
    )


def team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's team stints and their scoring in each stint."""
    return form.team_stints(FeedFolder(spark, data_dir).lines)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scoring and efficiency by player and month."""
    return form.monthly_trend(FeedFolder(spark, data_dir).lines)


def schedule_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's home/away and short/long rest splits."""
    feeds = FeedFolder(spark, data_dir)
    return form.schedule_splits(feeds.lines, feeds.feed("games"))


def age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the season-over-season change in scoring by age."""
    return form.age_curve(FeedFolder(spark, data_dir).lines)


def teammate_pairs(
    spark: SparkSession, data_dir: str, min_games: int = 10
) -> DataFrame:
    """Aggregate wins and points for teammate pairs with at least ``min_games`` shared games."""
    return teammates.teammate_pairs(FeedFolder(spark, data_dir).lines, min_games)


def teammate_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of players linked by shared teams and transfers."""
    return teammates.teammate_pools(FeedFolder(spark, data_dir).lines)


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active player counts by month, by season and overall."""
    return estimates.active_players(FeedFolder(spark, data_dir).lines)


def approx_game_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of single-game stats for each season."""
    return estimates.game_quantiles(FeedFolder(spark, data_dir).lines)


def approx_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate global ranks for minutes and fantasy points."""
    return estimates.approximate_ranks(FeedFolder(spark, data_dir).stats)


def lineup_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each five-player lineup's net rating (point differential per 100 possessions)."""
    return lineups.lineup_ratings(FeedFolder(spark, data_dir).plays)
