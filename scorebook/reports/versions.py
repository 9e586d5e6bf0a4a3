"""Reports that compare loads. A player has at most one row per extract, so window partitions stay small."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    struct,
)

from scorebook.operators.ranking import Ranking, add_ranks
from scorebook.plans.stats import RATE_RANKINGS, rank_rates
from scorebook.schemas import RATES
from scorebook.sources.scratch import materialize


def points_added(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the points in two stats table versions and their difference, for players present in both."""
    points_before = before.select(
        "player_id", "player_name", col("pts").alias("pts_before")
    )
    points_after = after.select("player_id", col("pts").alias("pts_after"))
    points_delta = col("pts_after").cast("bigint") - col("pts_before")
    return points_before.join(points_after, "player_id").withColumn(
        "new_pts_scored", points_delta
    )


def points_by_version(
    stats_by_load: DataFrame, run_dates: DataFrame, player_name: str
) -> DataFrame:
    """Return the points for ``player_name`` in each stats table version, one version per ``run_date``.

    A loaded row is valid until the player's next row replaces it, so no snapshots need to be built.
    """
    replaced_on = lead("run_date").over(
        Window.partitionBy("player_id").orderBy("run_date")
    )
    return (
        stats_by_load.withColumn("replaced_on", replaced_on)
        .filter(col("player_name") == player_name)
        .withColumn("versions", run_dates.agg(collect_set("run_date")).scalar())
        .withColumn("version_date", explode("versions"))
        .filter(
            "version_date >= run_date AND (replaced_on IS NULL OR version_date < replaced_on)"
        )
        .select("version_date", "player_id", "player_name", "pts", "ingestion_date")
    )


def rerank(stats: DataFrame) -> DataFrame:
    """Recompute the eight rate ranks over the whole table and count each player's stale stored ranks."""
    rank_cols = [ranking.name for ranking in RATE_RANKINGS]
    stored = materialize(
        stats.select(
            "player_id", "ingestion_date", *RATES, struct(*rank_cols).alias("stored")
        )
    )
    stale_count_sql = " + ".join(
        f"int({name} IS DISTINCT FROM stored.{name})" for name in rank_cols
    )
    return rank_rates(stored).selectExpr(
        "player_id", "ingestion_date", *rank_cols, f"{stale_count_sql} AS stale_ranks"
    )


def rank_movers(stats_by_load: DataFrame) -> DataFrame:
    """Compute the change in games, points and scoring rank since the player's previous load in the same season."""
    scoring = materialize(
        stats_by_load.select(
            "player_id", "season", "run_date", "gp", "pts", "pts_per_game"
        )
    )
    ranked = add_ranks(scoring, [Ranking("pts_per_game")], ["player_id"], ["run_date"])
    season_window = Window.partitionBy("player_id", "season").orderBy("run_date")
    return ranked.select(
        "player_id",
        "run_date",
        lag("run_date").over(season_window).alias("previous_date"),
        (col("gp").cast("bigint") - lag("gp").over(season_window)).alias("new_games"),
        (col("pts").cast("bigint") - lag("pts").over(season_window)).alias("new_pts"),
        "pts_per_game_rank",
        (lag("pts_per_game_rank").over(season_window) - col("pts_per_game_rank")).alias(
            "places_gained"
        ),
    ).filter(isnotnull("previous_date"))


def profile_at_load(stats_by_load: DataFrame, profiles_by_load: DataFrame) -> DataFrame:
    """As-of join each loaded stats row to the player's latest profile on or before its run date.

    Unions both inputs and forward-fills the profile per player to avoid a many-to-many join.
    """
    profile = struct(
        col("run_date").alias("profile_date"), "team_name", "position", "country"
    )
    events = stats_by_load.select("player_id", "run_date", "pts_per_game").unionByName(
        profiles_by_load.select("player_id", "run_date", profile.alias("profile")),
        allowMissingColumns=True,
    )
    is_stats = isnull("profile")
    player_window = Window.partitionBy("player_id").orderBy("run_date", is_stats)
    forward_filled = events.withColumn(
        "known", last("profile", ignorenulls=True).over(player_window)
    )
    return forward_filled.filter(is_stats).select(
        "player_id", "run_date", "pts_per_game", "known.*"
    )
