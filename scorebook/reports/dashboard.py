"""Dashboard views over the two curated tables.

Stored ranks are only valid within a row's source extract, so these views use the metric values instead.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, isnotnull, lit, posexplode, when

from scorebook.functions.measures import safe_divide
from scorebook.operators.ranking import top_n_with_ties
from scorebook.plans.stats import RATE_RANKINGS
from scorebook.schemas import PER_GAME_RATES, RATES


def with_profile(stats: DataFrame, profiles: DataFrame, *columns: str) -> DataFrame:
    """Left-join profile columns onto stats rows. The columns are null for players without a profile."""
    return stats.join(profiles.select("player_id", *columns), "player_id", "left")


def top_scorer(stats: DataFrame, profiles: DataFrame) -> DataFrame:
    """Who scores the most points per game, and their country. Ties give several rows."""
    top_scorers_df = stats.filter(
        col("pts_per_game") == stats.agg(F.max("pts_per_game")).scalar()
    )
    return with_profile(top_scorers_df, profiles, "country").select(
        "player_name", "pts_per_game", "country"
    )


def rate_maxima(stats: DataFrame) -> DataFrame:
    """Return a single row with the maximum value of each rate."""
    return stats.agg(*[F.max(rate).alias(rate) for rate in RATES])


def rows_at_max(stats: DataFrame) -> DataFrame:
    """For each rate, return every player with the maximum value."""
    maxima = rate_maxima(stats).select(array(*RATES)).scalar()
    unpivoted_df = stats.select(
        "player_id",
        "player_name",
        posexplode(array(*RATES)).alias("index", "max_value"),
    )
    return unpivoted_df.filter(col("max_value") == get(maxima, "index")).select(
        get(lit(list(RATES)), "index").alias("metric"),
        "player_id",
        "player_name",
        "max_value",
    )


def leaderboard(stats: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` players for each rate, including ties. For turnovers, lower is better."""
    player_cols = ["player_name", "team_abbreviation"]
    unpivoted_df = stats.unpivot(
        ["player_id", *player_cols], list(RATES), "criterion", "metric_value"
    )
    is_ascending = col("criterion").isin(
        [ranking.column for ranking in RATE_RANKINGS if ranking.ascending]
    )
    sort_key = when(is_ascending, -col("metric_value")).otherwise(col("metric_value"))
    leaders_df = top_n_with_ties(
        unpivoted_df, sort_key, places, ["player_id"], ["criterion"]
    )
    return leaders_df.select(
        "criterion", "player_id", "place", *player_cols, "metric_value"
    )


def enrich_profile(stats: DataFrame, profiles: DataFrame) -> DataFrame:
    """Enrich each player's scoring stats with their profile columns."""
    scoring_df = stats.select(
        "player_id", "player_name", "team_abbreviation", "gp", "pts", "pts_per_game"
    )
    profile_cols = "team_name position country height_cm weight_kg birthdate draft_year draft_number".split()
    joined_df = with_profile(
        scoring_df,
        profiles.withColumn("has_profile", lit(True)),
        *profile_cols,
        "has_profile",
    )
    return joined_df.fillna({"has_profile": False})


def totals_report(stats: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each player's season totals and per-game averages."""
    player_cols = "player_id player_name team_abbreviation position country".split()
    total_cols = "gp min pts reb ast tov stl blk".split()
    return with_profile(stats, profiles, "position", "country").select(
        *player_cols, *total_cols, *PER_GAME_RATES
    )


def efficiency_report(stats: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return shooting stats for players with a field goal attempt, plus their combined points per shot."""
    shooters_df = stats.filter(col("fga") > 0)
    overall_rate = (
        shooters_df.filter(isnotnull("pts"))
        .agg(safe_divide("sum(pts)", "sum(fga)"))
        .scalar()
    )
    shooting_cols = "pts fga fg_pct fg3a fg3_pct fta ft_pct pts_per_shot".split()
    return with_profile(shooters_df, profiles, "position").select(
        "player_id",
        "player_name",
        "position",
        *shooting_cols,
        overall_rate.alias("overall_pts_per_shot"),
    )


def run_sql(
    spark: SparkSession,
    statement: str,
    parameters: Mapping[str, Any],
    views: Mapping[str, DataFrame],
) -> DataFrame:
    """Run parameterized SQL over temp ``views``. Values are bound to ``:name`` markers and never parsed as SQL."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=dict(parameters))
