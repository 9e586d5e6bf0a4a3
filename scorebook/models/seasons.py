"""Forecasts from one regular season to the next. Both take the current lines of the game log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, when

from scorebook.functions.measures import (
    STANDARD_WEIGHTS,
    fantasy_points,
    season_year,
    total,
)
from scorebook.models.fitting import (
    MOST_POINTS,
    MOST_SECONDS,
    FitResult,
    fit_probability,
    fit_regression,
    null_outside_range,
    roc_area,
    root_mean_squared_error,
)
from scorebook.operators.concurrency import run_concurrently
from scorebook.operators.lookup import Lookup
from scorebook.season import REGULAR_SEASON
from scorebook.sources.scratch import materialize

# Approximate age of peak performance; age features are centred on it.
PEAK_AGE = 27

# Player-season features that may influence MVP voting.
MVP_FEATURES = ("output", "output_per_game", "pts", "w", "gp")


def _filter_regular_season(lines: DataFrame) -> DataFrame:
    return lines.filter(~col("is_guest") & (col("season_type") == REGULAR_SEASON))


def forecast_votes(lines: DataFrame, votes: DataFrame) -> FitResult:
    """Predict each player's probability of a league MVP vote, for every season after the first with vote data.

    Each season has its own model, trained on earlier seasons with vote data. Voters compare players within
    a league, so the features are z-scores per league and season. The report gives the ROC AUC for the
    seasons with vote data.
    """
    league_keys = ["season", "league_id"]
    candidate_keys = ["season", "league_id", "player_id"]
    candidates = materialize(
        _filter_regular_season(lines)
        .groupBy(*candidate_keys)
        .agg(
            count("*").alias("gp"),
            count_if("won").alias("w"),
            *map(total, STANDARD_WEIGHTS),
        )
        .withColumn("output", fantasy_points())
        .join(
            votes.groupBy(*candidate_keys).agg(count("*").alias("votes")),
            candidate_keys,
            "left",
        )
        .selectExpr(
            "*", "output / (gp + 2) AS output_per_game", "votes IS NOT NULL AS voted"
        )
        .select(*candidate_keys, "voted", *MVP_FEATURES)
    )
    league_stats = candidates.groupBy(*league_keys).agg(
        *[expr(f"avg({name}) AS {name}_mean") for name in MVP_FEATURES],
        *[expr(f"stddev_pop({name}) AS {name}_spread") for name in MVP_FEATURES],
    )
    features_df = Lookup.computed(league_stats, league_keys).attach(
        candidates, spread_by=["player_id"]
    )
    features = [
        f"coalesce(try_divide({name} - {name}_mean, {name}_spread), 0)"
        for name in MVP_FEATURES
    ]

    season = col("season")
    labelled_seasons = [name for (name,) in votes.select("season").distinct().collect()]
    is_target_season = season > min(labelled_seasons, default=None)
    target_seasons = [
        name
        for (name,) in candidates.filter(is_target_season)
        .select("season")
        .distinct()
        .collect()
    ]

    def fit_season_model(target_season: str) -> Column:
        training_df = features_df.filter(
            season.isin(labelled_seasons) & (season < target_season)
        )
        return when(
            season == target_season,
            expr(fit_probability(training_df, features, "voted")),
        )

    season_probabilities = run_concurrently(
        lines.sparkSession,
        [partial(fit_season_model, target) for target in target_seasons],
    )
    predictions = features_df.filter(is_target_season).select(
        *candidate_keys,
        when(season.isin(labelled_seasons), col("voted")).alias("was_voted"),
        coalesce(*season_probabilities, lit(0.0)).alias("vote_probability"),
    )
    return FitResult(
        predictions,
        roc_area(
            predictions.filter(season.isin(labelled_seasons)),
            "vote_probability",
            "was_voted",
            "season",
        ),
    )


def forecast_scoring(
    lines: DataFrame, last_season: str, next_season: str, min_games: int = 10
) -> FitResult:
    """Predict next season's points per game for players with at least ``min_games`` games in ``last_season``.

    The model learns the season-over-season change from consecutive seasons up to and including ``last_season``.
    The report compares its RMSE with a baseline that repeats the last season's points per game.
    """
    season = col("season")
    player_seasons = materialize(
        _filter_regular_season(lines)
        .groupBy("player_id", "season")
        .agg(
            expr("count(*) AS gp"),
            expr("avg(coalesce(pts, 0)) AS rate"),
            expr(f"avg({null_outside_range('fga', 0, MOST_POINTS)}) AS shots"),
            expr(f"avg({null_outside_range('secs', 0, MOST_SECONDS)}) / 60 AS minutes"),
            expr(
                f"coalesce(avg({null_outside_range('age', 14, 60)}) - {PEAK_AGE}, 0) AS past_peak"
            ),
        )
        .filter(col("gp") >= min_games)
        .withColumn("year", season_year())
    )
    history = player_seasons.filter(season <= last_season)
    labels = history.selectExpr("player_id", "year - 1 AS year", "rate AS next_rate")
    training_df = materialize(history.join(labels, ["player_id", "year"]))

    rate = f"coalesce({null_outside_range('rate', 0, MOST_POINTS)}, 0)"
    features = [
        rate,
        f"coalesce(shots, {rate})",
        f"coalesce(minutes, 2 * {rate})",
        "past_peak",
        f"{rate} * past_peak",
    ]
    change_sql = fit_regression(
        training_df, features, "next_rate - rate", shrinkage=0.01
    )

    actuals = player_seasons.filter(season == next_season).selectExpr(
        "player_id", "rate AS actual_rate"
    )
    predictions = (
        player_seasons.filter(season == last_season)
        .join(actuals, "player_id", "left")
        .selectExpr(
            "player_id",
            "rate AS last_rate",
            "actual_rate",
            f"greatest(rate + {change_sql}, 0D) AS predicted_rate",
        )
    )
    report = predictions.agg(
        count("actual_rate").alias("players_checked"),
        root_mean_squared_error("predicted_rate", "actual_rate").alias("model_error"),
        root_mean_squared_error("last_rate", "actual_rate").alias("repeat_error"),
    )
    return FitResult(predictions, report)
