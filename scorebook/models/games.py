"""Single-game player points forecasts, using only data available before the game date."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, least, lit, unix_date

from scorebook.functions.measures import null_to_zero
from scorebook.models.fitting import (
    MOST_POINTS,
    FitResult,
    fit_regression,
    null_outside_range,
    root_mean_squared_error,
)
from scorebook.operators.lookup import Lookup
from scorebook.plans.lines import with_game_teams
from scorebook.sources.scratch import materialize

# Lookback windows for recent form, in days: about half a season, and a month.
SEASON_DAYS, MONTH_DAYS = 150, 30
# Rest days are capped at this value, since a longer break gives no further benefit.
MAX_REST_DAYS = 14

_VALID_POINTS_SQL = null_outside_range("pts", 0, MOST_POINTS)


def forecast_points(
    lines: DataFrame, games: DataFrame, cutoff: datetime.date
) -> FitResult:
    """Predict points for each registered player's lines after ``cutoff``, training on lines up to and including it.

    The report compares the model's RMSE with a baseline that always predicts the training mean.
    """
    scored_lines = with_game_teams(
        lines.filter("NOT is_guest AND pts IS NOT NULL"), games
    )
    at_home_sql = "coalesce(int(team_id = home_team_id) - int(team_id = away_team_id), 0) AS at_home"
    player_games = materialize(
        scored_lines.selectExpr("line_id", "player_id", "game_date", "pts", at_home_sql)
    )
    feature_lookup = Lookup(
        _build_pregame_features(player_games), ["player_id", "game_date"], small=False
    )
    features_df = materialize(
        feature_lookup.attach(player_games, spread_by=["line_id"])
    )

    is_training = col("game_date") <= cutoff
    mean_pts, mean_valid_pts = (
        features_df.filter(is_training)
        .selectExpr("avg(pts)", f"avg({_VALID_POINTS_SQL})")
        .first()
    )
    career_mean = _smoothed_mean_sql("career", f"{mean_valid_pts or 0.0}D", 0.5)
    season_mean = _smoothed_mean_sql("season", career_mean, 3)
    features = [
        career_mean,
        season_mean,
        _smoothed_mean_sql("month", season_mean, 3),
        "rest",
        f"at_home * {season_mean}",
    ]
    prediction_sql = fit_regression(features_df.filter(is_training), features, "pts")

    predictions = features_df.filter(~is_training).selectExpr(
        "line_id",
        "player_id",
        "game_date",
        "pts AS actual_pts",
        f"greatest({prediction_sql}, 0D) AS predicted_pts",
    )
    report = predictions.agg(
        count("*").alias("lines_checked"),
        root_mean_squared_error("predicted_pts", "actual_pts").alias("model_error"),
        root_mean_squared_error(f"{mean_pts or 0.0}D", "actual_pts").alias(
            "constant_error"
        ),
    )
    return FitResult(predictions, report)


def _smoothed_mean_sql(lookback: str, prior: str, prior_games: float) -> str:
    """Return SQL for mean points over a lookback window, shrunk towards a prior when there are few games."""
    return f"(({lookback}_pts + {prior} * {prior_games}D) / ({lookback}_games + {prior_games}D))"


def _build_pregame_features(player_games: DataFrame) -> DataFrame:
    """Compute rest days and rolling game and point totals per player and game date, excluding the current date."""
    player_window = Window.partitionBy("player_id").orderBy("day")
    lookbacks = {
        "career": Window.unboundedPreceding,
        "season": -SEASON_DAYS,
        "month": -MONTH_DAYS,
    }
    rolling_totals = {
        f"{lookback}_{name}": null_to_zero(
            F.sum(name).over(player_window.rangeBetween(start, -1))
        )
        for lookback, start in lookbacks.items()
        for name in ("games", "pts")
    }
    return (
        player_games.groupBy("player_id", "game_date")
        .agg(
            expr(f"count({_VALID_POINTS_SQL}) AS games"),
            expr(f"sum({_VALID_POINTS_SQL}) AS pts"),
        )
        .withColumn("day", unix_date("game_date"))
        .withColumns(
            {
                "rest": least(
                    col("day") - lag("day").over(player_window), lit(MAX_REST_DAYS)
                ),
                **rolling_totals,
            }
        )
        .drop("day", "games", "pts")
    )
