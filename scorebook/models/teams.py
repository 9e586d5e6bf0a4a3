"""Recent team form and in-game win probability for the home team."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_date

from scorebook.functions.measures import null_to_zero
from scorebook.models.fitting import FitResult, fit_probability
from scorebook.operators.lookup import Lookup
from scorebook.plans.possessions import with_margins
from scorebook.sources.scratch import materialize, stage

GAME_SECONDS, PERIOD_SECONDS = 2880, 720
# Team form settings: lookback window in days, tied games added for smoothing, and the cap on absolute margin.
FORM_DAYS, DRAWN_GAMES, ROUT = 200, 4, 40


def with_team_form(games: DataFrame) -> DataFrame:
    """Add ``home_form`` and ``away_form``: each team's smoothed rolling mean margin, excluding the current date."""
    margin_sql = f"if(home_pts + 0L + away_pts IS NULL, NULL, greatest(-{ROUT}, least(home_pts + 0L - away_pts, {ROUT})))"
    unpivot_sql = f"stack(2, home_team_id, {margin_sql}, away_team_id, -{margin_sql}) AS (team, margin)"
    team_games = games.selectExpr("game_date", unpivot_sql)
    daily_totals = team_games.groupBy("team", "game_date").agg(
        F.sum("margin").alias("margin"), count("margin").alias("games")
    )
    lookback_window = (
        Window.partitionBy("team")
        .orderBy(unix_date("game_date"))
        .rangeBetween(-FORM_DAYS, -1)
    )
    mean_margin = null_to_zero(
        F.sum("margin").over(lookback_window)
        / (F.sum("games").over(lookback_window) + DRAWN_GAMES)
    )
    form_lookup = Lookup.computed(
        daily_totals.select("team", "game_date", mean_margin.alias("form")),
        ["team", "game_date"],
    )
    for side in ("home", "away"):
        games = form_lookup.renamed(team=f"{side}_team_id", form=f"{side}_form").attach(
            games, spread_by=["game_id"]
        )
    return games


def forecast_wins(
    plays: DataFrame, games: DataFrame, cutoff: datetime.date
) -> FitResult:
    """Predict the home team's win probability after each play, for games after ``cutoff`` that have a winner.

    The rest of a game approximates a random walk, so the lead is divided by the square root of the time remaining,
    while home advantage and form are multiplied by it. The model is trained on games up to and including ``cutoff``.
    The report compares its mean squared error with a baseline that always predicts the training home win rate.
    """
    decided_games = with_team_form(games).filter("home_pts != away_pts")
    game_features = decided_games.selectExpr(
        *("game_id", "home_team_id", "away_team_id", "game_date"),
        *("home_pts > away_pts AS home_won", "home_form - away_form AS form"),
    )
    staged_plays = stage(
        plays.select(
            "game_id", "play_number", "period", "elapsed_secs", "team_id", "pts"
        )
    )
    state_columns = (
        "game_id",
        "play_number",
        "game_date",
        "period",
        "clock",
        "home_margin",
        "form",
        "home_won",
    )
    game_states = materialize(
        with_margins(staged_plays, materialize(game_features)).select(*state_columns)
    )

    elapsed_sql = (
        f"least(greatest(clock, (period - 1D) * {PERIOD_SECONDS}, 0), {GAME_SECONDS})"
    )
    # Pad the remaining time by a few seconds, since a last shot can still change the result.
    time_scale_sql = f"sqrt(({GAME_SECONDS} + 10 - {elapsed_sql}) / {GAME_SECONDS})"
    scaled_lead_sql = (
        f"greatest(-{ROUT}, least(home_margin / {time_scale_sql} / 2, {ROUT}))"
    )
    training_df = game_states.filter(col("game_date") <= cutoff)
    prediction_sql = fit_probability(
        training_df,
        [scaled_lead_sql, time_scale_sql, f"form * {time_scale_sql}"],
        "home_won",
    )
    home_win_rate = training_df.selectExpr(
        "coalesce(avg(int(home_won)), 0.5D)"
    ).first()[0]

    predictions = game_states.filter(col("game_date") > cutoff).selectExpr(
        "game_id",
        "play_number",
        "home_margin",
        "home_won",
        f"{prediction_sql} AS win_probability",
    )
    report = predictions.selectExpr(
        "count(*) AS plays_checked",
        "avg(pow(win_probability - int(home_won), 2)) AS model_error",
        f"avg(pow({home_win_rate}D - int(home_won), 2)) AS constant_error",
    )
    return FitResult(predictions, report)
