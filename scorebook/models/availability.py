"""Forecast player availability and expected points for upcoming games.

The latest injury report is the strongest signal. Many absences are never reported, so they are also inferred from
the game log: a player who misses their team's games is out, and longer absences are more likely to continue.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    first,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    to_date,
)

from scorebook.functions.measures import null_to_zero
from scorebook.models.fitting import (
    MOST_POINTS,
    MOST_SECONDS,
    FitResult,
    fit_probability,
    fit_regression,
    null_outside_range,
    root_mean_squared_error,
)
from scorebook.models.games import MAX_REST_DAYS
from scorebook.models.teams import with_team_form
from scorebook.operators.concurrency import run_concurrently
from scorebook.operators.latest import latest_per_key
from scorebook.operators.lookup import Lookup
from scorebook.operators.skew import repartition_by_keys, estimate_task_count
from scorebook.plans.injuries import AVAILABLE, INJURED_STATUSES, read_statuses
from scorebook.sources.scratch import stage

# The share of free throws that end a possession, as usually assumed when possessions are not logged.
POSSESSIONS_PER_FREE_THROW = 0.44
# Rolling window size for recent attendance, in team games.
RECENT_GAMES = 5
# Half-life of a report's weight, in days. Reports decay because recoveries often go unreported.
REPORT_HALF_LIFE = 7

# Composite (player, season) key, stored as a struct so that joins are null-safe.
_PLAYER_SEASON = "player_season"
# Approximate memory per appearance, in rows, including its share of the schedules and its exploded game days.
_ROWS_PER_APPEARANCE = 3


def forecast_availability(
    lines: DataFrame, games: DataFrame, reports: DataFrame, cutoff: datetime.date
) -> FitResult:
    """Forecast each player's play probability and points for every team game day after ``cutoff``.

    A player's team comes from their latest prior stat line of the season. ``expected_pts`` is weighted by
    the play probability. ``played`` and ``actual_pts`` are null for a game without a result. Both models
    are trained on the days through ``cutoff``, and a row's features come from earlier days only.
    """
    features_df = stage(
        _with_absences(
            _with_latest_report(_build_player_game_days(lines, games, reports))
        ).drop(_PLAYER_SEASON)
    )
    train_df = features_df.filter((col("game_date") <= cutoff) & isnotnull("played"))

    is_out = "int(games_missed > 0)"
    availability_features = [
        is_out,
        "log1p(games_missed)",
        "recent_attendance",
        "season_attendance",
        "minutes",
        "rest",
    ]
    availability_features += [
        f"if(status = '{status}', freshness, 0)"
        for status in (*INJURED_STATUSES, AVAILABLE)
    ] + ["int(before_return)"]
    points_features = [
        "scoring",
        "scoring / appearances",
        "1 / appearances",
        "usage",
        "minutes",
    ]
    context_features = (
        is_out,
        "rest",
        "at_home",
        "opponent_form",
        f"if(status != '{AVAILABLE}', freshness, 0)",
    )
    points_features += [f"{feature} * scoring" for feature in context_features]
    points_train_df = train_df.filter("played AND actual_pts IS NOT NULL")
    play_probability, pts_if_playing, baseline_play_rate = run_concurrently(
        lines.sparkSession,
        [
            lambda: fit_probability(train_df, availability_features, "played"),
            lambda: f"greatest({fit_regression(points_train_df, points_features, 'actual_pts')}, 0D)",
            lambda: train_df.selectExpr("coalesce(avg(int(played)), 1)").first()[0],
        ],
    )
    forecast = features_df.filter(col("game_date") > cutoff).selectExpr(
        *(
            "player_id",
            "season",
            "game_date",
            "team_id",
            "status",
            "games_missed",
            "rest",
            "at_home",
        ),
        f"{play_probability} AS play_probability",
        f"{pts_if_playing} AS pts_if_playing",
        f"{play_probability} * {pts_if_playing} AS expected_pts",
        *("played", "actual_pts"),
    )
    metrics = forecast.agg(
        count("played").alias("games_checked"),
        root_mean_squared_error("play_probability", "int(played)").alias(
            "availability_error"
        ),
        root_mean_squared_error(f"{baseline_play_rate}D", "int(played)").alias(
            "constant_availability_error"
        ),
        root_mean_squared_error("expected_pts", "actual_pts").alias("points_error"),
        root_mean_squared_error("pts_if_playing", "actual_pts").alias(
            "always_playing_points_error"
        ),
    )
    return FitResult(forecast, metrics)


def _player_season_window() -> WindowSpec:
    return Window.partitionBy(_PLAYER_SEASON).orderBy("game_date")


def _build_team_schedules(games: DataFrame) -> Lookup:
    """Collect game days into one array per team and season. One entry per day bounds its size for any game count."""
    team_games = with_team_form(games).selectExpr(
        "season",
        "stack(2, home_team_id, 1, away_form, away_team_id, 0, home_form) AS (team_id, at_home, opponent_form)",
        "game_date AS day",
        "coalesce(home_pts, away_pts) IS NOT NULL AS has_result",
    )
    matchup_cols = ("at_home", "opponent_form")
    schedules = (
        team_games.groupBy("season", "team_id", "day")
        .agg(
            bool_or("has_result").alias("has_result"),
            *[avg(name).alias(name) for name in matchup_cols],
        )
        .groupBy("season", "team_id")
        .agg(collect_list(struct("day", "has_result", *matchup_cols)).alias("calendar"))
    )
    return Lookup.computed(schedules, ["season", "team_id"])


def _latest_daily_reports(reports: DataFrame) -> Lookup:
    """Collect each player's latest report per day into an array, oldest first."""
    valid_reports = (
        read_statuses(reports)
        .filter("fitness IS NOT NULL")
        .withColumn("day", to_date("reported_at"))
    )
    daily_reports = latest_per_key(
        valid_reports, ["player_id", "day"], ["reported_at", "report_id"]
    )
    sorted_reports = sort_array(
        collect_list(struct("day", "fitness", "expected_return"))
    )
    return Lookup.computed(
        daily_reports.groupBy("player_id").agg(sorted_reports.alias("reports")),
        ["player_id"],
    )


def _build_player_game_days(
    lines: DataFrame, games: DataFrame, reports: DataFrame
) -> DataFrame:
    """Build one row per player and team game day, with ``reports`` and running averages as of their last appearance.

    Each appearance is exploded into the team's game days through the player's next appearance. Schedules and reports
    are co-partitioned with appearances by player and season, so no further shuffle is needed.
    """
    stat_exprs = {
        "scoring": null_outside_range("pts", 0, MOST_POINTS),
        "usage": null_outside_range(
            f"{POSSESSIONS_PER_FREE_THROW}D * fta + fga + tov", 0, MOST_POINTS
        ),
        "minutes": f"{null_outside_range('secs', 0, MOST_SECONDS)} / 60",
    }
    daily_stats = stage(
        lines.filter("NOT is_guest")
        .groupBy("player_id", "season", "game_date")
        .agg(
            F.expr("max_by(team_id, line_id) AS team_id"),
            F.expr("sum(pts) AS pts"),
            *[F.expr(f"avg({expr}) AS {name}") for name, expr in stat_exprs.items()],
        )
    )
    num_partitions = estimate_task_count(daily_stats, _ROWS_PER_APPEARANCE)

    def repartition_by_player_season(df: DataFrame) -> DataFrame:
        return repartition_by_keys(
            df.withColumn(_PLAYER_SEASON, struct("player_id", "season")),
            [_PLAYER_SEASON],
            num_partitions,
        )

    player_teams = stage(
        _latest_daily_reports(reports).attach(
            daily_stats.select("player_id", "season", "team_id").distinct()
        )
    )
    player_schedules = (
        repartition_by_player_season(
            _build_team_schedules(games).attach(
                player_teams, spread_by=["player_id"], how="inner"
            )
        )
        .groupBy(_PLAYER_SEASON)
        .agg(
            collect_list(struct("team_id", "calendar")).alias("teams"),
            first("reports").alias("reports"),
        )
    )
    appearances = repartition_by_player_season(daily_stats).withColumns(
        {
            **{
                name: null_to_zero(avg(name).over(_player_season_window()))
                for name in stat_exprs
            },
            "appearances": row_number().over(_player_season_window()),
            "next_date": lead("game_date").over(_player_season_window()),
            "next_pts": lead("pts").over(_player_season_window()),
        }
    )
    team_schedule = "get(filter(teams, team -> team.team_id <=> team_id), 0).calendar"
    days_through_next = f"filter({team_schedule}, entry -> entry.day > game_date AND entry.day <= coalesce(next_date, entry.day))"
    return (
        appearances.join(player_schedules.hint("merge"), _PLAYER_SEASON)
        .selectExpr("*", f"inline({days_through_next})")
        .selectExpr(
            *(
                _PLAYER_SEASON,
                f"{_PLAYER_SEASON}.*",
                "day AS game_date",
                "team_id",
                "appearances",
                *stat_exprs,
            ),
            *("at_home", "opponent_form", "reports"),
            "CASE WHEN day = next_date THEN true WHEN has_result THEN false END AS played",
            "CASE WHEN day = next_date THEN next_pts WHEN has_result THEN 0 END AS actual_pts",
            "game_date AS last_played",
        )
    )


def _with_absences(player_game_days: DataFrame) -> DataFrame:
    """Add features from prior game days: consecutive games missed, attendance rates and rest days."""
    prior_games_window = _player_season_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    since_last_played = prior_games_window.partitionBy(_PLAYER_SEASON, "last_played")

    def smoothed_attendance(games: WindowSpec) -> Column:
        return (count_if("played").over(games) + 1) / (
            count("played").over(games) + 1.5
        )

    previous_game_date = coalesce(
        lag("game_date").over(_player_season_window()), "last_played"
    )
    return player_game_days.withColumns(
        {
            "recent_attendance": smoothed_attendance(
                _player_season_window().rowsBetween(-RECENT_GAMES, -1)
            ),
            "season_attendance": smoothed_attendance(prior_games_window),
            "rest": least(
                datediff("game_date", previous_game_date), lit(MAX_REST_DAYS)
            ),
            "games_missed": count_if(~col("played")).over(since_last_played),
        }
    )


def _with_latest_report(player_game_days: DataFrame) -> DataFrame:
    """Replace ``reports`` with features from the player's latest report before the game date."""
    latest_report = "try_element_at(filter(reports, report -> coalesce(report.day < game_date, true)), -1)"
    return player_game_days.withColumn("latest", F.expr(latest_report)).selectExpr(
        *player_game_days.drop("reports").columns,
        "latest.fitness AS status",
        f"pow(0.5, datediff(game_date, latest.day) / {REPORT_HALF_LIFE}) AS freshness",
        f"coalesce(latest.fitness != '{AVAILABLE}' AND game_date < latest.expected_return, false) AS before_return",
    )
