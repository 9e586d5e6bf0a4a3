"""Player performance over time. Every function takes the current lines of the game log.

All guests share one player id, which makes it a skewed key. To avoid sending all of a player's lines to one task,
they are either pre-aggregated by day, month or season, or split into segments by :class:`SkewAwareWindow`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    floor,
    isnotnull,
    isnull,
    lag,
    lit,
    trunc,
    unix_date,
    when,
)

from scorebook.functions.measures import null_to_zero, safe_divide, season_year, total
from scorebook.operators.timeline import SkewAwareWindow
from scorebook.plans.lines import with_game_teams
from scorebook.season import REGULAR_SEASON

LINE_ORDER = ("game_date", "line_id")
PLAYER_SEASON = ("player_id", "season")

# Inclusive upper bounds, in days between games, for short and normal rest.
SHORT_REST, NORMAL_REST = 3, 7


def career_totals(lines: DataFrame) -> DataFrame:
    """Compute each player's running career totals after every game and flag new career highs in points."""
    stat_cols = ("pts", "reb", "ast")
    window = SkewAwareWindow.computed(
        lines.select("player_id", *LINE_ORDER, *stat_cols), ["player_id"], LINE_ORDER
    )
    prior_totals_df = window.earlier(
        {
            "games_before": (F.sum, lit(1)),
            "high_before": (F.max, col("pts")),
            **{f"{name}_before": (F.sum, col(name)) for name in stat_cols},
        }
    )
    is_career_high = isnotnull("pts") & (
        isnull("high_before") | (col("pts") > col("high_before"))
    )
    return prior_totals_df.select(
        "line_id",
        "player_id",
        "game_date",
        (null_to_zero("games_before") + 1).alias("career_game"),
        *[
            (null_to_zero(f"{name}_before") + null_to_zero(name)).alias(
                f"career_{name}"
            )
            for name in stat_cols
        ],
        is_career_high.alias("is_career_high"),
    )


def rolling_form(lines: DataFrame, games: int = 5, days: int = 30) -> DataFrame:
    """Compute each player's rolling scoring over the last ``games`` games and ``days`` days within a season."""
    window = SkewAwareWindow.computed(
        lines.select(*PLAYER_SEASON, *LINE_ORDER, "pts"), PLAYER_SEASON, LINE_ORDER
    )
    row_aggs = {f"last{games}_pts": avg("pts")}
    range_sums = {f"games_{days}d": lit(1), f"pts_{days}d": col("pts")}
    rolling_df = window.trailing(games, row_aggs, days, range_sums)
    return rolling_df.select(
        "line_id", "player_id", "season", "game_date", *row_aggs, *range_sums
    )


def scoring_streaks(
    lines: DataFrame, min_points: int = 20, min_games: int = 3
) -> DataFrame:
    """Find streaks of at least ``min_games`` consecutive games in a season with at least ``min_points`` each."""
    is_hot = (col("pts") >= min_points).alias("is_hot")
    window = SkewAwareWindow.computed(
        lines.select(*PLAYER_SEASON, *LINE_ORDER, "pts", is_hot),
        PLAYER_SEASON,
        LINE_ORDER,
    )
    return (
        window.runs("is_hot", ["pts"])
        .filter(col("is_hot") & (col("length") >= min_games))
        .selectExpr(
            "first.line_id AS first_line_id",
            "player_id",
            "season",
            "first.game_date AS start_date",
            "last.game_date AS end_date",
            "length AS game_count",
            "pts",
        )
    )


def team_stints(lines: DataFrame) -> DataFrame:
    """Group each registered player's consecutive games with a team into stints, including the previous team."""
    registered_df = lines.filter(~col("is_guest")).select(
        "player_id", *LINE_ORDER, "team_id", "pts"
    )
    stints_df = SkewAwareWindow.computed(registered_df, ["player_id"], LINE_ORDER).runs(
        "team_id", ["pts"]
    )
    return stints_df.selectExpr(
        "player_id",
        "int(run_number) AS stint_number",
        "team_id",
        "previous_label AS previous_team_id",
        "first.game_date AS first_date",
        "last.game_date AS last_date",
        "length AS gp",
        "pts",
    )


def monthly_trend(lines: DataFrame) -> DataFrame:
    """Compute each player's monthly scoring and efficiency, and the scoring change from the prior calendar month."""
    month_window = Window.partitionBy("player_id").orderBy("game_month")
    is_consecutive = lag("game_month").over(month_window) == add_months(
        "game_month", -1
    )
    change = when(
        is_consecutive, col("pts_per_game") - lag("pts_per_game").over(month_window)
    )
    return (
        lines.groupBy("player_id", trunc("game_date", "month").alias("game_month"))
        .agg(count("*").alias("gp"), total("pts"), total("fga"))
        .withColumns(
            {
                "pts_per_game": safe_divide("pts", "gp"),
                "pts_per_shot": safe_divide("pts", "fga"),
            }
        )
        .withColumn("pts_per_game_change", change)
    )


def schedule_splits(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Aggregate each player's games, wins and points by venue and by rest since their previous game that season."""
    team_id = col("team_id")
    venue = when(team_id == col("home_team_id"), "home").when(
        team_id == col("away_team_id"), "away"
    )
    date_window = Window.partitionBy("player_id", "season").orderBy(
        unix_date("game_date")
    )
    prior_window = date_window.rangeBetween(Window.unboundedPreceding, -1)
    gap = col("gap")
    rest_band = (
        when(gap <= SHORT_REST, "short")
        .when(gap <= NORMAL_REST, "normal")
        .when(gap > NORMAL_REST, "long")
    )
    return (
        with_game_teams(lines, games)
        .groupBy(
            "player_id",
            "season",
            "game_date",
            venue.otherwise("unknown").alias("venue"),
        )
        .agg(count("*").alias("gp"), count_if("won").alias("w"), total("pts"))
        .withColumn("gap", datediff("game_date", F.max("game_date").over(prior_window)))
        .groupBy("player_id", "venue", rest_band.otherwise("first").alias("rest_band"))
        .agg(total("gp"), total("w"), total("pts"))
        .withColumn("pts_per_game", safe_divide("pts", "gp"))
    )


def age_curve(lines: DataFrame, min_games: int = 10) -> DataFrame:
    """By age, how regular players' points per game change from one regular season to the next."""
    age = F.max(when(col("age").between(0, 100), floor("age").cast("int")))
    player_seasons_df = (
        lines.filter(~col("is_guest") & (col("season_type") == REGULAR_SEASON))
        .groupBy("player_id", "season")
        .agg(count("*").alias("gp"), total("pts"), age.alias("age"))
        .select(
            "player_id",
            "gp",
            "age",
            season_year().alias("year"),
            safe_divide("pts", "gp").alias("before"),
        )
        .filter((col("gp") >= min_games) & isnotnull("year"))
    )
    next_year_window = (
        Window.partitionBy("player_id").orderBy("year").rangeBetween(1, 1)
    )
    return (
        player_seasons_df.withColumn(
            "later_rates", collect_list("before").over(next_year_window)
        )
        .filter(isnotnull("age"))
        .select("age", "before", explode("later_rates").alias("after"))
        .groupBy("age")
        .agg(
            count("*").alias("pair_count"),
            count_if(col("after") > col("before")).alias("improved"),
            avg("before").alias("mean_before"),
            avg("after").alias("mean_after"),
        )
    )
