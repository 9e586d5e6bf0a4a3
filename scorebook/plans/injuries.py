"""Normalize team injury reports and sessionize them into injury spells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lower,
    row_number,
    struct,
    to_date,
    trim,
    when,
)

from scorebook.operators.latest import latest_per_key
from scorebook.operators.lookup import Lookup
from scorebook.operators.timeline import SkewAwareWindow
from scorebook.sources.scratch import materialize

AVAILABLE = "available"
INJURED_STATUSES = ("out", "doubtful", "questionable", "probable")

# Maximum number of games per team and day that are joined directly to a spell, to limit join fan-out.
_PAIRED_GAMES_PER_DAY = 4


def read_statuses(raw_reports: DataFrame) -> DataFrame:
    """Deduplicate reports and add ``fitness``: the trimmed, lowercase status, or null if it is unrecognized."""
    status = lower(trim("status"))
    latest_reports = latest_per_key(raw_reports, ["report_id"], ["reported_at"])
    return latest_reports.withColumn(
        "fitness", when(status.isin(AVAILABLE, *INJURED_STATUSES), status)
    )


def injury_spells(reports: DataFrame, games: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per run of a player's consecutive injured statuses, given the output of :func:`read_statuses`.

    A spell takes its team and injury from its first report and ends on the date of the next 'available' report.
    ``days_overdue`` is the end date minus the first estimated return date. ``games_missed`` counts the team's
    completed games during the spell in which the player did not appear.
    """
    is_available = col("fitness") == AVAILABLE
    order_by = ["reported_at", "report_id"]
    window = SkewAwareWindow.computed(
        reports.filter("fitness IS NOT NULL"), ["player_id"], order_by
    )
    sessionized = window.earlier(
        {"spell": (F.sum, is_available.cast("bigint"))}
    ).fillna({"spell": 0})
    estimate = when(
        ~is_available & isnotnull("expected_return"),
        struct(*order_by, "expected_return"),
    )
    spells = sessionized.groupBy("player_id", "spell").agg(
        F.min(struct(*order_by, "team_id", "injury")).alias("opening"),
        F.max(when(is_available, to_date("reported_at"))).alias("end_date"),
        count_if(~is_available).alias("report_count"),
        F.min(estimate).alias("estimate"),
    )
    spells = spells.filter("report_count > 0").selectExpr(
        *(
            "opening.report_id AS first_report_id",
            "player_id",
            "opening.team_id",
            "opening.injury",
        ),
        *("date(opening.reported_at) AS start_date", "end_date", "report_count"),
        "datediff(end_date, estimate.expected_return) AS days_overdue",
    )
    return _with_games_missed(materialize(spells), games, lines)


def _with_games_missed(
    spells: DataFrame, games: DataFrame, lines: DataFrame
) -> DataFrame:
    """Add ``games_missed``: the team's completed games during the spell minus those the player appeared in.

    Team games are joined as an array of daily counts, so its size is bounded by the number of calendar days.
    """
    team_games = games.dropna(subset=["home_pts", "away_pts"]).selectExpr(
        "game_id",
        "game_date",
        "explode(array_distinct(array(home_team_id, away_team_id))) AS team_id",
    )
    daily_counts = team_games.groupBy("team_id", "game_date").count()
    calendars = daily_counts.groupBy("team_id").agg(
        expr("collect_list((game_date, count)) AS calendar")
    )
    game_count_sql = f"aggregate(calendar, 0L, (games, day) -> games + if({_within_spell_sql('day.game_date')}, day.count, 0))"
    with_calendar = Lookup.computed(calendars, ["team_id"]).attach(
        spells, spread_by=["first_report_id"]
    )
    with_team_games = with_calendar.selectExpr(
        *spells.columns, f"{game_count_sql} AS held"
    )
    with_counts = Lookup(
        _games_played(spells, team_games, lines), ["first_report_id"], small=False
    ).attach(with_team_games)
    return with_counts.selectExpr(
        *spells.columns, "coalesce(held, 0) - coalesce(played, 0) AS games_missed"
    )


def _games_played(
    spells: DataFrame, team_games: DataFrame, lines: DataFrame
) -> DataFrame:
    """Count the team's games that the player ``played`` during each spell. Spells with none are omitted.

    Few lines fall within a spell, so spells are joined to games first and the lines are shuffled once. That join would
    fan out for a team with many games per day, such as a placeholder, so its overflow games are joined to lines first.
    """
    day_window = Window.partitionBy("team_id", "game_date").orderBy("game_id")
    numbered_games = materialize(
        team_games.withColumn("slot", row_number().over(day_window)).withColumnRenamed(
            "team_id", "side_id"
        )
    )
    within_limit = col("slot") <= _PAIRED_GAMES_PER_DAY
    capped_games = numbered_games.filter(within_limit)
    overflow_games = numbered_games.filter(~within_limit)
    # A spell that ends on its start date contains no games. A player's remaining spells never overlap.
    nonempty_spells = spells.filter(_within_spell_sql("start_date"))
    in_spell = expr(f"team_id <=> side_id AND {_within_spell_sql('game_date')}")
    appearances = lines.selectExpr("game_id", "player_id AS seen_id")
    same_player = expr("player_id <=> seen_id")

    played = (
        nonempty_spells.join(capped_games, in_spell)
        .join(appearances, "game_id")
        .filter(same_player)
    )
    if not overflow_games.isEmpty():
        played = played.unionByName(
            overflow_games.join(appearances, "game_id").join(
                nonempty_spells, in_spell & same_player
            )
        )
    return played.groupBy("first_report_id").agg(
        count_distinct("game_date", "slot").alias("played")
    )


def _within_spell_sql(date_col: str) -> str:
    return f"{date_col} >= start_date AND coalesce({date_col} < end_date, true)"
