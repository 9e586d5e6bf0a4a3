"""Derive running scores, possessions and pace-adjusted metrics from play-by-play logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, greatest, lit

from scorebook.functions.measures import safe_divide, total
from scorebook.operators.latest import latest_revisions
from scorebook.operators.lookup import is_small
from scorebook.operators.timeline import (
    PrecedingAggregator,
    SkewAwareWindow,
    transform_per_key,
)
from scorebook.sources.scratch import stage

# Actions that only the team in possession can make. Others, such as fouls, do not indicate possession.
BALL_ACTIONS = ("two_pointer", "three_pointer", "free_throw", "rebound", "turnover")

# The play columns required by `matchups`.
MATCHUP_COLUMNS = (
    "game_id",
    "play_number",
    "season",
    "period",
    "team_id",
    "action",
    "pts",
    "on_court",
)

_GAME, _ORDER = ["game_id"], ["play_number"]


def current_plays(raw_plays: DataFrame) -> DataFrame:
    """Return the latest revision of each play."""
    return latest_revisions(raw_plays, [*_GAME, *_ORDER])


def with_margins(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Inner-join materialized, deduplicated ``plays`` to ``games`` and add the game state after each play.

    ``home_pts`` and ``away_pts`` are the points scored on the play, and ``home_margin`` is the home team's lead
    after it. If ``plays`` has an ``elapsed_secs`` column, its running maximum is added as ``clock``.
    """
    games_lookup = broadcast(games) if is_small(games) else games

    def add_margins(df: DataFrame, earlier: PrecedingAggregator) -> DataFrame:
        scored = df.join(games_lookup, _GAME).selectExpr(
            "*",
            "if(team_id = home_team_id, coalesce(pts, 0), 0L) AS home_pts",
            "if(team_id = away_team_id AND team_id != home_team_id, coalesce(pts, 0), 0L) AS away_pts",
        )
        margin_delta = col("home_pts") - col("away_pts")
        preceding_aggs = {"home_margin": (F.sum, margin_delta)}
        state_cols = {"home_margin": coalesce("home_margin", lit(0)) + margin_delta}
        if "elapsed_secs" in plays.columns:
            preceding_aggs["clock"] = (F.max, col("elapsed_secs"))
            state_cols["clock"] = greatest("clock", "elapsed_secs")
        return earlier(scored, _GAME, _ORDER, preceding_aggs).withColumns(state_cols)

    return transform_per_key(plays, _GAME, add_margins)


def possessions(plays: DataFrame, last_play_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per possession: a run of consecutive ball actions by one team within a period.

    A rebound that starts a possession is defensive. Any other is offensive and extends the possession.
    ``plays`` should be materialized. ``last_play_cols`` lists extra columns to take from the possession's last play.
    """
    actions = plays.filter(col("action").isin(*BALL_ACTIONS)).dropna(
        subset=["team_id", "period"]
    )
    action_flags = actions.selectExpr(
        *("game_id", "period", "play_number", "team_id", "pts", *last_play_cols),
        "int(action LIKE '%pointer') AS shots",
        *[
            f"int(action = '{action}') AS {action}s"
            for action in ("free_throw", "rebound", "turnover")
        ],
    )
    # play_number alone determines the order; the other columns are listed only to include them in `first` and `last`.
    window = SkewAwareWindow(
        action_flags,
        ["game_id", "period"],
        ["play_number", "rebounds", *last_play_cols],
    )
    return window.runs(
        "team_id", ["pts", "shots", "free_throws", "rebounds", "turnovers"]
    ).selectExpr(
        "game_id",
        "period",
        "run_number AS possession_number",
        "team_id",
        "first.play_number AS first_play",
        "last.play_number AS last_play",
        *("pts", "shots", "free_throws", "turnovers"),
        "rebounds - first.rebounds AS offensive_rebounds",
        *[f"last.{name}" for name in last_play_cols],
    )


def matchups(plays: DataFrame) -> DataFrame:
    """Aggregate materialized plays into ``possessions`` and ``pts`` per season, ``attack`` and ``defence``.

    Each side is a struct of a team_id and its five sorted players. As of a possession's last play, the attack is its
    team's latest lineup and the defence is the latest of any other team. Possessions are excluded unless both
    lineups have five players.
    """
    players_sql = "if(size(on_court) = 5 AND size(array_compact(on_court)) = 5, array_sort(on_court), NULL)"
    lineups = plays.filter("action = 'lineup' AND team_id IS NOT NULL").selectExpr(
        *_GAME,
        *_ORDER,
        "team_id",
        f"struct(play_number, struct(team_id, {players_sql} AS players) AS side) AS lineup",
    )
    possession_ends = possessions(plays, ["season"]).selectExpr(
        *_GAME, "last_play AS play_number", "team_id", "pts", "season"
    )
    events = stage(
        possession_ends.unionByName(lineups, allowMissingColumns=True).dropna(
            subset=_GAME
        )
    )
    with_lineups = transform_per_key(events, _GAME, _resolve_possession_lineups)
    complete = with_lineups.filter(
        "attack.players IS NOT NULL AND defence.players IS NOT NULL"
    )
    return complete.groupBy("season", "attack", "defence").agg(
        count("*").alias("possessions"), total("pts")
    )


def _resolve_possession_lineups(
    events: DataFrame, earlier: PrecedingAggregator
) -> DataFrame:
    """Resolve each possession's ``attack`` and ``defence`` from a union of possession-end and ``lineup`` events."""
    events = earlier(events, _GAME, _ORDER, {"latest": (F.max, col("lineup"))})
    # When consecutive lineups switch teams, the previous one remains the other team's latest until the next switch.
    other_team_lineup = expr(
        "if(latest.side.team_id != lineup.side.team_id, latest, NULL)"
    )
    events = earlier(events, _GAME, _ORDER, {"other": (F.max, other_team_lineup)})
    events = events.withColumn(
        "defence", expr("if(latest.side.team_id != team_id, latest.side, other.side)")
    )
    events = earlier(
        events.drop("latest", "other"),
        [*_GAME, "team_id"],
        _ORDER,
        {"own": (F.max, col("lineup"))},
    )
    return events.filter("lineup IS NULL").selectExpr(
        "season", "pts", "own.side AS attack", "defence"
    )


def compute_team_efficiency(possessions_df: DataFrame) -> DataFrame:
    """Compute points scored and allowed per 100 possessions, plus possession outcomes, for each game and team."""
    game_window = Window.partitionBy("game_id")
    opponent_totals = {
        f"opposing_{name}": F.sum(name).over(game_window) - col(name)
        for name in ("pts", "possessions")
    }
    return (
        possessions_df.withColumn(
            "second_chance_pts", expr("if(offensive_rebounds > 0, pts, 0)")
        )
        .groupBy("game_id", "team_id")
        .agg(
            count("*").alias("possessions"),
            *map(
                total, ("pts", "turnovers", "offensive_rebounds", "second_chance_pts")
            ),
        )
        .withColumns(opponent_totals)
        .withColumns(
            {
                "offensive_rating": safe_divide("100 * pts", "possessions"),
                "defensive_rating": safe_divide(
                    "100 * opposing_pts", "opposing_possessions"
                ),
                "turnover_rate": safe_divide("turnovers", "possessions"),
            }
        )
        .drop(*opponent_totals)
    )
