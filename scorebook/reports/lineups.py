"""Performance metrics for five-player lineups."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorebook.functions.measures import safe_divide, total
from scorebook.plans.possessions import MATCHUP_COLUMNS, matchups
from scorebook.sources.scratch import stage


def lineup_ratings(plays: DataFrame) -> DataFrame:
    """Aggregate offensive and defensive possessions and points by season, team and lineup.

    ``net_rating`` is the point differential per 100 possessions.
    """
    stat_cols = ("off_possessions", "pts_for", "def_possessions", "pts_against")
    stack_expr = (
        "stack(2, attack, possessions, pts, 0L, 0L, defence, 0L, 0L, possessions, pts)"
    )
    return (
        matchups(stage(plays.select(*MATCHUP_COLUMNS)))
        .selectExpr("season", f"{stack_expr} AS (side, {', '.join(stat_cols)})")
        .selectExpr("*", "side.team_id", "array_join(side.players, ',') AS lineup")
        .groupBy("season", "team_id", "lineup")
        .agg(*map(total, stat_cols))
        .withColumn(
            "net_rating",
            100
            * (
                safe_divide("pts_for", "off_possessions")
                - safe_divide("pts_against", "def_possessions")
            ),
        )
    )
