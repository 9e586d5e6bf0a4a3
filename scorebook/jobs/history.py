"""Partitioned history tables covering all seasons: season totals and daily standings."""

from __future__ import annotations

import dataclasses
import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    greatest,
    lead,
    lit,
    trunc,
)

from scorebook.functions.measures import safe_divide, total
from scorebook.operators.ranking import Ranking, add_ranks
from scorebook.plans.lines import Scope, current_lines, lines_in_scope
from scorebook.plans.totals import player_totals
from scorebook.sources.scratch import materialize
from scorebook.sources.tables import Change, VersionedTable


def store_season_totals(game_log: DataFrame, path: str) -> VersionedTable:
    """Overwrite the totals partition of every season in ``game_log``, leaving other partitions unchanged."""
    table = VersionedTable(game_log.sparkSession, path)
    totals_df = player_totals(current_lines(game_log), per=["season", "season_type"])
    seasons = game_log.select("season").distinct().collect()
    table.commit(table.create(totals_df.schema, ["season"]), totals_df, Change(seasons))
    return table


def daily_standings(
    lines: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Compute every player's games, points, scoring average and its rank as of each day in a date range.

    Running totals are computed once per game date, then forward-filled over the days without a game.
    """
    date_window = Window.partitionBy("player_id").orderBy("since")
    running_totals_df = materialize(
        lines.filter(col("game_date") <= end_date)
        .groupBy("player_id", greatest("game_date", lit(start_date)).alias("since"))
        .agg(count("*").alias("gp"), total("pts"))
        .withColumns(
            {
                "gp": F.sum("gp").over(date_window),
                "pts": F.sum("pts").over(date_window),
                "until": coalesce(
                    date_sub(lead("since").over(date_window), 1), lit(end_date)
                ),
            }
        )
        .withColumn("pts_per_game", safe_divide("pts", "gp", 1))
    )
    daily_df = running_totals_df.selectExpr(
        "explode(sequence(unix_date(since), unix_date(until))) AS day", "*"
    )
    daily_df = daily_df.selectExpr(
        "date_from_unix_date(day) AS date_to", "player_id", "gp", "pts", "pts_per_game"
    )
    return add_ranks(daily_df, [Ranking("pts_per_game")], ["player_id"], ["date_to"])


def backfill_standings(
    game_log: DataFrame,
    path: str,
    scope: Scope,
    start_date: datetime.date,
    end_date: datetime.date,
) -> VersionedTable:
    """Backfill the daily standings for an inclusive date range, overwriting existing rows for those dates."""
    if start_date > end_date:
        raise ValueError(f"the first day, {start_date}, is after the last, {end_date}")
    lines_df = lines_in_scope(
        game_log,
        dataclasses.replace(scope, date_to=min(scope.date_to or end_date, end_date)),
    )
    standings_df = daily_standings(lines_df, start_date, end_date).withColumn(
        "month", trunc("date_to", "month")
    )

    table = VersionedTable(game_log.sparkSession, path)
    base = table.create(standings_df.schema, ["month"])
    dates = (
        start_date + datetime.timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    month_partitions = {(day.replace(day=1),) for day in dates}
    unchanged_df = table.read(base, month_partitions).filter(
        ~col("date_to").between(start_date, end_date)
    )
    table.commit(base, standings_df.unionByName(unchanged_df), Change(month_partitions))
    return table
