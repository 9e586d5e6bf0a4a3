"""Deduplicate the game log to the latest revision of each line and filter it by scope."""

from __future__ import annotations

import datetime
import itertools
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
)

from scorebook.operators.latest import latest_per_key
from scorebook.operators.lookup import Lookup

_ARGUMENT_TYPES = {"season": "string", "season_type": "string", "date_to": "date"}


@dataclass(frozen=True)
class Scope:
    """Filters that select the games a job covers. Omitted arguments apply no filter, and ``date_to`` is inclusive."""

    season: str | None = None
    season_type: str | None = None
    date_to: datetime.date | None = None

    def tests(self) -> dict[str, Column]:
        """Return the filter predicate for each argument that is set."""
        predicates = {
            "season": col("season") == self.season,
            "season_type": col("season_type") == self.season_type,
            "date_to": col("game_date") <= self.date_to,
        }
        return {
            name: predicate
            for name, predicate in predicates.items()
            if getattr(self, name) is not None
        }

    def covers(self) -> Column:
        """Return a condition that is true for lines matching all predicates."""
        return reduce(operator.and_, self.tests().values(), lit(True))


ALL_GAMES = Scope()


def current_lines(game_log: DataFrame) -> DataFrame:
    """Return the latest revision of each line. A log without a ``revision`` column is treated as already current."""
    return (
        latest_per_key(game_log, ["line_id"], ["revision"])
        if "revision" in game_log.columns
        else game_log
    )


def lines_in_scope(game_log: DataFrame, scope: Scope) -> DataFrame:
    """Return the current lines that match ``scope``.

    A correction can move a line out of scope, so simply filtering before deduplication would return a stale revision.
    The filter is still pushed down to the scan; for out-of-scope rows, only the keys of corrections are shuffled.
    """
    in_scope = scope.covers()
    if scope == ALL_GAMES or "revision" not in game_log.columns:
        return current_lines(game_log).filter(in_scope)
    is_correction = col("revision") > game_log.agg(F.min("revision")).scalar()
    out_of_scope_corrections = game_log.filter(~in_scope & is_correction).select(
        "line_id", "revision"
    )
    candidates = game_log.filter(in_scope).withColumn("_covered", lit(True))
    current = current_lines(
        candidates.unionByName(out_of_scope_corrections, allowMissingColumns=True)
    )
    return current.filter("_covered").drop("_covered")


def players_in_scope(game_log: DataFrame, scope: Scope) -> DataFrame:
    """Return the distinct ``player_id`` values with a line in scope."""
    return lines_in_scope(game_log, scope).select("player_id").distinct()


def with_game_teams(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Add the ``home_team_id`` and ``away_team_id`` of each line's game; null if the game is not in ``games``.

    The schedule is read directly from files, so adaptive query execution handles skewed games. Salting would
    compute the lines twice, once just to count them.
    """
    teams_lookup = Lookup.of(
        games.select("game_id", "home_team_id", "away_team_id"), ["game_id"]
    )
    return teams_lookup.attach(lines)


def scope_sizes(lines: DataFrame, scope: Scope) -> DataFrame:
    """Count the matching lines, games and players for every subset of the scope's filters.

    All subsets are computed in a single pass: each line is counted under both its game and its player, and a
    game or player is in scope if it has at least one matching line.
    """
    predicates = scope.tests()
    subsets = [
        subset
        for size in range(len(predicates) + 1)
        for subset in itertools.combinations(predicates, size)
    ]
    conditions = [
        " AND ".join(f"passes_{name}" for name in subset) or "true"
        for subset in subsets
    ]
    entity_counts = (
        lines.withColumns(
            {f"passes_{name}": predicate for name, predicate in predicates.items()}
        )
        .selectExpr("*", "stack(2, true, game_id, false, player_id) AS (is_game, id)")
        .groupBy("is_game", "id")
        .agg(
            array(*[expr(f"count_if({condition})") for condition in conditions]).alias(
                "lines_by_way"
            )
        )
    )
    sizes = [
        struct(
            lit(list(subset)).cast("array<string>").alias("given"),
            expr(
                f"coalesce(sum(lines_by_way[{index}]) FILTER (WHERE is_game), 0) AS line_count"
            ),
            expr(f"count_if(is_game AND lines_by_way[{index}] > 0) AS game_count"),
            expr(
                f"count_if(NOT is_game AND lines_by_way[{index}] > 0) AS player_count"
            ),
        )
        for index, subset in enumerate(subsets)
    ]
    argument_cols = [
        when(array_contains("given", name), lit(getattr(scope, name)))
        .cast(sql_type)
        .alias(name)
        for name, sql_type in _ARGUMENT_TYPES.items()
    ]
    summary = entity_counts.agg(array(*sizes).alias("sizes"))
    return summary.select(inline("sizes")).select(
        *argument_cols, "line_count", "game_count", "player_count"
    )
