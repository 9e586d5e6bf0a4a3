"""Teammate reports. Both functions take the current game log records and exclude guest players."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from scorebook.functions.measures import total
from scorebook.operators.components import connected_components
from scorebook.operators.lookup import Lookup
from scorebook.operators.overlap import find_cooccurring_pairs
from scorebook.sources.scratch import materialize


def teammate_pairs(game_log: DataFrame, min_games: int = 10) -> DataFrame:
    """Aggregate games, wins and points for teammate pairs with at least ``min_games`` shared games."""
    appearances = (
        game_log.filter(~col("is_guest"))
        .groupBy("game_id", "team_id", "player_id")
        .agg(total("pts"), (count_if("won") > 0).alias("won"))
    )
    pair_metrics = {
        "shared_wins": expr("int(a.won AND b.won)"),
        "combined_pts": expr("a.pts + b.pts"),
    }
    pairs = find_cooccurring_pairs(
        appearances, "player_id", ["game_id", "team_id"], min_games, pair_metrics
    )
    return pairs.withColumnsRenamed(
        {"low": "player_a", "high": "player_b", "shared": "shared_games"}
    )


def teammate_pools(game_log: DataFrame) -> DataFrame:
    """Find the connected components of the teammate graph, each identified by its minimum player ID.

    Instead of pairing all teammates, link each player to one anchor per roster (team and season). This
    produces the same components with only one edge per roster membership.
    """
    roster_keys = ["team_id", "season"]
    members = materialize(
        game_log.filter(~col("is_guest")).select("player_id", *roster_keys).distinct()
    )
    anchors = Lookup.computed(
        members.groupBy(*roster_keys).agg(F.min("player_id").alias("anchor")),
        roster_keys,
    )
    edges = anchors.attach(members, spread_by=["player_id"]).selectExpr(
        "player_id AS a", "anchor AS b"
    )

    components = connected_components(edges).withColumnRenamed("node", "player_id")
    pools = components.groupBy("component").agg(
        F.min("player_id").alias("pool_id"), count("*").alias("pool_size")
    )
    return (
        Lookup.computed(pools, ["component"])
        .attach(components, spread_by=["player_id"])
        .drop("component")
    )
