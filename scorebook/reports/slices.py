"""Breakdowns of the curated tables by team, country, position and draft class, plus metric correlations."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    covar_pop,
    get,
    grouping_id,
    isnotnull,
    lit,
    min_by,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from scorebook.functions.measures import safe_divide, total
from scorebook.functions.people import parse_primary_position
from scorebook.operators.lookup import Lookup
from scorebook.operators.prefix import aggregate_higher
from scorebook.operators.ranking import Ranking, add_ranks, top_n_with_ties
from scorebook.reports.dashboard import with_profile
from scorebook.schemas import RATES
from scorebook.sources.scratch import materialize

FIRST_ROUND_PICKS = 30
CORRELATED_METRICS = tuple(sorted(("age", "height_cm", "weight_kg", *RATES)))


def slicer_cube(stats: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate totals over a cube of team, country and position.

    ``slice_level`` is the grouping ID, a bitmask of rolled-up dimensions: team = 4, country = 2, position = 1.
    """
    dimensions = ("team_id", "country", "position")
    measures = ("gp", "pts", "reb", "ast")
    return (
        with_profile(stats, profiles, "country", "position")
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("slice_level"),
            count("*").alias("player_count"),
            *map(total, measures),
        )
        .select(
            "slice_level",
            *dimensions,
            "player_count",
            *measures,
            safe_divide("pts", "gp").alias("pts_per_game"),
        )
    )


def slicer_leaderboards(
    stats: DataFrame, profiles: DataFrame, places: int = 3
) -> DataFrame:
    """Return the top scorers for each team, country and position, including ties."""
    player_cols = ["player_id", "player_name", "pts_per_game"]
    scorers = stats.select(*player_cols, col("team_id").cast("string").alias("team"))
    unpivoted = (
        materialize(with_profile(scorers, profiles, "country", "position"))
        .unpivot(player_cols, ["team", "country", "position"], "slicer", "slice_value")
        .filter(isnotnull("slice_value"))
    )
    leaders = top_n_with_ties(
        unpivoted, col("pts_per_game"), places, ["player_id"], ["slicer", "slice_value"]
    )
    return leaders.select(
        "slicer", "player_id", "slice_value", "place", "player_name", "pts_per_game"
    )


def position_percentiles(stats: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute points, rebounds and assists percentiles (cumulative distribution) within each position group."""
    rates = {name: f"{name}_per_game" for name in ("pts", "reb", "ast")}
    group_col = coalesce(parse_primary_position("position"), lit("unknown")).alias(
        "position_group"
    )
    players = materialize(
        with_profile(stats, profiles, "position").select(
            "player_id", group_col, *rates.values()
        )
    )
    # Small enough to broadcast: one row for each of the four position groups.
    group_counts = players.groupBy("position_group").agg(
        *[count(rate).alias(name) for name, rate in rates.items()]
    )
    ranked = add_ranks(
        players,
        [Ranking(rate) for rate in rates.values()],
        ["player_id"],
        ["position_group"],
    )
    percentiles = [
        when(isnotnull(rate), safe_divide(f"{name} - {rate}_rank + 1", name)).alias(
            f"{name}_percentile"
        )
        for name, rate in rates.items()
    ]
    return ranked.join(broadcast(group_counts), "position_group").select(
        "player_id", "position_group", *percentiles
    )


def draft_class_report(stats: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate performance by draft year and pick band (first round, later or undrafted)."""
    pick = col("draft_number")
    pick_band = (
        when(pick > FIRST_ROUND_PICKS, "later")
        .when(pick >= 1, "first_round")
        .otherwise("none")
    )
    sort_key = when(
        isnotnull("pts_per_game"), struct(-col("pts_per_game"), "player_id")
    )
    return (
        stats.join(
            profiles.select(
                "player_id", "draft_year", pick_band.alias("pick_band"), "height_cm"
            ),
            "player_id",
        )
        .groupBy("draft_year", "pick_band")
        .agg(
            count("*").alias("player_count"),
            total("gp"),
            total("pts"),
            safe_divide("coalesce(sum(pts), 0)", "sum(gp)").alias("pts_per_game"),
            avg("height_cm").alias("mean_height_cm"),
            min_by("player_id", sort_key).alias("best_player_id"),
        )
    )


def efficiency_frontier(
    stats: DataFrame, profiles: DataFrame, min_games: int = 10
) -> DataFrame:
    """Return the qualified players on each position's Pareto frontier of points per game and points per shot.

    Avoids pairwise comparisons: a point is on the frontier if it has the highest efficiency at its scoring
    level and strictly higher efficiency than any point at a higher scoring level.
    """
    key_cols = ["position", "pts_per_game", "pts_per_shot"]
    qualified = stats.filter(col("gp") >= min_games).dropna(subset=key_cols[1:])
    players = materialize(
        with_profile(qualified, profiles, "position").select(
            "player_id", "player_name", *key_cols
        )
    )
    levels = Lookup.computed(
        players.groupBy(*key_cols[:2]).agg(F.max("pts_per_shot").alias("pts_per_shot")),
        key_cols,
    )
    aggregations = {"best_above": (F.max, col("pts_per_shot"))}
    frontier = aggregate_higher(
        levels.table, ["position"], "pts_per_game", aggregations, levels.small
    ).filter("best_above IS NULL OR pts_per_shot > best_above")
    frontier_players = Lookup(frontier, key_cols, levels.small).attach(
        players, spread_by=["player_id"], how="inner"
    )
    return frontier_players.select(
        "player_id", "position", "player_name", "pts_per_game", "pts_per_shot"
    )


def metric_correlations(stats: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each metric pair's Pearson correlation over players with both values; null if either is constant."""
    metrics = with_profile(stats, profiles, "height_cm", "weight_kg").select(
        *CORRELATED_METRICS
    )
    # Aggregates ignore the all-null row, but it guarantees an output row per pair even for empty input.
    null_row = stats.sparkSession.range(1).selectExpr(
        *["double(NULL)"] * len(CORRELATED_METRICS)
    )
    metric_pairs = list(itertools.combinations(CORRELATED_METRICS, 2))
    pairs_sql = ", ".join(
        f"struct({a} + 0 * {b} AS a, {b} + 0 * {a} AS b)" for a, b in metric_pairs
    )
    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    metric_a_names, metric_b_names = (
        lit(list(names)) for names in zip(*metric_pairs, strict=True)
    )
    return (
        metrics.union(null_row)
        .selectExpr(f"posexplode(array({pairs_sql})) AS (index, both)")
        .select("index", "both.*")
        .groupBy("index")
        .agg(
            count("a").alias("player_count"),
            when(has_variance, pearson).alias("correlation"),
        )
        .select(
            get(metric_a_names, "index").alias("metric_a"),
            get(metric_b_names, "index").alias("metric_b"),
            "player_count",
            "correlation",
        )
    )
