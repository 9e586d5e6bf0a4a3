"""Approximate aggregations using sketches whose size does not grow with the data."""

from __future__ import annotations

import bisect
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    trunc,
)

from scorebook.functions.measures import total
from scorebook.sources.scratch import materialize

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14
# A quantile's rank error is at most 1/QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 2000
# Approximate ranks have a resolution of 1/RANK_STEPS of the player count.
RANK_STEPS = 400

GAME_METRICS = ("secs", "pts", "reb", "ast")
PERCENT_LEVELS = (25, 50, 75, 90, 99)


def active_players(lines: DataFrame) -> DataFrame:
    """Return line counts and approximate distinct player counts by month, by season and overall.

    HyperLogLog sketches are built once per month, then merged for the coarser grains.
    """
    monthly_df = lines.groupBy(
        "season", trunc("game_date", "month").alias("game_month")
    ).agg(
        F.count("*").alias("line_count"),
        hll_sketch_agg("player_id", SKETCH_PRECISION).alias("players"),
    )
    approx_players = hll_sketch_estimate(hll_union_agg("players", True)).alias(
        "approx_players"
    )
    rollup_dfs = [
        monthly_df.groupBy(*keys)
        .agg(total("line_count"), approx_players)
        .select(lit(grain).alias("grain"), "*")
        for grain, keys in {
            "month": ["season", "game_month"],
            "season": ["season"],
            "all": [],
        }.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        rollup_dfs,
    )


def game_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = PERCENT_LEVELS
) -> DataFrame:
    """Compute approximate percentiles of single-game playing time, points, rebounds and assists per season."""
    quantiles = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        lines.unpivot("season", list(GAME_METRICS), "metric", "value")
        .filter(isnotnull("value"))
        .groupBy("season", "metric")
        .agg(
            F.count("*").alias("value_count"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("at"),
        )
        .select("*", explode("at").alias("percent_level", "approx_value"))
        .select("season", "metric", "percent_level", "value_count", "approx_value")
    )


def approximate_ranks(
    stats: DataFrame, metrics: Sequence[str] = ("min", "fantasy_pts")
) -> DataFrame:
    """Estimate each player's descending rank per metric, to within 1% of the player count, without shuffling rows.

    Values are bucketed by evenly spaced approximate quantiles and ranked by the fraction of quantiles above them.
    """
    metrics_df = materialize(stats.select("player_id", *metrics))
    levels = expr(
        "array("
        + ", ".join(f"{(step + 0.5) / RANK_STEPS}D" for step in range(RANK_STEPS))
        + ")"
    )
    sketches = [
        struct(F.count(name), percentile_approx(name, levels, QUANTILE_ACCURACY))
        for name in metrics
    ]

    ranked_dfs = []
    for name, (count, quantiles) in zip(
        metrics, metrics_df.agg(*sketches).first(), strict=True
    ):
        quantiles = quantiles or [0.0]
        bounds = [-math.inf, *sorted({quantile + 0.0 for quantile in quantiles})]
        fractions_above = [
            1 - bisect.bisect_right(quantiles, lower_bound) / len(quantiles)
            for lower_bound in bounds
        ]
        rank_literals = ", ".join(
            f"{min(count, 1 + round(fraction * count))}L"
            for fraction in fractions_above
        )
        non_null_df = metrics_df.filter(isnotnull(name)).select(
            "player_id", (col(name) + 0.0).alias("metric_value")
        )
        binned_df = Bucketizer(
            splits=[*bounds, math.inf], inputCol="metric_value", outputCol="step"
        ).transform(non_null_df)
        rank = expr(f"array({rank_literals})[int(step)]").alias("approx_rank")
        ranked_dfs.append(
            binned_df.select(
                lit(name).alias("metric"), "player_id", "metric_value", rank
            )
        )
    return reduce(DataFrame.union, ranked_dfs)
