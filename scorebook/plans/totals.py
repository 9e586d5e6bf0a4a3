"""Aggregate box-score lines into season measures."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from scorebook.functions.measures import (
    STANDARD_WEIGHTS,
    count_double_figure_categories,
    exact_fantasy_points,
    fantasy_points,
    safe_divide,
    total,
)
from scorebook.operators.ranking import Ranking, add_ranks, ranks_by_group
from scorebook.schemas import BOX_SCORE_COUNTS, MEASURES, PLAYER_DETAILS
from scorebook.sources.scratch import materialize

# Maps each percentage column to its (numerator, denominator) columns.
PERCENTAGE_PARTS = {
    "w_pct": ("w", "gp"),
    "fg_pct": ("fgm", "fga"),
    "fg3_pct": ("fg3m", "fg3a"),
    "ft_pct": ("ftm", "fta"),
}
LOWER_IS_BETTER = ("l", "tov", "blka", "pf")
MEASURE_RANKINGS = tuple(
    Ranking(name, ascending=name in LOWER_IS_BETTER) for name in MEASURES
)

# Target number of scoring schemes per batch sent to the tasks.
SCHEMES_PER_PASS = 10_000


def player_totals(
    lines: DataFrame,
    per: Sequence[str] = (),
    details: Sequence[str] = tuple(PLAYER_DETAILS),
) -> DataFrame:
    """Aggregate the 29 measures by player and ``per`` columns, taking ``details`` from the latest line.

    Partial aggregation runs before the shuffle, so the player id shared by all guests causes no skew.
    Lines are first hash-aggregated by the detail columns, so only the much smaller result needs a sort.
    Spark cannot prune grouping columns, so request only the details you need.
    """
    # Encode the date and line id as one number, because max() over a struct would require a sort aggregate.
    recency = expr(f"unix_date(game_date) * {2**64}BD + line_id")
    totals_df = (
        lines.withColumn("double_figures", count_double_figure_categories())
        .groupBy("player_id", *per, *details)
        .agg(
            F.max(recency).alias("recency"),
            count("*").alias("gp"),
            count_if("won").alias("w"),
            count_if(~col("won")).alias("l"),
            count_if(col("double_figures") >= 2).alias("dd2"),
            count_if(col("double_figures") >= 3).alias("td3"),
            *map(total, ("secs", *BOX_SCORE_COUNTS)),
        )
    )
    if details:
        totals_df = totals_df.groupBy("player_id", *per).agg(
            max_by(struct(*details), "recency").alias("latest"),
            *map(total, ("gp", "w", "l", "dd2", "td3", "secs", *BOX_SCORE_COUNTS)),
        )
    percentages = {
        name: safe_divide(num, denom, 3)
        for name, (num, denom) in PERCENTAGE_PARTS.items()
    }
    derived = {"min": col("secs") / 60, "fantasy_pts": fantasy_points(), **percentages}
    return totals_df.withColumns(derived).select(
        *per, "player_id", *[f"latest.{name}" for name in details], *MEASURES
    )


def rank_measures(totals: DataFrame) -> DataFrame:
    """Add each player's overall rank for each of the 29 measures."""
    return add_ranks(materialize(totals), MEASURE_RANKINGS, ["player_id"])


def league_ranks(lines: DataFrame) -> DataFrame:
    """Rank players on each of the 29 measures, partitioned by season and league."""
    group_cols = ["season", "league_id"]
    totals_df = materialize(player_totals(lines, group_cols, details=()))
    return ranks_by_group(totals_df, MEASURE_RANKINGS, ["player_id"], group_cols)


def fantasy_scores(
    lines: DataFrame, rules: DataFrame, batch_size: int = SCHEMES_PER_PASS
) -> DataFrame:
    """Compute each player's fantasy points and rank per season for every scoring scheme in ``rules``.

    Lines are aggregated once. Schemes are hashed into batches of about ``batch_size``, and each batch
    is sent to the tasks as an array through a scalar subquery.
    """
    totals_df = materialize(
        lines.groupBy("player_id", "season").agg(
            count("*").alias("gp"), *map(total, STANDARD_WEIGHTS)
        )
    )
    num_batches = max(1, math.ceil(rules.count() / batch_size))
    batch_id = pmod(xxhash64("scheme"), lit(num_batches))
    batches = [
        rules.filter(batch_id == i).agg(collect_list(struct("*"))).scalar()
        for i in range(num_batches)
    ]
    with_schemes_df = reduce(
        DataFrame.union, [totals_df.withColumn("schemes", batch) for batch in batches]
    )
    score = exact_fantasy_points({name: f"{name}_weight" for name in STANDARD_WEIGHTS})
    scores_df = with_schemes_df.select("*", inline("schemes")).select(
        "scheme", "season", "player_id", "gp", score.alias("fantasy_pts")
    )
    ranked_df = add_ranks(
        scores_df, [Ranking("fantasy_pts")], ["player_id"], ["scheme", "season"]
    )
    return ranked_df.withColumnRenamed("fantasy_pts_rank", "score_rank")
