"""Transform raw string records from stats extracts into rows of the stats table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scorebook.functions.measures import safe_divide
from scorebook.operators.conform import cast_to_schema
from scorebook.operators.ranking import Ranking, add_ranks
from scorebook.schemas import (
    PER_GAME_RATES,
    PER_GAME_TOTALS,
    PLAYER_DETAILS,
    RATES,
    STATS_EXTRACT,
)

# Turnovers rank ascending because fewer is better. Players with no games (null rate) have the fewest, so rank first.
RATE_RANKINGS = tuple(
    (
        Ranking(rate, ascending=True, nulls_first=True)
        if rate == "tov_per_game"
        else Ranking(rate)
    )
    for rate in RATES
)

# Stats table columns that make up a player summary: player details, main totals, rates and ranks.
SUMMARY_COLUMNS = (
    "player_id",
    *PLAYER_DETAILS,
    *"gp min fga fg_pct reb ast tov stl blk pts fantasy_pts ingestion_date".split(),
    *PER_GAME_RATES,
    "pts_rank",
    *(f"{rate}_rank" for rate in PER_GAME_RATES),
    "pts_per_shot",
    "pts_per_shot_rank",
)


def cast_stats(records: DataFrame) -> DataFrame:
    """Cast the 64 stats columns to the extract schema."""
    return cast_to_schema(records, STATS_EXTRACT)


def add_rates(stats: DataFrame) -> DataFrame:
    """Add seven per-game averages and points per shot; null for a player without games or shots."""
    per_game = {
        f"{name}_per_game": safe_divide(name, "gp", 1) for name in PER_GAME_TOTALS
    }
    return stats.withColumns({**per_game, "pts_per_shot": safe_divide("pts", "fga", 2)})


def rank_rates(stats: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add a rank column for each rate. The rates are already rounded, so 25.04 and 24.96 tie."""
    return add_ranks(stats, RATE_RANKINGS, ["player_id"], within)


def build_stats_with_rates(records: DataFrame) -> DataFrame:
    """Cast the records, add their rates and set ``ingestion_date`` to ``run_date``."""
    return add_rates(cast_stats(records)).withColumn("ingestion_date", col("run_date"))


def curate_stats(records: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Build all 81 columns from records already deduplicated by player. Ranks are computed within each extract."""
    return rank_rates(build_stats_with_rates(records), ["run_date", *within])
