"""Exact ranking that avoids processing a large group in a single task.

A row's rank is one plus the number of rows strictly ahead of it. Ranks are computed by counting rows per
distinct value, taking a running sum from the best value down, and joining the result back to the rows.
A ``rank()`` window would instead sort each entire group in one task, once per ranked column, so it is used
only for groups whose row counts show them to be small.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnotnull, lit, struct

from scorebook.functions.parsing import quoted
from scorebook.operators.latest import latest_per_key
from scorebook.operators.lookup import Lookup
from scorebook.operators.prefix import aggregate_higher
from scorebook.operators.skew import HotKeys, shuffle_partitions
from scorebook.sources.scratch import materialize

# Beyond this many chained lookups, the cost of the larger generated code outweighs the saved shuffle.
_MAX_CHAINED_LOOKUPS = 8
_METRIC = "_metric"
_MERIT = "_merit"
_RANK = "_rank"
_TIES = "_ties"


@dataclass(frozen=True)
class Ranking:
    """Sort order for ranking a numeric column: descending with nulls last by default. Values compare as doubles."""

    column: str
    ascending: bool = False
    nulls_first: bool = False

    @property
    def name(self) -> str:
        """The name of the rank column."""
        return f"{self.column}_rank"

    @property
    def merit(self) -> str:
        """SQL expression for the score, a double where higher is better. Spark sorts NaN above every number."""
        score_expr = f"0D {'-' if self.ascending else '+'} {quoted(self.column)}"
        return (
            f"coalesce({score_expr}, double('NaN'))" if self.nulls_first else score_expr
        )


def add_ranks(
    rows: DataFrame,
    rankings: Sequence[Ranking],
    key: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add one rank column per ranking. Ties, including nulls, share a rank and leave a gap after it.

    Ranks are partitioned by ``within``, and ``key`` must be unique in each group. ``rows`` is scanned more than once.
    Intended for a few large groups, such as whole extracts; for many groups, see :func:`ranks_by_group`.
    """
    unpivoted = _unpivot_rankings(rows, rankings, [*within, *key])
    rank_lookup = _build_rank_lookup(
        unpivoted, [*within, _METRIC], reused=1 < len(rankings) <= _MAX_CHAINED_LOOKUPS
    )

    if len(rankings) <= (_MAX_CHAINED_LOOKUPS if rank_lookup.small else 1):
        for index, ranking in enumerate(rankings):
            probe = rows.withColumns({_METRIC: lit(index), _MERIT: expr(ranking.merit)})
            rows = rank_lookup.renamed(**{_RANK: ranking.name}).attach(
                probe, spread_by=key
            )
        return rows.drop(_METRIC, _MERIT)

    row_key = struct(*within, *key)
    ranks = (
        rank_lookup.attach(unpivoted, spread_by=key)
        .groupBy(row_key.alias("_row"))
        .agg(*_rank_pivot_columns(rankings))
    )
    return rows.join(ranks, row_key == col("_row")).drop("_row")


def ranks_by_group(
    rows: DataFrame,
    rankings: Sequence[Ranking],
    key: Sequence[str],
    within: Sequence[str],
) -> DataFrame:
    """Return each row's group, key and ranks, as in :func:`add_ranks` but optimized for many groups.

    Regular groups need one shuffle and one sort for all rankings. Only skewed groups are ranked from value counts.
    """
    id_cols = [*within, *key]
    hot_keys = HotKeys(rows, within, weight=len(rankings))
    regular_rows, skewed_rows = hot_keys.split(rows) if hot_keys else (rows, None)

    # Rows are exploded after this shuffle, so fix the partition count to keep small partitions from being coalesced.
    partitioned = regular_rows.repartition(
        shuffle_partitions(rows.sparkSession), *within
    )
    rank = F.rank().over(Window.partitionBy(_METRIC, *within).orderBy(desc(_MERIT)))
    unpivoted = _unpivot_rankings(partitioned, rankings, id_cols).withColumn(
        _RANK, rank
    )
    ranks = unpivoted.groupBy(*id_cols).agg(*_rank_pivot_columns(rankings))
    return (
        ranks.union(
            add_ranks(skewed_rows, rankings, key, within).select(*ranks.columns)
        )
        if hot_keys
        else ranks
    )


def top_n_with_ties(
    rows: DataFrame, score: Column, n: int, key: Sequence[str], within: Sequence[str]
) -> DataFrame:
    """Return the rows ranked in the top ``n`` of their group, with the rank in ``place``.

    The highest ``score`` ranks first, null scores are excluded, and all ties are kept.
    ``rows`` is scanned more than once.
    """
    scored = rows.withColumn(_MERIT, score).filter(isnotnull(_MERIT))
    join_keys = [*within, _MERIT]
    top_scores = latest_per_key(
        scored.groupBy(*join_keys).agg(count("*").alias(_TIES)), within, [_MERIT], n
    )
    running_count = F.sum(_TIES).over(Window.partitionBy(*within).orderBy(desc(_MERIT)))
    top_ranks = (
        top_scores.withColumn("_ahead", running_count - col(_TIES))
        .filter(f"_ahead < {n}")
        .selectExpr(*join_keys, "int(_ahead + 1) AS place")
    )
    return (
        Lookup.computed(top_ranks, join_keys)
        .attach(scored, spread_by=key, how="inner")
        .drop(_MERIT)
    )


def _unpivot_rankings(
    rows: DataFrame, rankings: Sequence[Ranking], id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot the scores into one row per input row and ranking."""
    score_exprs = ", ".join(ranking.merit for ranking in rankings)
    return rows.selectExpr(
        *id_cols, f"posexplode(array({score_exprs})) AS ({_METRIC}, {_MERIT})"
    )


def _rank_pivot_columns(rankings: Sequence[Ranking]) -> list[Column]:
    """Build aggregate expressions that pivot ranks back into one column per ranking."""
    return [
        expr(f"max(if({_METRIC} = {index}, {_RANK}, NULL)) AS {quoted(ranking.name)}")
        for index, ranking in enumerate(rankings)
    ]


def _build_rank_lookup(
    unpivoted: DataFrame, group_cols: Sequence[str], reused: bool
) -> Lookup:
    """Build a lookup from each group's distinct scores to their ranks, materialized if ``reused`` by several joins."""
    join_keys = [*group_cols, _MERIT]
    histogram = Lookup.computed(
        unpivoted.groupBy(*join_keys).agg(count("*").alias(_TIES)), join_keys
    )
    cumulative = aggregate_higher(
        histogram.table,
        group_cols,
        _MERIT,
        {"_ahead": (F.sum, col(_TIES))},
        histogram.small,
    )
    ranks = cumulative.selectExpr(
        *join_keys, f"int(coalesce(_ahead, 0) + 1) AS {_RANK}"
    )
    return Lookup(materialize(ranks) if reused else ranks, join_keys, histogram.small)
