"""Test ranking operators against the definition of rank: one plus the number of strictly preceding rows."""

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from scorebook.operators.ranking import (
    Ranking,
    add_ranks,
    ranks_by_group,
    top_n_with_ties,
)
from scorebook.plans.stats import add_rates, rank_rates
from tests.support import sort_rows, collect_sorted_rows, table

VALUE_STRATEGY = st.sampled_from(
    [None, -1e300, -2.5, -0.0, 0.0, 1e-9, 0.1, 25.0, 25.0, 25.001, 1e300]
)
ROWS = st.lists(
    st.tuples(st.sampled_from(["crowded"] * 6 + ["other", None]), VALUE_STRATEGY),
    min_size=20,
    max_size=60,
)
RANKINGS = [
    Ranking("a"),
    Ranking("b", ascending=True),
    Ranking("c", ascending=True, nulls_first=True),
]


def make_ranking_df(spark, rows):
    indexed_rows = [
        (n, team, value, value, value) for n, (team, value) in enumerate(rows)
    ]
    return table(
        spark, "id bigint, team string, a double, b double, c double", indexed_rows
    )


def compute_expected_rank(rows, team, value, ranking):
    def sorts_before(other):
        if None in (other, value):
            return other != value and (other is None) == ranking.nulls_first
        return other < value if ranking.ascending else other > value

    return 1 + sum(
        sorts_before(other) for other_team, other in rows if other_team == team
    )


@pytest.mark.parametrize("rank", [add_ranks, ranks_by_group])
@given(rows=ROWS)
@example(rows=[])
def test_rank_is_one_plus_preceding_row_count(spark, either_size, rank, rows):
    ranked_df = rank(make_ranking_df(spark, rows), RANKINGS, ["id"], ["team"])
    expected = [
        (n, *(compute_expected_rank(rows, *row, ranking) for ranking in RANKINGS))
        for n, row in enumerate(rows)
    ]
    assert (
        collect_sorted_rows(ranked_df, "id", *[ranking.name for ranking in RANKINGS])
        == expected
    )


@given(rows=ROWS)
def test_top_n_includes_ties_and_excludes_nulls(spark, either_size, rows):
    expected_ranks = [
        (n, compute_expected_rank(rows, *row, RANKINGS[0]))
        for n, row in enumerate(rows)
        if row[1] is not None
    ]
    top_df = top_n_with_ties(
        make_ranking_df(spark, rows), col("a"), 3, ["id"], ["team"]
    )
    assert collect_sorted_rows(top_df, "id", "place") == sort_rows(
        entry for entry in expected_ranks if entry[1] <= 3
    )


def test_rates_are_ranked_after_rounding_and_null_turnover_rate_ranks_first(spark):
    totals_df = table(
        spark,
        "player_id bigint, gp int, pts int, fga int, tov int",
        [
            (1, 25, 626, 400, 50),
            (2, 25, 624, 480, 75),
            (3, 4, 23, 40, 1),
            (4, 1, 2, 0, 0),
            (5, 0, 0, 0, 0),
        ],
    ).withColumns(dict.fromkeys(["reb", "ast", "stl", "blk", "min"], lit(0)))
    rate_columns = ("pts_per_game", "tov_per_game", "pts_per_shot")
    columns = [name for rate in rate_columns for name in (rate, f"{rate}_rank")]
    assert collect_sorted_rows(
        rank_rates(add_rates(totals_df)), "player_id", *columns
    ) == [
        (1, 25.0, 1, 2.0, 4, 1.57, 1),
        (2, 25.0, 1, 3.0, 5, 1.3, 2),
        (3, 5.8, 3, 0.3, 3, 0.58, 3),
        (4, 2.0, 4, 0.0, 2, None, 4),
        (5, None, 5, None, 1, None, 4),
    ]
