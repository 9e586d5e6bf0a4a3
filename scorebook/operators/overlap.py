"""Set overlap join: find members that share many groups without generating every pair in a large group.

Group sizes are computed first. Small groups, such as a team's line-up, produce a bounded number of pairs per member.
Large groups are prefix-filtered (Chaudhuri, Ganti and Kaushik, ICDE 2006): two members who share ``n`` groups
must share one that is not among either's ``n`` - 1 largest (the suffix). Candidate pairs are therefore generated
only from the remaining groups (the prefix), and suffix groups are looked up only for those candidates. The result
is exact, and a large group pairs only those members who belong to ``n`` groups of at least its size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from scorebook.operators.latest import latest_per_key
from scorebook.operators.lookup import Lookup
from scorebook.sources.scratch import materialize

# Groups with more members than this are large. Their self-join is split across tasks in tiles of this size.
TILE_SIZE = 64


def find_cooccurring_pairs(
    memberships: DataFrame,
    member_col: str,
    group_cols: Sequence[str],
    min_shared: int,
    sum_exprs: Mapping[str, Column],
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return member pairs (``low``, ``high``) with at least ``min_shared`` common groups, counted in ``shared``.

    ``memberships`` has one row per member and group. ``sum_exprs`` are summed over the shared groups and
    can reference the other columns of the two members' rows through the structs ``a`` and ``b``, in either order.
    """
    group_cols = list(group_cols)
    payload = struct(
        *[
            name
            for name in memberships.columns
            if name != member_col and name not in group_cols
        ]
    )
    rows = materialize(
        memberships.select(
            col(member_col).alias("member"), *group_cols, payload.alias("a")
        )
    )
    partners = rows.toDF("partner", *group_cols, "b")
    large_groups = materialize(
        rows.groupBy(*group_cols)
        .agg(count("*").alias("size"))
        .filter(col("size") > tile_size)
    )

    if large_groups.isEmpty():
        cooccurrences = rows.join(partners, group_cols).filter("member < partner")
    else:
        with_size = Lookup.of(large_groups, group_cols).attach(
            rows, spread_by=["member"]
        )
        prefix_filter = _build_prefix_filter(
            with_size.filter(isnotnull("size")), group_cols, min_shared
        )
        prefix_rows = prefix_filter.attach(with_size, spread_by=group_cols).filter(
            f"size IS NULL OR {_order(group_cols)} <= cut"
        )
        prefix_matches = _generate_candidate_pairs(
            materialize(prefix_rows.drop("beyond")), group_cols, tile_size
        )
        candidates = materialize(prefix_matches.select("member", "partner").distinct())
        suffix_matches = (
            prefix_filter.attach(candidates, spread_by=["partner"], how="inner")
            .select("member", "partner", inline("beyond"))
            .select("member", "partner", "order.*", "a")
            .join(partners, ["partner", *group_cols])
        )
        cooccurrences = prefix_matches.union(
            suffix_matches.select(*prefix_matches.columns)
        )
    return (
        cooccurrences.groupBy(
            least("member", "partner").alias("low"),
            greatest("member", "partner").alias("high"),
        )
        .agg(
            count("*").alias("shared"),
            *[F.sum(expr).alias(name) for name, expr in sum_exprs.items()],
        )
        .filter(col("shared") >= min_shared)
    )


def _order(group_cols: Sequence[str]) -> str:
    return f"struct(size, {', '.join(group_cols)})"


def _build_prefix_filter(
    large_group_rows: DataFrame, group_cols: Sequence[str], min_shared: int
) -> Lookup:
    """Build a lookup of each member's last large prefix group (``cut``, if any) and suffix groups (``beyond``)."""
    largest_first = F.expr(
        f"sort_array(collect_list(struct({_order(group_cols)} AS order, a)), false) AS largest"
    )
    return Lookup.computed(
        latest_per_key(large_group_rows, ["member"], ["size", *group_cols], min_shared)
        .groupBy("member")
        .agg(largest_first)
        .select(
            "member",
            get("largest", min_shared - 1)["order"].alias("cut"),
            F.slice("largest", 1, min_shared - 1).alias("beyond"),
        ),
        ["member"],
    )


def _generate_candidate_pairs(
    prefix_rows: DataFrame, group_cols: Sequence[str], tile_size: int
) -> DataFrame:
    """Pair members that share a prefix group using a tiled self-join. ``member`` is the one with the lower ``cut``."""
    num_tiles = ceil(coalesce("size", lit(1)) / tile_size)
    member_tile = pmod(xxhash64("member"), num_tiles)
    all_tiles = explode(sequence(lit(0), num_tiles - 1))
    left = prefix_rows.select(
        *group_cols, member_tile, all_tiles, "member", struct("cut", "member"), "a"
    )
    right = prefix_rows.select(
        *group_cols, all_tiles, member_tile, "member", struct("cut", "member"), "a"
    )
    join_keys = [*group_cols, "row_tile", "column_tile"]
    return (
        left.toDF(*join_keys, "member", "turn", "a")
        .join(right.toDF(*join_keys, "partner", "partner_turn", "b"), join_keys)
        .filter("turn < partner_turn")
        .select("member", "partner", "a", "b")
    )
