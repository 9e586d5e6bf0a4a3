"""Test the join, merge, graph, nearest-neighbour and linear solver operators against brute-force results."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import collect_list, expr, spark_partition_id

from scorebook.operators.components import connected_components
from scorebook.operators.concurrency import run_concurrently
from scorebook.operators.conform import (
    MissingColumnsError,
    cast_to_schema,
    conform_to_schema,
)
from scorebook.operators.latest import latest_revisions
from scorebook.operators.linear_system import solve
from scorebook.operators.lookup import SMALL_TABLE_SETTING, Lookup, is_small
from scorebook.operators.merge import count_new_keys, successive_upserts
from scorebook.operators.neighbours import nearest_neighbours
from scorebook.operators.overlap import find_cooccurring_pairs
from scorebook.operators.skew import HOT_KEY_SETTING, HotKeys
from scorebook.schemas import INT, STRING, build_schema
from tests.support import (
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    count_shuffled_rows,
    table,
    using,
)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_is_null_safe_and_preserves_hot_key_rows(spark, either_size, how):
    names = {1: "crowded", 2: "rare", None: "nobody", 9: "unused"}
    rows = list(enumerate([1] * 50 + [None] * 20 + [2, 3]))
    lookup = Lookup.of(table(spark, "key int, name string", names.items()), ["key"])
    joined_df = lookup.attach(table(spark, "id int, key int", rows), ["id"], how)
    assert collect_sorted_rows(joined_df) == [
        (n, key, names.get(key)) for n, key in rows if how == "left" or key in names
    ]


def test_large_lookup_spreads_hot_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(3000).selectExpr("id", "if(id < 2500, 0, id) AS key")
    lookup = Lookup.of(
        spark.range(3000).selectExpr("id AS key", "-id AS value"), ["key"]
    )
    joined_df = lookup.attach(skewed_df, ["id"])
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert (
        max(Counter(joined_df.select(spark_partition_id(), "value").collect()).values())
        < 1400
    )


def test_is_small_measures_bytes_not_rows(spark):
    with using(spark, {SMALL_TABLE_SETTING: "1000"}):
        assert is_small(table(spark, "text string", [("short",), (None,)]))
        assert not is_small(table(spark, "text string", [("long" * 300,)]))


def test_hot_key_split_caps_key_count_and_preserves_all_rows(spark, as_if_large):
    skewed_df = spark.range(4000).selectExpr("id", "if(id < 2000, 0, id % 100) AS key")
    regular_df, hot_df = HotKeys(skewed_df, ["key"]).split(skewed_df)
    hot_keys = collect_sorted_rows(hot_df.select("key").distinct())
    assert (0,) in hot_keys and len(hot_keys) == 16
    assert collect_sorted_rows(regular_df.union(hot_df)) == collect_sorted_rows(
        skewed_df
    )


def test_upserts_replace_whole_rows_and_ignore_stale_updates(spark):
    target_df = table(spark, "id int, day int, pts int", [(1, 5, 10), (2, 5, 20)])
    updates = [
        (1, 7, None, 1),
        (3, 7, 30, 1),
        (1, 6, 11, 2),
        (2, 6, 21, 2),
        (4, 6, 41, 2),
        (3, 7, 32, 3),
    ]
    updates_df = table(spark, "id int, day int, pts int, step int", updates)
    snapshot_rows = collect_sorted_rows(
        successive_upserts(target_df, updates_df, ["id"], "day", "step", 3),
        "step",
        "id",
        "pts",
    )
    assert [
        {key: pts for row_step, key, pts in snapshot_rows if row_step == step}
        for step in (1, 2, 3)
    ] == [
        {1: None, 2: 20, 3: 30},
        {1: None, 2: 21, 3: 30, 4: 41},
        {1: None, 2: 21, 3: 32, 4: 41},
    ]
    assert len(snapshot_rows) == 11
    assert collect_sorted_rows(
        count_new_keys(target_df, updates_df, ["id"], "step")
    ) == [(1, 1), (2, 1)]


def test_conform_to_schema_aligns_by_name_and_raises_on_missing_columns(spark):
    schema = build_schema(gp=INT, name=STRING)
    raw_df = table(spark, "EXTRA string, NAME string, GP string", [("x", "Bo", "12.0")])
    conformed_df = conform_to_schema(cast_to_schema(raw_df, schema), schema)
    assert (conformed_df.columns, collect_sorted_rows(conformed_df)) == (
        ["gp", "name"],
        [(12, "Bo")],
    )
    with pytest.raises(MissingColumnsError, match="gp"):
        conform_to_schema(raw_df.drop("GP"), schema)


def test_concurrent_actions_all_finish_before_an_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


@pytest.mark.parametrize("edges_per_task", [40, 10_000])
def test_connected_components_of_long_chain_star_and_isolated_nodes(
    spark, either_size, edges_per_task
):
    chain = random.Random(1).sample(range(-100, 100), 120)
    star = [2**63 - 1, *range(1000, 1080)]
    edges = [
        *itertools.pairwise(chain),
        *[(star[0], leaf) for leaf in star],
        (500, 500),
        (600, 601),
        (601, 600),
    ]
    labels_df = connected_components(
        table(spark, "a bigint, b bigint", edges), edges_per_task
    )
    components = labels_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in components) == sorted(
        map(sorted, [chain, star, [500], [600, 601]])
    )


@pytest.mark.parametrize(("min_shared", "tile_size"), [(1, 4), (3, 2), (3, 4), (3, 25)])
def test_cooccurring_pairs_match_brute_force_with_skewed_group(
    spark, either_size, min_shared, tile_size
):
    rng = random.Random(2)
    groups = [range(25), *(rng.sample(range(12), rng.randint(1, 6)) for _ in range(25))]
    pair_counts, pair_points = Counter(), Counter()
    for group_id, members in enumerate(groups):
        for pair in itertools.combinations(sorted(members), 2):
            pair_counts[pair] += 1
            pair_points[pair] += group_id * sum(pair)
    rows = [
        (group_id, member, group_id * member)
        for group_id, members in enumerate(groups)
        for member in members
    ]
    memberships_df = table(spark, "game int, id int, pts int", rows)
    sum_exprs = {"pts": expr("a.pts + b.pts")}
    pairs_df = find_cooccurring_pairs(
        memberships_df, "id", ["game"], min_shared, sum_exprs, tile_size
    )
    assert collect_sorted_rows(pairs_df) == sort_rows(
        (*pair, n, pair_points[pair])
        for pair, n in pair_counts.items()
        if n >= min_shared
    )


def generate_point_clouds():
    rng = np.random.default_rng(4)
    rounded_points = np.round(rng.exponential(size=(900, 3)), 1)
    return {
        "spread": rng.normal(size=(1500, 3)),
        "coarse, with copies and an outlier": np.vstack(
            [rounded_points, np.ones((500, 3)), [[1e9, 0, 0]]]
        ),
        "on a line": np.outer(np.arange(300.0), [1, 0, 0]),
        "all alike": np.zeros((20, 3)),
        "too few": np.eye(3),
        "alone": np.ones((1, 3)),
    }


@pytest.mark.parametrize("cloud", generate_point_clouds())
@pytest.mark.parametrize("points_per_cell", [40, 10_000])
def test_nearest_neighbours_match_brute_force(spark, cloud, points_per_cell):
    points = generate_point_clouds()[cloud]
    points_df = table(
        spark,
        "id bigint, x double, y double, z double",
        [(n, *point) for n, point in enumerate(points)],
    )
    actual = collect_sorted_rows(
        nearest_neighbours(points_df, "id", ["x", "y", "z"], 5, points_per_cell)
    )

    distances = np.linalg.norm(points[:, None] - points, axis=2)
    sorted_distances = np.sort(distances, axis=1)
    ranks = range(1, min(6, len(points)))
    assert [(point_id, rank) for point_id, rank, *_ in actual] == list(
        itertools.product(range(len(points)), ranks)
    )
    assert len(
        {
            (point_id, neighbour_id)
            for point_id, _, neighbour_id, _ in actual
            if point_id != neighbour_id
        }
    ) == len(actual)
    for point_id, rank, neighbour_id, distance in actual:
        assert (
            distance
            == pytest.approx(distances[point_id, neighbour_id])
            == sorted_distances[point_id, rank]
        )


@pytest.mark.parametrize("couplings_per_block", [60, 10_000])
def test_solver_matches_dense_solution_regardless_of_block_size(
    spark, couplings_per_block
):
    rng = np.random.default_rng(5)
    weights = np.triu(rng.integers(1, 4, (40, 40)) * (rng.random((40, 40)) < 0.08), 1)
    weights[0, 1:-1], weights[:, -1] = 1, 0
    matrix = np.diag((weights + weights.T).sum(axis=1) + 4.0) - weights - weights.T
    targets = rng.normal(size=40) * 50
    couplings = [
        ("s", str(a), str(b), matrix[a, b]) for a, b in np.argwhere(matrix) if a != b
    ]
    equations = [
        ("s", max(n // 5, 4), str(n), matrix[n, n], targets[n], sum(matrix[n] < 0))
        for n in range(40)
    ]

    schema_prefix = "system string, {} unknown string, "
    solution_df = solve(
        table(
            spark,
            schema_prefix.format("area int,")
            + "diagonal double, target double, coupling_count int",
            equations,
        ),
        table(
            spark, schema_prefix.format("") + "other string, weight double", couplings
        ),
        max_error=2.5e-5,
        least_eigenvalue=4,
        couplings_per_block=couplings_per_block,
    )
    values = [
        value
        for _, value in collect_sorted_rows(
            solution_df.selectExpr("int(unknown)", "value")
        )
    ]
    assert np.abs(matrix @ values - targets).max() <= 1e-4
    assert np.abs(values - np.linalg.solve(matrix, targets)).max() <= 2.5e-5


def test_intra_block_couplings_are_not_reshuffled_every_iteration(spark):
    area_size, num_unknowns = 150, 300
    pairs_df = spark.range(num_unknowns * num_unknowns).selectExpr(
        f"id DIV {num_unknowns} AS a", f"id % {num_unknowns} AS b"
    )
    coupled_pairs_df = pairs_df.filter(
        f"a != b AND (a DIV {area_size} = b DIV {area_size} OR a % {area_size} = b % {area_size})"
    )
    couplings_df = coupled_pairs_df.selectExpr(
        "string(a) AS unknown", "string(b) AS other", "-1D AS weight"
    )
    equations_df = spark.range(num_unknowns).selectExpr(
        *(
            "'s' AS system",
            f"id DIV {area_size} AS area",
            "string(id) AS unknown",
            f"{area_size} AS coupling_count",
        ),
        *(f"{area_size} + 4 AS diagonal", f"if(id < {area_size}, 3, 9) AS target"),
    )
    solution = []
    shuffled_rows = count_shuffled_rows(
        spark,
        lambda: solution.extend(solve(equations_df, couplings_df, 1e-6, 4).collect()),
    )
    assert [row.value - row.area for row in solution] == pytest.approx(
        [1] * num_unknowns
    )
    assert shuffled_rows < area_size * num_unknowns


def test_latest_revisions_deduplicates_hot_key_before_shuffle(spark):
    revisions_df = spark.range(20_000).selectExpr(
        "least(id DIV 2, 2048) - 1024 AS key", "id AS revision"
    )
    latest_rows = []
    with using(spark, {HOT_KEY_SETTING: "5000"}):
        shuffled_rows = count_shuffled_rows(
            spark,
            lambda: latest_rows.extend(
                latest_revisions(revisions_df, ["key"]).collect()
            ),
        )
    assert sort_rows(latest_rows) == [
        (key - 1024, 2 * key + 1) for key in range(2048)
    ] + [(1024, 19_999)]
    assert shuffled_rows < 5000
