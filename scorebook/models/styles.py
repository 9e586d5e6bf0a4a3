"""Playing-style models: player similarity, archetype clustering and position classification."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from scorebook.functions.people import POSITIONS, parse_primary_position
from scorebook.models.fitting import (
    FitResult,
    feature_vector,
    linear_score,
    null_outside_range,
    build_training_table,
)
from scorebook.operators.concurrency import run_concurrently
from scorebook.operators.neighbours import nearest_neighbours
from scorebook.sources.scratch import materialize

STYLE_RATES = (
    "pts_per_game",
    "reb_per_game",
    "ast_per_game",
    "stl_per_game",
    "blk_per_game",
)
STYLE_SCORES = tuple(f"{rate}_score" for rate in STYLE_RATES)

# Counting stats whose per-minute rates distinguish positions.
POSITION_COUNTS = ("reb", "ast", "stl", "blk", "fg3a")


def standardize_style_rates(stats: DataFrame) -> DataFrame:
    """Add a z-score for each of the five rates, dropping players with missing values. A constant rate scores 0."""
    players = materialize(stats.select("player_id", *STYLE_RATES)).dropna()
    scaling_template = "if(min({0}) < max({0}), array(avg({0}), stddev_pop({0})), array(coalesce(min({0}), 0), 1))"
    scaling_params = players.selectExpr(
        *map(scaling_template.format, STYLE_RATES)
    ).first()
    z_scores = [
        f"({rate} - {mean}D) / {stddev}D AS {rate}_score"
        for rate, (mean, stddev) in zip(STYLE_RATES, scaling_params, strict=True)
    ]
    return players.selectExpr("*", *z_scores)


def similar_players(stats: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Find each player's ``num_neighbours`` nearest neighbours by standardized per-game stats."""
    return nearest_neighbours(
        standardize_style_rates(stats), "player_id", STYLE_SCORES, num_neighbours
    )


def archetypes(stats: DataFrame, num_clusters: int = 6, num_runs: int = 3) -> FitResult:
    """Cluster players by k-means on their per-game stats, and report each cluster's size and centroid.

    k-means can converge to a poor local optimum, so it runs ``num_runs`` times and the lowest-cost model is kept.
    """
    players = standardize_style_rates(stats)
    # Rates have one decimal place, so many feature vectors are identical. Deduplicate them and weight by count.
    weighted_points = materialize(players.groupBy(*STYLE_SCORES).count()).select(
        feature_vector(STYLE_SCORES), "count"
    )

    archetype_sql = "0"
    if not weighted_points.isEmpty():
        # The block solver fails when there are fewer distinct points than clusters.
        make_kmeans = partial(
            KMeans,
            k=num_clusters,
            weightCol="count",
            maxIter=50,
            tol=0.02,
            solver="row",
        )
        models = run_concurrently(
            stats.sparkSession,
            [
                partial(make_kmeans(seed=seed).fit, weighted_points)
                for seed in range(num_runs)
            ],
        )
        centroids = min(
            models, key=lambda model: model.summary.trainingCost
        ).clusterCenters()
        # The nearest centroid c maximizes dot(x, c) - |c|^2 / 2.
        scores = [
            linear_score(STYLE_SCORES, centroid, -centroid @ centroid / 2)
            for centroid in sorted(centroids, key=tuple)
        ]
        archetype_sql = _argmax_sql(scores)

    clustered_df = players.selectExpr(
        "player_id", *STYLE_RATES, f"{archetype_sql} AS archetype"
    )
    means = [F.expr(f"avg({rate}) AS {rate}") for rate in STYLE_RATES]
    return FitResult(
        clustered_df,
        clustered_df.groupBy("archetype").agg(count("*").alias("player_count"), *means),
    )


def classify_positions(
    profiles: DataFrame, stats: DataFrame, num_folds: int = 3
) -> FitResult:
    """Predict every player's position from body size and playing style, and report the accuracy.

    Predictions are out-of-fold: players are hashed by ID into ``num_folds`` folds, each scored by a model trained
    on the others. A player's own label never leaks into their prediction, so mismatches are worth reviewing.
    """
    raw_features = {
        "height": null_outside_range("height_cm", 140, 250),
        "weight": null_outside_range("weight_kg", 40, 200),
        **{
            name: f"sqrt({null_outside_range(f'try_divide({name}, min)', 0, 2)})"
            for name in POSITION_COUNTS
        },
    }
    players = materialize(
        profiles.select(
            "player_id",
            parse_primary_position("position").alias("listed_position"),
            "height_cm",
            "weight_kg",
        )
        .join(stats.select("player_id", "min", *POSITION_COUNTS), "player_id", "left")
        .selectExpr(
            "player_id",
            "listed_position",
            f"pmod(xxhash64(player_id), {num_folds}) AS fold",
            *[f"{expr} AS {name}" for name, expr in raw_features.items()],
        )
    )
    means = players.selectExpr(
        *[f"coalesce(avg({name}), 0)" for name in raw_features]
    ).first()
    features = [
        f"coalesce({name} - {mean}D, 0)"
        for name, mean in zip(raw_features, means, strict=True)
    ]
    training_sets = [
        players.filter(f"listed_position IS NOT NULL AND fold != {fold}")
        for fold in range(num_folds)
    ]
    fold_exprs = run_concurrently(
        stats.sparkSession,
        [
            partial(_fit_position_classifier, examples, features)
            for examples in training_sets
        ],
    )

    when_clauses = " ".join(
        f"WHEN {fold} THEN {expr}" for fold, expr in enumerate(fold_exprs)
    )
    predictions = players.selectExpr(
        "player_id",
        "listed_position",
        f"CASE fold {when_clauses} END AS predicted_position",
    )
    report = predictions.selectExpr(
        "count(listed_position) AS held_out_players",
        "avg(int(listed_position = predicted_position)) AS accuracy",
    )
    return FitResult(predictions, report)


def _fit_position_classifier(examples: DataFrame, features: Sequence[str]) -> str:
    """Fit a multinomial logistic regression and return SQL for the highest-scoring position."""
    labels = sorted(
        f"'{name}'"
        for (name,) in examples.select("listed_position").distinct().collect()
    )
    if len(labels) < 2:
        return labels[0] if labels else f"'{POSITIONS[0]}'"
    labels_sql = f"array({', '.join(labels)})"
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-3, maxIter=30, tol=1e-3
    )
    model = estimator.fit(
        build_training_table(
            examples, features, f"array_position({labels_sql}, listed_position) - 1"
        )
    )
    class_params = zip(
        model.coefficientMatrix.toArray(), model.interceptVector.toArray(), strict=True
    )
    return f"{labels_sql}[{_argmax_sql([linear_score(features, *params) for params in class_params])}]"


def _argmax_sql(scores: Sequence[str]) -> str:
    entries = ", ".join(
        f"struct({score} AS score, {index} AS index)"
        for index, score in enumerate(scores)
    )
    return f"array_max(array({entries})).index"
