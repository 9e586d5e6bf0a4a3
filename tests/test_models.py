"""Test ratings against dense reference solutions, and trained models for holdout accuracy and data leakage."""

from collections import Counter, defaultdict
from datetime import datetime, time, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, pmod, to_date, when, xxhash64

from scorebook.models import availability, games, ratings, seasons, styles, teams
from scorebook.models.fitting import fit_regression
from scorebook.plans.folder import FeedFolder
from scorebook.season import MARCH_REPORT, PREVIOUS_SEASON, SEASON
from tests.support import (
    assert_same_rows,
    feed,
    game_log,
    collect_sorted_rows,
    run_sql,
    fetch_sql_rows,
    table,
)


@pytest.fixture
def data(spark, small_data):
    return FeedFolder(spark, small_data)


@pytest.fixture(params=["small_data", "awkward_data"])
def any_data(request, spark):
    return FeedFolder(spark, request.getfixturevalue(request.param))


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def error(predicted, actual):
    return np.sqrt(((predicted - actual.astype(float)) ** 2).mean())


def solve_dense_system(coefficients, targets):
    matrix = [
        [coefficients.get((row, column), 0) for column in targets] for row in targets
    ]
    return dict(
        zip(
            targets,
            np.linalg.solve(matrix, list(targets.values())).tolist(),
            strict=True,
        )
    )


@pytest.mark.parametrize("couplings_per_block", [150, 10**6])
def test_team_ratings_match_dense_solution(any_data, couplings_per_block):
    _, game_results = run_sql(
        any_data.path,
        """SELECT season, home_team_id, away_team_id, home_pts - away_pts AS margin FROM games
           WHERE season_type = 'Regular Season' AND margin IS NOT NULL AND home_team_id != away_team_id""",
    )
    coefficients = Counter()
    targets = defaultdict(lambda: 200)
    for season, home, away, margin in game_results:
        for team, opponent, sign in ((home, away, 1), (away, home, -1)):
            coefficients[(season, team), (season, team)] += 1
            coefficients[(season, team), (season, opponent)] -= 1
            targets[season, team] += sign * margin
    coefficients.update({(team, team): 2 for team in targets})
    solution = solve_dense_system(coefficients, targets)
    expected = [
        (*team, coefficients[team, team] - 2, targets[team] - 200, solution[team])
        for team in targets
    ]
    ratings_df = ratings.team_strength(
        any_data.feed("games"), couplings_per_block=couplings_per_block
    )
    assert_same_rows(ratings_df.collect(), expected, tolerance=1e-7)


@pytest.mark.parametrize("couplings_per_block", [3000, 10**6])
def test_adjusted_scoring_matches_dense_solution(any_data, couplings_per_block):
    lines = fetch_sql_rows(
        any_data.path,
        "current_lines",
        """SELECT line.season, player_id, if(team_id = home_team_id, away_team_id, home_team_id), pts
           FROM current_lines AS line JOIN games USING (game_id)
           WHERE line.season_type = 'Regular Season' AND pts IS NOT NULL
             AND team_id IN (home_team_id, away_team_id) AND home_team_id != away_team_id""",
    )
    coefficients, targets = Counter(), Counter()
    for season, player, opponent, pts in lines:
        unknowns = [(season, player, "player"), (season, opponent, "defence")]
        coefficients.update((row, column) for row in unknowns for column in unknowns)
        targets.update(dict.fromkeys(unknowns, pts))
    coefficients.update({(key, key): 200 for key in targets if key[2] == "defence"})
    expected = [
        (*key[:2], coefficients[key, key], targets[key] / coefficients[key, key], value)
        for key, value in solve_dense_system(coefficients, targets).items()
        if key[2] == "player"
    ]
    games_df = any_data.feed("games")
    adjusted_df = ratings.opponent_adjusted_scoring(
        any_data.lines, games_df, couplings_per_block=couplings_per_block
    )
    assert_same_rows(adjusted_df.collect(), expected, tolerance=1e-3)


def test_plus_minus_matches_ridge_regression_on_possessions(any_data):
    possessions_by_season = defaultdict(list)
    expected = []
    possessions_sql = (
        "SELECT season, pts, attack.players, defence.players FROM manned_possessions"
    )
    for season, *possession in fetch_sql_rows(
        any_data.path, "manned_possessions", possessions_sql
    ):
        possessions_by_season[season].append(possession)
    for season, rows in possessions_by_season.items():
        players = sorted(
            {player for _, *lineups in rows for lineup in lineups for player in lineup}
        )
        offence, defence = (
            np.array([list(map(row[side].count, players)) for row in rows])
            for side in (1, 2)
        )
        design = np.hstack([offence, -defence]).astype(float)
        pts = np.array([row[0] for row in rows])
        coefficients = np.linalg.solve(
            design.T @ design + 2000 * np.eye(2 * len(players)),
            100 * (pts - pts.mean()) @ design,
        )
        columns = (
            players,
            offence.sum(axis=0),
            defence.sum(axis=0),
            *coefficients.reshape(2, -1).tolist(),
        )
        expected += [(season, *row) for row in zip(*columns, strict=True)]
    assert expected
    assert_same_rows(
        ratings.adjusted_plus_minus(any_data.plays).collect(), expected, tolerance=5e-4
    )


def compute_z_scores(players):
    rates = players[list(styles.STYLE_RATES)]
    return ((rates - rates.mean()) / rates.std(ddof=0)).fillna(0).to_numpy()


def test_similar_players_are_nearest_neighbours_by_z_score(any_data):
    players = to_pandas(
        any_data.stats.select("player_id", *styles.STYLE_RATES).dropna()
    )
    z_scores = compute_z_scores(players)
    nearest_distances = np.sort(
        np.linalg.norm(z_scores[:, None] - z_scores, axis=2), axis=1
    )[:, 1:6].tolist()
    player_distances = zip(players.player_id, nearest_distances, strict=True)
    expected = [
        (player, *entry)
        for player, distances in player_distances
        for entry in enumerate(distances, 1)
    ]
    assert_same_rows(
        collect_sorted_rows(
            styles.similar_players(any_data.stats), "player_id", "place", "distance"
        ),
        expected,
    )


@pytest.mark.parametrize("size", ["small_data", "medium_data"])
def test_archetype_clusters_are_compact_and_match_reported_sizes(spark, request, size):
    fitted = styles.archetypes(FeedFolder(spark, request.getfixturevalue(size)).stats)
    players = to_pandas(fitted.predictions)
    z_scores = compute_z_scores(players)
    centroids = pd.DataFrame(z_scores).groupby(players.archetype).mean().to_numpy()
    squared_distances = ((z_scores[:, None] - centroids) ** 2).sum(axis=2)
    assert set(players.archetype) == set(range(6))
    assert (squared_distances.argmin(axis=1) == players.archetype).mean() >= 0.95
    assert (
        squared_distances[players.index, players.archetype].sum()
        <= 0.45 * (z_scores**2).sum()
    )
    assert dict(
        collect_sorted_rows(fitted.report, "archetype", "player_count")
    ) == Counter(players.archetype)


@pytest.mark.parametrize("kinds", [1, 3])
def test_each_distinct_style_gets_own_cluster_when_fewer_than_k(spark, kinds):
    rate_exprs = [f"double(id % {kinds}) AS {rate}" for rate in styles.STYLE_RATES]
    clustered_df = styles.archetypes(
        spark.range(9).selectExpr("id AS player_id", *rate_exprs)
    ).predictions
    assert collect_sorted_rows(clustered_df, "player_id", "archetype") == [
        (player, player % kinds) for player in range(9)
    ]


def test_position_classifier_beats_majority_baseline_without_label_leakage(data):
    fitted = styles.classify_positions(data.profiles, data.stats)
    players = to_pandas(fitted.predictions)
    labelled = players.dropna(subset="listed_position")
    accuracy = (labelled.listed_position == labelled.predicted_position).mean()
    assert players.predicted_position.notna().all()
    assert accuracy >= labelled.listed_position.value_counts(normalize=True).max() + 0.2
    assert fitted.report.first().accuracy == pytest.approx(accuracy)

    in_first_fold = pmod(xxhash64("player_id"), lit(3)) == 0
    relabelled_df = data.profiles.withColumn(
        "position", when(in_first_fold, "Center").otherwise(col("position"))
    )
    refitted_df = styles.classify_positions(relabelled_df, data.stats).predictions
    before_df, after_df = (
        df.where(in_first_fold).drop("listed_position")
        for df in (fitted.predictions, refitted_df)
    )
    assert collect_sorted_rows(before_df) == collect_sorted_rows(after_df)


def test_vote_forecast_trains_on_earlier_seasons_only(data):
    votes_df = data.feed("award_votes")
    fitted = seasons.forecast_votes(data.lines, votes_df)
    forecast = to_pandas(fitted.predictions)
    assert set(forecast.season) == {PREVIOUS_SEASON, SEASON}
    assert forecast.vote_probability.between(0, 1).all()
    assert forecast.was_voted.isna().equals(forecast.season == SEASON)

    labelled = forecast.dropna()
    positives, negatives = (
        labelled.vote_probability[labelled.was_voted == label].to_numpy()
        for label in (True, False)
    )
    roc_auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert roc_auc >= 0.9
    assert fitted.report.first().roc_area == pytest.approx(roc_auc)

    refitted = seasons.forecast_votes(
        data.lines.where(col("season") < SEASON), votes_df.where("season = '2022-23'")
    )
    assert_same_rows(
        refitted.predictions.drop("was_voted").collect(),
        labelled.drop(columns="was_voted").to_numpy(),
        tolerance=1e-6,
    )


@pytest.mark.parametrize(
    ("size", "allowed"), [("small_data", 1.05), ("medium_data", 0.98)]
)
def test_scoring_forecast_is_no_worse_than_last_season_baseline(
    spark, request, size, allowed
):
    lines_df = FeedFolder(spark, request.getfixturevalue(size)).lines
    fitted = seasons.forecast_scoring(lines_df, PREVIOUS_SEASON, SEASON)
    rates = to_pandas(fitted.predictions)
    report = fitted.report.first()
    assert report.model_error == pytest.approx(
        error(rates.predicted_rate, rates.actual_rate)
    )
    assert report.model_error <= allowed * error(rates.last_rate, rates.actual_rate)

    refitted = seasons.forecast_scoring(
        lines_df.where(col("season") < SEASON), PREVIOUS_SEASON, SEASON
    )
    assert_same_rows(
        *(
            collect_sorted_rows(model.predictions, "player_id", "predicted_rate")
            for model in (fitted, refitted)
        )
    )


def perturb_points_from_date(lines_df, start_date):
    """Add 40 points to every stat line dated on or after `start_date`."""
    return lines_df.withColumn(
        "pts",
        when(col("game_date") < start_date, col("pts")).otherwise(col("pts") + 40),
    )


def test_points_forecast_beats_constant_baseline_without_leakage(data):
    fitted = games.forecast_points(data.lines, data.feed("games"), MARCH_REPORT)
    forecast = to_pandas(fitted.predictions)
    report = fitted.report.first()
    train_mean_sql = f"SELECT avg(pts) FROM current_lines WHERE NOT is_guest AND game_date <= '{MARCH_REPORT}'"
    [(train_mean,)] = fetch_sql_rows(data.path, "current_lines", train_mean_sql)
    assert report.model_error == pytest.approx(
        error(forecast.predicted_pts, forecast.actual_pts)
    )
    assert report.constant_error == pytest.approx(
        error(train_mean, forecast.actual_pts)
    )
    assert report.model_error <= 0.85 * report.constant_error

    cutoff = sorted(forecast.game_date)[len(forecast) // 2]
    refitted = games.forecast_points(
        perturb_points_from_date(data.lines, cutoff), data.feed("games"), MARCH_REPORT
    )
    prediction_dfs = (
        model.predictions.where(col("game_date") <= cutoff)
        for model in (fitted, refitted)
    )
    assert_same_rows(
        *(collect_sorted_rows(df, "line_id", "predicted_pts") for df in prediction_dfs)
    )


def test_availability_forecast_beats_baselines_without_leakage(data):
    injuries_df = data.feed("injury_reports")
    fitted = availability.forecast_availability(
        data.lines, data.feed("games"), injuries_df, MARCH_REPORT
    )
    forecast = to_pandas(fitted.predictions)
    report = fitted.report.first()
    assert not forecast.duplicated(["player_id", "season", "game_date"]).any()
    assert report.availability_error == pytest.approx(
        error(forecast.play_probability, forecast.played)
    )
    assert report.availability_error < report.constant_availability_error
    assert report.points_error < report.always_playing_points_error

    cutoff = sorted(forecast.game_date)[len(forecast) // 2]
    prior_lines_df = data.lines.where(col("game_date") < cutoff)
    prior_injuries_df = injuries_df.where(to_date("reported_at") < cutoff)
    refitted = availability.forecast_availability(
        prior_lines_df, data.feed("games"), prior_injuries_df, MARCH_REPORT
    )
    prediction_dfs = (
        model.predictions.where(col("game_date") <= cutoff)
        for model in (fitted, refitted)
    )
    assert_same_rows(
        *(df.drop("played", "actual_pts").collect() for df in prediction_dfs),
        tolerance=1e-6,
    )


def test_availability_forecast_uses_injury_rest_and_venue_features(spark):
    rng = np.random.default_rng(0)
    rest_days = rng.integers(2, 6, 80).tolist()
    home_flags = rng.integers(0, 2, 80).tolist()
    injury_flags = rng.random(80) < 0.25
    game_dates = [
        MARCH_REPORT + timedelta(int(offset) - 200) for offset in np.cumsum(rest_days)
    ]
    schedule, lines, injury_reports = [], [], []
    for i, (game_date, rest, is_home, is_out) in enumerate(
        zip(game_dates, rest_days, home_flags, injury_flags, strict=True)
    ):
        matchup = {
            "home_team_id": 2 - is_home,
            "away_team_id": 1 + is_home,
            "home_pts": 90,
            "away_pts": 90,
        }
        schedule.append(
            {"game_id": i, "season": SEASON, "game_date": game_date} | matchup
        )
        lines += (
            []
            if is_out
            else [{"game_date": game_date, "pts": 10 + 2 * rest + 6 * is_home}]
        )
        reported_at = datetime.combine(game_date - timedelta(1), time())
        status = "out" if is_out else "available"
        injury_reports.append(
            {
                "report_id": i,
                "player_id": 1,
                "reported_at": reported_at,
                "status": status,
            }
        )

    feeds = (
        game_log(spark, *lines),
        feed(spark, "games", schedule),
        feed(spark, "injury_reports", injury_reports),
    )
    forecast = to_pandas(
        availability.forecast_availability(*feeds, MARCH_REPORT).predictions
    )
    played = forecast[forecast.played]
    assert ((forecast.play_probability > 0.5) == forecast.played).all()
    assert (
        error(played.pts_if_playing, played.actual_pts) < 0.25 * played.actual_pts.std()
    )


def test_regression_fits_small_sample_and_is_robust_to_outlier_label(spark):
    def fit_and_predict(rows):
        train_df = table(spark, "x int, y bigint", rows)
        return (
            train_df.where("x = 2")
            .selectExpr(fit_regression(train_df, ["x", "x * x"], "y"))
            .first()[0]
        )

    assert fit_and_predict([(0, 1), (1, 4), (2, 7)]) == pytest.approx(7, abs=0.05)
    assert fit_and_predict(
        [(x % 10, 3 * (x % 10) + 1) for x in range(1000)] + [(5, 2**31)]
    ) == pytest.approx(7, abs=0.2)


def test_win_probabilities_beat_constant_baseline_without_leakage(spark, medium_data):
    data = FeedFolder(spark, medium_data)
    fitted = teams.forecast_wins(data.plays, data.feed("games"), MARCH_REPORT)
    forecast = fitted.predictions.toPandas().sort_values(["game_id", "play_number"])
    report = fitted.report.first()
    expected = fetch_sql_rows(
        medium_data,
        "play_margins",
        f"""SELECT game_id, play_number, margin, home_pts > away_pts, coalesce(elapsed_secs >= 2580, false)
            FROM play_margins JOIN games USING (game_id) WHERE home_pts != away_pts AND game_date > '{MARCH_REPORT}'""",
    )
    expected = np.array(sorted(expected))
    squared_errors = (forecast.win_probability - forecast.home_won) ** 2
    assert (forecast.iloc[:, :4].to_numpy(int) == expected[:, :4]).all()
    assert (
        report.model_error == pytest.approx(squared_errors.mean())
        and report.model_error < 0.16 < report.constant_error
    )
    assert squared_errors[expected[:, 4] == 1].mean() < 0.07

    truncated_df = data.plays.where(
        (col("game_date") <= MARCH_REPORT + timedelta(9)) | (col("play_number") < 200)
    )
    refitted = teams.forecast_wins(truncated_df, data.feed("games"), MARCH_REPORT)
    assert_same_rows(
        *(
            model.predictions.where("play_number = 199").collect()
            for model in (fitted, refitted)
        ),
        1e-6,
    )


def test_games_missed_counts_only_completed_games(spark):
    game_dates = [MARCH_REPORT.replace(day=day) for day in range(1, 7)]
    schedule = [
        {
            "season": SEASON,
            "game_date": game_date,
            "home_team_id": 1,
            "away_team_id": 2,
            "home_pts": score,
        }
        for game_date, score in zip(
            game_dates, [90, 90, None, 90, 90, None], strict=True
        )
    ]
    lines_df = game_log(
        spark,
        {"game_date": game_dates[0], "pts": 8},
        {"game_date": game_dates[4], "pts": 5},
    )
    other_feeds = feed(spark, "games", schedule), feed(spark, "injury_reports", [])
    forecast_df = availability.forecast_availability(
        lines_df, *other_feeds, game_dates[0]
    ).predictions
    assert collect_sorted_rows(
        forecast_df, "game_date", "games_missed", "played", "actual_pts"
    ) == [
        (game_dates[1], 0, False, 0),
        (game_dates[2], 1, None, None),
        (game_dates[3], 1, False, 0),
        (game_dates[4], 2, True, 5),
        (game_dates[5], 0, None, None),
    ]
