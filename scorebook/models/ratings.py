"""Opponent-adjusted ratings, computed by solving a sparse linear system per season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, pmod, xxhash64

from scorebook.functions.measures import total
from scorebook.operators.components import connected_components
from scorebook.operators.linear_system import COUPLINGS_PER_BLOCK, solve
from scorebook.operators.lookup import Lookup
from scorebook.operators.skew import (
    SALT_BUCKETS,
    HotKeys,
    repartition_by_keys,
    estimate_task_count,
)
from scorebook.plans.lines import with_game_teams
from scorebook.plans.possessions import MATCHUP_COLUMNS, matchups
from scorebook.season import REGULAR_SEASON
from scorebook.sources.scratch import materialize, stage

# Regularization: each team gets this many extra tied games against a team with the average rating.
PRIOR_GAMES, AVERAGE_RATING = 2, 100
# Regularization: each defence gets this many extra lines with zero effect.
PRIOR_LINES = 200
# Regularization: each player gets this many extra possessions with zero effect, on both offence and defence.
PRIOR_POSSESSIONS = 2000

# Number of unordered pairs among ten players, including self-pairs.
_PAIRS_ON_COURT = 55


def _variable_name_sql(role: str, id_column: str) -> str:
    """Return SQL for the name of a team's or player's solver variable in one season."""
    return f"concat_ws(' ', {role}, {id_column}, season)"


def _coupling_size_and_area() -> tuple[Column, Column]:
    """Return the solver's per-variable aggregates. The area is the league, since most couplings stay within one."""
    return count("*").alias("coupling_count"), F.min("area").alias("area")


def team_strength(
    games: DataFrame,
    tolerance: float = 1e-7,
    couplings_per_block: int = COUPLINGS_PER_BLOCK,
) -> DataFrame:
    """Each team's rating per regular season: its mean margin plus its opponents' mean rating.

    No rating is off by more than ``precision``: the prior games bound the eigenvalues of the equations from below.
    """
    unpivot_sql = "stack(2, home_team_id, away_team_id, margin, away_team_id, home_team_id, -margin)"
    head_to_head = materialize(
        games.filter(col("season_type") == REGULAR_SEASON)
        .selectExpr("*", "bigint(home_pts) - away_pts AS margin")
        .filter("margin IS NOT NULL AND home_team_id != away_team_id")
        .selectExpr(
            "season",
            "league_id",
            f"{unpivot_sql} AS (team_id, opponent_id, total_margin)",
        )
        .groupBy("season", "team_id", "opponent_id")
        .agg(
            count("*").alias("game_count"),
            total("total_margin"),
            F.min("league_id").alias("area"),
        )
    )
    team_var, opponent_var = (
        _variable_name_sql("'team'", name) for name in ("team_id", "opponent_id")
    )
    key_exprs = ("season AS system", f"{team_var} AS unknown")
    couplings = head_to_head.selectExpr(
        *key_exprs, f"{opponent_var} AS other", "-game_count AS weight"
    )
    # Solve for each rating's offset from the average.
    equations = (
        head_to_head.groupBy("season", "team_id")
        .agg(total("game_count"), total("total_margin"), *_coupling_size_and_area())
        .selectExpr(
            "*",
            *key_exprs,
            f"game_count + {PRIOR_GAMES} AS diagonal",
            "total_margin AS target",
        )
    )
    solution = solve(equations, couplings, tolerance, PRIOR_GAMES, couplings_per_block)
    return solution.selectExpr(
        "season",
        "team_id",
        "game_count",
        "total_margin",
        f"{AVERAGE_RATING} + value AS rating",
    )


def opponent_adjusted_scoring(
    lines: DataFrame,
    games: DataFrame,
    tolerance: float = 5e-4,
    couplings_per_block: int = COUPLINGS_PER_BLOCK,
) -> DataFrame:
    """Estimate each player's regular-season points per game against an average defence.

    Points are modelled as the player's scoring level plus an opponent effect. Both are fitted jointly by
    least squares, with the effects shrunk towards zero. Lines are pre-aggregated by player and opponent.
    Each scoring level is accurate to within ``tolerance``.
    """
    scored_lines = lines.filter(
        (col("season_type") == REGULAR_SEASON) & isnotnull("pts")
    )
    opponent_id = expr(
        "if(team_id = home_team_id, away_team_id, home_team_id) AS opponent_id"
    )
    totals_by_opponent = materialize(
        with_game_teams(scored_lines, games)
        .filter("(team_id = home_team_id) != (team_id = away_team_id)")
        .groupBy("season", "player_id", opponent_id)
        .agg(count("*").alias("gp"), total("pts"), F.min("league_id").alias("area"))
    )
    unpivot_sql = "stack(2, 'player', player_id, 'defence', opponent_id, 'defence', opponent_id, 'player', player_id)"
    symmetric_pairs = totals_by_opponent.selectExpr(
        "season",
        "area",
        "gp",
        "pts",
        f"{unpivot_sql} AS (role, id, other_role, other_id)",
    )
    key_exprs = ("season AS system", f"{_variable_name_sql('role', 'id')} AS unknown")
    couplings = symmetric_pairs.selectExpr(
        *key_exprs,
        f"{_variable_name_sql('other_role', 'other_id')} AS other",
        "gp AS weight",
    )
    equations = (
        symmetric_pairs.groupBy("season", "role", "id")
        .agg(total("gp"), total("pts"), *_coupling_size_and_area())
        .selectExpr(
            "*",
            *key_exprs,
            f"gp + if(role = 'player', 0, {PRIOR_LINES}) AS diagonal",
            "pts AS target",
        )
    )
    # Eigenvalue bound: (level + effect)^2 >= level^2 * e / (1 + e) - effect^2 * e for any e > 0.
    # Half of the prior offsets the second term.
    total_lines = equations.filter("role = 'defence'").agg(total("gp")).first()[0]
    min_eigenvalue = PRIOR_LINES / (2 * total_lines + PRIOR_LINES)
    players = solve(
        equations, couplings, tolerance, min_eigenvalue, couplings_per_block
    ).filter("role = 'player'")
    return players.selectExpr(
        "season",
        "id AS player_id",
        "gp",
        "pts / gp AS raw_pts",
        "value AS adjusted_pts",
    )


def adjusted_plus_minus(
    plays: DataFrame,
    tolerance: float = 5e-4,
    couplings_per_block: int = COUPLINGS_PER_BLOCK,
) -> DataFrame:
    """Estimate each player's effect on points scored and conceded per 100 possessions, by season. Higher is better.

    A possession's points above the season mean are modelled as the attackers' offensive effects minus the defenders'
    defensive effects. All effects are fitted jointly by ridge regression and are accurate to within ``tolerance``.
    """
    matchups_df = stage(
        matchups(stage(plays.select(*MATCHUP_COLUMNS))).dropna(subset="season")
    )
    season_means = matchups_df.groupBy("season").agg(
        expr("sum(pts) / sum(possessions) AS mean_pts")
    )
    # Play logs have no league ID, so use connected components of the team matchup graph as a proxy.
    leagues = connected_components(
        matchups_df.selectExpr("attack.team_id AS a", "defence.team_id AS b").distinct()
    )
    with_mean = Lookup.computed(season_means, ["season"]).attach(
        matchups_df.selectExpr("*", "attack.team_id AS node"), ["attack"]
    )
    products = stage(
        _pair_products(with_mean, estimate_task_count(matchups_df, _PAIRS_ON_COURT))
    )

    player_var = _variable_name_sql("role", "id")
    other_var = _variable_name_sql("other_role", "other_id")
    couplings = products.selectExpr(
        f"least({player_var}, {other_var}) AS unknown",
        f"greatest({player_var}, {other_var}) AS other",
        "weight",
    )
    explode_pair_sql = "inline(array_distinct(array((role AS role, id AS id), (other_role AS role, other_id AS id))))"
    sum_columns = ("diagonal", "target", "possessions", "coupling_count")
    totals_by_team = stage(
        products.withColumn("coupling_count", lit(1))
        .selectExpr("season", "node", explode_pair_sql, *sum_columns)
        .groupBy("season", "node", "role", "id")
        .agg(*map(total, sum_columns))
    )
    equations = (
        Lookup.of(leagues.toDF("node", "area"), ["node"])
        .attach(totals_by_team, spread_by=["season", "id"])
        .groupBy("season", "role", "id")
        .agg(*map(total, sum_columns), F.min("area").alias("area"))
        .withColumn("diagonal", col("diagonal") + PRIOR_POSSESSIONS)
        .selectExpr("*", "season AS system", f"{player_var} AS unknown")
    )
    solution = solve(
        equations, couplings, tolerance, PRIOR_POSSESSIONS, couplings_per_block
    )
    return solution.groupBy("season", col("id").alias("player_id")).agg(
        expr("sum(if(role = 'offence', possessions, 0)) AS off_possessions"),
        expr("sum(if(role = 'defence', possessions, 0)) AS def_possessions"),
        *[
            expr(f"sum(if(role = '{role}', value, 0)) AS {role}")
            for role in ("offence", "defence")
        ],
    )


def _pair_products(matchups_df: DataFrame, num_partitions: int) -> DataFrame:
    """Compute the normal-equation ``weight`` of each on-court player pair, per attacking team (``node``).

    Self-pairs also carry the player's ``diagonal``, ``target`` and ``possessions``. A team's matchups repeat the
    same pairs, so they are repartitioned by team first and the exploded pairs are aggregated without a shuffle.
    """

    def build_lineup_sql(side: str, role: str, sign: int) -> str:
        count_sql = f"size(filter({side}.players, player -> player = id))"
        return f"transform(array_distinct({side}.players), id -> ('{role}' AS role, id AS id, {sign} * {count_sql} AS n))"

    team_keys = ["season", "node"]
    salted_keys = [*team_keys, "share"]
    salted_df = (
        HotKeys(matchups_df, team_keys)
        .with_shares(matchups_df)
        .withColumn("share", pmod(xxhash64("attack", "defence"), SALT_BUCKETS))
    )
    on_court_sql = f"concat({build_lineup_sql('attack', 'offence', 1)}, {build_lineup_sql('defence', 'defence', -1)}) AS court"
    return (
        repartition_by_keys(salted_df, salted_keys, num_partitions)
        .sortWithinPartitions(*salted_keys)
        .selectExpr(
            *salted_keys,
            "possessions",
            "100 * (pts - possessions * mean_pts) AS excess",
            on_court_sql,
        )
        .selectExpr("*", "posexplode(court) AS (own_place, own)")
        .selectExpr("*", "posexplode(court) AS (mate_place, mate)")
        .filter("own.role < mate.role OR own.role = mate.role AND own.id <= mate.id")
        .groupBy(
            *salted_keys,
            "own.role",
            "own.id",
            expr("mate.role AS other_role"),
            expr("mate.id AS other_id"),
        )
        .agg(
            expr("sum(possessions * own.n * mate.n) AS weight"),
            expr(
                "sum(possessions * own.n * own.n) FILTER (WHERE own_place = mate_place) AS diagonal"
            ),
            expr("sum(excess * own.n) FILTER (WHERE own_place = mate_place) AS target"),
            expr(
                "sum(possessions * abs(own.n)) FILTER (WHERE own_place = mate_place) AS possessions"
            ),
        )
    )
