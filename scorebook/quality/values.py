"""Validity checks: numeric cast failures, inconsistent box scores and duplicate players."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from scorebook.functions.measures import null_to_zero, total
from scorebook.functions.parsing import prevent_inlining, safe_cast_sql
from scorebook.functions.people import name_key
from scorebook.operators.lookup import Lookup
from scorebook.plans.stats import cast_stats
from scorebook.schemas import BIGINT, DOUBLE, INT, STATS_COLUMNS, STATS_EXTRACT
from scorebook.sources.scratch import materialize
from scorebook.sources.tables import Change, VersionedTable

NUMERIC_TYPES = (INT, BIGINT, DOUBLE)

# SQL predicates that are true when a typed stats record violates the rule. Sums use bigint to avoid overflow.
BOX_SCORE_RULES = {
    "record": "bigint(w) + l != gp",
    "rebounds": "bigint(oreb) + dreb != reb",
    "points": "2 * bigint(fgm) + fg3m + ftm != pts",
    "made_over_attempted": "fgm > fga OR fg3m > fg3a OR ftm > fta",
    "negative": "least(gp, min, pts, reb, ast, tov, stl, blk) < 0",
    "percentage": "least(w_pct, fg_pct, fg3_pct, ft_pct) < 0 OR greatest(w_pct, fg_pct, fg3_pct, ft_pct) > 1",
}


def cast_failures(raw_stats: DataFrame) -> DataFrame:
    """Count empty values and failed casts per extract and numeric column."""
    fields = [field for field in STATS_EXTRACT if field.dataType in NUMERIC_TYPES]
    names = [field.name for field in fields]
    type_ids = [str(NUMERIC_TYPES.index(field.dataType)) for field in fields]
    when_clauses = [
        f"WHEN {i} THEN isnull({safe_cast_sql('value', dtype)})"
        for i, dtype in enumerate(NUMERIC_TYPES)
    ]
    cast_failed_expr = (
        f"CASE array({', '.join(type_ids)})[index] {' '.join(when_clauses)} END"
    )
    return (
        raw_stats.selectExpr(
            "run_date",
            "row_id",
            f"posexplode(array({', '.join(names)})) AS (index, value)",
        )
        .selectExpr("*", f"CASE WHEN value != '' THEN {cast_failed_expr} END AS failed")
        .groupBy("run_date", "index")
        .agg(
            get(lit(names), "index").alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull("failed")).alias("empty_values"),
            count_if("failed").alias("failed_values"),
            F.min(when(col("failed"), col("row_id"))).alias("first_failed_row"),
        )
        .drop("index")
    )


def rule_breakers(raw_stats: DataFrame) -> DataFrame:
    """Return one row per record that violates a box-score rule, with its ``raw`` values and ``broken_rules``."""
    violations_sql = ", ".join(
        f"if({predicate}, '{name}', NULL)"
        for name, predicate in BOX_SCORE_RULES.items()
    )
    typed_df = cast_stats(raw_stats.withColumn("raw", struct(*STATS_COLUMNS)))
    return (
        typed_df.withColumn(
            "broken", prevent_inlining(expr(f"concat_ws(',', {violations_sql})"))
        )
        .filter("broken != ''")
        .selectExpr(
            "row_id",
            "run_date",
            "player_id",
            "split(broken, ',') AS broken_rules",
            "raw",
        )
    )


def quarantine_rule_breakers(raw_stats: DataFrame, path: str) -> VersionedTable:
    """Write invalid records to a quarantine table, overwriting the ``run_date`` partitions present in the input."""
    table = VersionedTable(raw_stats.sparkSession, path)
    invalid_df = rule_breakers(raw_stats)
    partitions = raw_stats.select("run_date").distinct().collect()
    table.commit(
        table.create(invalid_df.schema, ["run_date"]), invalid_df, Change(partitions)
    )
    return table


def reconcile_scores(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Return the teams and games where the box-score total and official score differ, or either is missing."""
    box_df = lines.groupBy("game_id", "team_id").agg(
        count("*").alias("line_count"), total("pts").alias("box_pts")
    )
    stack_args = "home_team_id, home_pts, away_team_id, if(away_team_id != home_team_id, away_pts, NULL)"
    official_df = games.selectExpr(
        "game_id", f"stack(2, {stack_args}) AS (team_id, official_pts)"
    ).dropna()
    discrepancy = (
        when(isnull("official_pts"), "no_result")
        .when(isnull("box_pts"), "no_lines")
        .when(col("box_pts") != col("official_pts"), "mismatch")
    )
    return (
        box_df.join(official_df, ["game_id", "team_id"], "full")
        .withColumns({"problem": discrepancy, "line_count": null_to_zero("line_count")})
        .filter(isnotnull("problem"))
        .select(
            "game_id", "team_id", "problem", "line_count", "box_pts", "official_pts"
        )
    )


def duplicate_players(profiles: DataFrame) -> DataFrame:
    """Find player ids that share a name key and birthdate, using each group's lowest id as the canonical id."""
    match_keys = ["name_key", "birthdate"]
    keyed_df = profiles.select(
        "player_id", name_key("player_name").alias("name_key"), "birthdate"
    )
    valid_df = materialize(keyed_df).filter(
        (col("name_key") != "") & isnotnull("birthdate")
    )
    groups_df = valid_df.groupBy(*match_keys).agg(
        F.min("player_id").alias("canonical_id"), count("*").alias("group_size")
    )
    duplicate_lookup = Lookup.computed(
        groups_df.filter(col("group_size") > 1), match_keys
    )
    return duplicate_lookup.attach(
        valid_df, spread_by=["player_id"], how="inner"
    ).select("player_id", "canonical_id", *match_keys, "group_size")
