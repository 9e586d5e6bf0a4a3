"""Standalone queries that run each business rule over a folder of feeds, for inspecting individual job steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from scorebook.operators.ranking import add_ranks
from scorebook.plans import lines, profiles, stats, totals, uploads
from scorebook.plans.folder import FeedFolder
from scorebook.schemas import MEASURES, PER_GAME_RATES, PLAYER_DETAILS, PROFILE_COLUMNS
from scorebook.season import MARCH_REPORT, REGULAR_SEASON, SEASON
from scorebook.sources.feeds import read_feed
from scorebook.sources.landing import RAW_PREFIXES
from scorebook.sources.scratch import materialize

MARCH_SCOPE = lines.Scope(SEASON, REGULAR_SEASON, MARCH_REPORT)


def _march_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = read_feed(spark, data_dir, "profile_responses")
    return profiles.look_up_profiles(distinct_players(spark, data_dir), responses)


def map_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the player details and measures of every archived stats record."""
    typed = stats.cast_stats(read_feed(spark, data_dir, "raw_stats"))
    return typed.select("row_id", "run_date", "player_id", *PLAYER_DETAILS, *MEASURES)


def decode_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every saved response that contains a profile into twelve string columns."""
    decoded = profiles.decode_responses(read_feed(spark, data_dir, "profile_responses"))
    return decoded.filter(isnull("failure")).select(
        "response_id", "requested_id", *PROFILE_COLUMNS
    )


def lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players in the March report whose profile lookup failed, with the reason."""
    return profiles.failed_lookups(_march_lookups(spark, data_dir))


def scope_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, games and players for every subset of the March report's three scope filters."""
    return lines.scope_sizes(FeedFolder(spark, data_dir).lines, MARCH_SCOPE)


def rank_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players on all 29 regular-season measures within their league and season."""
    return totals.league_ranks(
        FeedFolder(spark, data_dir).lines.filter(col("season_type") == REGULAR_SEASON)
    )


def weighted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fantasy points and rank per scoring scheme, season and player."""
    feeds = FeedFolder(spark, data_dir)
    return totals.fantasy_scores(feeds.lines, feeds.feed("scoring_rules"))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploaded profile files into twelve string columns plus the source file's object key."""
    files = uploads.filter_by_prefix(
        read_feed(spark, data_dir, "raw_files"), RAW_PREFIXES["metadata"]
    )
    return uploads.parse_records(files, PROFILE_COLUMNS).select(
        f"{uploads.ORIGIN}.object_key", *PROFILE_COLUMNS
    )


def schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a type for every column of the uploaded stats and profile files."""
    return uploads.infer_schemas(read_feed(spark, data_dir, "raw_files"))


def map_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every archived profile record, without cleaning its height, birthdate and draft columns."""
    return profiles.cast_profiles(read_feed(spark, data_dir, "raw_metadata"))


def distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct players in the March report, whose profiles the extract job looks up."""
    return lines.players_in_scope(read_feed(spark, data_dir, "game_log"), MARCH_SCOPE)


def lookup_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles that the extract job would write to the landing zone for the March report."""
    return profiles.extract_found_profiles(_march_lookups(spark, data_dir))


def _career_measures(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    return totals.player_totals(FeedFolder(spark, data_dir).lines).select(
        "player_id", "gp", *measures
    )


def percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's career win and shooting percentages."""
    return _career_measures(spark, data_dir, *totals.PERCENTAGE_PARTS)


def milestone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's career double-doubles and triple-doubles."""
    return _career_measures(spark, data_dir, "dd2", "td3")


def _loaded_stats(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return FeedFolder(spark, data_dir).stats_by_load.select(
        "run_date", "player_id", *columns
    )


def per_game_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven per-game averages for each player and stats extract."""
    return _loaded_stats(spark, data_dir, "gp", *PER_GAME_RATES)


def points_per_shot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute points per field-goal attempt for each player and stats extract."""
    return _loaded_stats(spark, data_dir, "pts", "fga", "pts_per_shot")


def stamp_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's latest stats ingestion date."""
    return FeedFolder(spark, data_dir).stats.select("player_id", "ingestion_date")


def _extract_ranks(spark: SparkSession, data_dir: str, ascending: bool) -> DataFrame:
    rankings = [
        ranking for ranking in stats.RATE_RANKINGS if ranking.ascending == ascending
    ]
    rates = materialize(
        _loaded_stats(spark, data_dir, *[ranking.column for ranking in rankings])
    )
    return add_ranks(rates, rankings, ["player_id"], ["run_date"])


def rank_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players within each stats extract on the seven rates where higher is better."""
    return _extract_ranks(spark, data_dir, ascending=False)


def rank_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players within each stats extract on turnovers per game, where lower is better."""
    return _extract_ranks(spark, data_dir, ascending=True)


def _compare_raw_and_cleaned(
    spark: SparkSession, data_dir: str, **source_cols: str
) -> DataFrame:
    records = read_feed(spark, data_dir, "raw_metadata")
    raw_cols = {f"raw_{source}": col(source) for source in source_cols.values()}
    return profiles.curate_profiles(records.withColumns(raw_cols)).select(
        "row_id", *raw_cols, *source_cols
    )


def parse_birthdate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived birthdate, both raw and parsed as a date."""
    return _compare_raw_and_cleaned(spark, data_dir, birthdate="birthdate")


def clean_draft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived draft year and pick, both raw and as integers (null for undrafted players)."""
    return _compare_raw_and_cleaned(
        spark, data_dir, draft_year="draft_year", draft_number="draft_number"
    )


def height_cm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived height, both raw and converted to centimetres."""
    return _compare_raw_and_cleaned(spark, data_dir, height_cm="height")


def weight_kg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived weight, both raw and converted to kilograms."""
    return _compare_raw_and_cleaned(spark, data_dir, weight_kg="weight")
