"""Derive the curated tables directly from the raw record archive, without running the load jobs.

Loads upsert whole rows and never delete, so each table ends up with the latest record per player. This takes one
shuffle regardless of the number of extracts, and only the columns a query uses are read and cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorebook.operators.conform import cast_to_schema
from scorebook.operators.latest import latest_per_key
from scorebook.operators.lookup import semi_join
from scorebook.plans.profiles import curate_profiles
from scorebook.plans.stats import rank_rates, build_stats_with_rates
from scorebook.schemas import BIGINT, PLAYER_METADATA, RATES, build_schema
from scorebook.sources.scratch import materialize


def _filter_valid_ids(archive: DataFrame) -> DataFrame:
    return cast_to_schema(archive, build_schema(player_id=BIGINT)).filter(
        "player_id IS NOT NULL"
    )


def _latest_per_player_and_extract(archive: DataFrame) -> DataFrame:
    return latest_per_key(
        _filter_valid_ids(archive), ["player_id", "run_date"], ["row_id"]
    )


def _latest_per_player(archive: DataFrame) -> DataFrame:
    return latest_per_key(
        _filter_valid_ids(archive), ["player_id"], ["run_date", "row_id"]
    )


def find_records_by_player_name(archive: DataFrame, player_name: str) -> DataFrame:
    """Return all records of players with ``player_name`` in any record. The name filter is pushed down to the scan."""
    records = _filter_valid_ids(archive)
    return semi_join(
        records,
        records.filter(records["player_name"] == player_name).select("player_id"),
    )


def stats_by_load(raw_stats: DataFrame) -> DataFrame:
    """Return the latest stats row per player and load, with rates but without rate ranks."""
    return build_stats_with_rates(_latest_per_player_and_extract(raw_stats))


def profiles_by_load(raw_metadata: DataFrame) -> DataFrame:
    """Return the latest cleaned profile per player and load."""
    return curate_profiles(_latest_per_player_and_extract(raw_metadata))


def current_stats(raw_stats: DataFrame) -> DataFrame:
    """Return the stats table after all loads, without rate ranks."""
    return build_stats_with_rates(_latest_per_player(raw_stats)).drop(
        "row_id", "run_date", "season"
    )


def current_rate_ranks(raw_stats: DataFrame) -> DataFrame:
    """Return each player's latest rates, ranked within the extract they came from."""
    rates = materialize(
        stats_by_load(raw_stats).select("player_id", "ingestion_date", *RATES)
    )
    return latest_per_key(
        rank_rates(rates, ["ingestion_date"]), ["player_id"], ["ingestion_date"]
    )


def current_profiles(raw_metadata: DataFrame) -> DataFrame:
    """Return the profile table after all loads."""
    return curate_profiles(_latest_per_player(raw_metadata)).select(
        *PLAYER_METADATA.names
    )
