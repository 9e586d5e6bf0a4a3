"""Registries of the datasets, streams, tables and reports that can be selected by name in the CLI."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorebook.jobs import history, loads, profile_changes, revisions, uploads
from scorebook.jobs.datasets import PROFILES, STATS, STATS_BY_SEASON
from scorebook.models import styles
from scorebook.plans.archive import profiles_by_load
from scorebook.quality import timeliness, values
from scorebook.reports import dashboard, slices, versions
from scorebook.sources.tables import VersionedTable
from scorebook.streaming import arrivals, lookups, scoreboard, scoring

DATASETS = {dataset.name: dataset for dataset in (STATS, PROFILES)}

# Stream name -> (source feed, job class).
STREAMS = {
    "notices": ("arrival_events", arrivals.NotificationRouter),
    "upload-bursts": ("arrival_events", arrivals.UploadBursts),
    "season-totals": ("game_log", scoring.SeasonTotals),
    "daily-leaders": ("game_log", scoring.DailyLeaders),
    "country-scoring": ("game_log", scoring.CountryScoring),
    "live-scores": ("plays", scoreboard.LiveScores),
    "profile-cache": ("profile_responses", lookups.ProfileCache),
    "lookup-alerts": ("profile_responses", lookups.LookupAlerts),
}

# Report name -> function that takes the stats and profiles DataFrames.
REPORTS = {
    "top-scorer": dashboard.top_scorer,
    "leaderboard": lambda stats, _: dashboard.leaderboard(stats),
    "totals": dashboard.totals_report,
    "efficiency": dashboard.efficiency_report,
    "efficiency-frontier": slices.efficiency_frontier,
    "slices": slices.slicer_cube,
    "slice-leaders": slices.slicer_leaderboards,
    "percentiles": slices.position_percentiles,
    "draft-classes": slices.draft_class_report,
    "correlations": slices.metric_correlations,
    "fresh-ranks": lambda stats, _: versions.rerank(stats),
    "similar-players": lambda stats, _: styles.similar_players(stats),
    "duplicates": lambda _, profiles: values.duplicate_players(profiles),
    "freshness": timeliness.table_freshness,
}


def _store_stats_by_season(raw_stats: DataFrame, path: str) -> None:
    loads.load_records(
        VersionedTable(raw_stats.sparkSession, path), STATS_BY_SEASON, raw_stats
    )


def _store_changed_profiles(raw_metadata: DataFrame, path: str) -> None:
    profile_changes.upsert_changed_profiles(profiles_by_load(raw_metadata), path)


def _store_profile_history(raw_metadata: DataFrame, path: str) -> None:
    profile_changes.update_profile_history(profiles_by_load(raw_metadata), path)


# Auxiliary table name -> (source feed, job that updates the table at a given path from that feed).
STORES = {
    "game-log": ("game_log", revisions.load_game_log),
    "season-totals": ("game_log", history.store_season_totals),
    "stats-by-season": ("raw_stats", _store_stats_by_season),
    "rule-breakers": ("raw_stats", values.quarantine_rule_breakers),
    "changed-profiles": ("raw_metadata", _store_changed_profiles),
    "profile-history": ("raw_metadata", _store_profile_history),
    "conformed-uploads": ("raw_files", uploads.conform_uploads),
    "merged-uploads": ("raw_files", uploads.merge_uploads),
}
