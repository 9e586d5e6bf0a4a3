"""Queries that run a streaming job from the start of its feed until it catches up, then return its output.

Each call uses a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.jobs.datasets import PROFILES, STATS, Dataset
from scorebook.jobs.extracts import land_archive
from scorebook.jobs.setup import PROFILE_TABLE, STATS_TABLE
from scorebook.plans.folder import FeedFolder
from scorebook.plans.stats import SUMMARY_COLUMNS
from scorebook.sources.feeds import stream_feed
from scorebook.sources.scratch import new_folder
from scorebook.sources.tables import VersionedTable
from scorebook.streaming.arrivals import ArrivalLoader, NotificationRouter, UploadBursts
from scorebook.streaming.lookups import LookupAlerts, ProfileCache
from scorebook.streaming.scoreboard import LiveScores
from scorebook.streaming.scoring import CountryScoring, DailyLeaders, SeasonTotals


def _load_on_arrival(
    spark: SparkSession, data_dir: str, dataset: Dataset, table_name: str
) -> DataFrame:
    folder = new_folder(spark, "arrival_loader")
    landing_zone = land_archive(spark, data_dir, dataset.name, folder)
    loader = ArrivalLoader(
        folder, dataset, landing_zone, VersionedTable(spark, f"{folder}/{table_name}")
    )
    return loader.catch_up(stream_feed(spark, data_dir, "arrival_events"))


def stream_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated notifications of new raw files, each with the dataset it was routed to."""
    router = NotificationRouter(spark, new_folder(spark, "notice_router"))
    return router.catch_up(stream_feed(spark, data_dir, "arrival_events")).drop(
        "size_bytes"
    )


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each stats extract as its notification arrives and return the resulting table."""
    return _load_on_arrival(spark, data_dir, STATS, STATS_TABLE).select(
        *SUMMARY_COLUMNS
    )


def stream_metadata_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each profile extract as its notification arrives and return the resulting table."""
    return _load_on_arrival(spark, data_dir, PROFILES, PROFILE_TABLE)


def stream_upload_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's file arrivals, grouped into bursts."""
    job = UploadBursts(spark, new_folder(spark, "upload_bursts"))
    return job.catch_up(stream_feed(spark, data_dir, "arrival_events"))


def stream_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return season totals, updated incrementally from box-score lines and their corrections."""
    job = SeasonTotals(spark, new_folder(spark, "season_totals"))
    return job.catch_up(stream_feed(spark, data_dir, "game_log"))


def stream_daily_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's daily top scorers, updated as corrections arrive."""
    job = DailyLeaders(spark, new_folder(spark, "daily_leaders"))
    return job.catch_up(stream_feed(spark, data_dir, "game_log"))


def stream_country_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly scoring totals by player country."""
    job = CountryScoring(
        spark,
        new_folder(spark, "country_scoring"),
        FeedFolder(spark, data_dir).profiles,
    )
    return job.catch_up(stream_feed(spark, data_dir, "game_log"))


def stream_profile_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's latest valid profile and the number of failed lookups since."""
    job = ProfileCache(spark, new_folder(spark, "profile_cache"))
    return job.catch_up(stream_feed(spark, data_dir, "profile_responses"))


def stream_lookup_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile service's failure counts over one-hour sliding windows, with outages flagged."""
    job = LookupAlerts(spark, new_folder(spark, "lookup_alerts"))
    return job.catch_up(stream_feed(spark, data_dir, "profile_responses"))


def stream_live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's score, largest leads and lead changes, updated as plays and corrections arrive."""
    job = LiveScores(
        spark,
        new_folder(spark, "live_scores"),
        FeedFolder(spark, data_dir).feed("games"),
    )
    return job.catch_up(stream_feed(spark, data_dir, "plays"))
