"""Read a folder of feeds and derive tables from them without running the load jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scorebook.plans import archive
from scorebook.plans.lines import current_lines
from scorebook.plans.possessions import current_plays
from scorebook.schemas import PLAYER_STATS, RATES
from scorebook.sources.feeds import read_feed


@dataclass(frozen=True)
class FeedFolder:
    """Input datasets for the reports, checks and models."""

    spark: SparkSession
    path: str

    def feed(self, name: str) -> DataFrame:
        """Read a raw feed by name."""
        return read_feed(self.spark, self.path, name)

    @property
    def lines(self) -> DataFrame:
        """The latest revision of each box-score line."""
        return current_lines(self.feed("game_log"))

    @property
    def plays(self) -> DataFrame:
        """The latest revision of each play."""
        return current_plays(self.feed("plays"))

    @property
    def stats(self) -> DataFrame:
        """The stats table after all loads, without rate ranks."""
        return archive.current_stats(self.feed("raw_stats"))

    @property
    def rate_ranks(self) -> DataFrame:
        """The rates in the stats table after all loads, with their stored ranks."""
        return archive.current_rate_ranks(self.feed("raw_stats"))

    @property
    def ranked_stats(self) -> DataFrame:
        """The stats table after all loads, with all 81 columns in schema order."""
        ranks = self.rate_ranks.drop("ingestion_date", *RATES)
        return self.stats.join(ranks, "player_id").selectExpr(*PLAYER_STATS.names)

    @property
    def profiles(self) -> DataFrame:
        """The profile table after all loads."""
        return archive.current_profiles(self.feed("raw_metadata"))

    @property
    def stats_by_load(self) -> DataFrame:
        """The latest stats row per player and load."""
        return archive.stats_by_load(self.feed("raw_stats"))

    @property
    def profiles_by_load(self) -> DataFrame:
        """The latest profile per player and load."""
        return archive.profiles_by_load(self.feed("raw_metadata"))
