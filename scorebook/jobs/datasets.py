"""Dataset definitions that map each extract type to its curated table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from scorebook.plans.profiles import curate_profiles
from scorebook.plans.stats import curate_stats
from scorebook.schemas import (
    PLAYER_METADATA,
    PLAYER_STATS,
    PROFILE_COLUMNS,
    STATS_COLUMNS,
    STRING,
    build_schema,
)


@dataclass(frozen=True)
class Dataset:
    """An extract's raw string ``columns``, its target table ``schema``, and the transformation between them.

    ``curate`` expects records that have a ``run_date`` and are unique by key within each extract.
    """

    name: str
    columns: tuple[str, ...]
    schema: StructType
    curate: Callable[[DataFrame], DataFrame]
    partition_by: tuple[str, ...] = ()

    @property
    def keys(self) -> list[str]:
        """The table's primary key columns."""
        return ["player_id", *self.partition_by]


STATS = Dataset("stats", STATS_COLUMNS, PLAYER_STATS, curate_stats)
PROFILES = Dataset("metadata", PROFILE_COLUMNS, PLAYER_METADATA, curate_profiles)

# Stats keyed by season and player, so a new season does not overwrite the previous one.
STATS_BY_SEASON = Dataset(
    "stats",
    ("season", *STATS_COLUMNS),
    StructType([*build_schema(season=STRING), *PLAYER_STATS]),
    partial(curate_stats, within=["season"]),
    partition_by=("season",),
)
