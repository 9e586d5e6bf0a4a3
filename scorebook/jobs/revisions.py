"""Merge corrections and late-arriving rows into game-level tables covering all seasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from scorebook.operators.conform import conform_to_schema
from scorebook.operators.latest import latest_revisions
from scorebook.operators.lookup import Lookup
from scorebook.schemas import FEEDS
from scorebook.sources.scratch import materialize
from scorebook.sources.tables import Change, VersionedTable

PARTITION_COLUMNS = ("season", "game_month")


def load_game_log(delivery: DataFrame, path: str) -> VersionedTable:
    """Upsert incoming box-score lines into the table of current lines."""
    return upsert_revisions(delivery, path, ["line_id"])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines stored by :func:`load_game_log`. Using them instead of the raw feed avoids a full shuffle."""
    return VersionedTable(spark, path).read().drop("revision")


def load_plays(delivery: DataFrame, path: str) -> VersionedTable:
    """Upsert incoming play-by-play logs into the table of current plays."""
    return upsert_revisions(
        conform_to_schema(delivery, FEEDS["plays"]), path, ["game_id", "play_number"]
    )


def upsert_revisions(
    delivery: DataFrame, path: str, keys: Sequence[str]
) -> VersionedTable:
    """Upsert on ``keys``, keeping the highest ``revision``, into a table partitioned by season and month.

    Only partitions with new or superseded rows are rewritten; the others are scanned for key columns only.
    A small batch does not shuffle existing rows, and a batch with no changes creates no version.
    """
    table = VersionedTable(delivery.sparkSession, path)
    delivery = delivery.withColumn("game_month", trunc("game_date", "month"))
    base = table.create(delivery.schema, PARTITION_COLUMNS)
    incoming_df = latest_revisions(delivery, keys)

    if base.folders:
        upserts_df, superseded = _diff_revisions(
            materialize(incoming_df), table.read(base), keys
        )
        partitions = (
            upserts_df.select(*PARTITION_COLUMNS)
            .union(superseded.table.select(*PARTITION_COLUMNS))
            .distinct()
            .collect()
        )
        unchanged_df = superseded.attach(table.read(base, partitions), how="left_anti")
        output_df = unchanged_df.unionByName(
            upserts_df.hint("rebalance", *PARTITION_COLUMNS)
        )
    else:
        partitions = delivery.select(*PARTITION_COLUMNS).distinct().collect()
        output_df = incoming_df.hint("rebalance", *PARTITION_COLUMNS)
    if partitions:
        table.commit(base, output_df, Change(partitions))
    return table


def _diff_revisions(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Lookup]:
    """Return the incoming rows to upsert, and the keys and partitions of the existing rows they supersede."""
    incoming_lookup = Lookup.of(
        incoming_df.selectExpr(*keys, "revision AS offered"), keys
    )
    # Ids mostly increase over time, so the lower bound lets the scan skip files from older months.
    recent_df = existing_df.filter(
        col(keys[0]) >= incoming_df.agg(F.min(keys[0])).scalar()
    )
    matched_df = materialize(
        incoming_lookup.attach(
            recent_df.select(*keys, "revision", *PARTITION_COLUMNS), how="inner"
        )
    )
    # Both lookups are subsets of the incoming keys, so reuse that size check.
    stale = Lookup(
        matched_df.filter("offered <= revision"), keys, incoming_lookup.small
    )
    superseded = Lookup(
        matched_df.filter("offered > revision"), keys, incoming_lookup.small
    )
    return stale.attach(incoming_df, how="left_anti"), superseded
