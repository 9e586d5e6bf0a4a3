"""Streaming aggregations over box-score lines. A correction fully retracts the previous revision."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, isnotnull, lit, trunc
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from scorebook.functions.measures import safe_divide, total
from scorebook.operators.lookup import semi_join, anti_join
from scorebook.schemas import BIGINT, DATE, DOUBLE, INT, STRING, build_schema
from scorebook.sources.keyed import TOMBSTONE, KeyedTable
from scorebook.sources.parts import PartitionSpec
from scorebook.sources.scratch import materialize
from scorebook.streaming.base import StreamJob
from scorebook.streaming.logs import BatchLog, LineLedger, has_batch


class LineStream(StreamJob):
    """Records each micro-batch in a ledger, then updates the affected rows of the output table.

    Both track their last committed batch, so a failure between the two writes causes no data loss or duplicates.
    """

    line_columns: tuple[str, ...]
    keys: tuple[str, ...]
    schema: StructType
    parts: PartitionSpec

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.ledger = LineLedger(spark, f"{folder}/ledger", self.line_columns)
        self.table = KeyedTable(spark, f"{folder}/table", self.keys, self.parts)
        self.table.create(self.schema)

    @abstractmethod
    def updates(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to upsert or delete, given the batch's ledger entries."""

    def writer(self, source: DataFrame) -> DataStreamWriter:
        return source.select(*self.ledger.columns).writeStream.foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of box-score lines, skipping batches already committed."""
        base_version = self.table.layers.version()
        if not has_batch(base_version, batch_id):
            updates = self.updates(self.ledger.record(batch_df, batch_id), batch_id)
            self.table.upsert(base_version, updates, {"batch_id": batch_id})

    def read(self) -> DataFrame:
        return self.table.read()


class CalendarStream(LineStream):
    """Recomputes whole days or weeks, keeping a date-partitioned copy of the ledger entries for partition pruning."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        week_aligned_spec = PartitionSpec.by_month("trunc(game_date, 'week')")
        self.entries = BatchLog(
            spark, f"{folder}/entries", self.ledger.schema, week_aligned_spec
        )

    def _entries_near(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Append ``changes`` and return all entries in the affected monthly partitions, which hold whole weeks."""
        return self.entries.read(near=self.entries.append(changes, batch_id))

    def _replacing(self, groups: DataFrame, new_rows: DataFrame) -> DataFrame:
        """Return ``new_rows`` plus a tombstone for every other stored row in ``groups``."""
        new_rows = materialize(new_rows.select(*self.schema.names))
        stale_rows = anti_join(
            self.table.read(keys=groups), new_rows.select(*self.keys)
        )
        return stale_rows.withColumn(TOMBSTONE, lit(True)).unionByName(
            new_rows.withColumn(TOMBSTONE, lit(False))
        )


class SeasonTotals(LineStream):
    """Maintains each player's games, points, rebounds and assists per season and season type."""

    line_columns = ("season", "season_type", "player_id", "pts", "reb", "ast")
    keys = ("season", "season_type", "player_id")
    parts = PartitionSpec("xxhash64(season, season_type)")
    schema = build_schema(
        season=STRING,
        season_type=STRING,
        **dict.fromkeys(("player_id", "gp", "pts", "reb", "ast"), BIGINT),
        pts_per_game=DOUBLE,
    )

    def updates(self, changes: DataFrame, batch_id: int) -> DataFrame:
        stat_columns = ("pts", "reb", "ast")
        deltas = changes.groupBy(*self.keys).agg(
            F.sum("sign").alias("gp"),
            *[expr(f"sum(sign * bigint({name})) AS {name}") for name in stat_columns],
        )
        return (
            self.table.read(keys=changes.select(*self.keys))
            .drop("pts_per_game")
            .unionByName(deltas)
            .groupBy(*self.keys)
            .agg(*map(total, ("gp", *stat_columns)))
            .withColumns(
                {"pts_per_game": safe_divide("pts", "gp", 1), TOMBSTONE: col("gp") == 0}
            )
        )


class DailyLeaders(CalendarStream):
    """Maintains the top-scoring registered players per league and day."""

    line_columns = (
        "league_id",
        "game_date",
        "player_id",
        "player_name",
        "pts",
        "is_guest",
    )
    keys = ("line_id", "league_id", "game_date")
    parts = PartitionSpec.by_month("game_date")
    schema = build_schema(
        line_id=BIGINT,
        league_id=BIGINT,
        game_date=DATE,
        player_id=BIGINT,
        player_name=STRING,
        pts=INT,
    )

    def updates(self, changes: DataFrame, batch_id: int) -> DataFrame:
        group_keys = ["league_id", "game_date"]
        is_eligible = ~col("is_guest") & isnotnull("pts")
        affected_groups = changes.filter(is_eligible).select(*group_keys)
        entries = self._entries_near(changes, batch_id).filter(is_eligible)

        def apply_retractions(df: DataFrame, *columns: str) -> DataFrame:
            return df.groupBy(*columns).agg(total("sign")).filter("sign > 0")

        top_scores = (
            apply_retractions(semi_join(entries, affected_groups), *group_keys, "pts")
            .groupBy(*group_keys)
            .agg(F.max("pts").alias("pts"))
        )
        return self._replacing(
            affected_groups,
            apply_retractions(semi_join(entries, top_scores), *self.schema.names),
        )


class CountryScoring(CalendarStream):
    """Maintains line, player and point totals per week and country. Unknown countries are grouped under null."""

    line_columns = ("game_date", "player_id", "pts")
    keys = ("week_start", "country")
    parts = PartitionSpec.by_month("week_start")
    schema = build_schema(
        week_start=DATE,
        country=STRING,
        line_count=BIGINT,
        player_count=BIGINT,
        pts=BIGINT,
    )

    def __init__(self, spark: SparkSession, folder: str, profiles: DataFrame) -> None:
        super().__init__(spark, folder)
        self.countries = profiles.select("player_id", "country")

    def updates(self, changes: DataFrame, batch_id: int) -> DataFrame:
        week_start = trunc("game_date", "week").alias("week_start")
        affected_weeks = changes.select(week_start).distinct()
        # Distinct weeks are few enough to broadcast. Aggregate lines per player before joining the profiles.
        weekly_totals = (
            self._entries_near(changes, batch_id)
            .withColumn("week_start", week_start)
            .join(broadcast(affected_weeks), "week_start", "left_semi")
            .groupBy("week_start", "player_id")
            .agg(
                F.sum("sign").alias("line_count"),
                expr("sum(sign * bigint(pts)) AS pts"),
            )
            .filter(col("line_count") > 0)
            .join(self.countries, "player_id", "left")
            .groupBy(*self.keys)
            .agg(total("line_count"), count("*").alias("player_count"), total("pts"))
        )
        return self._replacing(affected_weeks, weekly_totals)
