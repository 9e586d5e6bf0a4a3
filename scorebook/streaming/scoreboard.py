"""A live scoreboard from the play-by-play feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, max_by
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from scorebook.functions.measures import null_to_zero, total
from scorebook.operators.timeline import SkewAwareWindow
from scorebook.plans.possessions import current_plays, with_margins
from scorebook.schemas import BIGINT, FEEDS, INT, build_schema
from scorebook.sources.keyed import KeyedTable
from scorebook.sources.parts import PartitionSpec
from scorebook.sources.scratch import materialize
from scorebook.streaming.base import StreamJob
from scorebook.streaming.logs import BatchLog, has_batch

_LOGGED_COLUMNS = (
    "game_id",
    "play_number",
    "revision",
    "period",
    "elapsed_secs",
    "team_id",
    "pts",
)

SCOREBOARD = build_schema(
    game_id=BIGINT,
    play_count=BIGINT,
    period=INT,
    **dict.fromkeys(
        ("home_pts", "away_pts", "max_home_lead", "max_away_lead", "lead_changes"),
        BIGINT,
    ),
)


class LiveScores(StreamJob):
    """Maintains the current score, largest leads and lead changes for each game in ``games``.

    A correction changes every later margin, so each game affected by a batch is recomputed from its logged plays.
    """

    def __init__(self, spark: SparkSession, folder: str, games: DataFrame) -> None:
        super().__init__(spark, folder)
        self.games = games.select("game_id", "home_team_id", "away_team_id")
        partition_spec = PartitionSpec.by_id_range(spark, "game_id")
        self.log = BatchLog(
            spark,
            f"{folder}/plays",
            StructType([FEEDS["plays"][name] for name in _LOGGED_COLUMNS]),
            partition_spec,
        )
        self.table = KeyedTable(spark, f"{folder}/table", ["game_id"], partition_spec)
        self.table.create(SCOREBOARD)

    def writer(self, source: DataFrame) -> DataStreamWriter:
        return source.select(*_LOGGED_COLUMNS).writeStream.foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Log a micro-batch of plays and recompute the affected games, skipping batches already committed."""
        base_version = self.table.layers.version()
        if not has_batch(base_version, batch_id):
            logged_plays = self.log.matching(
                self.log.append(batch_df, batch_id, from_files=True), "game_id"
            )
            plays = current_plays(logged_plays.drop("elapsed_secs"))
            self.table.upsert(
                base_version,
                _build_scoreboard(plays, self.games),
                {"batch_id": batch_id},
            )

    def read(self) -> DataFrame:
        return self.table.read()


def _build_scoreboard(plays: DataFrame, games: DataFrame) -> DataFrame:
    margins = materialize(
        with_margins(materialize(_collapse_non_scoring_plays(plays)), games)
    )
    # Keep only go-ahead plays: a play that leaves the same team ahead cannot be a lead change.
    go_ahead_plays = margins.filter(
        "home_margin != 0 AND sign(home_margin) != sign(home_margin - home_pts + away_pts)"
    )
    leads = go_ahead_plays.selectExpr(
        "game_id", "play_number", "home_margin > 0 AS home_leads"
    )
    lead_runs = SkewAwareWindow(leads, ["game_id"], ["play_number"]).runs(
        "home_leads", []
    )
    lead_changes = lead_runs.groupBy("game_id").agg(
        count("previous_label").alias("lead_changes")
    )
    scores = margins.groupBy("game_id").agg(
        total("play_count"),
        max_by("period", "play_number").alias("period"),
        *map(total, ("home_pts", "away_pts")),
        expr("greatest(max(home_margin), 0) AS max_home_lead"),
        expr("greatest(-min(home_margin), 0) AS max_away_lead"),
    )
    return scores.join(lead_changes, "game_id", "left").fillna({"lead_changes": 0})


def _collapse_non_scoring_plays(plays: DataFrame) -> DataFrame:
    """Collapse non-scoring plays, which never affect the margin, to one row per game. Add ``play_count`` to all rows."""
    plays = materialize(plays.drop("revision"))
    is_scoring = null_to_zero("pts") != 0
    scoring_plays = plays.filter(is_scoring)
    non_scoring_plays = plays.filter(~is_scoring)
    collapsed = non_scoring_plays.groupBy("game_id").agg(
        count("*").alias("play_count"),
        F.max("play_number").alias("play_number"),
        max_by("period", "play_number").alias("period"),
    )
    return scoring_plays.withColumn("play_count", lit(1)).unionByName(
        collapsed, allowMissingColumns=True
    )
