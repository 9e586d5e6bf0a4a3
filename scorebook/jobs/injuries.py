"""Load injury reports into a history table of injury spells."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorebook.plans.injuries import injury_spells, read_statuses
from scorebook.sources.scratch import materialize
from scorebook.sources.tables import VersionedTable


def store_injury_spells(
    raw_reports: DataFrame, games: DataFrame, lines: DataFrame, path: str
) -> VersionedTable:
    """Write the spells from all reports to date as a new version, and unknown-status reports to ``quarantine``.

    This is a full refresh, because a late report can split a spell and a corrected line can change its missed games.
    """
    spark = raw_reports.sparkSession
    reports_df = materialize(read_statuses(raw_reports))
    rejected_df = reports_df.filter("fitness IS NULL").selectExpr(
        *raw_reports.columns, "'unknown_status' AS reason"
    )
    VersionedTable(spark, f"{path}/quarantine").overwrite(rejected_df)
    table = VersionedTable(spark, path)
    table.overwrite(injury_spells(reports_df, games, lines))
    return table
