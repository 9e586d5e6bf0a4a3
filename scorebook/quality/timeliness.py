"""Timeliness checks: table freshness, stale extracts, missed uploads, and late-arriving or corrected lines."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    date_add,
    datediff,
    explode,
    expr,
    isnull,
    lit,
    month,
    struct,
    to_date,
    weekday,
)

from scorebook.plans.lines import Scope, lines_in_scope

# Upload schedule: stats every day and profiles every Monday, from October to April.
DAYS_BETWEEN_UPLOADS = {"stats": 1, "metadata": 7}
PLAYING_MONTHS = (10, 11, 12, 1, 2, 3, 4)


def table_freshness(stats: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count each table's rows by ingestion date, flagging dates more than one upload interval behind its latest."""
    stats_dates_df, profile_dates_df = (
        df.selectExpr(
            f"'player_{name}' AS table_name",
            f"{DAYS_BETWEEN_UPLOADS[name]} AS allowed",
            "ingestion_date",
        )
        for name, df in {"stats": stats, "metadata": profiles}.items()
    )
    table_window = Window.partitionBy("table_name")
    return (
        stats_dates_df.union(profile_dates_df)
        .groupBy("table_name", "allowed", "ingestion_date")
        .agg(count("*").alias("row_count"))
        .withColumn(
            "row_share", col("row_count") / F.sum("row_count").over(table_window)
        )
        .withColumn(
            "days_behind",
            datediff(F.max("ingestion_date").over(table_window), "ingestion_date"),
        )
        .withColumn("is_stale", col("days_behind") > col("allowed"))
        .drop("allowed")
    )


def totals_regressions(stats_by_load: DataFrame) -> DataFrame:
    """Return rows with fewer games than an earlier load of the same season, which indicates a stale extract."""
    player_window = Window.partitionBy("player_id")
    prior_window = (
        Window.partitionBy("player_id", "season")
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_games = F.max(
        struct(col("gp").alias("earlier_gp"), col("run_date").alias("earlier_date"))
    )
    return (
        stats_by_load.withColumn(
            "still_current", col("run_date") == F.max("run_date").over(player_window)
        )
        .withColumn("most", max_games.over(prior_window))
        .filter(col("gp") < col("most.earlier_gp"))
        .select("player_id", "run_date", "season", "gp", "most.*", "still_current")
    )


def missed_uploads(
    notifications: DataFrame, first_day: datetime.date, last_day: datetime.date
) -> DataFrame:
    """Return each dataset's due dates that have no routed notification, with the time of the previous upload."""
    due_date = col("due_date")
    schedule = create_map(
        *[lit(item) for entry in DAYS_BETWEEN_UPLOADS.items() for item in entry]
    )
    expected_df = (
        notifications.sparkSession.range(
            0, (last_day - first_day).days + 1, numPartitions=1
        )
        .select(
            date_add(lit(first_day), col("id").cast("int")).alias("due_date"),
            explode(schedule).alias("dataset", "interval"),
        )
        .filter(
            month(due_date).isin(*PLAYING_MONTHS)
            & (weekday(due_date) % col("interval") == 0)
        )
    )
    uploads_df = notifications.select(
        "dataset", to_date("event_time").alias("due_date"), "event_time"
    )
    cumulative_window = Window.partitionBy("dataset").orderBy(due_date)
    return (
        uploads_df.unionByName(expected_df, allowMissingColumns=True)
        .groupBy("dataset", due_date)
        .agg(F.max("event_time").alias("upload"))
        .withColumn("last_upload", F.max("upload").over(cumulative_window))
        .filter(isnull("upload"))
        .select(
            "dataset",
            due_date,
            "last_upload",
            datediff(due_date, to_date("last_upload")).alias("days_silent"),
        )
    )


def feed_lateness(game_log: DataFrame) -> DataFrame:
    """Return the distribution of days from game to publication for each season's lines and corrections.

    ``share_by_then`` is the cumulative share. Use it to choose a reporting delay and a refresh lookback window.
    """
    delay_exprs = (
        "revision > 1 AS is_correction",
        "datediff(published_at, game_date) AS days_late",
    )
    deliveries_df = game_log.selectExpr(
        "line_id", "revision", "season", *delay_exprs
    ).distinct()
    window = Window.partitionBy("season", "is_correction")
    cumulative_share = F.sum("deliveries").over(window.orderBy("days_late")) / F.sum(
        "deliveries"
    ).over(window)
    counts_df = deliveries_df.groupBy("season", "is_correction", "days_late").agg(
        count("*").alias("deliveries")
    )
    return counts_df.withColumn("share_by_then", cumulative_share)


def restated_totals(
    game_log: DataFrame, scope: Scope, reported_on: datetime.date
) -> DataFrame:
    """Return players whose reported games or points have since changed due to corrections or late-arriving lines."""
    as_of_log = game_log.filter(
        f"published_at < TIMESTAMP_NTZ '{reported_on + datetime.timedelta(days=1)}'"
    )
    reported_df, current_df = (
        lines_in_scope(log, scope).selectExpr(
            "player_id", "coalesce(pts, 0) AS pts", f"{is_reported} AS reported"
        )
        for log, is_reported in ((as_of_log, True), (game_log, False))
    )
    return (
        reported_df.union(current_df)
        .groupBy("player_id")
        .agg(
            expr("count_if(reported) AS reported_gp"),
            expr("sum(if(reported, pts, 0)) AS reported_pts"),
            expr("count_if(NOT reported) AS gp"),
            expr("sum(if(reported, 0, pts)) AS pts"),
        )
        .filter("gp != reported_gp OR pts != reported_pts")
    )
