"""Profile loads with change detection. Most profiles stay the same from one week to the next.

Both loads take cleaned profiles from any number of extracts, with one row per player and ``ingestion_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_sort,
    col,
    collect_list,
    count_if,
    explode,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from scorebook.functions.measures import null_to_zero
from scorebook.schemas import BIGINT, BOOLEAN, DATE, PLAYER_METADATA, build_schema
from scorebook.sources.keyed import KeyedTable
from scorebook.sources.scratch import materialize
from scorebook.sources.tables import STEP, VersionedTable

COUNTED_PROFILES_SCHEMA = StructType(
    [*PLAYER_METADATA, *build_schema(change_count=BIGINT)]
)

TRACKED_COLUMNS = ("team_name", "position", "weight", "country")
PROFILE_HISTORY_SCHEMA = build_schema(
    player_id=BIGINT,
    valid_from=DATE,
    valid_to=DATE,
    is_current=BOOLEAN,
    **{name: PLAYER_METADATA[name].dataType for name in TRACKED_COLUMNS},
    seen_on=ArrayType(DATE),
)


def upsert_changed_profiles(profiles: DataFrame, path: str) -> KeyedTable:
    """Upsert only new or changed profiles, incrementing ``change_count`` on each update.

    ``ingestion_date`` therefore means "last changed". An extract without changes writes no rows. One that is
    older than the latest loaded extract inserts new players, but does not update existing ones.
    """
    table = KeyedTable(profiles.sparkSession, path, ["player_id"])
    base = table.create(COUNTED_PROFILES_SCHEMA)
    if (latest_date := profiles.agg(F.max("ingestion_date")).first()[0]) is None:
        return table

    incoming_df = profiles.select(*PLAYER_METADATA.names)
    is_incoming = isnull("change_count")
    is_late = is_incoming & (
        col("ingestion_date") < lit(base.as_of.isoformat()).cast("date")
    )
    player_window = Window.partitionBy("player_id").orderBy(
        is_incoming, "ingestion_date"
    )
    attributes = struct(
        *[name for name in PLAYER_METADATA.names if name != "ingestion_date"]
    )
    changed_df = materialize(
        table.read(base)
        .unionByName(incoming_df, allowMissingColumns=True)
        .withColumn("_stored_count", F.max("change_count").over(player_window))
        .filter(~is_late | isnull("_stored_count"))
        .withColumn(
            "_differs", ~lag(attributes).over(player_window).eqNullSafe(attributes)
        )
        .filter("_differs")
        .withColumn(
            "_count",
            null_to_zero("_stored_count") + row_number().over(player_window) - 1,
        )
        .filter(is_incoming)
        .withColumn("change_count", col("_count"))
    )
    change_dates = sorted(
        row[0] for row in changed_df.select("ingestion_date").distinct().collect()
    )
    if change_dates:
        upserts_df = changed_df.withColumn(
            STEP, array_position(lit(change_dates), col("ingestion_date"))
        )
        base = table.upsert(
            base,
            upserts_df,
            *[{"as_of": str(max(day, base.as_of))} for day in change_dates],
        )
    if base.as_of < latest_date:
        table.layers.restore(base, base, as_of=str(latest_date))
    return table


def update_profile_history(profiles: DataFrame, path: str) -> VersionedTable:
    """Update the SCD Type 2 history of each player's team, position, weight and country.

    ``valid_to`` is exclusive. Each period lists its extract dates in ``seen_on``, so replaying an extract
    is idempotent and a late-arriving one splits only the period it falls into.
    """
    table = VersionedTable(profiles.sparkSession, path)
    base = table.create(PROFILE_HISTORY_SCHEMA)
    state = struct(*TRACKED_COLUMNS).alias("state")
    existing_df = table.read(base).select(
        "player_id", state, explode("seen_on").alias("day"), lit(0).alias("is_new")
    )
    snapshots_df = existing_df.union(
        profiles.select("player_id", state, "ingestion_date", lit(1))
    )

    player_window = Window.partitionBy("player_id")
    date_window = player_window.orderBy("day", "is_new")
    valid_to = lead("valid_from").over(player_window.orderBy("valid_from"))
    periods_df = (
        snapshots_df.withColumn(
            "replaced", lead("day").over(date_window).eqNullSafe(col("day"))
        )
        .filter(~col("replaced"))
        .withColumn("starts", ~lag("state").over(date_window).eqNullSafe(col("state")))
        .withColumn("period", count_if("starts").over(date_window))
        .groupBy("player_id", "period", "state")
        .agg(
            F.min("day").alias("valid_from"),
            array_sort(collect_list("day")).alias("seen_on"),
        )
        .select(
            "*",
            "state.*",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )
    table.commit(base, periods_df)
    return table
