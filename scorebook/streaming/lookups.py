"""Streaming jobs over the profile service's responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    struct,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from scorebook.functions.measures import null_to_zero
from scorebook.operators.latest import latest_per_key
from scorebook.operators.lookup import Lookup
from scorebook.plans.profiles import decode_responses
from scorebook.schemas import BIGINT, BOOLEAN, STRING, TIMESTAMP, build_schema
from scorebook.sources.keyed import KeyedTable
from scorebook.sources.parts import PartitionSpec
from scorebook.sources.scratch import materialize
from scorebook.streaming.base import StreamJob
from scorebook.streaming.logs import BatchLog, has_batch

HTTP_OK, HTTP_TOO_MANY_REQUESTS = 200, 429

# A one-hour window raises an alert if it has at least this many calls and more than this percentage failed.
ALERT_MIN_CALLS, ALERT_FAILED_PERCENT = 5, 20

_RESPONSE_TYPES = {"player_id": BIGINT, "response_id": BIGINT, "fetched_at": TIMESTAMP}
_CACHED_VALUE_TYPES = dict.fromkeys(
    ("player_name", "team_name", "position", "country"), STRING
)

CACHED_PROFILES = build_schema(
    **_RESPONSE_TYPES, **_CACHED_VALUE_TYPES, failures_since=BIGINT
)
CALL_WINDOWS = build_schema(
    window_start=TIMESTAMP,
    call_count=BIGINT,
    failed_calls=BIGINT,
    throttled_calls=BIGINT,
    is_alert=BOOLEAN,
)


class ProfileCache(StreamJob):
    """Caches each player's latest valid profile and the number of failed lookups since.

    A late-arriving success can fall between two failures, so every failure's timestamp is retained. Failures are
    stored in a table because per-player state would grow without bound for an id that always fails. Each batch
    reads that table only from the month of its earliest successful response onward.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.failures = BatchLog(
            spark,
            f"{folder}/failures",
            build_schema(**_RESPONSE_TYPES),
            PartitionSpec.by_month("fetched_at"),
        )
        self.table = KeyedTable(
            spark,
            f"{folder}/profiles",
            ["player_id"],
            PartitionSpec.by_id_range(spark, "player_id"),
        )
        self.table.create(CACHED_PROFILES)

    def writer(self, source: DataFrame) -> DataStreamWriter:
        decoded = decode_responses(source).withColumn("player_id", col("requested_id"))
        return decoded.select(
            *_RESPONSE_TYPES, *_CACHED_VALUE_TYPES, "failure"
        ).writeStream.foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the cache from a micro-batch of decoded responses, skipping batches already committed."""
        base_version = self.table.layers.version()
        if has_batch(base_version, batch_id):
            return
        batch_df = materialize(batch_df)
        new_failures = self.failures.append(
            batch_df.filter(isnotnull("failure")), batch_id
        )
        first_success_date, last_fetch_date = batch_df.selectExpr(
            "date(min(if(failure IS NULL, fetched_at, NULL)))", "date(max(fetched_at))"
        ).first()
        as_of = max(base_version.as_of, last_fetch_date or base_version.as_of)
        months_sql = f"sequence(trunc(date('{first_success_date or as_of}'), 'month'), date('{as_of}'), INTERVAL 1 MONTH)"
        recent_failures = self.failures.read(
            near=self.spark.range(1).selectExpr(f"explode({months_sql}) AS fetched_at")
        )

        # Cached profiles increment their stored count. Profiles from this batch have none, so count all later failures.
        cached = self.table.read(base_version, keys=batch_df.select("player_id"))
        valid_profiles = cached.unionByName(
            batch_df.filter(isnull("failure")).drop("failure"), allowMissingColumns=True
        )
        latest_profiles = materialize(
            latest_per_key(
                valid_profiles,
                ["player_id"],
                ["fetched_at", "response_id", "failures_since"],
            )
        )
        failures = new_failures.selectExpr("*", "false AS anew").union(
            recent_failures.selectExpr("*", "true")
        )
        sort_key = struct("fetched_at", "response_id")
        last_successes = latest_profiles.select(
            "player_id",
            sort_key.alias("last_good"),
            isnull("failures_since").alias("is_new"),
        )
        failure_deltas = (
            Lookup.of(last_successes, ["player_id"])
            .attach(failures, spread_by=["response_id"], how="inner")
            .groupBy("player_id")
            .agg(
                count_if(
                    (sort_key > col("last_good")) & (col("anew") == col("is_new"))
                ).alias("further")
            )
        )
        joined = latest_profiles.join(failure_deltas, "player_id", "left")
        updates = joined.withColumn(
            "failures_since", null_to_zero("failures_since") + null_to_zero("further")
        )
        self.table.upsert(
            base_version, updates, {"batch_id": batch_id, "as_of": as_of.isoformat()}
        )

    def read(self) -> DataFrame:
        return self.table.read()


class LookupAlerts(StreamJob):
    """Counts total, failed and throttled calls in one-hour windows sliding every 15 minutes, and flags outages."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark,
            f"{folder}/periods",
            ["window_start"],
            PartitionSpec.by_month("window_start"),
        )
        self.table.create(CALL_WINDOWS)

    def writer(self, source: DataFrame) -> DataStreamWriter:
        status = col("http_status")
        call_count = col("call_count")
        is_alert = (call_count >= ALERT_MIN_CALLS) & (
            col("failed_calls") * 100 > call_count * ALERT_FAILED_PERCENT
        )
        windowed_counts = (
            source.groupBy(window("fetched_at", "1 hour", "15 minutes"))
            .agg(
                count("*").alias("call_count"),
                count_if(~status.eqNullSafe(HTTP_OK)).alias("failed_calls"),
                count_if(status == HTTP_TOO_MANY_REQUESTS).alias("throttled_calls"),
            )
            .withColumns({"window_start": col("window.start"), "is_alert": is_alert})
        )
        return windowed_counts.writeStream.outputMode("update").foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the windows whose counts changed. The counts are running totals, so the write is idempotent."""
        self.table.upsert(self.table.layers.version(), batch_df)

    def read(self) -> DataFrame:
        return self.table.read()
