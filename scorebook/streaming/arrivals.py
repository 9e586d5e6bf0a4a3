"""Streaming jobs for object store notifications: routing, event-driven loading and sessionization."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, make_dt_interval
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scorebook.functions.measures import total
from scorebook.jobs.datasets import Dataset
from scorebook.jobs.loads import load_landed
from scorebook.plans.notices import DEFAULT_BUCKET, route_notifications
from scorebook.schemas import BIGINT, STRING, TIMESTAMP, build_schema
from scorebook.sources.landing import LandingZone
from scorebook.sources.markers import MarkerLog
from scorebook.sources.tables import Change, VersionedTable
from scorebook.streaming.base import StreamJob
from scorebook.streaming.logs import NotificationLog, has_batch

BURSTS = build_schema(
    dataset=STRING,
    first_time=TIMESTAMP,
    last_time=TIMESTAMP,
    notice_count=BIGINT,
    total_bytes=BIGINT,
)


class NotificationRouter(StreamJob):
    """Deduplicates notifications for new raw files and writes them partitioned by dataset."""

    def __init__(
        self, spark: SparkSession, folder: str, bucket: str = DEFAULT_BUCKET
    ) -> None:
        super().__init__(spark, folder)
        self.bucket = bucket
        self.log = NotificationLog(spark, f"{folder}/notices")

    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        return route_notifications(source_df, self.bucket).writeStream.foreachBatch(
            self.log.record
        )

    def read(self) -> DataFrame:
        return self.log.read()


class ArrivalLoader(StreamJob):
    """Loads a dataset's published extracts as notifications arrive for their run dates.

    Notifications only identify which extracts to load. Each is read in full from the raw layer, so its ranks
    never depend on micro-batch boundaries. Batches run sequentially and skip extracts that are already
    loaded. A notification usually arrives before its extract is complete, so notified run dates are persisted:
    every batch and every startup loads any of their extracts that have since been published or republished.
    """

    def __init__(
        self,
        folder: str,
        dataset: Dataset,
        landing_zone: LandingZone,
        table: VersionedTable,
        bucket: str = DEFAULT_BUCKET,
        after_batch: Callable[[], object] | None = None,
    ) -> None:
        """``after_batch`` runs once a batch's loads are committed, for example to refresh the dashboard."""
        super().__init__(table.spark, folder)
        self.dataset = dataset
        self.zone = landing_zone
        self.table = table
        self.bucket = bucket
        self.after_batch, self.announced = after_batch, MarkerLog(
            self.spark, f"{folder}/announced"
        )
        table.create(dataset.schema, dataset.partition_by)

    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        notifications_df = route_notifications(source_df, self.bucket).filter(
            col("dataset") == self.dataset.name
        )
        return notifications_df.select("run_date").writeStream.foreachBatch(self.apply)

    def start(
        self, source_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        if self._load_announced() and self.after_batch:
            self.after_batch()
        return super().start(source_df, interval)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Persist the batch's run dates and load published extracts. Collects at most one row per calendar day."""
        known_dates = self._announced_days()
        if (
            new_dates := {
                str(run_date) for (run_date,) in batch_df.dropna().distinct().collect()
            }
            - known_dates
        ):
            self.announced.add({"days": sorted(known_dates | new_dates)})
        self._load_announced()
        if self.after_batch:
            self.after_batch()

    def read(self) -> DataFrame:
        return self.table.read()

    def _announced_days(self) -> set[str]:
        return set((self.announced.latest() or {}).get("days", ()))

    def _load_announced(self) -> bool:
        notified_dates = self._announced_days()
        extracts = [
            self.zone.extract(run_date)
            for run_date in self.zone.run_dates()
            if str(run_date) in notified_dates
        ]
        return bool(
            extracts and load_landed(self.table, self.dataset, self.zone, extracts)
        )


class UploadBursts(StreamJob):
    """Sessionizes each dataset's notifications into bursts, split by more than ``gap_minutes`` of inactivity.

    A session window would merge all of a dataset's notifications in one task. Instead, they are pre-aggregated
    in parallel into tumbling windows as long as the gap. A window cannot contain two bursts, so merging windows
    with the stored bursts gives the same result, and the number of both is bounded by the time range covered.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bucket: str = DEFAULT_BUCKET,
        gap_minutes: int = 30,
    ) -> None:
        super().__init__(spark, folder)
        self.bucket = bucket
        self.gap_minutes = gap_minutes
        self.log = NotificationLog(spark, f"{folder}/notices")
        self.table = VersionedTable(spark, f"{folder}/bursts")
        self.table.create(BURSTS)

    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        return route_notifications(source_df, self.bucket).writeStream.foreachBatch(
            self.apply
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of routed notifications into the stored bursts."""
        version = self.table.version()
        if has_batch(version, batch_id):
            return
        new_df = self.log.record(batch_df, batch_id).selectExpr(
            "dataset", "event_time", "event_time", "1", "size_bytes"
        )
        windows_df = _merge_spans(
            new_df.toDF(*BURSTS.names),
            F.window("first_time", f"{self.gap_minutes} minutes"),
        )

        window = Window.partitionBy("dataset").orderBy("first_time")
        previous_end = F.max("last_time").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        session_end = previous_end + make_dt_interval(mins=lit(self.gap_minutes))
        spans_df = (
            self.table.read(version)
            .union(windows_df)
            .withColumn("after_silence", col("first_time") > session_end)
        )
        bursts_df = _merge_spans(
            spans_df.withColumn("burst", count_if("after_silence").over(window)),
            col("burst"),
        )
        self.table.commit(version, bursts_df, Change(notes={"batch_id": batch_id}))

    def read(self) -> DataFrame:
        return self.table.read()


def _merge_spans(df: DataFrame, group_key: Column) -> DataFrame:
    """Aggregate notification time spans into one span per dataset and ``group_key``."""
    bounds = F.min("first_time").alias("first_time"), F.max("last_time").alias(
        "last_time"
    )
    return (
        df.groupBy("dataset", group_key)
        .agg(*bounds, total("notice_count"), total("total_bytes"))
        .select(*BURSTS.names)
    )
