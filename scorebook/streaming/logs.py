"""Parquet logs of processed stream records, used to distinguish new records from duplicates and corrections.

These replace keyed state, which would never expire without a watermark. A stateful operator also sends
every copy of a heavily duplicated row to one task, whereas these logs deduplicate before the shuffle.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, first, lit, spark_partition_id
from pyspark.sql.types import StructType

from scorebook.operators.latest import latest_per_key
from scorebook.operators.lookup import semi_join
from scorebook.plans.lines import current_lines
from scorebook.schemas import BIGINT, DATE, FEEDS, INT, STRING, TIMESTAMP, build_schema
from scorebook.sources.parts import PART, PartitionSpec
from scorebook.sources.tables import Change, Version, VersionedTable

NOTIFICATIONS = build_schema(
    event_id=STRING,
    dataset=STRING,
    object_key=STRING,
    event_time=TIMESTAMP,
    run_date=DATE,
    size_bytes=BIGINT,
)

# Spark skips sorting rows by partition on write until a task has this many files open.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def has_batch(version: Version, batch_id: int) -> bool:
    """Return whether the batch is already committed. Spark may replay the last batch after a restart."""
    last_id = version.notes.get("batch_id", -1)
    if last_id > batch_id:
        raise RuntimeError(
            f"batch {batch_id} follows batch {last_id}; the stream's checkpoint was lost or replaced"
        )
    return last_id == batch_id


class BatchLog:
    """A table with idempotent micro-batch appends. Each batch reads and rewrites only the affected partitions."""

    # Compact a partition's small files once it is fragmented across this many directories.
    max_folders = 16
    # Skip the shuffle if tasks average at least min_task_rows rows and each spans fewer than max_open_files partitions.
    min_task_rows, max_open_files = 100_000, 32

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        spec: PartitionSpec,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.table = VersionedTable(spark, path)
        self.parts = spec
        self.table.create(schema, [*partition_by, PART])

    def append(
        self, df: DataFrame, batch_id: int, from_files: bool = False
    ) -> DataFrame:
        """Append a batch and return its stored rows. For a replayed batch, return the previously committed rows.

        With ``from_files``, the file-backed input gets an extra scan and is shuffled only to avoid many small files.
        """
        version = self.table.version()
        if not has_batch(version, batch_id):
            if fragmented := version.crowded_partitions(self.max_folders):
                retained_df = self.worth_keeping(self.table.read(version, fragmented))
                version = self.table.commit(
                    version, self.parts.placed(version, retained_df), Change(fragmented)
                )
            change = Change((), {"batch_id": batch_id} | self.parts.notes(version))
            if from_files and self._makes_few_files(version, df):
                version = self._commit_in_place(version, df, change)
            else:
                version = self.table.commit(
                    version, self.parts.placed(version, df), change
                )
        added_folders = set(version.folders) - set(
            self.table.version(version.number - 1).folders
        )
        return self.table.read(
            dataclasses.replace(version, folders=list(added_folders))
        )

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the log, optionally pruned to the partitions that the rows of ``near`` map to."""
        version = self.table.version()
        return self.table.read(
            version, None if near is None else self.parts.touched(version, near)
        )

    def matching(self, batch_df: DataFrame, key: str) -> DataFrame:
        """Return logged rows whose ``key`` appears in the batch. The key must determine a row's partition."""
        return (
            semi_join(self.read(near=batch_df), batch_df.select(key))
            if self.table.version().folders
            else self.read()
        )

    def worth_keeping(self, df: DataFrame) -> DataFrame:
        """Return the rows to retain when compacting partitions. Defaults to all rows."""
        return df

    def _makes_few_files(self, version: Version, df: DataFrame) -> bool:
        assigned_df = self.parts.assign(version, df).withColumn(
            "_task", spark_partition_id()
        )
        file_stats_df = assigned_df.groupBy("_task", *version.partition_by).count()
        task_stats_df = file_stats_df.groupBy("_task").agg(
            F.sum("count").alias("rows"), count("*").alias("files")
        )
        can_skip_shuffle = (avg("rows") >= self.min_task_rows) & (
            F.max("files") < self.max_open_files
        )
        return bool(task_stats_df.agg(can_skip_shuffle).first()[0])

    def _commit_in_place(
        self, version: Version, df: DataFrame, change: Change
    ) -> Version:
        conf = df.sparkSession.conf
        previous_limit = conf.get(_OPEN_FILES_SETTING)
        conf.set(_OPEN_FILES_SETTING, self.max_open_files)
        try:
            return self.table.commit(version, self.parts.assign(version, df), change)
        finally:
            conf.set(_OPEN_FILES_SETTING, previous_limit)


class NotificationLog(BatchLog):
    """A deduplicated log of routed notifications, partitioned by dataset and event month."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark,
            path,
            NOTIFICATIONS,
            PartitionSpec.by_month("event_time"),
            partition_by=["dataset"],
        )

    def record(self, notices: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate a batch by ``event_id``, then append and return the notifications not already logged."""
        existing_df = self.matching(notices, "event_id")
        deduped_df = latest_per_key(notices, ["event_id"], ["event_time"])
        return self.append(
            deduped_df.join(existing_df, "event_id", "left_anti"), batch_id
        )


class LineLedger(BatchLog):
    """A changelog of box-score lines, where ``sign`` is 1 for a new revision and -1 for the one it supersedes.

    A retraction repeats the old line in full, so the entries for any player, day or week independently sum to
    its current lines, even when a correction moves a line to another group.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str]) -> None:
        self.columns = ["line_id", "revision", *columns]
        fields = [FEEDS["game_log"][name] for name in self.columns]
        self.schema = StructType([*fields, *build_schema(sign=INT)])
        super().__init__(
            spark, path, self.schema, PartitionSpec.by_id_range(spark, "line_id")
        )

    def record(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the new revisions and retractions produced by a batch of lines."""
        existing_df = self.matching(batch_df, "line_id").filter("sign > 0")
        old_df = current_lines(existing_df).withColumn("sign", lit(-1))
        new_df = current_lines(batch_df.select(*self.columns)).withColumn(
            "sign", lit(1)
        )
        # On a revision tie the stored row sorts first, so the incoming duplicate is ignored.
        latest_sign = first("sign").over(
            Window.partitionBy("line_id").orderBy(desc("revision"), "sign")
        )
        return self.append(
            old_df.unionByName(new_df)
            .withColumn("winner", latest_sign)
            .filter("winner > 0"),
            batch_id,
        )

    def worth_keeping(self, df: DataFrame) -> DataFrame:
        """Return the current revision of each line, dropping superseded revisions and their retractions."""
        return current_lines(df.filter("sign > 0"))
