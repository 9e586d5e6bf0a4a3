"""Versioned Parquet tables with time travel.

Each version is a commit marker that lists Parquet directories. A commit writes new directories and then adds
the next marker, so it becomes visible atomically and fails if a concurrent writer committed that version first.
Small upserts are stored as merge-on-read overlays: directories whose rows replace earlier rows with the same keys.
"""

from __future__ import annotations

import dataclasses
import datetime
import hashlib
import itertools
import re
import uuid
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from scorebook.functions.parsing import quoted
from scorebook.operators.conform import conform_to_schema
from scorebook.operators.latest import latest_per_key
from scorebook.operators.merge import upsert
from scorebook.sources.literals import literal_table
from scorebook.sources.markers import Folder, MarkerLog

# In a multi-change commit, this column holds the 1-based index of the change that each row belongs to.
STEP = "load_step"

_FOLDER_SAFE = re.compile(r"[A-Za-z0-9-]{1,64}")

Partition = tuple[Any, ...]


@dataclass(frozen=True)
class Version:
    """A table snapshot. ``notes`` holds writer-defined metadata that carries over to the next version."""

    number: int
    schema: StructType
    partition_by: list[str]
    folders: list[str] = field(default_factory=list)
    partition_labels: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    overlays: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)

    def crowded_partitions(self, min_folders: int) -> list[Partition]:
        """Return the partitions that are fragmented across at least ``min_folders`` directories."""
        depth = len(self.partition_by)
        counts = Counter(
            tuple(part.partition("=")[2] for part in path.rsplit("/", depth)[1:])
            for path in self.folders
        )
        return [
            partition for partition, count in counts.items() if count >= min_folders
        ]

    @property
    def as_of(self) -> datetime.date:
        """The latest run date loaded into this version."""
        return datetime.date.fromisoformat(
            self.notes.get("as_of", datetime.date.min.isoformat())
        )


@dataclass(frozen=True)
class Change:
    """The write mode and metadata for one new version.

    Overwrites the whole table if ``replaces`` is None, and otherwise only the listed partitions, so an
    empty list appends. If ``upsert_on`` is set, rows are upserted on those keys instead.
    """

    replaces: Collection[Partition] | None = None
    notes: dict[str, Any] = field(default_factory=dict)
    upsert_on: Sequence[str] = ()


class LoadOrderError(LookupError):
    """No version matches the requested state because extracts were loaded out of order."""


def _label(value: object) -> str:
    """Encode a partition value as a directory name, hashing empty, long or unsafe values that would not round-trip."""
    if _FOLDER_SAFE.fullmatch(str(value)):
        return str(value)
    return "~" + hashlib.sha256(str(value).encode()).hexdigest()[:32]


def _partition_folders(version: Version, partitions: Collection[Partition]) -> set[str]:
    """Return the directories in ``version`` that store the given partitions."""
    depth = len(version.partition_by)
    path_suffixes = {
        tuple(
            f"{name}={_label(value)}"
            for name, value in zip(version.partition_by, partition, strict=True)
        )
        for partition in partitions
    }
    return {
        folder
        for folder in version.folders
        if tuple(folder.rsplit("/", depth)[1:]) in path_suffixes
    }


class VersionedTable:
    """A versioned Parquet table stored in a dedicated directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.markers = MarkerLog(spark, f"{self.path}/versions")

    def create(self, schema: StructType, partition_by: Sequence[str] = ()) -> Version:
        """Create an empty version 0 if the table does not exist, and return the current version.

        Partition columns that are not in the schema only affect the file layout and are not read back.
        """
        if not self.markers.numbers():
            return self._publish(Version(0, schema.toNullable(), list(partition_by)))
        return self.version()

    def version(self, number: int | None = None) -> Version:
        """Return the version with the given number, defaulting to the current version."""
        numbers = self.markers.numbers()
        if not numbers:
            raise LookupError(f"there is no table at {self.path}")
        if number is not None and number not in numbers:
            raise LookupError(f"{self.path} has no version {number}")
        return self._load(numbers[-1] if number is None else number)

    def history(self) -> list[Version]:
        """Return all versions, oldest first."""
        return [self._load(number) for number in self.markers.numbers()]

    def version_as_of(self, as_of: datetime.date) -> Version:
        """Return the version containing exactly the loads dated on or before ``as_of``, excluding rolled-back loads."""
        version = self.version()
        while version.as_of > as_of:
            load = version.notes.get("load")
            if load and load["run_date"] <= as_of.isoformat():
                raise LoadOrderError(
                    f"{self.path} has no version as of {as_of}: the extract of {load['run_date']} was loaded after "
                    f"that of {version.as_of}. Choose a version by number, or load the raw layer into a new table."
                )
            version = self._load((load["version"] if load else version.number) - 1)
        return version

    def read(
        self,
        version: Version | int | None = None,
        partitions: Collection[Partition] | None = None,
    ) -> DataFrame:
        """Read a version (the current one by default), optionally pruned to the given partitions."""
        if not isinstance(version, Version):
            version = self.version(version)
        df = self._scan(
            version,
            sorted(
                version.folders
                if partitions is None
                else _partition_folders(version, partitions)
            ),
        )
        if not version.overlays:
            return df
        overlays = [
            self._scan(version, [path]).withColumn(STEP, lit(step))
            for step, path in enumerate(version.overlays)
        ]
        latest_df = (
            latest_per_key(reduce(DataFrame.union, overlays), version.keys, [STEP])
            if overlays[1:]
            else overlays[0]
        )
        return upsert(df, latest_df.drop(STEP), version.keys).selectExpr(
            *map(quoted, version.schema.names)
        )

    def _scan(self, version: Version, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return literal_table(self.spark, version.schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        reader = self.spark.read.schema(version.schema)
        if set(version.partition_by).isdisjoint(version.schema.names):
            return reader.parquet(*paths)

        paths_by_base = itertools.groupby(
            paths, lambda path: path.rsplit("/", len(version.partition_by))[0]
        )
        scans = [
            reader.option("basePath", base_path).parquet(*leaf_paths)
            for base_path, leaf_paths in paths_by_base
        ]
        df = reduce(DataFrame.union, scans).selectExpr(
            *map(quoted, version.schema.names)
        )
        if version.partition_labels:
            df = df.replace(version.partition_labels, subset=version.partition_by)
        return df

    def commit(self, base_version: Version, df: DataFrame, *changes: Change) -> Version:
        """Commit one version per change on top of ``base_version``, and return the last.

        If no changes are given, ``df`` overwrites the table. Multiple changes share a single Spark write
        and require ``df`` to have the ``STEP`` column.
        """
        changes = changes or (Change(),)
        step_cols = [STEP] if len(changes) > 1 else []
        hidden_cols = [
            name
            for name in base_version.partition_by
            if name not in base_version.schema.names
        ]
        df = conform_to_schema(df, base_version.schema, keep=[*step_cols, *hidden_cols])
        partition_values = {
            value
            for change in changes
            for partition in change.replaces or ()
            for value in partition
        }
        labels = {
            value: _label(value)
            for value in partition_values
            if _label(value) != str(value)
        }
        if labels:
            df = df.replace(labels, subset=base_version.partition_by)
        written_folders = self._write(df, [*step_cols, *base_version.partition_by])

        version = base_version
        for step, change in enumerate(changes, 1):
            added = [
                folder
                for folder in written_folders
                if not step_cols or f"{STEP}={step}" in folder.split("/")
            ]
            if change.upsert_on:
                folders = version.folders
                overlays = version.overlays + added
            else:
                removed = (
                    set(version.folders)
                    if change.replaces is None
                    else _partition_folders(version, change.replaces)
                )
                folders = [
                    folder for folder in version.folders if folder not in removed
                ] + added
                overlays = []
            version = self._publish(
                dataclasses.replace(
                    version,
                    number=version.number + 1,
                    folders=folders,
                    overlays=overlays,
                    keys=list(change.upsert_on),
                    partition_labels=version.partition_labels
                    | {labels[value]: value for value in labels},
                    notes=version.notes | change.notes,
                )
            )
        return version

    def overwrite(self, df: DataFrame) -> Version:
        """Overwrite the table, creating it with the schema of ``df`` if it does not exist."""
        return self.commit(self.create(df.schema), df)

    def restore(self, base_version: Version, target: Version, **notes: Any) -> Version:
        """Restore the earlier version ``target`` by committing it as a new version. No data is copied."""
        return self._publish(
            dataclasses.replace(
                target, number=base_version.number + 1, notes=target.notes | notes
            )
        )

    def expired_folders(self, keep: int) -> list[str]:
        """List directories referenced only by versions before the last ``keep``, for a retention job to delete."""
        if keep < 1:
            raise ValueError("the current version must be kept")
        versions = self.history()
        retained = {
            folder
            for version in versions[-keep:]
            for folder in version.folders + version.overlays
        }
        candidates = {
            folder
            for version in versions[:-keep]
            for folder in version.folders + version.overlays
        }
        return sorted(f"{self.path}/{folder}" for folder in candidates - retained)

    def _write(self, df: DataFrame, partition_by: Sequence[str]) -> list[str]:
        root = f"data/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(f"{self.path}/{root}")
        if not partition_by:
            return [root]
        pattern = "/".join(f"{name}=*" for name in partition_by)
        return Folder(self.spark, self.path).glob(f"{root}/{pattern}")

    def _load(self, number: int) -> Version:
        marker = self.markers.read(number)
        return Version(**marker | {"schema": StructType.fromJson(marker["schema"])})

    def _publish(self, version: Version) -> Version:
        self.markers.add(
            vars(version) | {"schema": version.schema.jsonValue()}, version.number
        )
        return version
