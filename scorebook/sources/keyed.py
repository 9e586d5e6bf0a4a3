"""A merge-on-read table for frequent small updates. Each write stores only the changed rows."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from scorebook.operators.latest import latest_per_key
from scorebook.operators.lookup import semi_join
from scorebook.schemas import BIGINT, BOOLEAN, build_schema
from scorebook.sources.parts import PART, PartitionSpec
from scorebook.sources.tables import STEP, Change, Partition, Version, VersionedTable

# Set this column to true in a row passed to ``upsert`` to delete its key from the table.
TOMBSTONE = "_removed"

_WRITTEN_IN = "_written_in"


class KeyedTable:
    """A table stored as delta layers, which reads merge into the latest row per key.

    ``parts`` defines the partitioning, which must be derived from the keys. Lookups prune to the partitions of
    the requested keys. Each partition is compacted independently into one layer once it reaches ``max_layers``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_spec: PartitionSpec = PartitionSpec(),
        max_layers: int = 16,
    ) -> None:
        self.layers = VersionedTable(spark, path)
        self.keys = list(keys)
        self.parts = partition_spec
        self.max_layers = max_layers

    def create(self, schema: StructType) -> Version:
        """Create an empty table if it does not exist, and return the current version."""
        metadata_schema = build_schema(**{_WRITTEN_IN: BIGINT, TOMBSTONE: BOOLEAN})
        return self.layers.create(StructType([*schema, *metadata_schema]), [PART])

    def read(
        self, version: Version | int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read a version, optionally filtered to ``keys``, a DataFrame of key columns that determine the partition."""
        if not isinstance(version, Version):
            version = self.layers.version(version)
        return self._newest(
            version, None if keys is None else self.parts.touched(version, keys), keys
        )

    def upsert(
        self, base: Version, df: DataFrame, *commit_metadata: dict[str, Any]
    ) -> Version:
        """Upsert ``df``, which must have one row per key, as a new version.

        Multiple ``commit_metadata`` entries create one version each, with rows assigned by the ``STEP`` column.
        """
        if partitions_to_compact := base.crowded_partitions(self.max_layers):
            compacted = self._newest(base, partitions_to_compact).withColumns(
                {_WRITTEN_IN: lit(base.number), TOMBSTONE: lit(False)}
            )
            base = self.layers.commit(
                base, self.parts.placed(base, compacted), Change(partitions_to_compact)
            )
        if TOMBSTONE not in df.columns:
            df = df.withColumn(TOMBSTONE, lit(False))
        version_offset = col(STEP) if len(commit_metadata) > 1 else lit(1)
        changes = [
            Change(replaces=(), notes=metadata | self.parts.notes(base))
            for metadata in commit_metadata or [{}]
        ]
        versioned = df.withColumn(_WRITTEN_IN, version_offset + base.number)
        return self.layers.commit(base, self.parts.placed(base, versioned), *changes)

    def _newest(
        self,
        version: Version,
        partitions: Collection[Partition] | None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        df = self.layers.read(version, partitions)
        if keys is not None and partitions:
            df = semi_join(df, keys)
        if version.crowded_partitions(2):
            df = latest_per_key(df, self.keys, [_WRITTEN_IN])
        return df.filter(~col(TOMBSTONE)).drop(_WRITTEN_IN, TOMBSTONE)
