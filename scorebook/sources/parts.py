"""Partitioning for append-heavy tables, so that a write reads and compacts only the affected partitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from scorebook.sources.tables import Version

PART = "part"

# Number of consecutive IDs per partition. Set it to roughly the number of IDs in one batch.
ID_RANGE_SETTING = "spark.scorebook.idsPerPart"
IDS_PER_PART = 2**16

# Partition values wrap around at this limit, which bounds a table's directory count for any ID or date range.
_MAX_PARTS = 1024


@dataclass(frozen=True)
class PartitionSpec:
    """A SQL expression that maps each row to a partition. A table keeps the expression from its first write."""

    expression: str = "0"

    @classmethod
    def by_id_range(cls, spark: SparkSession, column: str) -> PartitionSpec:
        """Partition by ID range. Suited to IDs that mostly increase over time."""
        return cls(
            f"{column} div {int(spark.conf.get(ID_RANGE_SETTING, str(IDS_PER_PART)))}"
        )

    @classmethod
    def by_month(cls, time_expr: str) -> PartitionSpec:
        """Partition by the calendar month of a date or timestamp."""
        return cls(f"12 * year({time_expr}) + month({time_expr})")

    def notes(self, version: Version) -> dict[str, str]:
        """Return the version metadata that keeps the table's partitioning stable across commits."""
        return {PART: version.notes.get(PART, self.expression)}

    def assign(self, version: Version, df: DataFrame) -> DataFrame:
        """Add the ``PART`` partition column."""
        return df.withColumn(
            PART, expr(f"pmod(coalesce({self.notes(version)[PART]}, 0), {_MAX_PARTS})")
        )

    def touched(self, version: Version, df: DataFrame) -> list[tuple]:
        """Return the distinct partitions that ``df`` maps to, or an empty list if the table has no data."""
        return (
            self.assign(version, df).select(*version.partition_by).distinct().collect()
            if version.folders
            else []
        )

    def placed(self, version: Version, df: DataFrame) -> DataFrame:
        """Assign partitions and rebalance by the partition columns to avoid writing many small files."""
        return self.assign(version, df).hint("rebalance", *version.partition_by)
