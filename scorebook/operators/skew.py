"""Hot key detection and partition sizing to keep tasks small."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr

from scorebook.sources.literals import literal_table

# A key with more rows than this is hot and is split across several tasks.
HOT_KEY_SETTING = "spark.scorebook.crowdedKeyRows"
HOT_KEY_ROWS = 50_000

# Target number of bytes for each task to sort.
TASK_BYTES_SETTING = "spark.scorebook.taskBytes"
TASK_BYTES = 64 * 2**20

# Column holding the number of salt buckets for a row's key.
SALT_BUCKETS = "_shares"

_SALT_BUCKETS_PER_PARTITION = 4
_SORTED_ROW_BYTES, _FIELD_BYTES = 32, 8


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(rows: DataFrame, weight: int = 1) -> int:
    """Estimate how many tasks ``rows`` needs, scaling per-row memory by ``weight``. Triggers a count."""
    size_bytes = (
        rows.count() * weight * (_SORTED_ROW_BYTES + _FIELD_BYTES * len(rows.columns))
    )
    return math.ceil(
        size_bytes
        / int(rows.sparkSession.conf.get(TASK_BYTES_SETTING, str(TASK_BYTES)))
    )


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], min_partitions: int
) -> DataFrame:
    """Repartition by ``keys`` into at least ``min_partitions``, so windows and aggregations on them reuse the shuffle.

    Adaptive execution sizes partitions by compressed bytes, which overloads tasks when the data compresses well.
    """
    if min_partitions <= 1:
        return rows.repartition(*keys)
    return rows.repartition(
        max(min_partitions, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


class HotKeys:
    """The hot keys of a table, detected once on construction. ``weight`` is a per-row cost multiplier.

    Only the most frequent keys are kept, four per shuffle partition, so the list is small enough to broadcast.
    Any other key has less than a quarter of an average partition's rows and does not need salting.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], weight: int = 1) -> None:
        spark = rows.sparkSession
        rows_per_bucket = max(
            1, int(spark.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS))) // weight
        )
        limit = _SALT_BUCKETS_PER_PARTITION * shuffle_partitions(spark)

        self._key = f"struct({', '.join(keys)})"
        counts = rows.groupBy(*keys).count().filter(f"count > {rows_per_bucket}")
        hot_keys = counts.selectExpr(
            f"{self._key} AS _crowd", f"count AS {SALT_BUCKETS}"
        ).orderBy(desc(SALT_BUCKETS))
        self._listed = [
            {
                "_crowd": key.asDict(recursive=True),
                SALT_BUCKETS: min(limit, math.ceil(count / rows_per_bucket)),
            }
            for key, count in hot_keys.take(limit)
        ]
        self._schema = hot_keys.schema

    def __bool__(self) -> bool:
        return bool(self._listed)

    def with_shares(self, rows: DataFrame) -> DataFrame:
        """Add the ``SALT_BUCKETS`` column to any DataFrame with the key columns. It is 1 unless the key is hot."""
        hot_keys = broadcast(
            literal_table(rows.sparkSession, self._schema, self._listed)
        )
        return (
            rows.join(hot_keys, expr(f"{self._key} = _crowd"), "left")
            .drop("_crowd")
            .fillna({SALT_BUCKETS: 1})
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with regular keys and those with hot keys."""
        with_buckets = self.with_shares(rows)
        return with_buckets.filter(f"{SALT_BUCKETS} = 1").drop(
            SALT_BUCKETS
        ), with_buckets.filter(f"{SALT_BUCKETS} > 1").drop(SALT_BUCKETS)
