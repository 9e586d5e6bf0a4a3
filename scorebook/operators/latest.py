"""Deduplicate rows by keeping the latest per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, shiftright
from pyspark.sql.types import IntegralType

from scorebook.operators.skew import HotKeys, repartition_by_keys, estimate_task_count

# Bucket column name and bit width: IDs that differ only in this many low-order bits share a bucket.
_STRETCH, _STRETCH_BITS = "_stretch", 10


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int = 1
) -> DataFrame:
    """Return the top ``limit`` rows per key, ranked by ``order_by`` descending.

    Spark applies the limit in every task before the shuffle, so even a heavily skewed key
    shuffles at most ``limit`` rows from each task.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    ranked_df = df.withColumn("_recency", row_number().over(newest_first))
    return ranked_df.filter(f"_recency <= {limit}").drop("_recency")


def latest_revisions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``revision`` per key, optimized for feeds with few duplicates.

    A pre-shuffle limit would sort every row and drop almost none, so it is applied only to hot keys; detecting them
    scans the key columns. Adjacent IDs share a partition because their rows are similar and compress well together.
    """
    *leading_keys, last_key = keys
    is_integral = isinstance(df.schema[last_key].dataType, IntegralType)
    bucketed_df = df.withColumn(
        _STRETCH, shiftright(last_key, _STRETCH_BITS) if is_integral else col(last_key)
    )
    partition_keys = [*leading_keys, _STRETCH]
    if hot_keys := HotKeys(bucketed_df, partition_keys):
        regular_df, hot_df = hot_keys.split(bucketed_df)
        bucketed_df = regular_df.union(latest_per_key(hot_df, keys, ["revision"]))
    partitioned_df = repartition_by_keys(
        bucketed_df, partition_keys, estimate_task_count(df)
    )
    return latest_per_key(partitioned_df, [*keys, _STRETCH], ["revision"]).drop(
        _STRETCH
    )
