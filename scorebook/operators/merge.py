"""Upserts: matched rows are replaced in full, new keys are inserted, and no keys are deleted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, greatest, lit, sequence


def upsert(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``incoming`` into ``existing``. Only the incoming keys are shuffled; they must be unique and non-null."""
    return existing.join(
        incoming.select(*keys).distinct(), list(keys), "left_anti"
    ).unionByName(incoming)


def successive_upserts(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    version_col: str,
    step_col: str,
    num_steps: int,
) -> DataFrame:
    """Return a full snapshot of the table after each upsert in a sequence, using a single shuffle.

    ``step_col`` numbers the upserts from 1 to ``num_steps``, in both ``incoming`` and the result. A key
    occurs at most once per step, so no window exceeds ``num_steps`` + 1 rows. A row never overwrites
    one with a higher ``version_col``: a late-arriving upsert only inserts missing keys.
    """
    candidates = existing.withColumn(step_col, lit(0)).unionByName(incoming)
    newer_versions = (
        Window.partitionBy(*keys)
        .orderBy(desc(version_col), desc(step_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    valid_from = greatest(step_col, lit(1))
    valid_to = col("_last_step")
    return (
        candidates.withColumn(
            "_last_step",
            coalesce(F.min(step_col).over(newer_versions) - 1, lit(num_steps)),
        )
        .filter(valid_from <= valid_to)
        .withColumn(step_col, explode(sequence(valid_from, valid_to)))
        .drop("_last_step")
    )


def count_new_keys(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str], step_col: str
) -> DataFrame:
    """Count the keys first inserted at each step. Steps with no new keys are omitted."""
    key_steps = existing.select(*keys, lit(0).alias(step_col)).union(
        incoming.select(*keys, step_col)
    )
    return (
        key_steps.groupBy(*keys)
        .agg(F.min(step_col).alias(step_col))
        .filter(col(step_col) > 0)
        .groupBy(step_col)
        .count()
    )
