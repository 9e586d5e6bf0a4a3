"""Running aggregates (prefix scans), including over groups too large for a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    isnull,
    lit,
    log1p,
    nanvl,
    rint,
    signum,
)

# Maps each output column to an aggregate and its input. Partial results must be re-aggregatable (sum, min or max).
Aggregates = Mapping[str, tuple[Callable[[Column | str], Column], Column | str]]

# Log-scale buckets per factor of e, so each bucket spans about 0.1% of its values' magnitude.
_BAND_RESOLUTION = 1000
_BAND, _CARRIED = "_band", "_carried"


def aggregate_earlier(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregates: Aggregates,
) -> DataFrame:
    """Add aggregates over the strictly preceding rows of each key, or null if there are none. Uses one task per key."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumns(
        {
            name: agg_fn(value).over(window)
            for name, (agg_fn, value) in aggregates.items()
        }
    )


def aggregate_preceding_in_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    block_col: str,
    order: Sequence[Column | str],
    aggregates: Aggregates,
) -> DataFrame:
    """Compute the same result as :func:`aggregate_earlier`, using one task per key and block.

    ``block_col`` must be non-decreasing along ``order``. Each block is scanned independently, seeded with a
    carry row holding the aggregate of all preceding blocks. ``rows`` is scanned twice.
    """
    inputs = rows.withColumns({name: value for name, (_, value) in aggregates.items()})
    in_place_aggs = {name: (agg_fn, name) for name, (agg_fn, _) in aggregates.items()}
    partials = inputs.groupBy(*keys, block_col).agg(
        *[agg_fn(name).alias(name) for agg_fn, name in in_place_aggs.values()]
    )
    carry_rows = aggregate_earlier(
        partials, keys, [block_col], in_place_aggs
    ).withColumn(_CARRIED, lit(True))
    seeded = inputs.unionByName(carry_rows, allowMissingColumns=True)
    scanned = aggregate_earlier(
        seeded, [*keys, block_col], [desc(_CARRIED), *order], in_place_aggs
    )
    return scanned.filter(isnull(_CARRIED)).drop(_CARRIED)


def aggregate_higher(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    aggregates: Aggregates,
    is_small: bool,
) -> DataFrame:
    """Add aggregates over the rows of each key with a strictly higher ``value_col``. Nulls sort lowest.

    ``histogram`` has one row per key and value. Unless ``is_small`` is set, it is partitioned into log-scale buckets.
    """
    if is_small:
        return aggregate_earlier(histogram, keys, [desc(value_col)], aggregates)
    signed_log = signum(value_col) * log1p(F.abs(value_col))
    bucket = nanvl(rint(signed_log * -_BAND_RESOLUTION), lit(float("-inf")))
    bucketed = histogram.withColumn(_BAND, coalesce(bucket + 0.0, lit(float("inf"))))
    return aggregate_preceding_in_blocks(
        bucketed, keys, _BAND, [desc(value_col)], aggregates
    ).drop(_BAND)
