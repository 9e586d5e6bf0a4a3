"""Ordered window operations for skewed data, where a single key can hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    row_number,
    spark_partition_id,
    struct,
    unix_date,
    when,
)

from scorebook.functions.measures import null_to_zero, total
from scorebook.operators.latest import latest_per_key
from scorebook.operators.prefix import (
    Aggregates,
    aggregate_earlier,
    aggregate_preceding_in_blocks,
)
from scorebook.operators.skew import HotKeys, repartition_by_keys, estimate_task_count
from scorebook.sources.scratch import materialize

_SEGMENT, _BORROWED = "_segment", "_borrowed"

# Takes (rows, keys, order, aggregates) and adds the aggregates over the strictly preceding rows of each key.
PrecedingAggregator = Callable[
    [DataFrame, Sequence[str], Sequence[str], Aggregates], DataFrame
]


class SkewAwareWindow:
    """A window partitioned by ``keys`` and ordered by ``order_by`` that splits hot keys across tasks.

    Non-skewed keys use a regular window. Hot keys are range-partitioned into segments; windows then run
    per segment, and only the state needed from neighbouring segments crosses a segment boundary.
    There is at most one boundary per shuffle partition, which bounds the size of the broadcasts below.

    Keys must not be null, and ``order_by`` must uniquely identify a row within its key.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> None:
        """``rows`` is scanned more than once; use :meth:`computed` unless it is already materialized."""
        self.keys, self.order = list(keys), list(order_by)
        self._in_segment = Window.partitionBy(*keys, _SEGMENT).orderBy(*order_by)
        self._segments = None
        num_tasks = estimate_task_count(rows)
        if hot_keys := HotKeys(rows, keys):
            rows, hot_rows = hot_keys.split(rows)
            # Range boundaries are sampled, so materialize the result to keep them consistent across later passes.
            segmented = hot_rows.repartitionByRange(*keys, *order_by).withColumn(
                _SEGMENT, spark_partition_id()
            )
            self._segments = materialize(segmented).withColumn(_BORROWED, lit(False))
        self._ordinary = repartition_by_keys(rows, keys, num_tasks).withColumns(
            {_SEGMENT: lit(0), _BORROWED: lit(False)}
        )

    @classmethod
    def computed(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> SkewAwareWindow:
        """Materialize ``rows`` and build the window. Use this for inputs that are expensive to recompute."""
        return cls(materialize(rows), keys, order_by)

    def earlier(self, aggregates: Aggregates) -> DataFrame:
        """Add aggregates over all strictly preceding rows with the same key."""
        rows = aggregate_earlier(self._ordinary, self.keys, self.order, aggregates)
        if self._segments is not None:
            rows = rows.union(
                aggregate_preceding_in_blocks(
                    self._segments, self.keys, _SEGMENT, self.order, aggregates
                )
            )
        return rows.drop(_SEGMENT, _BORROWED)

    def trailing(
        self,
        num_rows: int,
        row_aggs: Mapping[str, Column],
        num_days: int,
        day_sums: Mapping[str, Column],
    ) -> DataFrame:
        """Add rolling aggregates over a row frame and a date range frame, sharing one shuffle.

        ``row_aggs`` are aggregates over the last ``num_rows`` rows, including the current row. ``day_sums``
        are values to sum over the last ``num_days`` days, including all rows on the current row's date; the
        first ordering column must be that date.
        """
        date_col = self.order[0]
        is_original = ~col(_BORROWED)
        row_window = self._in_segment.rowsBetween(1 - num_rows, 0)

        def rolling_sum(name: str, *partition_cols: str) -> Column:
            date_window = (
                Window.partitionBy(*partition_cols)
                .orderBy(unix_date(date_col))
                .rangeBetween(1 - num_days, 0)
            )
            return null_to_zero(F.sum(name).over(date_window))

        segment_sums = {
            name: rolling_sum(name, *self.keys, _SEGMENT) for name in day_sums
        }

        def aggregate_within_segments(rows: DataFrame) -> DataFrame:
            return (
                rows.withColumns(
                    {name: when(is_original, value) for name, value in day_sums.items()}
                )
                .withColumns(
                    {
                        name: aggregate.over(row_window)
                        for name, aggregate in row_aggs.items()
                    }
                    | segment_sums
                )
                .filter(is_original)
            )

        rows = aggregate_within_segments(self._ordinary)
        if self._segments is not None:
            other_sums = struct(
                *[
                    (rolling_sum(name, *self.keys) - segment_sums[name]).alias(name)
                    for name in segment_sums
                ]
            )
            # Only dates whose frame crosses a segment boundary need adjusting: at most num_days + 1 per boundary.
            adjustments = (
                self._segments.groupBy(*self.keys, _SEGMENT, date_col)
                .agg(*[F.sum(value).alias(name) for name, value in day_sums.items()])
                .select(*self.keys, _SEGMENT, date_col, other_sums.alias("_elsewhere"))
                .filter(" OR ".join(f"_elsewhere.{name} != 0" for name in segment_sums))
            )
            rows = rows.unionByName(
                aggregate_within_segments(self._segments_with_lead_in(num_rows - 1))
                .join(broadcast(adjustments), [*self.keys, _SEGMENT, date_col], "left")
                .withColumns(
                    {
                        name: col(name) + null_to_zero(f"_elsewhere.{name}")
                        for name in segment_sums
                    }
                )
                .drop("_elsewhere")
            )
        return rows.drop(_SEGMENT, _BORROWED)

    def runs(self, label_col: str, sum_cols: Sequence[str]) -> DataFrame:
        """Return one row per run of consecutive rows with the same key and ``label_col`` (gaps and islands).

        Output columns: the keys, ``run_number`` (1-based), the label, ``previous_label``, ``first`` and ``last``
        (structs of the ordering columns), ``length``, and the totals of ``sum_cols``.
        """
        runs = self._runs_within_segments(self._ordinary, label_col, sum_cols).drop(
            _SEGMENT
        )
        if self._segments is None:
            return runs

        partial_runs = materialize(
            self._runs_within_segments(
                self._segments_with_lead_in(1), label_col, sum_cols
            )
        )
        run_counts = partial_runs.groupBy(*self.keys, _SEGMENT).agg(
            F.max("run_number").alias("_runs")
        )
        run_offsets = aggregate_earlier(
            run_counts, self.keys, [_SEGMENT], {"_runs": (F.sum, "_runs")}
        )
        return runs.unionByName(
            partial_runs.join(broadcast(run_offsets), [*self.keys, _SEGMENT])
            .groupBy(
                *self.keys,
                (col("run_number") + null_to_zero("_runs")).alias("run_number"),
                label_col,
            )
            .agg(
                F.max("previous_label").alias("previous_label"),
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                *map(total, ("length", *sum_cols)),
            )
        )

    def _runs_within_segments(
        self, rows: DataFrame, label_col: str, sum_cols: Sequence[str]
    ) -> DataFrame:
        """Aggregate and number the runs in each segment. Run 0 continues a run from an earlier segment."""
        previous = lag(struct(label_col)).over(self._in_segment)
        is_run_start = ~previous.eqNullSafe(struct(label_col))
        running_window = self._in_segment.rowsBetween(Window.unboundedPreceding, 0)

        def build_endpoint(agg_func: str) -> Column:
            return expr(
                f"struct({', '.join(f'{agg_func}({name}, _place) AS {name}' for name in self.order)})"
            )

        return (
            rows.withColumns(
                {
                    "_starts": is_run_start,
                    "previous_label": when(is_run_start, previous[label_col]),
                }
            )
            .filter(~col(_BORROWED))
            .withColumns(
                {
                    "run_number": count_if("_starts").over(running_window),
                    "_place": row_number().over(running_window),
                }
            )
            .groupBy(*self.keys, _SEGMENT, "run_number", label_col)
            .agg(
                F.max("previous_label").alias("previous_label"),
                build_endpoint("min_by").alias("first"),
                build_endpoint("max_by").alias("last"),
                count("*").alias("length"),
                *map(total, sum_cols),
            )
        )

    def _segments_with_lead_in(self, num_rows: int) -> DataFrame:
        """Pad each segment with copies of the preceding ``num_rows`` rows of its key, flagged as ``_borrowed``."""
        if num_rows == 0:
            return self._segments
        tail_rows = latest_per_key(
            self._segments, [*self.keys, _SEGMENT], self.order, num_rows
        )
        lookahead_window = (
            Window.partitionBy(*self.keys).orderBy(*self.order).rowsBetween(1, num_rows)
        )
        target_segments = array_remove(
            collect_set(_SEGMENT).over(lookahead_window), col(_SEGMENT)
        )
        return self._segments.unionByName(
            tail_rows.withColumn("_borrowers", target_segments)
            .withColumns({_SEGMENT: explode("_borrowers"), _BORROWED: lit(True)})
            .drop("_borrowers")
        )


def transform_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, PrecedingAggregator], DataFrame],
) -> DataFrame:
    """Apply a per-key ``transform`` to materialized ``rows``, passing it a function to aggregate preceding rows.

    ``transform`` must process each key independently. Non-skewed keys are shuffled once for the whole
    transform. Hot keys use a new :class:`SkewAwareWindow` for each aggregation.
    """

    def aggregate_skewed(
        df: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[str],
        aggregates: Aggregates,
    ) -> DataFrame:
        return SkewAwareWindow.computed(df, partition_by, order_by).earlier(aggregates)

    num_tasks = estimate_task_count(rows)
    hot_keys = HotKeys(rows, keys)
    if not hot_keys:
        return transform(repartition_by_keys(rows, keys, num_tasks), aggregate_earlier)
    regular_rows, hot_rows = hot_keys.split(rows)
    return transform(
        repartition_by_keys(regular_rows, keys, num_tasks), aggregate_earlier
    ).unionByName(transform(hot_rows, aggregate_skewed))
