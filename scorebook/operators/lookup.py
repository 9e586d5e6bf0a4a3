"""Many-to-one joins that handle lookup tables of any size and skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import broadcast, expr, pmod, xxhash64
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from scorebook.functions.parsing import quoted
from scorebook.operators.skew import SALT_BUCKETS, HotKeys
from scorebook.sources.scratch import materialize, stage

# Maximum size in bytes of a table that may be broadcast or processed by a single task.
SMALL_TABLE_SETTING = "spark.scorebook.smallTableBytes"
SMALL_TABLE_BYTES = 64 * 2**20

_ROW_OVERHEAD_BYTES = 32
_KEY, _SALT = "_lookup_key", "_lookup_salt"


def is_small(table: DataFrame) -> bool:
    """Check whether a table fits the broadcast limit. This scans the table, so it should be materialized."""
    return _fits_broadcast_limit(
        table, table.select(_estimate_size_bytes(table)).collect()[0][0]
    )


def materialize_for_joins(
    table: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame] = stage
) -> DataFrame:
    """Materialize the lookup side of many-to-one joins, adding a broadcast hint if it fits the limit.

    Larger tables are shuffled. Because they are read from files, adaptive execution can then split hot keys.
    """
    observation = Observation()
    materialized = materialize_fn(
        table.observe(observation, _estimate_size_bytes(table))
    )
    return (
        broadcast(materialized)
        if _fits_broadcast_limit(table, observation.get["bytes"])
        else materialized
    )


def _estimate_size_bytes(table: DataFrame) -> Column:
    fixed_bytes = _ROW_OVERHEAD_BYTES + 8 * len(table.columns)
    length_exprs = [
        f"coalesce(octet_length(string({quoted(field.name)})), 0)"
        for field in table.schema
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        )
    ]
    return expr(
        f"coalesce(sum({' + '.join([f'{fixed_bytes}L', *length_exprs])}), 0) AS bytes"
    )


def _fits_broadcast_limit(table: DataFrame, size_bytes: int) -> bool:
    return size_bytes <= int(
        table.sparkSession.conf.get(SMALL_TABLE_SETTING, str(SMALL_TABLE_BYTES))
    )


def _null_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join on ``keys``, wrapping them in a struct so that nulls compare equal."""
    join_key = f"struct({', '.join(keys)})"
    value_columns = [quoted(name) for name in table.columns if name not in keys]
    return rows.join(
        table.selectExpr(f"{join_key} AS {_KEY}", *value_columns),
        expr(f"{join_key} = {_KEY}"),
        how,
    ).drop(_KEY)


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per key and null-safe joins. ``small`` means it fits the broadcast limit.

    Adaptive execution cannot split a skewed join whose other side is an aggregate on the same key, as
    lookup tables usually are. Small tables are therefore broadcast, and large ones use a shuffle join
    with salted hot keys.
    """

    table: DataFrame
    keys: Sequence[str]
    small: bool

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> Lookup:
        """Create a lookup, scanning ``table`` to estimate its size. The table should be cheap to re-read."""
        return cls(table, keys, is_small(table))

    @classmethod
    def computed(cls, table: DataFrame, keys: Sequence[str]) -> Lookup:
        """Materialize ``table`` to avoid recomputing it, then create a lookup from it."""
        return cls.of(materialize(table), keys)

    def renamed(self, **renames: str) -> Lookup:
        """Return a copy with the given columns renamed, including any key columns."""
        return Lookup(
            self.table.withColumnsRenamed(renames),
            [renames.get(key, key) for key in self.keys],
            self.small,
        )

    def attach(
        self, rows: DataFrame, spread_by: Sequence[str] = (), how: str = "left"
    ) -> DataFrame:
        """Add the lookup's non-key columns to ``rows`` with a 'left' or 'inner' join; 'left_anti' only filters.

        Unless keys are nearly unique in ``rows``, ``spread_by`` must name columns that vary within a key, which
        are hashed into the salt. For a large lookup table, detecting hot keys costs an extra scan of ``rows``.
        """
        if self.small:
            return _null_safe_join(rows, broadcast(self.table), self.keys, how)
        hot_keys = HotKeys(rows, self.keys) if spread_by else None
        if not hot_keys:
            return _null_safe_join(rows, self.table, self.keys, how)
        salted = hot_keys.with_shares(rows).withColumn(
            _SALT, pmod(xxhash64(*spread_by), SALT_BUCKETS)
        )
        replicated = hot_keys.with_shares(self.table).withColumn(
            _SALT, expr(f"explode(sequence(0L, {SALT_BUCKETS} - 1))")
        )
        return _null_safe_join(
            salted, replicated.drop(SALT_BUCKETS), [*self.keys, _SALT], how
        ).drop(SALT_BUCKETS, _SALT)


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match ``keys_df`` on all its columns. A small key set avoids shuffling ``rows``."""
    return Lookup.computed(keys_df.distinct(), keys_df.columns).attach(
        rows, spread_by=rows.columns, how="inner"
    )


def anti_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys_df``, the complement of :func:`semi_join`."""
    return _null_safe_join(rows, keys_df, keys_df.columns, "left_anti")
