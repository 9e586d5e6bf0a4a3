"""Helpers for reading corpus tables and joining results back to their documents."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, shiftrightunsigned, struct, xxhash64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or folder ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Return whether ``doc_id`` hashes to the given fold of a deterministic split. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def document_key() -> Column:
    """Build a join key that tolerates duplicate or null ids. Only rows with the same id and text share a key."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any existing column of the same name."""
    struct_col = temp_column_name()
    return _flatten_struct(df.withColumn(struct_col, struct_expr), struct_col)


def attach(
    df: DataFrame, key: Column, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results_df``, which must have one row per ``key``, replacing existing columns of the same names."""
    join_key = temp_column_name()
    struct_col = temp_column_name()
    values = struct(*(name for name in results_df.columns if name != "key"))
    keyed_df = results_df.select(col("key").alias(join_key), values.alias(struct_col))
    return _flatten_struct(
        df.withColumn(join_key, key).join(keyed_df, join_key, how).drop(join_key),
        struct_col,
    )


def matching(
    df: DataFrame, key: Column, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose key appears in the ``key`` column of ``keys_df``, or exclude them with 'left_anti'."""
    join_key = temp_column_name()
    return (
        df.withColumn(join_key, key)
        .join(keys_df.select(col("key").alias(join_key)), join_key, how)
        .drop(join_key)
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    return df.withColumns(
        {name: col(struct_col)[name] for name in df.schema[struct_col].dataType.names}
    ).drop(struct_col)
