"""Parse and validate manually uploaded CSV files whose schemas vary from file to file.

The input has one row per file: ``object_key``, ``uploaded_at`` and ``csv_text``. It comes from the raw_files feed
or from a folder read with :func:`scorebook.sources.csv_files.read_whole_files`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    greatest,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    size,
    transform,
    when,
)

from scorebook.functions.csv_text import (
    find_field_indexes,
    fields,
    parse_header,
    split_records,
)
from scorebook.functions.parsing import parse_date_prefix, quoted
from scorebook.sources.landing import RAW_PREFIXES

# Lineage column: a struct of uploaded_at, object_key and the record's position in the file.
ORIGIN = "_origin"

# Files are parsed without a shuffle up to this size. Larger files are repartitioned in fixed-size chunks of records.
LARGE_FILE_BYTES = 16 * 2**20
RECORDS_PER_RUN = 1000

# Minimum percentage of a column's values that must match a type for that type to be inferred.
TYPE_MATCH_PERCENT = 90


def filter_by_prefix(files: DataFrame, prefix: str) -> DataFrame:
    """Return the files at any depth under ``prefix``, adding their lowercased column names as ``header``."""
    matching_df = files.filter(col("object_key").startswith(prefix))
    return matching_df.withColumn("header", parse_header(col("csv_text")))


def _split_into_records(files: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Explode files into one row per record with its parsed ``fields``. The header has ``position`` 0."""

    def explode_records(df: DataFrame) -> DataFrame:
        indexed_records = posexplode(split_records(col("csv_text"))).alias(
            "position", "record"
        )
        return (
            df.select("object_key", "csv_text", *extra_cols)
            .select("*", indexed_records)
            .drop("csv_text")
        )

    is_large = octet_length("csv_text") > LARGE_FILE_BYTES
    large_df = explode_records(files.filter(is_large)).repartition(
        "object_key", expr(f"position div {RECORDS_PER_RUN}")
    )
    return (
        explode_records(files.filter(~is_large))
        .union(large_df)
        .withColumn("fields", fields(col("record")))
    )


def parse_records(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per data record with its ``ORIGIN`` and ``columns`` as untrimmed strings.

    Columns are resolved by name from each file's header. Fields that are empty, or missing from the record
    or the header, are null.
    """
    records_df = _split_into_records(
        files, "uploaded_at", find_field_indexes(col("header"), columns).alias("at")
    )
    exprs = [
        f"nullif(get(fields, at[{index}]), '') AS {quoted(name)}"
        for index, name in enumerate(columns)
    ]
    return records_df.filter("position > 0").selectExpr(
        f"struct(uploaded_at, object_key, position) AS {ORIGIN}", *exprs
    )


def parse_records_as_maps(files: DataFrame) -> DataFrame:
    """Return one row per data record with its ``ORIGIN`` and a map of non-empty ``values`` keyed by header name."""
    records_df = _split_into_records(
        files, "uploaded_at", _deduplicate_header_names()
    ).filter("position > 0")
    map_expr = "map_from_entries(filter(arrays_zip(names, fields), cell -> cell.names != '' AND cell.fields != ''))"
    return records_df.selectExpr(
        f"struct(uploaded_at, object_key, position) AS {ORIGIN}",
        f"{map_expr} AS `values`",
    )


def _deduplicate_header_names() -> Column:
    """Keep the first occurrence of each header name and blank the duplicates, treating them as unnamed columns."""
    return transform(
        "header",
        lambda name, index: when(
            array_position("header", name) == index + 1, name
        ).otherwise(""),
    ).alias("names")


def _missing_columns(expected_cols: Sequence[str]) -> Column:
    return array_except(lit(list(expected_cols)), "header")


def filter_complete_headers(
    files: DataFrame, expected_cols: Sequence[str]
) -> DataFrame:
    """Return the files whose header contains every expected column."""
    return files.filter(size(_missing_columns(expected_cols)) == 0)


def compare_headers(files: DataFrame, expected_cols: Sequence[str]) -> DataFrame:
    """Report each file's schema drift from the expected columns and whether the file can be accepted."""
    actual_order = array_intersect("header", lit(list(expected_cols)))
    expected_order = array_intersect(lit(list(expected_cols)), "header")
    return files.select(
        "object_key",
        concat_ws(",", _missing_columns(expected_cols)).alias("missing_columns"),
        concat_ws(
            ",", F.filter("header", lambda name: ~name.isin(*expected_cols))
        ).alias("extra_columns"),
        (actual_order != expected_order).alias("reordered"),
        (size(_missing_columns(expected_cols)) == 0).alias("accepted"),
        greatest(size(split_records(col("csv_text"))) - 1, lit(0))
        .cast("bigint")
        .alias("record_count"),
    )


def infer_schemas(files: DataFrame) -> DataFrame:
    """Profile each column under the raw prefixes and propose a type that meets ``TYPE_MATCH_PERCENT``."""
    object_key = col("object_key")
    value = col("value")
    dataset = coalesce(
        *[
            when(object_key.startswith(prefix), name)
            for name, prefix in RAW_PREFIXES.items()
        ]
    )
    header = parse_header(col("csv_text"))
    dataset_files_df = files.filter(dataset.isNotNull()).withColumn("header", header)
    # A non-outer explode would add an empty-array filter, which re-parses each header once per column name.
    cells_df = (
        _split_into_records(
            dataset_files_df, dataset.alias("dataset"), _deduplicate_header_names()
        )
        .select(
            "dataset",
            "position",
            "fields",
            posexplode_outer("names").alias("index", "column_name"),
        )
        .filter(col("column_name") != "")
        .withColumn(
            "value", expr("if(position > 0, nullif(get(fields, index), ''), NULL)")
        )
    )
    counts_df = cells_df.groupBy("dataset", "column_name").agg(
        count_if(col("position") == 0).alias("file_count"),
        count(value).alias("value_count"),
        count_if(value.rlike(r"^[+-]?\d{1,18}\z")).alias("whole_values"),
        count_if(value.rlike(r"^[+-]?\d++(?:\.\d++)?\z")).alias("number_values"),
        count(parse_date_prefix(value)).alias("date_values"),
    )

    def meets_threshold(count_col: str) -> Column:
        return (col(count_col) > 0) & (
            col(count_col) * 100 >= col("value_count") * TYPE_MATCH_PERCENT
        )

    inferred_type = (
        when(meets_threshold("whole_values"), "bigint")
        .when(meets_threshold("number_values"), "double")
        .when(meets_threshold("date_values"), "date")
        .otherwise("string")
    )
    return counts_df.withColumn("proposed_type", inferred_type)
