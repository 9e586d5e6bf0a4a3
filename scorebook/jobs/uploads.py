"""Ingest manually uploaded profile files."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, explode_outer, isnotnull
from pyspark.sql.types import StructField, StructType

from scorebook.functions.parsing import safe_cast
from scorebook.operators.latest import latest_per_key
from scorebook.plans.uploads import (
    ORIGIN,
    parse_records,
    compare_headers,
    filter_complete_headers,
    parse_records_as_maps,
    filter_by_prefix,
)
from scorebook.schemas import (
    BIGINT,
    INT,
    PROFILE_COLUMNS,
    STRING,
    TIMESTAMP,
    build_schema,
)
from scorebook.sources.landing import RAW_PREFIXES
from scorebook.sources.tables import VersionedTable

UPLOADED_PROFILES_SCHEMA = build_schema(
    **{ORIGIN: build_schema(uploaded_at=TIMESTAMP, object_key=STRING, position=INT)},
    **dict.fromkeys(PROFILE_COLUMNS, STRING) | {"player_id": BIGINT},
)


def conform_uploads(
    files: DataFrame, path: str, prefix: str = RAW_PREFIXES["metadata"]
) -> DataFrame:
    """Overwrite the table from files that have all declared columns, and return each file's header check result."""
    uploads_df = filter_by_prefix(files, prefix)
    records_df = parse_records(
        filter_complete_headers(uploads_df, PROFILE_COLUMNS), PROFILE_COLUMNS
    ).drop(ORIGIN)
    VersionedTable(files.sparkSession, path).overwrite(records_df)
    return compare_headers(uploads_df, PROFILE_COLUMNS)


def merge_uploads(
    files: DataFrame, path: str, prefix: str = RAW_PREFIXES["metadata"]
) -> VersionedTable:
    """Upsert each player's latest uploaded record, evolving the schema to add new columns as strings.

    Each row stores its origin, so merges are idempotent and independent of file order. Files without
    player_id in the header contribute neither records nor columns.
    """
    table = VersionedTable(files.sparkSession, path)
    base_version = table.create(UPLOADED_PROFILES_SCHEMA)
    uploads_df = filter_by_prefix(files, prefix).filter(
        array_contains("header", "player_id")
    )
    header_names = uploads_df.select(explode_outer("header")).distinct().collect()
    new_columns = sorted(
        {name for (name,) in header_names} - {"", *base_version.schema.names}
    )
    schema = StructType(
        [*base_version.schema, *(StructField(name, STRING) for name in new_columns)]
    )

    records_df = parse_records_as_maps(uploads_df).withColumn(
        "player_id", col("values")["player_id"]
    )
    valid_df = records_df.withColumn(
        "player_id", safe_cast("player_id", BIGINT)
    ).filter(isnotnull("player_id"))
    string_columns = [
        col("values")[name].alias(name)
        for name in schema.names
        if name not in (ORIGIN, "player_id")
    ]
    latest_df = latest_per_key(valid_df, ["player_id"], [ORIGIN]).select(
        ORIGIN, "player_id", *string_columns
    )
    if base_version.folders:
        latest_df = latest_per_key(
            table.read(base_version).unionByName(latest_df, allowMissingColumns=True),
            ["player_id"],
            [ORIGIN],
        )
    table.commit(dataclasses.replace(base_version, schema=schema), latest_df)
    return table
