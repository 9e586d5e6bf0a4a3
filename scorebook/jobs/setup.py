"""Set up the database and the two curated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from scorebook.schemas import (
    BOOLEAN,
    INT,
    PLAYER_METADATA,
    PLAYER_STATS,
    STRING,
    build_schema,
)
from scorebook.sources.catalog import DEFAULT_CATALOG, CatalogTable, create_database
from scorebook.sources.literals import literal_table

STATS_TABLE = "player_stats"
PROFILE_TABLE = "player_metadata"


def create_tables(
    spark: SparkSession,
    database: str,
    location: str | None = None,
    stats_table: str = STATS_TABLE,
    profile_table: str = PROFILE_TABLE,
    catalog: str = DEFAULT_CATALOG,
) -> tuple[CatalogTable, CatalogTable]:
    """Create the database, stats table and profile table if they do not exist."""
    create_database(spark, catalog, database, location)
    stats = CatalogTable(spark, catalog, database, stats_table)
    profiles = CatalogTable(spark, catalog, database, profile_table)
    stats.create(PLAYER_STATS)
    profiles.create(PLAYER_METADATA)
    return stats, profiles


def describe_table(table: CatalogTable) -> DataFrame:
    """Return one row per column of the schema exposed to SQL users, with the table's row count."""
    df = table.spark.table(table.name)
    columns = [
        {
            "table_name": table.name_parts[-1],
            "column_name": field.name,
            "ordinal": ordinal,
            "data_type": field.dataType.simpleString(),
            "nullable": field.nullable,
        }
        for ordinal, field in enumerate(df.schema, 1)
    ]
    schema = build_schema(
        table_name=STRING,
        column_name=STRING,
        ordinal=INT,
        data_type=STRING,
        nullable=BOOLEAN,
    )
    return literal_table(table.spark, schema, columns).withColumn(
        "table_rows", df.agg(count("*")).scalar()
    )
