"""Register versioned tables in a Spark catalog so that their current version can be queried with SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from scorebook.functions.parsing import quoted
from scorebook.sources.tables import Change, Version, VersionedTable

DEFAULT_CATALOG = "spark_catalog"


def _quote_identifier(*parts: str) -> str:
    return ".".join(map(quoted, parts))


def _string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(
    spark: SparkSession, catalog: str, database: str, location: str | None = None
) -> None:
    """Create a database if it does not exist. Uses the session's warehouse directory if ``location`` is omitted."""
    location_clause = f" LOCATION {_string_literal(str(location))}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(catalog, database)}{location_clause}"
    )


def merge_into(df: DataFrame, table: str, keys: Sequence[str]) -> None:
    """Upsert rows into a table whose format supports ``MERGE``, such as Iceberg or Delta. Parquet does not."""
    merge_condition = " AND ".join(
        f"incoming.{key} = {table}.{key}" for key in map(quoted, keys)
    )
    writer = df.alias("incoming").mergeInto(table, expr(merge_condition))
    writer.whenMatched().updateAll().whenNotMatched().insertAll().merge()


def register_version_views(
    versions: Mapping[str, tuple[VersionedTable, int | date | None]],
) -> None:
    """Register table versions as temp views, selected by version number, as-of date, or None for the current one.

    Each view stays pinned to its version after later loads. An unknown version number raises :class:`LookupError`.
    """
    for name, (table, as_of) in versions.items():
        table.read(
            table.version_as_of(as_of) if isinstance(as_of, date) else as_of
        ).createOrReplaceTempView(name)


class CatalogTable(VersionedTable):
    """An unpartitioned table stored under its database location and registered as a view of the current version."""

    def __init__(
        self, spark: SparkSession, catalog: str, database: str, table: str
    ) -> None:
        location = spark.catalog.getDatabase(
            _quote_identifier(catalog, database)
        ).locationUri
        super().__init__(spark, f"{location.rstrip('/')}/{table.lower()}")
        self.name_parts = (catalog, database, table)
        self.name = _quote_identifier(*self.name_parts)

    def create(self, schema: StructType, partition_by: Sequence[str] = ()) -> Version:
        """Create and register the table if it does not exist. Also refreshes a view left stale by a crash."""
        if partition_by:
            raise ValueError(
                "a partitioned table spans several folders; open it by path instead"
            )
        while version_numbers := self.markers.numbers():
            registered = self._register(self._load(version_numbers[-1]))
            # Retry if a concurrent writer committed, so the view is not left pointing at an older version.
            if self.markers.numbers() == version_numbers:
                return registered
        if self.spark.catalog.tableExists(self.name):
            raise ValueError(f"{self.name} already names a table that is not versioned")
        return self._register(super().create(schema))

    def commit(self, base: Version, df: DataFrame, *changes: Change) -> Version:
        return self._register(super().commit(base, df, *changes))

    def restore(self, base: Version, target: Version, **notes: Any) -> Version:
        return self._register(super().restore(base, target, **notes))

    def _register(self, version: Version) -> Version:
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} AS {self._statement(version)}"
        )
        return version

    def _statement(self, version: Version) -> str:
        """Build the SQL for a version: the union of its folders, each anti-joined on the keys of later overlays."""

        def table_ref(folder: str) -> str:
            return f"parquet.{quoted(f'{self.path}/{folder}')}"

        columns, keys = (
            ", ".join(map(quoted, names))
            for names in (version.schema.names, version.keys)
        )
        selects = []
        for start, folder in enumerate(
            version.folders + version.overlays, 1 - len(version.folders)
        ):
            newer_keys = " UNION ALL ".join(
                f"SELECT {keys} FROM {table_ref(overlay)}"
                for overlay in version.overlays[max(start, 0) :]
            )
            selects.append(
                f"SELECT {columns} FROM {table_ref(folder)}"
                + (newer_keys and f" ANTI JOIN ({newer_keys}) USING ({keys})")
            )
        nulls = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in version.schema
        )
        return " UNION ALL ".join(selects) or f"SELECT {', '.join(nulls)} WHERE false"
