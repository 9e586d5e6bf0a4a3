"""Build and publish the dashboard datasets."""

from __future__ import annotations

import datetime
import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorebook.operators.concurrency import run_concurrently
from scorebook.reports import dashboard
from scorebook.sources.markers import MarkerLog
from scorebook.sources.tables import VersionedTable


def build_datasets(stats: DataFrame, profiles: DataFrame) -> dict[str, DataFrame]:
    """Build the dataset for each dashboard view."""
    return {
        "players": dashboard.enrich_profile(stats, profiles),
        "totals": dashboard.totals_report(stats, profiles),
        "efficiency": dashboard.efficiency_report(stats, profiles),
        "leaderboard": dashboard.leaderboard(stats),
        "top_scorer": dashboard.top_scorer(stats, profiles),
    }


class DashboardEdition:
    """A published set of dashboard datasets, such as the live dashboard or a monthly report.

    All datasets are built from the same two table versions and published atomically, so the views
    stay consistent during a refresh.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)
        self.markers = MarkerLog(spark, f"{folder}/_ready")

    def refresh(
        self,
        stats: VersionedTable,
        profiles: VersionedTable,
        as_of: datetime.date | None = None,
    ) -> bool:
        """Rebuild the datasets if the source table versions have changed, and return whether they were rebuilt."""
        cutoff_date = as_of or datetime.date.max
        stats_version = stats.version_as_of(cutoff_date)
        profile_version = profiles.version_as_of(cutoff_date)
        source_versions = {
            "stats_version": stats_version.number,
            "profile_version": profile_version.number,
        }
        manifest = self.markers.latest()
        if manifest and source_versions.items() <= manifest.items():
            return False

        build_id = f"build-{uuid.uuid4().hex}"
        datasets = build_datasets(
            stats.read(stats_version), profiles.read(profile_version)
        )
        write_tasks = [
            partial(df.write.parquet, f"{self.folder}/{build_id}/{name}")
            for name, df in datasets.items()
        ]
        run_concurrently(self.spark, write_tasks)
        schemas = {name: df.schema.jsonValue() for name, df in datasets.items()}
        self.markers.add({"build": build_id, "schemas": schemas, **source_versions})
        return True

    def read(self, dataset: str) -> DataFrame:
        """Read the latest published version of a dataset."""
        return self._read(self._published(), dataset)

    def contents(self) -> DataFrame:
        """List the published datasets with their source table versions and row counts."""
        manifest = self._published()
        version_exprs = [
            f"{manifest[name]} AS {name}"
            for name in ("stats_version", "profile_version")
        ]
        count_dfs = [
            self._read(manifest, name).selectExpr(
                f"'{name}' AS dataset", *version_exprs, "count(*) AS row_count"
            )
            for name in manifest["schemas"]
        ]
        return reduce(DataFrame.union, count_dfs)

    def _published(self) -> dict:
        manifest = self.markers.latest()
        if manifest is None:
            raise LookupError(f"nothing is published in {self.folder}")
        return manifest

    def _read(self, manifest: dict, dataset: str) -> DataFrame:
        schema = StructType.fromJson(manifest["schemas"][dataset])
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{manifest['build']}/{dataset}"
        )
