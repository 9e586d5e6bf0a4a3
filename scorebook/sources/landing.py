"""Raw landing zone, with one CSV extract per dataset and run date.

::

    <root>/<prefix>/2025-03-01/files-<id>/part-*.csv
    <root>/<prefix>/2025-03-01/_ready/0000000000.json

An extract is visible once its commit marker is written. Republishing a date adds a marker that supersedes the last.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_substr, substr

from scorebook.schemas import DATE, STRING, build_schema
from scorebook.sources.csv_files import SOURCE, read_csv, write_csv
from scorebook.sources.literals import literal_table
from scorebook.sources.markers import Folder, MarkerLog
from scorebook.sources.scratch import Staging

# Path prefix of each dataset in the raw layer.
RAW_PREFIXES = {"stats": "raw_stats/", "metadata": "raw_metadata/"}


@dataclass(frozen=True)
class Extract:
    """A published extract. Its directory is immutable."""

    run_date: datetime.date
    folder: str
    header: tuple[str, ...]


class LandingZone:
    """Publishes and reads the extracts of one dataset, 'stats' or 'metadata'."""

    def __init__(self, spark: SparkSession, root: str, dataset: str) -> None:
        self.spark = spark
        self.dataset = dataset
        self.folder = Folder(spark, f"{root}/{RAW_PREFIXES[dataset]}")

    def publish(self, df: DataFrame, run_date: datetime.date) -> Extract:
        """Publish ``df`` as the extract for ``run_date``."""
        relative_path = f"{run_date}/files-{uuid.uuid4().hex}"
        write_csv(df, f"{self.folder.path}/{relative_path}")
        return self._announce(relative_path, df.columns)

    def publish_all(self, df: DataFrame) -> list[Extract]:
        """Publish one extract per ``run_date`` in ``df``, using a single partitioned write."""
        header = [name for name in df.columns if name != "run_date"]
        extracts = []
        with Staging() as staging:
            staging_dir = staging.new_folder(
                self.spark, f"{self.folder.path}/_pending"
            ).path.rpartition("/")[2]
            write_csv(
                df, f"{self.folder.path}/{staging_dir}/days", partition_by=["run_date"]
            )
            for partition_dir in self.folder.glob(f"{staging_dir}/days/run_date=*"):
                relative_path = (
                    f"{partition_dir.rpartition('=')[2]}/files-{uuid.uuid4().hex}"
                )
                self.folder.rename(partition_dir, relative_path)
                extracts.append(self._announce(relative_path, header))
        return extracts

    def run_dates(self) -> list[datetime.date]:
        """Return the run dates that have a published extract, oldest first."""
        markers = self.folder.glob("????-??-??/_ready/*.json")
        return sorted({datetime.date.fromisoformat(marker[:10]) for marker in markers})

    def extract(self, run_date: datetime.date) -> Extract:
        """Return the most recently published extract for ``run_date``."""
        marker = self._markers(run_date).latest()
        if marker is None:
            raise LookupError(
                f"{self.folder.path} holds no complete extract for {run_date}"
            )
        return Extract(
            run_date, f"{self.folder.path}/{marker['files']}", tuple(marker["header"])
        )

    def extracts(self) -> list[Extract]:
        """Return the latest extract for each run date, in date order."""
        return [self.extract(run_date) for run_date in self.run_dates()]

    def read(self, *extracts: Extract, required: Sequence[str] = ()) -> DataFrame:
        """Read extracts as string columns, plus source and run date. Defaults to the latest extract.

        Each file's columns are resolved from its own header, which must include the ``required`` columns.
        """
        extracts = extracts or [
            self.extract(max(self.run_dates(), default=datetime.date.today()))
        ]
        optional_cols = dict.fromkeys(
            name
            for extract in extracts
            for name in extract.header
            if name not in required
        )
        raw_df = read_csv(
            self.spark,
            [extract.folder for extract in extracts],
            required,
            list(optional_cols),
        )
        relative_path = substr(f"{SOURCE}.file", lit(len(self.folder.uri) + 2))
        return raw_df.withColumn(
            "run_date",
            regexp_substr(relative_path, lit(r"\d{4}-\d\d-\d\d")).cast("date"),
        )

    def inventory(self) -> DataFrame:
        """Count the records and null player IDs in each extract's files, and flag the current extract."""
        extracts = self.extracts()
        dates_df = literal_table(
            self.spark,
            build_schema(run_date=DATE, player_id=STRING),
            map(vars, extracts),
        )
        df = dates_df.withColumn("is_record", lit(False))
        if extracts:
            df = df.union(
                self.read(*extracts).select("run_date", "player_id", lit(True))
            )
        return df.groupBy(lit(self.dataset).alias("dataset"), "run_date").agg(
            expr("count_if(is_record) AS record_count"),
            expr("count_if(is_record AND player_id IS NULL) AS empty_ids"),
            col("run_date")
            .isin([extract.run_date for extract in extracts[-1:]])
            .alias("is_current"),
        )

    def _markers(self, run_date: datetime.date) -> MarkerLog:
        return MarkerLog(self.spark, f"{self.folder.path}/{run_date}/_ready")

    def _announce(self, relative_path: str, columns: list[str]) -> Extract:
        run_date = datetime.date.fromisoformat(relative_path.partition("/")[0])
        header = tuple(name.lower() for name in columns)
        self._markers(run_date).add({"files": relative_path, "header": header})
        return Extract(run_date, f"{self.folder.path}/{relative_path}", header)
