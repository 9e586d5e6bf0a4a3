"""Intermediate data, kept in the shared folder ``spark.checkpoint.dir`` so that it outlives any executor."""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from scorebook.sources.markers import Folder


@functools.cache
def _single_machine_root() -> str:
    return tempfile.mkdtemp(prefix="scorebook-")


def shared_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        return _single_machine_root()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{shared_root(spark)}/scorebook/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint to avoid recomputation when a plan reuses them."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(rows.sparkSession))
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as temporary Parquet files that are deleted when the application exits.

    This is slower to write than a checkpoint, but allows column pruning and gives Spark accurate size
    statistics. A checkpoint inherits its plan's size estimate, which iterative self-joins inflate without bound.
    """
    return Staging().stage(rows)


class Staging:
    """Context manager that stages DataFrames in temporary directories and deletes them on exit."""

    def __init__(self) -> None:
        self._made: list[Folder] = []

    def __enter__(self) -> Staging:
        return self

    def __exit__(self, *_: object) -> None:
        while self._made:
            folder = self._made.pop()
            folder.files.delete(folder.hadoop_path, True)
            folder.files.cancelDeleteOnExit(folder.hadoop_path)

    def new_folder(self, spark: SparkSession, prefix: str) -> Folder:
        """Create a temporary directory whose path is ``prefix`` plus a random suffix."""
        folder = Folder(spark, f"{prefix}-{uuid.uuid4().hex}")
        folder.files.mkdirs(folder.hadoop_path)
        folder.files.deleteOnExit(folder.hadoop_path)
        self._made.append(folder)
        return folder

    def stage(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as Parquet to a new temporary directory and read them back."""
        spark = rows.sparkSession
        folder = self.new_folder(spark, f"{shared_root(spark)}/scorebook/stage")
        rows.write.parquet(folder.path, mode="append", compression="zstd")
        return spark.read.schema(rows.schema).parquet(folder.path)
