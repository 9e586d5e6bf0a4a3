"""Input feed readers. Each feed is a Parquet file or directory named ``<feed>.parquet`` in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.schemas import FEEDS


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read an entire feed using its declared schema."""
    return spark.read.schema(FEEDS[feed]).parquet(f"{data_dir}/{feed}.parquet")


def stream_feed(
    spark: SparkSession, data_dir: str, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a feed as a stream, processing existing files and then new files as they arrive."""
    reader = spark.readStream.schema(FEEDS[feed])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts a single file as a glob pattern. By default it also skips files more than
    # a week older than the newest one, which could drop late-arriving uploads.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{data_dir}/{{{feed}.parquet}}"
    )
