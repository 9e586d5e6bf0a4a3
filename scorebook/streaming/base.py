"""Base class for streaming jobs, providing startup logic and a directory for tables and the checkpoint."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamJob(ABC):
    """A streaming job that maintains a stored result. Restarting with the same folder resumes from its checkpoint.

    Jobs do not use watermarks: corrections and notifications can arrive months late and must still be processed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    @abstractmethod
    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        """Build the streaming plan from source to sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current result."""

    def start(
        self, source_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. '1 minute'). If omitted, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.writer(source_df)
            .trigger(**trigger)
            .start(checkpointLocation=f"{self.folder}/checkpoint")
        )

    def catch_up(self, source_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(source_df).awaitTermination()
        return self.read()
