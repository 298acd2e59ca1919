"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from panelworks.sources.incremental import IncrementalTable


class StreamJob(ABC):
    """Writes a stream to tables under one folder with exactly-once semantics."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(
        self, name: str, key: Sequence[str] = (), bucket_by: str | None = None
    ) -> IncrementalTable:
        return IncrementalTable(
            self.spark, f"{self.folder}/{name}", key, bucket_by=bucket_by
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        """Write one micro-batch to the tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame | None:
        """Return the current contents of the job's main table, or None before the first batch."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.store)
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.writer(stream_df).trigger(availableNow=True).start().awaitTermination()
