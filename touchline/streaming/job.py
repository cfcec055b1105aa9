"""Base class for streaming jobs, each with an input schema and an output directory containing its checkpoint.

Spark's checkpoint records which rows belong to each micro-batch, and a replayed batch always writes the same
partitions. This gives exactly-once output: a job can be restarted at any point without losing or duplicating rows.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from touchline.workspace import child


class StreamJob(ABC):
    """A streaming job that maintains the tables under ``folder``, which must be on shared storage."""

    schema: StructType

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, str(folder)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations before micro-batches are passed to :meth:`absorb`."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the main output table. Batch writes are not atomic: buckets become visible one at a time."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``. Without an interval, process the available data and stop."""
        writer = self.prepare(stream_df).writeStream.foreachBatch(self.absorb)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", child(self.folder, "checkpoint")
        ).start()

    def watch(self, input_dir: str, files_per_batch: int = 1_000) -> DataFrame:
        """Read the Parquet files in ``input_dir`` as a stream, using the job's input schema."""
        return (
            self.spark.readStream.schema(self.schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(input_dir)
        )

    def catch_up(self, input_dir: str, files_per_batch: int = 1_000) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(self.watch(input_dir, files_per_batch)).awaitTermination()
