"""Base class for streaming jobs that read Parquet files from a directory and persist a result."""

import posixpath
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from corpuslab.sources import files
from corpuslab.sources.schemas import Schema, to_ddl

FILES_PER_BATCH = 10_000


class StreamJob(ABC):
    """A streaming job that stores its result and checkpoint in ``output_dir``.

    When restarted with the same directory, it resumes from the checkpoint with exactly-once semantics. The
    result is independent of micro-batch boundaries and arrival order.
    """

    input_schema: Schema

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir.rstrip("/")

    def start(
        self,
        input_path: str,
        trigger_interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Start the query. Without a ``trigger_interval`` (e.g. "1 minute"), process the available files and stop."""
        if not files.is_folder(self.spark, files.require_path(self.spark, input_path)):
            # The file source requires a directory or glob, so convert a single file to a glob matching only that file.
            parent_dir, file_name = posixpath.split(input_path)
            input_path = posixpath.join(parent_dir, f"{{{file_name}}}")
        reader = self.spark.readStream.schema(to_ddl(self.input_schema)).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # By default, Spark skips files modified more than a week before the newest file.
        stream_df = reader.option("maxFileAge", "36500d").parquet(input_path)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.output_dir}/progress"
        )
        return writer.trigger(**trigger).start()

    def run(
        self,
        input_path: str,
        trigger_interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> DataFrame:
        """Start the query, wait for it to terminate, and return the persisted result."""
        self.start(input_path, trigger_interval, files_per_batch).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the persisted result as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to the input stream and return its writer."""
