"""Helpers for reading an input table as a stream and processing its micro-batches."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airshed.schemas import INPUT_SCHEMAS
from airshed.sources.scratch import scratch_folder, scratch_scope

REPLAY_BATCHES = 3


def read_file_stream(
    spark: SparkSession,
    table_name: str,
    path: str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read files arriving in ``path`` as a stream, using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name]).format(file_format)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).load(path)


def replay_as_stream(
    spark: SparkSession, table_name: str, path: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table in about ``n_batches`` micro-batches, using a repartitioned copy if it has too few files."""
    source_df = spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(path)
    n_files = len(source_df.inputFiles())
    if n_files < n_batches:
        n_files = n_batches * max(
            source_df.rdd.getNumPartitions(),
            spark.sparkContext.defaultParallelism // 2,
            1,
        )
        path = scratch_folder(spark).path
        source_df.repartition(n_files).write.parquet(path)
    return read_file_stream(spark, table_name, path, math.ceil(n_files / n_batches))


@dataclass(frozen=True)
class StreamConfig:
    """Streaming query settings. ``folder`` is the shared checkpoint location from which a restarted query resumes.

    ``every`` is the trigger interval, such as ``"5 minutes"``. If unset, the query processes all available data and stops.
    """

    folder: str
    every: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``batch_handler`` on each micro-batch, then deletes that batch's scratch tables."""

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                batch_handler(batch_df)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", self.folder).start()
