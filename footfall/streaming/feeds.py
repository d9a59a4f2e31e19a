"""Parquet streaming sources, an upsert sink and the base class for streaming jobs."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from footfall.sources.batch_tables import UpsertTable

REPLAY_BATCHES = 3


class StreamingJob(ABC):
    """Updates a table under `folder` from a stream. Restarting with the same folder resumes from its checkpoint."""

    folder: str

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every`, e.g. "1 minute". If unset, process available input and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last committed batch."""


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read the Parquet files under `folder` as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def replay(table: DataFrame, folder: str, batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay a table as a stream for a backfill by staging it in `folder` and reading it in micro-batches."""
    table.write.option("maxRecordsPerFile", math.ceil(table.count() / batches)).parquet(
        folder
    )
    return _read_staged_stream(table, folder, batches)


def replay_deliveries(deliveries: DataFrame, folder: str) -> DataFrame:
    """Like `replay`, but stage the input batches sequentially in ascending `batch_no` order."""
    batch_ids = sorted(
        batch_id for (batch_id,) in deliveries.select("batch_no").distinct().collect()
    ) or [0]
    for batch_id in batch_ids:
        deliveries.where(f"batch_no = {batch_id}").drop("batch_no").write.parquet(
            folder, mode="append"
        )
    return _read_staged_stream(deliveries.drop("batch_no"), folder, len(batch_ids))


def upsert_into(table: UpsertTable) -> Callable[[DataFrame, int], None]:
    """Return a `foreachBatch` sink that upserts the updated rows of a streaming aggregation."""

    def upsert_batch(changes_df: DataFrame, batch_id: int) -> None:
        if table.log.is_new(batch_id):
            # Rebalance to avoid writing one small file per state partition in every batch.
            table.apply(batch_id, changes_df.hint("rebalance"))
        else:
            # The batch is already committed, but Spark only saves its state if the batch is evaluated.
            changes_df.write.format("noop").mode("append").save()

    return upsert_batch


def _read_staged_stream(table: DataFrame, folder: str, batches: int) -> DataFrame:
    spark = table.sparkSession
    num_files = len(spark.read.schema(table.schema).parquet(folder).inputFiles())
    return read_parquet_stream(
        spark, folder, table.schema, max(1, num_files // batches)
    )
