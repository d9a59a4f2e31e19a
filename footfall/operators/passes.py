"""Map-reduce helpers for merging partial sums that each task computes with NumPy."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Arrays are serialised as bytes to avoid per-element conversion in the JVM.
PARTIAL_SUM_SCHEMA = "item bigint, start bigint, amounts binary"

MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 1_000_000

# Partial sums with at most this many values in total are collected directly to the driver, avoiding a shuffle.
MAX_UNMERGED_VALUES = 4_000_000

# Long arrays are split into chunks of this length so that no reducer has to sum an entire array.
_CHUNK_SIZE = 8_192


def partial_sum(item_id: int, values: np.ndarray, start: int = 0) -> pa.RecordBatch:
    """Serialise one task's partial sum for array `item_id` as rows matching `PARTIAL_SUM_SCHEMA`."""
    flat = values.astype(float, copy=False).ravel()
    offsets = np.arange(0, len(flat), _CHUNK_SIZE)
    chunks = [flat[offset : offset + _CHUNK_SIZE].tobytes() for offset in offsets]
    return pa.record_batch(
        {
            "item": np.full(len(chunks), item_id),
            "start": start + offsets,
            "amounts": chunks,
        }
    )


def reduce_partial_sums(
    partials_df: DataFrame, max_values: int
) -> dict[int, np.ndarray]:
    """Reduce partial sums to one flat array per item. `max_values` bounds the total number of input values."""
    if max_values > MAX_UNMERGED_VALUES:
        partials_df = partials_df.repartition("item", "start").mapInArrow(
            _merge_partial_sums, PARTIAL_SUM_SCHEMA
        )
    chunks_by_item = defaultdict(list)
    for (item_id, _), total in sorted(
        _sum_chunks(partials_df.toArrow().to_batches()).items()
    ):
        chunks_by_item[item_id].append(total)
    return {
        item_id: np.concatenate(chunks) for item_id, chunks in chunks_by_item.items()
    }


def choose_partition_count(n_rows: int, n_cores: int) -> int:
    """Choose a partition count for repeated scans: one per core, subject to the rows-per-task limits."""
    min_partitions, max_partitions = (
        math.ceil(n_rows / size) for size in (MAX_ROWS_PER_TASK, MIN_ROWS_PER_TASK)
    )
    return max(1, min_partitions, min(max_partitions, n_cores))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a materialised table for expensive per-row work if it has fewer partitions than cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= n_cores
        else df.repartition(n_cores, "visitorid")
    )


def _sum_chunks(batches: Iterable[pa.RecordBatch]) -> dict[tuple[int, int], np.ndarray]:
    totals: dict = defaultdict(float)
    for batch in batches:
        for row in batch.to_pylist():
            totals[row["item"], row["start"]] += np.frombuffer(row["amounts"])
    return totals


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (item_id, start), total in _sum_chunks(batches).items():
        yield partial_sum(item_id, total, start)
