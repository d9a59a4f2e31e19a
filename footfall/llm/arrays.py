"""Memory-efficient batch processing of text in Python workers, with supporting Arrow and NumPy helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from footfall.runtime import ship_package

BATCH_BYTES = 4 * 2**20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run `mapInArrow` with reduced memory usage, for rows that contain full documents.

    Spark's default 64 MB batches are held off-heap in several copies at once, and idle workers retain that
    memory. This wrapper lowers the batch size, unless the session already sets one, and releases unused
    Arrow memory at the end of each task.
    """
    spark = rows.sparkSession
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BATCH_BYTES)

    @wraps(work)
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty strings."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_slices(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of the slices of `values` between consecutive offsets."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def bounded_batches(
    batches: Iterable[pa.RecordBatch], col_name: str, target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to about `target_bytes` of `col_name` per batch, exceeding that by at most one value."""

    def assign_batch_ids() -> Iterator[tuple[int, pa.RecordBatch]]:
        bytes_seen = 0
        for batch in batches:
            offsets = bytes_seen + lengths_to_offsets(
                pc.binary_length(batch[col_name]).fill_null(0).to_numpy() + 1
            )
            yield from _split_runs(batch, offsets[:-1] // target_bytes)
            bytes_seen = offsets[-1]

    return (
        pa.concat_batches([chunk for _, chunk in group])
        for _, group in groupby(assign_batch_ids(), itemgetter(0))
    )


def batches_by_group(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group rows by a sorted integer column into `(key, batches)` pairs, streaming each group without buffering."""
    runs = (
        run
        for batch in batches
        for run in _split_runs(batch, batch[key_col].to_numpy())
    )
    return (
        (key, map(itemgetter(1), group)) for key, group in groupby(runs, itemgetter(0))
    )


def _split_runs(
    batch: pa.RecordBatch, keys: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for start, end in pairwise([*run_starts(keys), len(batch)]):
        yield int(keys[start]), batch.slice(start, end - start)
