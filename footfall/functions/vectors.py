"""Process vector columns as NumPy matrices, for the few operations that Spark SQL cannot express."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from footfall.runtime import ship_package

T = TypeVar("T")


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a vector to an Arrow array, or a matrix to an Arrow list array."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def apply_model(
    spark: SparkSession,
    predict_fn: Callable[[T, np.ndarray], np.ndarray],
    model: T,
    return_type: str,
    vector_col: str = "components",
) -> Column:
    """Broadcast `model` and apply `predict_fn(model, matrix)` to each Arrow batch of a vector column."""
    ship_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    def predict_batch(vectors: pa.Array) -> pa.Array:
        return to_arrow(predict_fn(broadcast_model.value, to_matrix(vectors)))

    return F.arrow_udf(predict_batch, return_type)(vector_col)


def squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances, with shape `(len(queries), len(points))`.

    Squared differences are summed one dimension at a time, so identical vectors give exactly equal distances.
    """
    distances = np.zeros((len(queries), len(points)))
    diff = np.empty_like(distances)
    for left, right in zip(queries.T, np.ascontiguousarray(points.T), strict=True):
        np.subtract(left[:, None], right, out=diff)
        distances += np.square(diff, out=diff)
    return distances


def take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Call `take` with indices known to be in bounds. NumPy is twice as fast when it need not raise index errors."""
    return values.take(indices, axis, mode="wrap")


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-log_odds))
