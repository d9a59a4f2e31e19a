"""Streaming inference on visitor feature vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from footfall.models.base import Model
from footfall.operators.kmeans import with_cluster
from footfall.schemas import to_ddl
from footfall.streaming.feeds import StreamingJob

_SCORE_TYPES = {
    "visitorid": "bigint",
    "cluster": "int",
    "prob": "double",
    "pred": "int",
}


class LiveScores(StreamingJob):
    """Appends each vector's cluster and purchase probability to a Parquet table, exactly once.

    The job is stateless and needs no shuffle: the centroids and the model are broadcast.
    """

    def __init__(
        self, spark: SparkSession, folder: str, centres: np.ndarray, model: Model
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.centres = centres
        self.model = model
        self.path = f"{folder}/scores"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        scored_df = self.model.transform(with_cluster(stream_df, self.centres)).select(
            *_SCORE_TYPES
        )
        return scored_df.writeStream.format("parquet").option("path", self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(_SCORE_TYPES)).parquet(self.path)
