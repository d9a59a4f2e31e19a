"""Parquet tables written incrementally in numbered batches.

Each batch is a `batch=N` partition directory that is committed once Spark writes its `_SUCCESS` marker.
Readers never see a partial batch, and an interrupted job can safely retry the same batch.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.calendar import DAY_MS, period_index
from footfall.operators.joins import bloom_filter_rows
from footfall.runtime import create_local_dataframe

# Upsert tables are compacted into a full snapshot at this interval, which bounds the merge-on-read cost.
BATCHES_PER_SNAPSHOT = 16

ROWS_PER_FILE = 2_000_000

# Above this many clustering key values, a lookup would prune few files, so it scans them all instead of collecting keys.
MAX_CELLS = 2**20

_CELLS_PER_DAY = 2**12
_NO_DAY = -(2**40)


def visitor_clustering_key() -> Column:
    """Return a `ClusteredTable` clustering key that co-locates each visitor's rows."""
    return F.pmod(F.xxhash64("visitorid"), F.lit(MAX_CELLS))


def visitor_day_clustering_key(timestamp_ms_expr: str = "timestamp_ms") -> Column:
    """Return a clustering key that co-locates rows by UTC day, then by visitor."""
    return (
        F.coalesce(period_index(DAY_MS, timestamp_ms_expr), F.lit(_NO_DAY))
        * _CELLS_PER_DAY
        + visitor_clustering_key() % _CELLS_PER_DAY
    )


class BatchTable:
    """An append-only table."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark, self.path = spark, path
        self.schema = StructType.fromDDL(f"{schema}, batch bigint")

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(
            f"{self.path}/batch=*/_SUCCESS"
        )
        markers = (
            pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(
                pattern
            )
            or []
        )
        return sorted(
            int(marker.getPath().getParent().getName().removeprefix("batch="))
            for marker in markers
        )

    def is_new(self, batch_id: int) -> bool:
        """Return whether the batch is uncommitted. Raise if it is and a later batch is already committed."""
        committed_ids = self.batches()
        if batch_id not in committed_ids and batch_id < max(
            committed_ids, default=batch_id
        ):
            raise ValueError(
                f"batch {batch_id} comes too late: {self.path} already holds batch {committed_ids[-1]}"
            )
        return batch_id not in committed_ids

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch, overwriting any partial output from an interrupted attempt."""
        writer = df.selectExpr(*self.schema.names[:-1]).write.option(
            "maxRecordsPerFile", ROWS_PER_FILE
        )
        writer.parquet(f"{self.path}/batch={batch_id}", mode="overwrite")

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed batches), including the `batch` column."""
        return self._scan(
            [
                f"batch={batch_id}"
                for batch_id in (self.batches() if batch_ids is None else batch_ids)
            ]
        )

    def _scan(self, subpaths: Sequence[str]) -> DataFrame:
        if not subpaths:
            return create_local_dataframe(self.spark, [], self.schema.toDDL())
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{subpath}" for subpath in subpaths))


class ClusteredTable(BatchTable):
    """An append-only table that uses file pruning to avoid full scans on key lookups.

    Each batch is sorted by `cell`, a numeric clustering key derived from the row key. The `files` manifest
    records each file's min and max clustering key. It is written after the data and commits the batch.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, cell: Column
    ) -> None:
        super().__init__(spark, path, schema)
        self.cell = cell
        self.files = BatchTable(
            spark, f"{path}/files", "file string, first_cell bigint, last_cell bigint"
        )

    def batches(self) -> list[int]:
        return self.files.batches()

    def write(self, batch_id: int, df: DataFrame) -> None:
        # Salt with the row hash so that a skewed clustering key can be split across tasks.
        partitioned_df = df.repartitionByRange(
            self.cell, F.xxhash64(*self.schema.names[:-1])
        )
        super().write(batch_id, partitioned_df.sortWithinPartitions(self.cell))
        by_file = self.read([batch_id]).groupBy(
            F.col("_metadata.file_name").alias("file")
        )
        self.files.write(
            batch_id,
            by_file.agg(
                F.min(self.cell).alias("first_cell"),
                F.max(self.cell).alias("last_cell"),
            ),
        )

    def candidates(
        self,
        lookup_df: DataFrame,
        on: Sequence[str],
        batch_ids: Sequence[int] | None = None,
    ) -> DataFrame:
        """Return all rows matching `lookup_df` on the join keys (null-safe), possibly with false positives.

        Only files whose range covers a requested clustering key are scanned, once each. Lookup rows above the
        maximum stored clustering key, such as a new day's events, are excluded from the Bloom filter.
        """
        manifest = self.files.read(batch_ids).toArrow()
        if not len(manifest):
            return self._scan([])
        min_keys = manifest["first_cell"].to_numpy()
        max_keys = manifest["last_cell"].to_numpy()
        lookup_df = lookup_df.where(self.cell <= int(max_keys.max()))
        lookup_keys = np.sort(
            lookup_df.select(self.cell)
            .distinct()
            .limit(MAX_CELLS + 1)
            .toArrow()[0]
            .to_numpy()
        )
        if len(lookup_keys) <= MAX_CELLS:
            manifest = manifest.filter(
                lookup_keys.searchsorted(min_keys)
                < lookup_keys.searchsorted(max_keys, side="right")
            )
        return bloom_filter_rows(
            self._scan(
                [f"batch={row['batch']}/{row['file']}" for row in manifest.to_pylist()]
            ),
            lookup_df,
            on,
        )

    def matching(
        self,
        lookup_df: DataFrame,
        on: Sequence[str],
        batch_ids: Sequence[int] | None = None,
    ) -> DataFrame:
        """Return exactly the rows matching `lookup_df` on the join keys, which must be non-null."""
        return self.candidates(lookup_df, on, batch_ids).join(
            lookup_df.select(*on).distinct(), list(on), "left_semi"
        )


class UpsertTable:
    """A table with one row per key, stored as a log of upserts and deletes, optionally clustered by `cell`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        cell: Column | None = None,
    ) -> None:
        schema = f"{schema}, deleted boolean"
        self.log = (
            BatchTable(spark, path, schema)
            if cell is None
            else ClusteredTable(spark, path, schema, cell)
        )
        self.key = list(key)

    def read(self) -> DataFrame:
        return self.latest(self.versions())

    def matching(self, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the current rows matching `lookup_df` on the given key columns. Requires a clustered table."""
        return self.latest(self.log.matching(lookup_df, on, self._live_batches()))

    def versions(self) -> DataFrame:
        """Return the latest snapshot and subsequent changes, which can be filtered by key before `latest`."""
        return self.log.read(self._live_batches())

    def latest(self, versions_df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("batch"))
        )
        return (
            versions_df.withColumn("age", version_rank)
            .where("age = 1 AND NOT deleted")
            .drop("age", "batch", "deleted")
        )

    def apply(self, batch_id: int, changes_df: DataFrame) -> None:
        """Write a new batch with at most one change per key. Rows with `deleted` set to true are tombstones."""
        if "deleted" not in changes_df.columns:
            changes_df = changes_df.withColumn("deleted", F.lit(False))
        num_committed = len(self.log.batches())
        if num_committed and num_committed % BATCHES_PER_SNAPSHOT == 0:
            merged_df = self.versions().unionByName(
                changes_df.withColumn("batch", F.lit(batch_id))
            )
            changes_df = self.latest(merged_df).withColumn("deleted", F.lit(False))
        self.log.write(batch_id, changes_df)

    def _live_batches(self) -> list[int]:
        batch_ids = self.log.batches()
        return batch_ids[
            max(len(batch_ids) - 1, 0) // BATCHES_PER_SNAPSHOT * BATCHES_PER_SNAPSHOT :
        ]
