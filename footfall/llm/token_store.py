"""Store token ids on disk in document order, with each shard compressed using Re-Pair.

A store is a folder with two Parquet tables:

- `shards` has one row per shard: its grammar (see `footfall.llm.grammar`), document ids and document end offsets.
- `index` has each shard's doc_id range and starting token offset in the corpus. It is written last, so a store
  without it is incomplete.

Both tables are written through Spark's output committer, so failed or retried tasks leave no partial output.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.functions.numeric import with_bisect_position
from footfall.llm.arrays import binary_slices, bounded_batches, map_batches
from footfall.llm.documents import dedupe_by_key
from footfall.llm.grammar import GRAMMAR_COLUMNS, Grammar
from footfall.llm.tokens import borrowed_encoder
from footfall.operators.running import running_totals

_EXTENT_COLUMNS = "first_doc_id bigint, last_doc_id bigint, n_tokens bigint"
_SHARD_SCHEMA = f"{_EXTENT_COLUMNS}, doc_ids array<bigint>, doc_ends array<bigint>, {GRAMMAR_COLUMNS}"
_INDEX_SCHEMA = f"{_EXTENT_COLUMNS}, start bigint"

# Limit row groups to a few shards to keep lookups cheap and the writer's and reader's buffers small.
_PARQUET_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}

_FULL_ID_RANGE = (-(2**63), 2**63 - 1)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = 6 * 2**20,
) -> None:
    """Tokenize each `text` in full, append `end_id`, and write the token ids to a new store in ascending `doc_id` order.

    `tokenizer_path` points to a `tokenizers` file on the executors. Each shard covers about `shard_bytes` of
    text. Documents are never split, so a longer document produces a larger shard.

    Null or empty text encodes to just `end_id`. Rows with a null id are dropped, and the rest are deduplicated
    by id (see `dedupe_by_key`). Empty input produces an empty store. Other columns are ignored. The write fails
    if the store already exists.
    """
    spark = docs.sparkSession
    texts = dedupe_by_key(docs.select(F.col("doc_id").cast("bigint"), "text"))
    schema = to_arrow_schema(StructType.fromDDL(_SHARD_SCHEMA))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with borrowed_encoder(tokenizer_path) as encoder:
            for shard in bounded_batches(batches, "text", shard_bytes):
                token_ids, offsets = encoder.encode(shard["text"], end_id)
                doc_ids = shard["doc_id"].to_numpy()
                extent = {
                    "first_doc_id": doc_ids[0],
                    "last_doc_id": doc_ids[-1],
                    "n_tokens": len(token_ids),
                }
                row = (
                    extent
                    | {"doc_ids": doc_ids, "doc_ends": offsets[1:]}
                    | Grammar.compress(token_ids).to_columns()
                )
                yield pa.RecordBatch.from_pylist([row], schema)

    map_batches(_range_sort_by_id(texts), build_shards, _SHARD_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(f"{folder}/shards")

    extents = _read_shards(spark, folder).select(
        "first_doc_id", "last_doc_id", "n_tokens", F.lit(0).alias("store")
    )
    index = running_totals(extents, ["store"], F.asc("first_doc_id"), ["n_tokens"])
    index = index.selectExpr(
        "first_doc_id", "last_doc_id", "n_tokens", "n_tokens_so_far - n_tokens AS start"
    )
    index.write.parquet(f"{folder}/index")


def read_token_store(
    spark: SparkSession, folder: str, doc_ids: tuple[int, int] = _FULL_ID_RANGE
) -> DataFrame:
    """Return one row per stored document: `doc_id`, `n_tokens`, `ids`, and its location as `shard` and `offset`.

    `ids` holds little-endian unsigned 32-bit integers. `doc_ids` is an inclusive range. Shards outside it are
    pruned at the scan, and only the requested part of each remaining shard is decompressed.
    """
    low, high = doc_ids
    shards = _read_shards(spark, folder).where(
        (F.col("last_doc_id") >= low) & (F.col("first_doc_id") <= high)
    )
    schema = "doc_id bigint, shard bigint, offset bigint, n_tokens bigint, ids binary"
    return map_batches(shards, partial(_expand, low, high), schema)


def with_corpus_start(documents: DataFrame, folder: str) -> DataFrame:
    """Add `start`, the total token count of all preceding documents, to the output of `read_token_store`.

    This joins with the index, so reduce or drop `ids` first if the full column is not needed.
    """
    index = documents.sparkSession.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    shard_starts = index.selectExpr("first_doc_id AS shard", "start")
    return (
        documents.drop("start")
        .join(shard_starts, "shard")
        .withColumn("start", F.col("start") + F.col("offset"))
    )


def _range_sort_by_id(texts: DataFrame) -> DataFrame:
    """Range-partition and sort by `doc_id`, computing bounds from the ids only. Spark's sampling would reread all text."""
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    quantiles = F.expr(
        f"array({', '.join(f'{i}D / {num_partitions}' for i in range(1, num_partitions + 1))})"
    )
    bounds = texts.agg(
        F.percentile_approx("doc_id", quantiles, 100 * num_partitions)
    ).scalar()
    bucketed = with_bisect_position(
        texts.withColumn("bounds", bounds), "bounds", "doc_id", num_partitions
    ).drop("bounds")
    partitioned = bucketed.repartitionById(
        num_partitions, F.least("position", F.lit(num_partitions - 1))
    )
    return partitioned.sortWithinPartitions("doc_id").drop("position")


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")


def _expand(
    low: int, high: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, "sequence", 1):
        (shard,) = batch.to_pylist()
        doc_ids = np.array(shard["doc_ids"], np.int64)
        start = np.searchsorted(doc_ids, low)
        end = np.searchsorted(doc_ids, high, side="right")
        if start < end:
            offsets = np.array([0, *shard["doc_ends"]])[start : end + 1]
            token_ids = Grammar.from_columns(shard).extract(offsets[0], offsets[-1])
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:end],
                    "shard": np.full(end - start, shard["first_doc_id"]),
                    "offset": offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": binary_slices(token_ids, offsets - offsets[0]),
                }
            )
