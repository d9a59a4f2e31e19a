"""Pack documents into training sequences using best-fit decreasing (Ding et al. 2024).

Only documents longer than a sequence are split, into full-length chunks and one remainder. Documents are randomly
partitioned into pools of bounded size. Each pool packs its remainders, longest first, into the open sequence with
the smallest remaining capacity that fits. The corpus is shuffled once, as text, and tokenized once.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.functions.draws import random_index
from footfall.llm.arrays import batches_by_group, bounded_batches, map_batches
from footfall.llm.tokens import ID_TYPE, Encoder, borrowed_encoder
from footfall.settings import DEFAULTS

# A pool's sequence ids start at its pool id times this value.
SEQUENCE_IDS_PER_POOL = 2**32

_TEXT_BATCH_BYTES = 2 * 2**20
_INTEGER_COLUMNS = (
    "doc_id",
    "copy",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 1024,
    pool_size: int = 4096,
    seed: int = DEFAULTS.seed,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and pack all tokens into sequences of at most `capacity` tokens.

    Returns one row per chunk: `doc_id`, `copy`, `start` and `length` within the document, `doc_tokens`,
    `sequence_id`, `offset` within the sequence, and `ids` as little-endian uint32. Each pool has about `pool_size`
    documents; larger pools need slightly less padding. The result is independent of row order and partitioning.

    A null or empty text produces only `end_id`. Rows with duplicate ids are all packed, because a mix repeats
    documents intentionally; `copy` numbers them from 0, ordered by text. Ties in remainder length are broken by
    ascending `doc_id`. Rows with a null id are dropped, empty input produces empty output, and other columns
    are ignored.
    """
    if capacity < 1 or pool_size < 1:
        raise ValueError("capacity and pool_size must be positive")
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").where(
        "doc_id IS NOT NULL"
    )
    num_pools = max(1, math.ceil(texts.count() / pool_size))
    num_partitions = min(
        num_pools,
        2
        * max(
            texts.rdd.getNumPartitions(),
            docs.sparkSession.sparkContext.defaultParallelism,
        ),
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with borrowed_encoder(tokenizer) as encoder:
            for pool_id, pool_batches in batches_by_group(batches, "pool"):
                chunks = _cut(pool_batches, encoder, end_id, capacity)
                for packed in _pack_pieces(
                    chunks,
                    capacity,
                    count(pool_id * SEQUENCE_IDS_PER_POOL),
                    2 * pool_size,
                ):
                    yield pa.RecordBatch.from_pylist(packed, _PIECE_SCHEMA)

    return (
        texts.withColumn(
            "pool", random_index(num_pools, seed, "packing", "doc_id").cast("int")
        )
        .repartitionById(num_partitions, F.col("pool"))
        .sortWithinPartitions("pool", "doc_id", "text")
        .transform(map_batches, pack_batches, from_arrow_schema(_PIECE_SCHEMA))
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = 1024
) -> DataFrame:
    """Aggregate `pack_documents` output into one row per `sequence_id`, with `length`, chunk `offsets` and `ids`.

    Sequences are padded to `capacity` unless their length is a power of two.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_chunks
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    num_bytes = (
        F.when(F.bit_count("length") == 1, F.col("length")).otherwise(capacity)
        * ID_TYPE.itemsize
    )
    padded = F.rpad(
        concatenated,
        num_bytes.cast("int"),
        F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little")),
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


class _OpenSequences:
    """Open sequences indexed by remaining capacity, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def add(self, sequence_id: int, remaining: int) -> None:
        self._with_room[remaining].append(sequence_id)
        self._refresh(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for `length` and return its id and remaining capacity, or None if none fits."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        remaining = node - self._leaves
        sequence_id = self._with_room[remaining].pop()
        self._refresh(remaining)
        return sequence_id, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._most[node] = remaining if self._with_room[remaining] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


def best_fit_decreasing(
    lengths: Sequence[int], capacity: int, new_ids: Iterator[int]
) -> list[tuple[int, int]]:
    """Return a (sequence id, offset) pair for each length. New sequences take their ids from `new_ids`."""
    open_sequences = _OpenSequences(capacity)
    placements = {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        sequence_id, remaining = open_sequences.take_tightest(lengths[i]) or (
            next(new_ids),
            capacity,
        )
        placements[i] = (sequence_id, capacity - remaining)
        open_sequences.add(sequence_id, remaining - lengths[i])
    return [placements[i] for i in range(len(lengths))]


def _cut(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, capacity: int
) -> Iterator[list[dict]]:
    """Tokenize a pool's documents and split them into chunks, one bounded batch at a time."""
    copy_counts: Counter[int] = Counter()
    for batch in bounded_batches(batches, "text", _TEXT_BATCH_BYTES):
        token_ids, offsets = encoder.encode(batch["text"], end_id)
        chunks = []
        for doc_id, (doc_start, doc_end) in zip(
            batch["doc_id"].to_pylist(), pairwise(offsets.tolist()), strict=True
        ):
            metadata = {
                "doc_id": doc_id,
                "copy": copy_counts[doc_id],
                "doc_tokens": doc_end - doc_start,
            }
            copy_counts[doc_id] += 1
            for start in range(doc_start, doc_end, capacity):
                tokens = token_ids[start : min(start + capacity, doc_end)]
                chunks.append(
                    metadata
                    | {
                        "start": start - doc_start,
                        "length": len(tokens),
                        "ids": tokens.tobytes(),
                    }
                )
        yield chunks


def _pack_pieces(
    batches: Iterable[list[dict]],
    capacity: int,
    new_ids: Iterator[int],
    max_buffered: int,
) -> Iterator[list[dict]]:
    """Emit full chunks immediately. Buffer remainders and pack them when the pool ends or the buffer overflows."""

    def pack_remainders(chunks: list[dict]) -> list[dict]:
        placements = best_fit_decreasing(
            [chunk["length"] for chunk in chunks], capacity, new_ids
        )
        return [
            chunk | {"sequence_id": p[0], "offset": p[1]}
            for chunk, p in zip(chunks, placements, strict=True)
        ]

    buffer: list[dict] = []
    for chunks in batches:
        yield [
            chunk | {"sequence_id": next(new_ids), "offset": 0}
            for chunk in chunks
            if chunk["length"] == capacity
        ]
        buffer += (chunk for chunk in chunks if chunk["length"] < capacity)
        if len(buffer) > max_buffered:
            yield pack_remainders(buffer)
            buffer = []
    yield pack_remainders(buffer)
