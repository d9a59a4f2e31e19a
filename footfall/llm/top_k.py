"""Exact top-k inner product search using the threshold algorithm (Fagin, Lotem and Naor 2001).

Candidates are partitioned into shards of bounded size, and each shard sorts its vectors along every dimension.
A query scans these sorted lists in lockstep: from the top where its component is positive, from the bottom
where it is negative. Every vector it sees is scored in full. The values at the current scan depth give an upper
bound on the score of any unseen vector, so the query stops once its k-th best score exceeds that bound.

Queries are grouped into blocks of bounded size. Each block is searched against every shard, and the per-shard
results are merged. Nothing is broadcast or collected.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.draws import random_index
from footfall.llm.documents import dedupe_by_key
from footfall.runtime import ship_package
from footfall.settings import DEFAULTS

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_NO_SCORE = np.iinfo(np.int64).min + 1
_QUERY_BATCH_SIZE = 128


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and `vector`, with each component x of `embedding` quantized to floor(`scale` * x).

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    is_finite = F.forall(
        "embedding",
        lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False)),
    )
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(is_finite).select("vec_id", vector.alias("vector"))


def top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    shard_size: int = 8_192,
    block_size: int = 8_192,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer `vector`, as produced by `quantize`. They are read three times, so
    they should be materialized. A query never matches its own id, and ties go to the smaller id. If a query has
    fewer than `k` candidates, all of them are returned.

    Rows with a null id, vector or component are dropped, and the rest are deduplicated by id (see
    `dedupe_by_key`). Shorter vectors are zero-padded. The result is empty if either input is. Other columns
    are ignored. Components large enough to risk overflowing a 64-bit score raise an error.
    """
    if min(k, shard_size, block_size) < 1:
        raise ValueError("k, shard_size and block_size must be positive")
    ship_package(queries.sparkSession)
    query_blocks, num_blocks = _assign_random_groups(queries, "block", block_size)
    candidate_shards, num_shards = _assign_random_groups(
        candidates, "shard", shard_size
    )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search(block, shard, k)

    query_groups = query_blocks.withColumn(
        "shard", F.expr(f"explode(sequence(0L, {num_shards - 1}L))")
    ).groupBy("block", "shard")
    candidate_groups = candidate_shards.withColumn(
        "block", F.expr(f"explode(sequence(0L, {num_blocks - 1}L))")
    ).groupBy("block", "shard")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    matches = query_groups.cogroup(candidate_groups).applyInArrow(
        search_shard, _MATCH_SCHEMA
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


class SortedLists:
    """An index over one shard's vectors, with a sorted list per dimension. `ids` must be in ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.lists = np.argsort(-vectors, axis=0)
        self.scored = 0

    def best(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of each query's top `k` vectors. Unfilled slots have the score `_NO_SCORE`.

        The queries scan together with a doubling step size and share the vectors seen, but stop independently.
        """
        rows = np.zeros((len(queries), k), np.intp)
        scores = np.full((len(queries), k), _NO_SCORE)
        active = np.arange(len(queries))
        seen = np.zeros(len(self.ids), bool)
        depth = 0
        while len(active) and not seen.all():
            scan_range = slice(depth, 2 * depth + k)
            depth = min(2 * depth + k, len(self.ids))
            active_queries = queries[active]
            from_top = self.lists[scan_range][:, (active_queries >= 0).any(axis=0)]
            from_bottom = self.lists[::-1][scan_range][
                :, (active_queries < 0).any(axis=0)
            ]
            scanned = np.zeros_like(seen)
            scanned[from_top] = scanned[from_bottom] = True
            new_rows = np.flatnonzero(scanned & ~seen)
            seen |= scanned

            new_scores = (active_queries @ self.vectors[new_rows].T).astype(np.int64)
            new_scores[query_ids[active, None] == self.ids[new_rows]] = _NO_SCORE
            self.scored += new_scores.size
            rows[active], scores[active] = _merge_top_k(
                rows[active], scores[active], new_rows, new_scores
            )
            # An unseen vector that ties the k-th score could still win the tie-break on id.
            active = active[scores[active, -1] <= self._bound(active_queries, depth)]
        return self.ids[rows], scores

    def _bound(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return an upper bound on the score of any vector still unseen after scanning to `depth`."""
        dimensions = np.arange(self.vectors.shape[1])
        high, low = (
            self.vectors[self.lists[position], dimensions]
            for position in (depth - 1, -depth)
        )
        return (queries.clip(min=0) @ high + queries.clip(max=0) @ low).astype(np.int64)


def _merge_top_k(
    rows: np.ndarray, scores: np.ndarray, new_rows: np.ndarray, new_scores: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge `new_rows` into each query's current top k, and return the rows and scores in rank order."""
    num_queries, k = scores.shape
    rows = np.hstack([rows, np.broadcast_to(new_rows, new_scores.shape)])
    scores = np.hstack([scores, new_scores])
    query_idx, match_idx = np.nonzero(
        scores >= np.partition(scores, -k, axis=1)[:, -k, None]
    )
    rows = rows[query_idx, match_idx]
    scores = scores[query_idx, match_idx]
    top_idx = np.lexsort((rows, -scores, query_idx))[
        np.searchsorted(query_idx, np.arange(num_queries))[:, None] + np.arange(k)
    ]
    return rows[top_idx], scores[top_idx]


def _assign_random_groups(
    vectors: DataFrame, group_col: str, group_size: int
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated vectors in random groups of about `group_size`, and the number of groups."""
    valid = vectors.selectExpr("bigint(vec_id) AS vec_id", "vector")
    # Searching for an impossible value returns null iff the array or an element is null. Unlike `forall`, it supports codegen.
    valid = valid.where(
        F.array_contains(
            F.col("vector").cast("array<bigint>"), int(_NO_SCORE)
        ).isNotNull()
    )
    deduped = dedupe_by_key(valid, "vec_id", "vector")
    num_groups = max(1, math.ceil(deduped.count() / group_size))
    return (
        deduped.withColumn(
            group_col, random_index(num_groups, DEFAULTS.seed, group_col, "vec_id")
        ),
        num_groups,
    )


def _search(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    matches = [np.zeros((3, 0), np.int64)]
    if len(block) and len(shard):
        shard = shard.sort_by("vec_id")
        query_ids = block["vec_id"].to_numpy()
        all_vectors = _exact_matrix(
            pa.chunked_array(block["vector"].chunks + shard["vector"].chunks)
        )
        index = SortedLists(shard["vec_id"].to_numpy(), all_vectors[len(block) :])
        for start in range(0, len(block), _QUERY_BATCH_SIZE):
            batch_ids = query_ids[start : start + _QUERY_BATCH_SIZE]
            ids, scores = index.best(
                batch_ids, all_vectors[start : start + len(batch_ids)], k
            )
            query_idx, match_idx = np.nonzero(scores != _NO_SCORE)
            matches.append(
                np.array(
                    [
                        batch_ids[query_idx],
                        ids[query_idx, match_idx],
                        scores[query_idx, match_idx],
                    ]
                )
            )
    return pa.table(list(np.hstack(matches)), names=["query_id", "vec_id", "score"])


def _exact_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Return the vectors as a zero-padded matrix, using the fastest dtype that keeps their inner products exact."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    width = int(lengths.max(initial=1))
    max_score = (
        width * max(int(values.max(initial=0)), -int(values.min(initial=0))) ** 2
    )
    if max_score >= -_NO_SCORE:
        raise OverflowError("the components are too large for 64-bit inner products")
    matrix = np.zeros(
        (len(lengths), width), np.float64 if max_score < 2**53 else np.int64
    )
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
