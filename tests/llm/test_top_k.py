"""Tests for top-k search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from footfall.llm import queries, queries_sql
from footfall.llm.top_k import SortedLists, quantize, top_matches
from tests.llm.corpus import (
    collect_sorted_rows,
    make_dirty_input,
    with_clashing_columns,
)
from tests.support import assert_same_rows, run_sql


def vector_rows(spark, vectors):
    return spark.createDataFrame(
        list(enumerate(vectors)), "vec_id bigint, vector array<bigint>"
    )


def brute_force_top_k(vectors, query_ids, k):
    valid = {
        vec_id: vector
        for vec_id, vector in enumerate(vectors)
        if vector is not None and None not in vector
    }
    for query_id in sorted(valid.keys() & set(query_ids)):
        scores = (
            (-sum(a * b for a, b in zip(valid[query_id], v, strict=False)), vec_id)
            for vec_id, v in valid.items()
        )
        for rank, (neg_score, vec_id) in enumerate(
            sorted(pair for pair in scores if pair[1] != query_id)[:k], 1
        ):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize(("width", "largest"), [(1, 3), (3, 2), (20, 300), (4, 2**29)])
def test_top_k_matches_brute_force_on_ties_and_edge_cases(spark, width, largest):
    random_vectors = (
        np.random.default_rng(width)
        .integers(-largest, largest + 1, size=(300, width))
        .tolist()
    )
    vectors = [
        None,
        [1],
        [],
        [1, None],
        [0] * width,
        [2] * 2 * width,
        *random_vectors,
        *[random_vectors[0]] * 150,
    ]
    df = make_dirty_input(vector_rows(spark, vectors), "vec_id")
    matches_df = top_matches(
        df.where("vec_id % 2 = 0"), df, k=4, shard_size=160, block_size=150
    )
    assert collect_sorted_rows(matches_df, "query_id", "rank") == list(
        brute_force_top_k(vectors, range(0, len(vectors), 2), 4)
    )


def test_sorted_list_search_terminates_early():
    rng = np.random.default_rng(0)
    vectors = np.round(100 * rng.normal(size=(20_000, 3)))
    query_vectors = np.round(100 * rng.normal(size=(20, 3)))
    index = SortedLists(np.arange(len(vectors)), vectors)
    _, scores = index.best(np.full(len(query_vectors), -1), query_vectors, 5)
    np.testing.assert_array_equal(scores, -np.sort(-query_vectors @ vectors.T)[:, :5])
    assert index.scored < 0.25 * len(query_vectors) * len(vectors)


@pytest.mark.parametrize("size", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, size):
    vectors = [[i, -1] for i in range(size)]
    df = vector_rows(spark, vectors)
    assert collect_sorted_rows(top_matches(df, df), "query_id", "rank") == list(
        brute_force_top_k(vectors, range(size), 5)
    )


def test_quantize_rounds_down_and_drops_invalid_vectors(spark):
    embeddings = [[0.5, -0.001, 0.001], None, [math.nan], [1.0, -math.inf], [None], []]
    df = spark.createDataFrame(
        list(enumerate(embeddings)), "vec_id bigint, embedding array<float>"
    )
    assert collect_sorted_rows(quantize(with_clashing_columns(df))) == [
        (0, [128, -1, 0]),
        (5, []),
    ]


def test_nearest_embeddings_query_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        queries.nearest_embeddings(spark, small_dir),
        run_sql(queries_sql.NEAREST_EMBEDDINGS, small_dir),
    )
