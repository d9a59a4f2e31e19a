"""Tests for sampling, stratified splits and folds, nearest neighbours and SMOTE."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from footfall.operators import sampling
from footfall.queries import training_data, visitors_sql
from tests.support import (
    assert_same_rows,
    pairwise_distances,
    to_pandas,
    run_sql,
    load_vectors,
    vector_frame,
)


def labelled_frame(spark, num_buyers, num_non_buyers):
    vectors = np.random.default_rng(1).normal(size=(num_buyers + num_non_buyers, 3))
    return vector_frame(spark, vectors, [1] * num_buyers + [0] * num_non_buyers)


def brute_force_neighbours(vectors, k=5):
    distances = pairwise_distances(vectors, vectors)
    np.fill_diagonal(distances, np.inf)
    indices = np.argsort(distances, axis=1, kind="stable")[
        :, : min(k, len(vectors) - 1)
    ]
    return indices, np.take_along_axis(distances, indices, axis=1)


def test_sample_is_uniform_with_exact_size_and_independent_of_row_order(spark):
    df = spark.range(20_000).toDF("visitorid")
    sample = to_pandas(sampling.sample_rows(df, 2000), "draw")
    assert sample.draw.to_list() == list(range(1, 2001)) and sample.visitorid.is_unique
    assert (sample.visitorid // 2000).value_counts().between(140, 260).sum() == 10
    assert to_pandas(sampling.sample_rows(df.repartition(5), 2000), "draw").equals(
        sample
    )
    assert not to_pandas(sampling.sample_rows(df, 2000, seed=1), "draw").equals(sample)


def test_sample_larger_than_table_returns_all_rows(spark, small_dir):
    ids, _, _ = load_vectors(small_dir)
    sizes = (
        to_pandas(training_data.sample_rows(spark, small_dir))
        .groupby("sample_size")
        .visitorid.nunique()
    )
    assert sizes.to_dict() == {
        size: min(size, len(ids)) for size in training_data.SAMPLE_SIZES
    }


@pytest.mark.parametrize(
    ("buyers", "non_buyers", "expected"),
    [
        (20, 80, (16, 4)),
        (5, 1, (0, 2)),
        (2, 6, (1, 1)),
        (0, 11, (3, 0)),
        (7, 28, (6, 1)),
        (0, 0, (0, 0)),
    ],
)
def test_stratified_split_has_exact_class_counts_in_test_set(
    spark, buyers, non_buyers, expected
):
    split_df = sampling.stratified_split(labelled_frame(spark, buyers, non_buyers))
    assert sampling.class_sizes(split_df.where("split = 'test'")) == expected


def test_stratified_split_is_independent_of_row_order_and_uniform_across_ids(spark):
    df = labelled_frame(spark, 100, 900)
    split_df = sampling.stratified_split(df)
    assert_same_rows(sampling.stratified_split(df.repartition(3)), split_df)
    test_ids = to_pandas(split_df.where("split = 'test'")).visitorid
    assert (test_ids // 200).value_counts().between(20, 60).sum() == 5


def test_fold_sizes_are_balanced_per_class_and_overall(spark, tiny_dir):
    folds = to_pandas(training_data.stratified_folds(spark, tiny_dir))
    for column, num_folds in (("eval_fold", 5), ("tune_fold", 3)):
        sizes = pd.crosstab(folds[column], folds.purchased)
        assert sizes.index.to_list() == list(range(num_folds))
        assert max(np.ptp(sizes[0]), np.ptp(sizes[1]), np.ptp(sizes.sum(axis=1))) <= 1


def test_downsampling_keeps_all_visitors_in_small_dataset(spark, odd_dir):
    expected = run_sql(
        f"SELECT visitorid, purchased, true AS kept FROM ({visitors_sql.USER_FEATURES})",
        odd_dir,
    )
    assert_same_rows(training_data.downsample_negatives(spark, odd_dir), expected)


@pytest.mark.parametrize(
    ("query", "recall"), [("buyer_neighbours", 1), ("approx_buyer_neighbours", 0.9)]
)
def test_nearest_neighbour_queries_meet_recall_threshold(
    spark, small_dir, query, recall
):
    ids, vectors, labels = load_vectors(small_dir)
    expected_indices, _ = brute_force_neighbours(vectors[labels == 1])
    neighbours = to_pandas(
        getattr(training_data, query)(spark, small_dir), "visitorid", "position"
    )
    assert list(neighbours) == ["visitorid", "position", "neighbour_id", "distance"]
    assert neighbours.position.to_list() == [1, 2, 3, 4, 5] * labels.sum()
    assert (
        np.mean(neighbours.neighbour_id == ids[labels == 1][expected_indices].ravel())
        >= recall
    )


def test_training_set_counts_match_stratified_split(spark, tiny_dir):
    ids, _, labels = load_vectors(tiny_dir)
    split = to_pandas(training_data.stratified_split(spark, tiny_dir), "visitorid")
    assert (
        list(split) == ["visitorid", "purchased", "split"]
        and split.visitorid.to_list() == ids.tolist()
    )
    test_labels = labels[split.split == "test"]
    assert (
        len(test_labels) == -(-len(ids) // 5)
        and abs(test_labels.sum() - labels.mean() * len(test_labels)) <= 0.5
    )

    sizes = to_pandas(training_data.prepare_training_sets(spark, tiny_dir)).set_index(
        "stage"
    )[["buyers", "non_buyers"]]
    assert sizes.loc["test"].to_list() == [
        test_labels.sum(),
        len(test_labels) - test_labels.sum(),
    ]
    assert sizes.loc["kept"].equals(sizes.loc["train"] + sizes.loc["test"])
    assert sizes.loc["balanced"].eq(sizes.non_buyers["train"]).all()


def test_smote_interpolates_between_neighbouring_buyers(spark, small_dir):
    ids, vectors, labels = load_vectors(small_dir)
    buyer_ids = ids[labels == 1]
    buyers = vectors[labels == 1]
    synthetic = to_pandas(training_data.smote(spark, small_dir), "synthetic_no")
    assert synthetic.synthetic_no.to_list() == list(
        range(1, len(ids) - 2 * len(buyers) + 1)
    )
    base = np.searchsorted(buyer_ids, synthetic.base_id)
    neighbour = np.searchsorted(buyer_ids, synthetic.neighbour_id)
    rank_matches = brute_force_neighbours(buyers)[0][base] == neighbour[:, None]
    assert rank_matches.any(axis=1).all() and rank_matches.mean(
        axis=0
    ) == pytest.approx([0.2] * 5, abs=0.03)
    interpolated = buyers[base] + synthetic.u.to_numpy()[:, None] * (
        buyers[neighbour] - buyers[base]
    )
    np.testing.assert_allclose(synthetic.loc[:, "c1":"c8"], interpolated, atol=1e-12)
    assert synthetic.u.between(
        0, 1, inclusive="left"
    ).all() and synthetic.u.mean() == pytest.approx(0.5, abs=0.02)
    assert synthetic.base_id.nunique() > 0.99 * len(buyers)
