"""Tests for k-means, clustering metrics and segments against brute-force references and synthetic clusters."""

import numpy as np
import pandas as pd
import pytest
from footfall.queries import segments as queries
from tests.support import pairwise_distances, to_pandas, physical_plan, load_vectors


def load_centre_sets(data_dir):
    pdf = pd.read_parquet(f"{data_dir}/start_centres.parquet").sort_values("cluster_no")
    return {k: np.stack(group.centre) for k, group in pdf.groupby("k")}


def reference_kmeans(vectors, centres):
    iterations, centre_shift = 0, np.inf
    while centre_shift > 1e-4 * vectors.var(axis=0).mean() and iterations < 300:
        labels = pairwise_distances(vectors, centres).argmin(axis=1)
        means = [
            vectors[labels == n].mean(axis=0) if n in labels else centre
            for n, centre in enumerate(centres)
        ]
        iterations, centre_shift, centres = (
            iterations + 1,
            np.square(means - centres).sum(),
            np.array(means),
        )
    return centres, iterations


def reference_silhouette(vectors, labels):
    cluster_ids, labels, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    if len(cluster_ids) < 2:
        return np.nan
    in_cluster = labels[:, None] == np.arange(len(cluster_ids))
    dist_sums = pairwise_distances(vectors, vectors) @ in_cluster
    intra_dist = dist_sums[in_cluster] / np.maximum(sizes[labels] - 1, 1)
    inter_dist = np.where(in_cluster, np.inf, dist_sums / sizes).min(axis=1)
    return np.mean(
        np.where(
            sizes[labels] > 1,
            (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
            0,
        )
    )


def make_blobs(sizes, seed=0):
    rng = np.random.default_rng(seed)
    labels = np.repeat(np.arange(len(sizes)), sizes)
    return (
        30 * np.eye(len(sizes))[labels] + rng.normal(size=(len(labels), len(sizes))),
        labels,
    )


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_kmeans_refine_matches_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, vectors, _ = load_vectors(data_dir)
    result = to_pandas(
        queries.kmeans_refine(spark, data_dir), "k", "cluster", "component"
    )
    for k, initial_centres in load_centre_sets(data_dir).items():
        centres, iterations = reference_kmeans(vectors, initial_centres)
        cluster_sizes = np.bincount(
            pairwise_distances(vectors, centres).argmin(axis=1), minlength=k
        )
        actual = result[result.k == k]
        np.testing.assert_allclose(actual.coordinate, centres.ravel(), atol=1e-10)
        assert actual.members.to_list() == cluster_sizes.repeat(8).tolist() and set(
            actual.rounds
        ) == {iterations}


def test_kmeans_assign_inertia_is_close_to_best_random_restart(spark, tiny_dir):
    _, vectors, _ = load_vectors(tiny_dir)
    assignments = to_pandas(queries.kmeans_assign(spark, tiny_dir), "visitorid")
    distances = pairwise_distances(
        vectors, pd.DataFrame(vectors).groupby(assignments.cluster).mean().to_numpy()
    )
    np.testing.assert_allclose(
        assignments.distance,
        distances[np.arange(len(vectors)), assignments.cluster],
        atol=1e-9,
    )
    assert np.mean(distances.argmin(axis=1) == assignments.cluster) >= 0.99

    rng = np.random.default_rng(0)
    restarts = (
        reference_kmeans(vectors, rng.choice(vectors, 4, replace=False))[0]
        for _ in range(200)
    )
    best_inertia = min(
        np.square(pairwise_distances(vectors, centres).min(axis=1)).sum()
        for centres in restarts
    )
    assert np.square(assignments.distance).sum() <= 1.02 * best_inertia


def test_scan_k_scores_every_k_and_flags_best(spark, tiny_dir):
    _, vectors, _ = load_vectors(tiny_dir)
    scan = to_pandas(queries.scan_k(spark, tiny_dir), "k")
    assert list(scan) == [
        "k",
        "inertia",
        "silhouette",
        "davies_bouldin",
        "calinski_harabasz",
        "best",
    ]
    assert scan.k.to_list() == list(range(2, 9)) and scan.index[
        scan.best
    ].to_list() == [scan.silhouette.idxmax()]
    between_ss = len(vectors) * vectors.var(axis=0).sum() - scan.inertia
    np.testing.assert_allclose(
        scan.calinski_harabasz,
        between_ss / (scan.k - 1) / scan.inertia * (len(vectors) - scan.k),
    )


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_silhouette_is_exact_for_small_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, vectors, _ = load_vectors(data_dir)
    labellings = [
        pairwise_distances(vectors, centres).argmin(axis=1)
        for centres in load_centre_sets(data_dir).values()
    ]
    result = to_pandas(queries.silhouette(spark, data_dir), "k")
    assert result.clusters.to_list() == [len(set(labels)) for labels in labellings]
    np.testing.assert_allclose(
        result.silhouette,
        [reference_silhouette(vectors, x) for x in labellings],
        atol=1e-7,
    )


def test_segment_audiences_applies_partial_limit_before_shuffle(spark, tiny_dir):
    assert "row_number(), 100, Partial" in physical_plan(
        queries.segment_audiences(spark, tiny_dir)
    )
