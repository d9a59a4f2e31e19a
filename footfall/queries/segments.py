"""Queries that cluster visitors, evaluate the clusterings, and label and export the segments.

Each set of centres in `start_centres` defines a candidate segmentation: visitors are assigned to the nearest centre.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from footfall.models.trees import BOOSTED, load_tree_models
from footfall.operators import cluster_scores, kmeans, segments
from footfall.operators.cleaning import screen_events
from footfall.plans import segmentation
from footfall.plans.feature_store import FeatureStore
from footfall.plans.loading import publish_features
from footfall.runtime import checkpoint, new_shared_path, run_concurrently
from footfall.sources.tables import materialize_table, read_table

# Number of clusters used for exports and campaigns.
WORKING_K = 4


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment visitors from raw events: select k, cluster, then label and export the segments."""
    output_dir = new_shared_path(spark, "segment_users")
    features = publish_features(
        screen_events(read_table(spark, data_dir, "shop_events")), output_dir
    )
    visitors, _ = segmentation.segment_features(features, output_dir)
    return visitors.select("visitorid", *segments.PROFILED, "cluster", "segment")


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a segment model, reapply it after loading the event batches, and publish segment migrations."""
    output_dir = new_shared_path(spark, "segment_migration")
    events = read_table(spark, data_dir, "shop_events")
    before = publish_features(screen_events(events), output_dir)
    store = FeatureStore(spark, f"{output_dir}/feature_store")
    (_, model), after = run_concurrently(
        spark,
        [
            lambda: segmentation.segment_features(before, output_dir),
            lambda: store.apply_all(
                events, read_table(spark, data_dir, "event_batches")
            ),
        ],
    )
    model.save(f"{output_dir}/fitted")
    reloaded = segmentation.SegmentModel.load(spark, f"{output_dir}/fitted")
    return segmentation.publish_migration(
        reloaded, before, materialize_table(after, "refreshed_features"), output_dir
    )


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's cluster and distance to its centroid, using the best of ten k-means restarts."""
    vectors = _vectors(spark, data_dir)
    fit = kmeans.fit_kmeans(vectors, [WORKING_K])[WORKING_K]
    return kmeans.with_distance(vectors, fit).select("visitorid", "cluster", "distance")


def kmeans_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start k-means from the stored centres, so that cluster IDs stay stable between runs."""
    fits = kmeans.refine_centres(
        _vectors(spark, data_dir), _centre_sets(spark, data_dir)
    )
    return kmeans.coordinate_table(spark, fits)


def scan_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means for 2 to 8 clusters, evaluate each fit on four metrics, and flag the best."""
    return segmentation.scan_cluster_counts(_vectors(spark, data_dir))


def cluster_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inertia and Calinski-Harabasz index of each candidate segmentation."""
    return cluster_scores.dispersion(_cluster_assignments(spark, data_dir))


def davies_bouldin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Davies-Bouldin index of each candidate segmentation."""
    return cluster_scores.davies_bouldin(_cluster_assignments(spark, data_dir))


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate segmentation's mean silhouette score: exact up to 10,000 visitors, estimated above."""
    return cluster_scores.silhouette(checkpoint(_cluster_assignments(spark, data_dir)))


def segment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature means and segment name of each cluster in every candidate segmentation."""
    assignments = _cluster_assignments(spark, data_dir).select("visitorid", "clusters")
    profiles = read_table(spark, data_dir, "visitor_profiles")
    members = profiles.join(assignments, "visitorid").selectExpr(
        "*", "explode_outer(clusters) AS (k, cluster)"
    )
    return segments.name_segments(segments.cluster_profiles(members, ["k"]), ["k"])


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visitors in each named segment for every candidate k."""
    return segments.segment_sizes(segment_labels(spark, data_dir), ["k"])


def write_segments_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every visitor's features, cluster and segment name as CSV, and read the files back."""
    clustered = kmeans.with_cluster(
        _vectors(spark, data_dir), _centre_sets(spark, data_dir)[WORKING_K]
    )
    visitors = read_table(spark, data_dir, "visitor_profiles").join(
        clustered.drop("purchased"), "visitorid"
    )
    exported, _ = segmentation.export_segments(
        visitors, new_shared_path(spark, "write_segments")
    )
    return exported


def segment_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 non-buyers per cluster by purchase probability under the stored boosted model."""
    non_buyers = _vectors(spark, data_dir).where("purchased = 0")
    clustered = kmeans.with_cluster(
        non_buyers, _centre_sets(spark, data_dir)[WORKING_K]
    )
    model = load_tree_models(read_table(spark, data_dir, "tree_nodes"))[BOOSTED]
    return segments.top_prospects(model.transform(clustered))


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "visitor_vectors")


def _centre_sets(spark: SparkSession, data_dir: str) -> dict[int, np.ndarray]:
    return kmeans.load_centres(read_table(spark, data_dir, "start_centres"))


def _cluster_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return kmeans.with_clusters(
        _vectors(spark, data_dir), _centre_sets(spark, data_dir)
    )
