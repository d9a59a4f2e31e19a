"""Tests for the schemas, keys and invariants of the built-in model and segmentation queries with full parameters."""

import math

import numpy as np
import pandas as pd
import pytest

from footfall.operators.cleaning import screen_events
from footfall.operators.features import model_columns
from footfall.operators.metrics import HEADLINE_METRICS
from footfall.plans.backtest import backtest_purchases
from footfall.queries import deliveries_sql, explanations, segments, visitors_sql
from tests.support import (
    DAY,
    MONDAY_MS,
    pairwise_distances,
    event,
    event_frame,
    to_pandas,
    pairwise_auc,
    fit_reference_pca,
    run_sql,
    load_vectors,
)

PERIOD = 28 * DAY


def assert_held_out_accuracy(predictions, data_dir):
    ids, _, labels = load_vectors(data_dir)
    assert (
        len(predictions) == predictions.visitorid.nunique() == math.ceil(len(ids) / 5)
    )
    assert (
        predictions.purchased.to_list()
        == labels[np.searchsorted(ids, predictions.visitorid)].tolist()
    )
    assert pairwise_auc(predictions.purchased, predictions.prob) > 0.91


def assert_assigned_to_nearest_centroid(
    train_features, features, train_clusters, clusters
):
    project = fit_reference_pca(train_features[model_columns(train_features)])
    centroids = (
        pd.DataFrame(project(train_features))
        .groupby(train_clusters.to_numpy())
        .mean()
        .to_numpy()
    )
    assert (
        np.mean(
            pairwise_distances(project(features), centroids).argmin(axis=1) == clusters
        )
        >= 0.99
    )


def expected_snapshot(events, cutoff, label_end):
    sql = f"WITH {visitors_sql.feature_ctes('earlier')} SELECT * FROM features ORDER BY visitorid"
    features = run_sql(
        sql, earlier=run_sql(f"FROM clean WHERE timestamp_ms < {cutoff}", clean=events)
    ).to_pandas()
    label_sql = f"FROM clean WHERE event = 'transaction' AND timestamp_ms >= {cutoff} AND timestamp_ms < {label_end}"
    buyer_ids = run_sql(label_sql, clean=events)["visitorid"].to_pylist()
    return features.assign(purchased=features.visitorid.isin(buyer_ids).astype(int))


def test_feature_importance_ranks_all_features(spark, tiny_dir):
    ranking = to_pandas(explanations.feature_importance(spark, tiny_dir), "position")
    assert (
        list(ranking) == ["feature", "importance", "position"]
        and ranking.feature.nunique() == len(ranking) == 23
    )
    assert ranking.importance.is_monotonic_decreasing and ranking.importance.min() > 0


def test_backtest_returns_rows_for_single_class_or_constant_features(spark, tmp_path):
    # The cutoffs are 1, 2 and 3 periods after Monday. The visitors are identical until one buys at the second cutoff.
    events = [
        event(MONDAY_MS, 1),
        event(MONDAY_MS, 2),
        event(MONDAY_MS + 2 * PERIOD, 1, "transaction"),
    ]
    events.append(event(MONDAY_MS + 4 * PERIOD, 2, "transaction"))
    result = backtest_purchases(
        screen_events(event_frame(spark, events)), str(tmp_path)
    )
    assert sorted(map(tuple, result.collect())) == [
        (MONDAY_MS + 2 * PERIOD, 2, 0, 2, 1, None, None),
        (MONDAY_MS + 3 * PERIOD, 2, 1, 2, 1, 0.5, 0.25),
    ]
    assert len(pd.read_parquet(tmp_path / "backtest_predictions.parquet")) == 4
    assert (
        backtest_purchases(screen_events(event_frame(spark, [])), str(tmp_path)).count()
        == 0
    )


def test_segments_cover_all_visitors(spark, tiny_dir):
    features = (
        run_sql(visitors_sql.USER_FEATURES, tiny_dir).sort_by("visitorid").to_pandas()
    )
    segmented = to_pandas(segments.segment_users(spark, tiny_dir), "visitorid")
    assert segmented.iloc[:, :-2].equals(features[segmented.columns[:-2]])
    assert segmented.groupby("cluster").segment.nunique().eq(1).all()
    assert_assigned_to_nearest_centroid(
        features, features, segmented.cluster, segmented.cluster
    )


def test_segment_migration_uses_same_model_for_both_snapshots(spark, tiny_dir):
    old_features, new_features = (
        run_sql(sql, tiny_dir).sort_by("visitorid").to_pandas()
        for sql in (visitors_sql.USER_FEATURES, deliveries_sql.REFRESH_USER_FEATURES)
    )
    result = to_pandas(segments.segment_migration(spark, tiny_dir), "visitorid")
    assert list(result) == [
        "visitorid",
        "status",
        "cluster_before",
        "segment_before",
        "cluster_after",
        "segment_after",
    ]
    before = result[result.status != "new"]
    after = result[result.status != "removed"]
    assert (
        before.visitorid.to_list() == old_features.visitorid.to_list()
        and result.cluster_before.count() == len(old_features)
    )
    assert (
        after.visitorid.to_list() == new_features.visitorid.to_list()
        and result.cluster_after.count() == len(new_features)
    )
    assert_assigned_to_nearest_centroid(
        old_features, old_features, before.cluster_before, before.cluster_before
    )
    assert_assigned_to_nearest_centroid(
        old_features, new_features, before.cluster_before, after.cluster_after
    )
    assert after.segment_after.equals(
        after.cluster_after.map(before.groupby("cluster_before").segment_before.max())
    )
