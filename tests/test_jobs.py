"""End-to-end tests for the long-running jobs and the CLI."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from footfall.operators.cleaning import screen_events
from footfall.operators.metrics import HEADLINE_METRICS
from footfall.plans.forecast import build_training_set
from footfall.settings import Settings
from footfall.sources.tables import read_table
from tests.support import (
    DAY,
    MONDAY_MS,
    event,
    event_frame,
    to_pandas,
)

# Run the study with fewer, smaller model fits. The estimators are tested separately.
FAST_SETTINGS = Settings(
    cluster_counts=(2, 3),
    search_draws=2,
    forest_grid={"trees": [20], "max_depth": [6, None]},
    boosting_grid={"rounds": [20], "max_depth": [3, 4]},
    cv_folds=2,
    curve_steps=2,
    curve_folds=2,
)
STUDY_REPORTS = """
    event_summary event_breakdown null_audit cleaning_summary buyer_summary
    feature_statistics correlation_matrix high_correlations vif high_vif_count
    component_variance component_loadings cluster_scan cluster_profiles segment_sizes
    class_balance forest_search boosting_search cross_validation learning_curve confusion_matrix class_report
    calibration threshold_sweep best_thresholds roc_curve pr_curve mcnemar
    component_importance shap_importance feature_importance top_20_features top_10_features"""


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("study")
    (output_dir / "user_segments").mkdir()
    (output_dir / "user_segments" / "from-a-stopped-run.csv").write_text(
        "visitorid\n1\n"
    )
    (output_dir / "notes.txt").write_text("kept")
    return output_dir


def test_forecast_features_exclude_events_at_or_after_cutoff(spark):
    cutoff = MONDAY_MS + 10 * DAY
    past = [
        event(MONDAY_MS, 1),
        event(MONDAY_MS, 2, "transaction"),
        event(cutoff - 1, 3, "transaction"),
    ]
    future = [
        event(cutoff, 1, "transaction"),
        event(None, 2, "transaction"),
        event(cutoff, 4, "transaction"),
    ]
    end_marker = [event(cutoff + 28 * DAY, None)]
    with_future, without_future = (
        to_pandas(
            build_training_set(screen_events(event_frame(spark, events))), "visitorid"
        )
        for events in (past + future + end_marker, past + end_marker)
    )
    assert with_future[["visitorid", "purchased"]].values.tolist() == [
        [1, 1],
        [2, 0],
        [3, 0],
    ]
    np.testing.assert_array_equal(
        np.stack(with_future.components), np.stack(without_future.components)
    )
