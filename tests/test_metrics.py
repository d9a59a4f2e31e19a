"""Tests for model evaluation metrics: hand-computed examples and numerical checks not covered by SQL parity."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from footfall.functions.numeric import chi_square_tail
from footfall.operators import curves, metrics, recalibration
from footfall.operators.running import running_totals
from footfall.queries import evaluation, evaluation_sql
from tests.support import to_pandas, pairwise_auc, run_sql

LABELS = [0, 0, 0, 0, 0, 1, 1, 1]
PROBABILITIES = {
    "A": [0.0, 0.15, 0.35, 0.5, 0.75, 0.35, 0.85, 1.0],
    "B": [0.65, 0.65, 0.65, 0.25, 0.25, 0.25, 0.25, 0.95],
}


@pytest.fixture(scope="module")
def scores(spark):
    rows = [
        (model, i, LABELS[i], p)
        for model in PROBABILITIES
        for i, p in enumerate(PROBABILITIES[model])
    ]
    return spark.createDataFrame(
        rows, "model string, row_id bigint, label int, prob double"
    )


def test_headline_metrics_match_hand_computed_values(scores):
    result = to_pandas(metrics.model_metrics(curves.score_levels(scores)), "model")
    expected = [
        [0.833333, 0.666667, 0.666667, 0.666667, 0.466667, 0.466667, 0.1753125],
        [0.466667, 0.285714, 0.25, 0.333333, -0.258199, -0.25, 0.315],
    ]
    np.testing.assert_allclose(
        result[list(metrics.HEADLINE_METRICS)], expected, atol=1e-6
    )


def test_confusion_matrix_and_class_report_match_hand_computed_values(scores):
    model_b_df = scores.where("model = 'B'")
    assert to_pandas(
        metrics.confusion_matrix(model_b_df), "actual", "predicted"
    ).cases.to_list() == [2, 3, 2, 1]
    report = to_pandas(metrics.class_report(model_b_df), "entry")[
        ["precision", "recall", "f1", "support", "accuracy"]
    ]
    expected = [
        [1 / 2, 2 / 5, 4 / 9, 5],
        [1 / 4, 1 / 3, 2 / 7, 3],
        [3 / 8, 11 / 30, 23 / 63, 8],
        [13 / 32, 3 / 8, 97 / 252, 8],
    ]
    np.testing.assert_allclose(report, [[*row, 3 / 8] for row in expected])


def test_calibration_and_pr_curve_match_hand_computed_values(scores):
    model_b_df = scores.where("model = 'B'")
    bins = to_pandas(metrics.calibration(model_b_df), "bin").drop(columns="model")
    np.testing.assert_allclose(
        bins, [[2, 4, 0.25, 0.5], [6, 3, 0.65, 0], [9, 1, 0.95, 1]]
    )
    curve = to_pandas(curves.pr_curve(curves.score_levels(model_b_df)), "point")
    np.testing.assert_allclose(
        curve[["precision", "recall"]], [[1, 0], [1, 1 / 3], [1 / 4, 1 / 3], [3 / 8, 1]]
    )
    np.testing.assert_allclose(curve.average_precision, 1 / 3 + 2 / 3 * 3 / 8)


def test_auc_intervals_and_gains_include_models_with_too_few_samples(spark, scores):
    edge_rows = [
        ("no buyer", 0, 0, 0.1),
        ("one buyer", 0, 0, 0.1),
        ("one buyer", 1, 0, 0.7),
        ("one buyer", 2, 1, 0.5),
    ]
    levels = curves.score_levels(
        scores.where("model = 'A'").union(
            spark.createDataFrame(edge_rows, scores.schema)
        )
    )
    probs = np.array(PROBABILITIES["A"])
    labels = np.array(LABELS)
    concordance = (np.sign(probs[labels == 1, None] - probs[labels == 0]) + 1) / 2
    std_error = math.sqrt(
        concordance.mean(axis=1).var(ddof=1) / 3
        + concordance.mean(axis=0).var(ddof=1) / 5
    )
    expected = [
        [5 / 6, std_error, 5 / 6 - curves.NORMAL_95 * std_error, 1],
        [np.nan] * 4,
        [0.5, *[np.nan] * 3],
    ]
    np.testing.assert_allclose(
        to_pandas(curves.auc_interval(levels), "model").drop(columns="model"), expected
    )

    gains = (
        to_pandas(curves.gains_by_decile(levels), "model", "decile")
        .gain.to_numpy()
        .reshape(3, 10)
    )
    np.testing.assert_allclose(3 * gains[0], [0.8, 1.6, 2, 2, 2, 2.4, 2.8, 3, 3, 3])
    assert np.isnan(gains[1]).all() and gains[2, -1] == 1


def test_mcnemar_matches_hand_computed_values(scores):
    assert tuple(metrics.mcnemar(scores).first()) == (
        "A",
        "B",
        2,
        4,
        1,
        1,
        0.8,
        0.3711,
        "n.s.",
    )


def test_chi_square_tail_matches_erfc(spark):
    statistics = pd.DataFrame({"x": [0, *np.geomspace(1e-9, 1e9, 200), 69.999]})
    tails = to_pandas(
        spark.createDataFrame(statistics).withColumn(
            "tail", chi_square_tail(F.col("x"))
        )
    )
    np.testing.assert_allclose(
        tails["tail"],
        [math.erfc(math.sqrt(x / 2)) for x in tails.x],
        rtol=0,
        atol=1e-14,
    )


def test_running_totals_accumulate_across_partitions(spark, many_partitions):
    df = spark.range(3000).selectExpr(
        "id", "int(id % 10 = 0) AS part", "id % 7 AS amount"
    )
    result = to_pandas(running_totals(df, ["part"], F.desc("id"), ["amount"]), "id")[
        ::-1
    ]
    assert result[result.part == 0]["_slice"].nunique() > 4
    assert result.amount_so_far.equals(result.groupby("part").amount.cumsum())
    assert result.amount_total.equals(result.groupby("part").amount.transform("sum"))


@pytest.mark.parametrize("folder", ["tiny_dir", "small_dir", "odd_dir"])
def test_approx_roc_curve_is_subset_of_exact_curve_and_preserves_auc(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    exact_roc = run_sql(evaluation_sql.ROC_CURVE, data_dir).to_pandas()
    exact_aucs = (
        run_sql(evaluation_sql.ROC_AUC, data_dir)
        .to_pandas()
        .set_index("model")
        .auc.dropna()
    )
    approx_roc = to_pandas(
        evaluation.approx_roc_curve(spark, data_dir), "model", "point"
    )
    assert set(approx_roc.model) == set(exact_aucs.index)
    assert len(
        approx_roc.merge(exact_roc, on=["model", "threshold", "fpr", "tpr"])
    ) == len(approx_roc)
    for model, curve in approx_roc.groupby("model"):
        assert (
            curve.point.to_list() == list(range(201))
            and curve.threshold[1:].is_monotonic_decreasing
        )
        assert (
            curve.threshold.iloc[-1]
            == exact_roc[exact_roc.model == model].threshold.min()
        )
        np.testing.assert_allclose(curve.auc, np.trapezoid(curve.tpr, curve.fpr))
        assert curve.auc.iloc[0] == pytest.approx(exact_aucs[model], abs=0.002)


def test_coarse_levels_are_bounded_and_preserve_auc_for_skewed_scores(spark):
    rng = np.random.default_rng(0)
    labels = np.int32(rng.random(60_000) < 0.01)
    probs = np.where(
        rng.random(len(labels)) < 0.3,
        1e-4,
        rng.random(len(labels)) ** np.where(labels, 3, 30),
    )
    levels = curves.coarse_levels(
        spark.createDataFrame(
            pd.DataFrame({"model": "m", "label": labels, "prob": probs})
        )
    )
    assert levels.count() <= 2_004
    assert curves.downsample_roc_curve(levels).first().auc == pytest.approx(
        pairwise_auc(labels, probs), abs=0.0005
    )


def reference_isotonic_fit(samples):
    """Return the distinct scores and their isotonic fit, using the max-min formula over all score intervals."""
    levels = samples.groupby("prob").label.agg(["sum", "size"])
    cum_positives, cum_counts = (
        np.append(0, levels[name].cumsum()) for name in ("sum", "size")
    )
    fitted = np.zeros(len(levels))
    for start in range(len(levels)):
        rates = (cum_positives[start + 1 :] - cum_positives[start]) / (
            cum_counts[start + 1 :] - cum_counts[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(rates[::-1])[::-1]
        )
    return levels.index, fitted


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_calibrated_scores_match_reference_isotonic_fit(
    spark, request, monkeypatch, many_partitions, folder
):
    monkeypatch.setattr(recalibration, "SLICES_PER_MERGE", 3)
    data_dir = request.getfixturevalue(folder)
    result = to_pandas(
        evaluation.recalibrate_scores(spark, data_dir), "model", "row_id"
    )
    input_scores = run_sql(
        "SELECT DISTINCT * FROM model_scores ORDER BY model, row_id", data_dir
    ).to_pandas()
    assert result.drop(columns="calibrated").equals(input_scores)
    for _, samples in result.groupby("model"):
        non_null = samples.dropna(subset=["label", "prob"])
        expected = (
            np.interp(samples.prob, *reference_isotonic_fit(non_null))
            if len(non_null)
            else np.nan
        )
        np.testing.assert_allclose(
            samples.calibrated,
            np.where(samples.prob.isna(), np.nan, expected),
            atol=1e-12,
        )


def test_fitted_calibration_applies_to_new_scores(spark, scores):
    unseen = [
        ("B", 0.1),
        ("B", 0.5),
        ("B", 0.8),
        ("B", 1.0),
        ("B", None),
        ("unknown", 0.5),
    ]
    unseen = spark.createDataFrame(unseen, "model string, prob double")
    result = to_pandas(
        recalibration.apply_calibration(unseen, recalibration.fit_calibration(scores)),
        "model",
        "prob",
    )
    np.testing.assert_allclose(
        result.calibrated, [2 / 7, 2 / 7, 9 / 14, 1, np.nan, np.nan]
    )
