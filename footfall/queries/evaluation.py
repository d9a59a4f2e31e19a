"""Model evaluation queries over the prediction log `model_scores`.

Rows are deduplicated, and rows with a null label or probability are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import curves, metrics, recalibration, thresholds
from footfall.plans.scorecards import write_model_results
from footfall.runtime import checkpoint, new_shared_path
from footfall.sources.tables import read_table, write_table


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's headline metrics and write them to `model_results`."""
    all_metrics = metrics.model_metrics(_score_levels(spark, data_dir))
    results = checkpoint(all_metrics.select("model", *metrics.HEADLINE_METRICS))
    write_model_results(results, new_shared_path(spark, "model_metrics"))
    return results


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return curves.roc_auc(_score_levels(spark, data_dir))


def auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUC with a 95% confidence interval, to help judge differences between models."""
    return curves.auc_interval(_score_levels(spark, data_dir))


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative gains: the share of buyers reached by targeting its top score deciles."""
    return curves.gains_by_decile(_score_levels(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve."""
    return curves.roc_curve(_score_levels(spark, data_dir))


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a close 201-point approximation of each model's ROC curve, suitable for plotting."""
    raw_scores = read_table(spark, data_dir, "model_scores")
    return curves.downsample_roc_curve(
        curves.coarse_levels(metrics.clean_scores(raw_scores), sketched=raw_scores)
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full precision-recall curve and average precision."""
    return curves.pr_curve(_score_levels(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's F1 and recall-weighted F2 scores at 200 decision thresholds."""
    return thresholds.threshold_sweep(_scores(spark, data_dir))


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's best decision threshold for F1 and for F2."""
    return thresholds.best_thresholds(threshold_sweep(spark, data_dir))


def validate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model's best F0.5, F1 and F2 thresholds on held-out folds."""
    return thresholds.validate_thresholds(_scores(spark, data_dir))


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a probability calibration for each model, and apply it to both labelled and unlabelled rows."""
    raw_scores = read_table(spark, data_dir, "model_scores")
    calibration_map = recalibration.fit_calibration(metrics.clean_scores(raw_scores))
    saved_map = write_table(
        calibration_map,
        new_shared_path(spark, "recalibrate_scores"),
        "score_corrections",
    )
    return recalibration.apply_calibration(
        raw_scores.select("model", "row_id", "label", "prob").distinct(), saved_map
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by actual and predicted class."""
    return metrics.confusion_matrix(_scores(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall and F1, their averages, and overall accuracy."""
    return metrics.class_report(_scores(spark, data_dir))


def calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed purchase rates, in ten bins per model."""
    return metrics.calibration(_scores(spark, data_dir))


def mcnemar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run McNemar's test on every pair of models to check whether their error rates differ on the same rows."""
    return metrics.mcnemar(_scores(spark, data_dir))


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.clean_scores(read_table(spark, data_dir, "model_scores"))


def _score_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.score_levels(_scores(spark, data_dir))
