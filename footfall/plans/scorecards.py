"""End-to-end classifier evaluation on a single train/test split."""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.models import explain
from footfall.models.base import Learner, Model
from footfall.models.mllib import as_learner
from footfall.models.stacking import Stack
from footfall.models.validation import validate
from footfall.operators import curves, metrics, thresholds
from footfall.operators.passes import ensure_parallelism
from footfall.operators.sampling import class_sizes
from footfall.runtime import checkpoint, run_concurrently
from footfall.settings import DEFAULTS, Settings
from footfall.sources.tables import write_csv, write_reports, write_table


@dataclass(frozen=True)
class Evaluation:
    """A model fitted on the full training set, with its test predictions, cross-validation and learning curve.

    `explanations` holds the scored test rows with their Shapley values, or None if the model is not tree-based.
    """

    model: Model
    predictions: DataFrame
    explanations: DataFrame | None
    folds: DataFrame
    learning_curve: DataFrame
    members: Mapping[str, Evaluation] = field(default_factory=dict)


def evaluate(
    classifier: Learner | Estimator,
    train: DataFrame,
    test: DataFrame,
    settings: Settings = DEFAULTS,
) -> Evaluation:
    """Cross-validate a probabilistic classifier, compute its learning curve, fit it and score the test set.

    Fitting a stacking ensemble also fits its base models, so their evaluations are included in `members`.
    """
    learner = as_learner(classifier)
    members = learner.members if isinstance(learner, Stack) else {}
    if not all(class_counts := class_sizes(test)):
        warnings.warn(
            f"the test set has {class_counts[1]} buyers and {class_counts[0]} non-buyers",
            stacklevel=2,
        )
    model, (validation_tables, *member_tables) = run_concurrently(
        train.sparkSession,
        [
            lambda: learner.fit(train),
            lambda: validate([learner, *members.values()], train, settings),
        ],
    )

    def score_and_explain(fitted: Model) -> tuple[Model, DataFrame, DataFrame | None]:
        predictions = fitted.transform(test).selectExpr(
            "visitorid AS row_id", "purchased AS label", "prob", "pred"
        )
        if not fitted.has_trees:
            return fitted, predictions, None
        explanations = explain.shapley_values(
            fitted.transform(ensure_parallelism(test)), {"fitted": fitted}
        )
        return fitted, predictions, checkpoint(explanations.drop("model"))

    member_evaluations = {
        name: Evaluation(*score_and_explain(model.members[name]), *tables)
        for name, tables in zip(members, member_tables, strict=True)
    }
    return Evaluation(*score_and_explain(model), *validation_tables, member_evaluations)


def publish_scorecards(
    evaluations: Mapping[str, Evaluation],
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write `test_predictions` and reports for the given models, and return one row of metrics per model.

    The best thresholds are reported but never applied: a probability above 0.5 predicts a purchase. For
    tree-based models, the components are also ranked by Shapley importance.
    """

    def union_all(tables: Iterable[DataFrame | None]) -> DataFrame:
        named_tables = (
            (name, table)
            for name, table in zip(evaluations, tables, strict=True)
            if table is not None
        )
        return reduce(
            DataFrame.union,
            (
                table.select(F.lit(name).alias("model"), "*")
                for name, table in named_tables
            ),
        )

    scores = write_table(
        union_all(e.predictions for e in evaluations.values()),
        output_dir,
        "test_predictions",
    )
    folds = union_all(e.folds for e in evaluations.values())
    levels, sweep = run_concurrently(
        scores.sparkSession,
        [
            lambda: checkpoint(curves.score_levels(scores)),
            lambda: checkpoint(
                thresholds.threshold_sweep(
                    scores, settings.sweep_steps, settings.sweep_beta
                )
            ),
        ],
    )
    best_thresholds = thresholds.best_thresholds(sweep)
    reports = {
        "learning_curve": union_all(e.learning_curve for e in evaluations.values()),
        "cross_validation": folds,
        "confusion_matrix": metrics.confusion_matrix(scores),
        "class_report": metrics.class_report(scores),
        "calibration": metrics.calibration(scores, settings.calibration_bins),
        "mcnemar": metrics.mcnemar(scores),
        "threshold_sweep": sweep,
        "best_thresholds": best_thresholds,
        "roc_curve": curves.roc_curve(levels),
        "pr_curve": curves.pr_curve(levels),
    }
    if any(e.model.has_trees for e in evaluations.values()):
        reports["shap_importance"] = explain.shapley_importance(
            union_all(e.explanations for e in evaluations.values())
        )
    write_reports(scores.sparkSession, reports, output_dir)

    cv_metrics = folds.where("fold = 0").selectExpr(
        "model", "mean_auc AS cv_auc", "std_auc AS cv_std"
    )
    threshold_cols = {
        name: f"{name}_threshold" for name in thresholds.f_scores(settings.sweep_beta)
    }
    best_thresholds = best_thresholds.groupBy("model").agg(
        *(
            F.expr(f"max(if(metric = '{name}', threshold, NULL)) AS {column}")
            for name, column in threshold_cols.items()
        )
    )
    test_metrics = metrics.round_columns(
        metrics.model_metrics(levels), *metrics.HEADLINE_METRICS
    )
    return (
        test_metrics.join(cv_metrics, "model")
        .join(best_thresholds, "model")
        .selectExpr(
            "model",
            "tp + fp + fn + tn AS test_rows",
            *("cv_auc", "cv_std", "tp", "fp", "fn", "tn"),
            *metrics.HEADLINE_METRICS,
            *threshold_cols.values(),
        )
    )


def write_model_results(results: DataFrame, output_dir: str) -> None:
    """Write per-model metrics to `model_results` as a single CSV file, rounded to four decimal places."""
    metric_cols = (
        F.bround(name, metrics.REPORTED_DECIMALS)
        .cast(f"decimal(5, {metrics.REPORTED_DECIMALS})")
        .alias(name)
        for name, dtype in results.dtypes
        if dtype == "double"
    )
    single_partition_df = (
        results.select("model", *metric_cols)
        .repartition(1)
        .sortWithinPartitions("model")
    )
    write_csv(single_partition_df, output_dir, "model_results")
