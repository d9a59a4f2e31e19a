"""Classification metrics at the fixed decision threshold.

The functions start from a scores table (`model`, `row_id`, `label`, `prob`) with one row per model and
sample, and evaluate all models in one pass. `clean_scores` builds this table from a raw prediction log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.numeric import (
    chi_square_tail,
    double_literal,
    predicted_label,
    ratio_or_zero,
)
from footfall.operators.curves import area_under_roc
from footfall.settings import DEFAULTS

NEGATIVE, POSITIVE = "No Purchase", "Purchase"
HEADLINE_METRICS = ("auc_roc", "f1", "precision", "recall", "mcc", "kappa", "brier")
REPORTED_DECIMALS = 4


def clean_scores(scores_df: DataFrame) -> DataFrame:
    """Drop predictions with a null label or probability and deduplicate the rest."""
    valid_df = scores_df.where("label IS NOT NULL AND prob IS NOT NULL")
    return valid_df.select("model", "row_id", "label", "prob").distinct()


def outcome_totals() -> list[Column]:
    """Return aggregate expressions for the confusion counts and Brier score. Rows with null inputs are ignored."""
    outcome = 2 * F.col("label") + predicted_label()
    counts = [
        F.count_if(outcome == code).alias(name)
        for name, code in dict(tp=3, fp=1, fn=2, tn=0).items()
    ]
    return [*counts, F.expr("avg((prob - label) * (prob - label)) AS brier")]


def model_metrics(levels_df: DataFrame) -> DataFrame:
    """Compute per-model confusion counts, AUC, Brier, F1, precision, recall, MCC and kappa from `score_levels`."""
    # Multiply counts as doubles to avoid long overflow.
    determinant = "double(tp) * tn - double(fp) * fn"
    squared_errors = (
        "sum(positives * (1 - prob) * (1 - prob) + negatives * prob * prob)"
    )
    by_model = levels_df.withColumn("pred", predicted_label()).groupBy("model")
    counts_df = by_model.agg(
        F.expr("sum(positives * pred) AS tp"),
        F.expr("sum(negatives * pred) AS fp"),
        F.expr("sum(positives * (1 - pred)) AS fn"),
        F.expr("sum(negatives * (1 - pred)) AS tn"),
        F.expr(f"{squared_errors} / sum(positives + negatives) AS brier"),
        area_under_roc().alias("auc_roc"),
    )
    return counts_df.withColumns(
        {
            "f1": ratio_or_zero("2 * tp", "2 * tp + fp + fn"),
            "precision": ratio_or_zero("tp", "tp + fp"),
            "recall": ratio_or_zero("tp", "tp + fn"),
            "mcc": ratio_or_zero(
                determinant, "sqrt(double(tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))"
            ),
            "kappa": F.expr(
                f"try_divide(2 * ({determinant}), double(tp + fp) * (fp + tn) + double(tp + fn) * (fn + tn))"
            ),
        }
    )


def round_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Round the given columns to `REPORTED_DECIMALS` places using half-even rounding."""
    return df.withColumns({name: F.bround(name, REPORTED_DECIMALS) for name in columns})


def confusion_matrix(scores_df: DataFrame) -> DataFrame:
    """Return each model's confusion matrix as four (actual, predicted) rows, including zero counts."""
    cells_expr = f"""stack(4,
        '{NEGATIVE}', '{NEGATIVE}', tn, '{NEGATIVE}', '{POSITIVE}', fp,
        '{POSITIVE}', '{NEGATIVE}', fn, '{POSITIVE}', '{POSITIVE}', tp) AS (actual, predicted, cases)"""
    return (
        scores_df.groupBy("model")
        .agg(*outcome_totals())
        .selectExpr("model", cells_expr)
    )


def class_report(scores_df: DataFrame) -> DataFrame:
    """Compute per-class precision, recall and F1, their macro and weighted averages, and accuracy."""
    # Each entry is a weighted average of the per-class metrics; `share` is the weight of the positive class.
    entries_expr = f"""stack(4,
        '{NEGATIVE}', 0D, tn + fp,
        '{POSITIVE}', 1D, tp + fn,
        'macro avg', 0.5D, cases,
        'weighted avg', (tp + fn) / cases, cases) AS (entry, share, support)"""
    denominators = {
        "precision": ("tn + fn", "tp + fp"),
        "recall": ("tn + fp", "tp + fn"),
        "f1": ("tn + (fp + fn) / 2", "tp + (fp + fn) / 2"),
    }
    pos_weight = F.col("share")
    weighted_metrics = (
        (
            (1 - pos_weight) * ratio_or_zero("tn", neg_denom)
            + pos_weight * ratio_or_zero("tp", pos_denom)
        ).alias(name)
        for name, (neg_denom, pos_denom) in denominators.items()
    )
    counts_df = scores_df.groupBy("model").agg(
        *outcome_totals(), F.expr("count(*) AS cases")
    )
    accuracy = F.expr("(tp + tn) / cases AS accuracy")
    return counts_df.selectExpr("*", entries_expr).select(
        "model", "entry", *weighted_metrics, "support", accuracy
    )


def calibration(
    scores_df: DataFrame, n_bins: int = DEFAULTS.calibration_bins
) -> DataFrame:
    """Compute the mean predicted probability and observed purchase rate in equal-width, right-closed bins."""
    bin_expr = " + ".join(
        ["0", *(f"int(prob > {double_literal(i / n_bins)})" for i in range(1, n_bins))]
    )
    return scores_df.groupBy("model", F.expr(f"{bin_expr} AS bin")).agg(
        F.expr("count(*) AS cases"),
        F.expr("avg(prob) AS mean_prob"),
        F.expr("avg(label) AS positive_share"),
    )


def mcnemar(scores_df: DataFrame) -> DataFrame:
    """Run McNemar's test with continuity correction for every pair of models on their shared samples.

    Samples are first grouped by their pattern of correct and incorrect predictions, so model pairs are
    generated once per pattern rather than once per sample.
    """
    outcome = F.struct("model", (predicted_label() == F.col("label")).alias("correct"))
    outcomes_df = scores_df.groupBy("row_id").agg(
        F.sort_array(F.collect_list(outcome)).alias("verdicts")
    )
    pairs_df = (
        outcomes_df.groupBy("verdicts")
        .count()
        .selectExpr("*", "posexplode(verdicts) AS (place, a)")
        .selectExpr(
            "count", "a", "explode(slice(verdicts, place + 2, size(verdicts))) AS b"
        )
    )
    contingency_df = pairs_df.groupBy(
        F.expr("a.model AS model_a"), F.expr("b.model AS model_b")
    ).agg(
        F.expr("sum(if(a.correct AND b.correct, count, 0)) AS both_right"),
        F.expr("sum(if(a.correct AND NOT b.correct, count, 0)) AS only_a"),
        F.expr("sum(if(b.correct AND NOT a.correct, count, 0)) AS only_b"),
        F.expr("sum(if(a.correct OR b.correct, 0, count)) AS both_wrong"),
    )
    stars_expr = "CASE WHEN p < 0.001 THEN '***' WHEN p < 0.01 THEN '**' WHEN p < 0.05 THEN '*' ELSE 'n.s.' END"
    return (
        contingency_df.selectExpr(
            "*", "try_divide(pow(abs(only_a - only_b) - 1, 2), only_a + only_b) AS chi2"
        )
        .withColumn("p", F.coalesce(chi_square_tail(F.col("chi2")), F.lit(1.0)))
        .selectExpr(
            "*",
            f"bround(p, {REPORTED_DECIMALS}) AS p_value",
            f"{stars_expr} AS significance",
        )
        .drop("p")
    )
