"""Evaluate classifiers across all decision thresholds: ROC, precision-recall and gains curves.

The exact curves and AUCs are computed from `score_levels`, so they share a single sort of the scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.numeric import (
    double_literal,
    ratio_or_zero,
    with_bisect_position,
)
from footfall.operators.joins import Lookup
from footfall.operators.running import running_totals

SHORT_CURVE_POINTS = 200

# Number of score quantiles per class that `coarse_levels` uses as bin edges.
_QUANTILES = 500

# Z-score for a two-sided 95% confidence interval.
NORMAL_95 = 1.959964

# A model's first level also yields point 0, where nothing is predicted positive.
_POINTS_EXPR = (
    "explode(if(levels_so_far = 1, array(0L, 1L), array(levels_so_far))) AS point"
)


def score_levels(scores_df: DataFrame, by: str = "model") -> DataFrame:
    """Count positives and negatives per group and distinct `prob`, with running totals by descending score."""
    levels_df = scores_df.groupBy(by, "prob").agg(
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
        F.expr("1 AS levels"),
    )
    return running_totals(
        levels_df, [by], F.desc("prob"), ["positives", "negatives", "levels"]
    )


def coarse_levels(scores_df: DataFrame, sketched: DataFrame | None = None) -> DataFrame:
    """Like `score_levels`, but bin the scores to avoid a large sort. Each bin's `prob` is its minimum score.

    Bin edges come from per-class quantile sketches, optionally of `sketched`, a cheaper DataFrame with similar scores.
    A score equal to an edge gets its own bin, so large groups of ties keep both endpoints. The counts are exact.
    """
    quantiles = F.lit([i / _QUANTILES for i in range(_QUANTILES + 1)])
    by_class = (
        (sketched or scores_df).where("label IS NOT NULL").groupBy("model", "label")
    )
    bin_edges = by_class.agg(
        F.percentile_approx("prob", quantiles).alias("cuts")
    ).groupBy("model")
    bin_edges = Lookup.of(
        bin_edges.agg(
            F.expr("sort_array(array_distinct(flatten(collect_list(cuts)))) AS cuts")
        )
    )
    levels_df = (
        with_bisect_position(
            bin_edges.join(scores_df, ["model"], "left"),
            "cuts",
            "prob",
            2 * (_QUANTILES + 1),
        )
        .groupBy(
            "model", "position", F.expr("get(cuts, position - 1) <=> prob AS on_cut")
        )
        .agg(
            F.expr("min(prob) AS prob"),
            F.expr("count_if(label = 1) AS positives"),
            F.expr("count_if(label = 0) AS negatives"),
            F.expr("1 AS levels"),
        )
    )
    window_exprs = (
        f"sum({name}) OVER (PARTITION BY model {order_by}) AS {name}_{suffix}"
        for name in ("positives", "negatives", "levels")
        for suffix, order_by in (("so_far", "ORDER BY prob DESC"), ("total", ""))
    )
    return levels_df.selectExpr("* EXCEPT (position, on_cut)", *window_exprs)


def area_under_roc() -> Column:
    """Aggregate levels into the AUC: the fraction of (positive, negative) pairs ranked correctly; ties count half."""
    concordant_pairs = "sum(negatives * (positives_so_far - positives / 2))"
    return F.expr(
        f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives))"
    )


def roc_auc(levels_df: DataFrame, by: str = "model") -> DataFrame:
    """Compute each group's class counts and exact ROC AUC. The AUC is null if only one class is present."""
    return levels_df.groupBy(by).agg(
        F.expr("sum(positives) AS positives"),
        F.expr("sum(negatives) AS negatives"),
        area_under_roc().alias("auc"),
    )


def auc_interval(levels_df: DataFrame) -> DataFrame:
    """Compute each model's AUC with its standard error and 95% confidence interval (DeLong et al. 1988).

    A sample's placement value is the fraction of the other class that it is ranked correctly against. The AUC
    is the mean placement value of either class, and its variance is derived from their variances. The AUC is
    null if a class is missing; the other metrics are null unless each class has at least two samples.
    """
    placements_df = levels_df.selectExpr(
        "*",
        "1 - try_divide(negatives_so_far - negatives / 2, negatives_total) AS positives_placed",
        "try_divide(positives_so_far - positives / 2, positives_total) AS negatives_placed",
    )

    def moment_expr(count_col: str, power: int) -> str:
        return f"try_divide(sum({count_col} * pow({count_col}_placed, {power})), sum({count_col}))"

    variance = " + ".join(
        f"greatest({moment_expr(col, 2)} - pow({moment_expr(col, 1)}, 2), 0D) / if(sum({col}) > 1, sum({col}) - 1, NULL)"
        for col in ("positives", "negatives")
    )
    auc_df = placements_df.groupBy("model").agg(
        F.expr(f"{moment_expr('negatives', 1)} AS auc"),
        F.expr(f"sqrt({variance}) AS std_error"),
    )
    margin = f"{double_literal(NORMAL_95)} * std_error"
    bounds = {
        "low": f"greatest(auc - {margin}, 0D)",
        "high": f"least(auc + {margin}, 1D)",
    }
    return auc_df.selectExpr(
        "*",
        *(
            f"if(std_error IS NULL, NULL, {expr}) AS {name}"
            for name, expr in bounds.items()
        ),
    )


def gains_by_decile(levels_df: DataFrame) -> DataFrame:
    """Compute each model's cumulative gain (fraction of buyers captured) and lift by descending score decile.

    Ties that span a decile boundary are prorated, as if broken at random. Both metrics are
    null for a model without buyers.
    """
    target_count = "decile * (positives_total + negatives_total) / 10"
    excess_ratio = f"(positives_so_far + negatives_so_far - {target_count}) / (positives + negatives)"
    decile_template = "10 * ({}) div (positives_total + negatives_total)"
    return (
        levels_df.selectExpr(
            "*",
            f"{decile_template.format('positives_so_far + negatives_so_far - positives - negatives')} AS passed",
            f"{decile_template.format('positives_so_far + negatives_so_far')} AS reached",
        )
        .where("reached > passed")
        .selectExpr("*", "explode(sequence(int(passed) + 1, int(reached))) AS decile")
        .selectExpr(
            "model",
            "decile",
            f"try_divide(positives_so_far - positives * {excess_ratio}, positives_total) AS gain",
        )
        .selectExpr("*", "gain * 10 / decile AS lift")
    )


def roc_curve(levels_df: DataFrame) -> DataFrame:
    """Compute false and true positive rates at every distinct score, starting at the origin. No points are dropped."""
    return levels_df.selectExpr("*", _POINTS_EXPR).selectExpr(
        "model",
        "point",
        "if(point = 0, NULL, prob) AS threshold",
        "try_divide(if(point = 0, 0, negatives_so_far), negatives_total) AS fpr",
        "try_divide(if(point = 0, 0, positives_so_far), positives_total) AS tpr",
    )


def pr_curve(levels_df: DataFrame) -> DataFrame:
    """Compute precision and recall at every distinct score, with the model's uninterpolated average precision."""
    precision_df = levels_df.selectExpr(
        "*", "positives_so_far / (positives_so_far + negatives_so_far) AS hit_rate"
    )
    avg_precision_df = precision_df.groupBy("model").agg(
        ratio_or_zero("sum(hit_rate * positives)", "sum(positives)").alias(
            "average_precision"
        )
    )
    points_df = precision_df.selectExpr("*", _POINTS_EXPR).selectExpr(
        "model",
        "point",
        "if(point = 0, NULL, prob) AS threshold",
        "if(point = 0, 1D, hit_rate) AS precision",
        "if(point = 0, 0D, coalesce(try_divide(positives_so_far, positives_total), 1D)) AS recall",
    )
    return Lookup.of(avg_precision_df).join(points_df, ["model"])


def downsample_roc_curve(
    levels_df: DataFrame, num_segments: int = SHORT_CURVE_POINTS
) -> DataFrame:
    """Downsample each ROC curve to `num_segments` + 1 points and compute their trapezoidal AUC.

    Points are spaced evenly along the curve (by fpr + tpr) rather than by score, so steep and flat
    regions get the same resolution, and a long straight segment keeps both endpoints.
    """
    roc_df = roc_curve(
        levels_df.where("positives_total > 0 AND negatives_total > 0")
    ).where("point > 0")
    positions_df = roc_df.selectExpr(
        "model",
        f"struct((fpr + tpr) * {num_segments} / 2 AS mark, threshold, fpr, tpr) AS at",
    )
    endpoints_df = positions_df.groupBy("model", F.floor("at.mark")).agg(
        F.expr("array(min(at), max(at)) AS ends")
    )
    nearest_expr = "array_min(transform(ends, at -> struct(abs(at.mark - point) AS miss, at AS at))).at AS at"
    curve_df = (
        endpoints_df.groupBy("model")
        .agg(F.expr("flatten(collect_list(ends)) AS ends"))
        .selectExpr("*", f"explode(sequence(0, {num_segments})) AS point")
        .selectExpr("model", "point", nearest_expr)
        .selectExpr(
            "model",
            "point",
            "if(point = 0, NULL, at.threshold) AS threshold",
            "if(point = 0, 0D, at.fpr) AS fpr",
            "if(point = 0, 0D, at.tpr) AS tpr",
        )
    )
    model_window = Window.partitionBy("model")
    lag_window = model_window.orderBy("point")
    trapezoid_area = (
        (F.col("fpr") - F.lag("fpr").over(lag_window))
        * (F.col("tpr") + F.lag("tpr").over(lag_window))
        / 2
    )
    return curve_df.withColumn("auc", trapezoid_area).withColumn(
        "auc", F.sum("auc").over(model_window)
    )
