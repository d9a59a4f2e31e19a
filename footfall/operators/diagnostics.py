"""Feature diagnostics to run before modelling. Null and NaN are both treated as missing."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.numeric import double_literal, nan_to_null
from footfall.operators.curves import roc_auc, score_levels
from footfall.operators.moments import complete_moments, pair_moments
from footfall.operators.running import running_totals
from footfall.runtime import create_local_dataframe
from footfall.settings import DEFAULTS

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Keeps the variance inflation factor of a perfectly collinear feature finite.
VIF_FLOOR = 1e-10

# Variance ratios below this tolerance are treated as floating-point error.
_NEGLIGIBLE = 1e-13


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    if not columns:
        raise ValueError("the list of features is empty")
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise ValueError(f"the table has no column {', '.join(missing_cols)}")


def feature_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per feature with its 1-based `position`, so features without values are still reported."""
    require_columns(df, columns)
    return create_local_dataframe(
        df.sparkSession, enumerate(columns, 1), "position int, feature string"
    )


def unpivot_features(df: DataFrame, columns: Sequence[str], *id_cols: str) -> DataFrame:
    """Unpivot features to long format (`id_cols`, `feature`, `value`), dropping missing values."""
    require_columns(df, columns)
    wide_df = df.selectExpr(
        *id_cols, *(f"{nan_to_null(name)} AS `{name}`" for name in columns)
    )
    return wide_df.unpivot(list(id_cols), None, "feature", "value").where(
        "value IS NOT NULL"
    )


def describe_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each feature's count, mean, sample standard deviation, min, max and exact interpolated quartiles.

    Spark's exact `percentile` holds all of a feature's values in one task. To avoid that, this counts each
    distinct value and uses cumulative counts over range partitions to find the values at the target ranks.
    """
    long_df = unpivot_features(df, columns)
    stats_df = long_df.groupBy("feature").agg(
        F.expr("count(*) AS n"),
        F.expr("avg(value) AS mean"),
        F.expr("stddev_samp(value) AS std"),
        F.expr("min(value) AS minimum"),
        F.expr("max(value) AS maximum"),
    )

    def build_quantile_expr(quantile: float) -> str:
        rank = f"{double_literal(quantile)} * (count_total - 1)"
        lower = f"min(if(count_so_far > floor({rank}), value, NULL))"
        upper = f"min(if(count_so_far > ceil({rank}), value, NULL))"
        return f"{lower} + ({upper} - {lower}) * max({rank} % 1)"

    ranked_df = running_totals(
        long_df.groupBy("feature", "value").count(),
        ["feature"],
        F.col("value"),
        ["count"],
    )
    quartiles_df = ranked_df.groupBy("feature").agg(
        *(
            F.expr(f"{build_quantile_expr(quantile)} AS {name}")
            for name, quantile in QUARTILES.items()
        )
    )
    summary_df = feature_names(df, columns).join(
        stats_df.join(quartiles_df, "feature"), "feature", "left"
    )
    return summary_df.selectExpr(
        "feature", "zeroifnull(n) AS n", "mean", "std", "minimum", *QUARTILES, "maximum"
    )


def approx_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each feature's approximate quartiles and exact count, min and max. Only sketches are shuffled."""
    stats_df = (
        unpivot_features(df, columns)
        .groupBy("feature")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(value) AS minimum"),
            F.percentile_approx(
                "value", list(QUARTILES.values()), QUANTILE_ACCURACY
            ).alias("quartiles"),
            F.expr("max(value) AS maximum"),
        )
    )
    quartile_exprs = (f"quartiles[{i}] AS {name}" for i, name in enumerate(QUARTILES))
    summary_df = feature_names(df, columns).join(stats_df, "feature", "left")
    return summary_df.selectExpr(
        "feature", "zeroifnull(n) AS n", "minimum", *quartile_exprs, "maximum"
    )


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's `r` for the upper triangle, diagonal included, over the `n` pairwise-complete rows."""
    require_columns(df, columns)
    names = F.lit(list(columns))
    return pair_moments(df, columns).select(
        *(
            F.get(names, F.col(side).cast("int")).alias(f"feature_{side}")
            for side in "ab"
        ),
        "n",
        "r",
    )


def correlation_matrix(pairs_df: DataFrame) -> DataFrame:
    """Expand `correlation_pairs` output into the full symmetric matrix in long format."""
    permutations_expr = (
        "array(array(feature_a, feature_b), array(feature_b, feature_a))"
    )
    symmetric_df = pairs_df.selectExpr(
        f"explode(array_distinct({permutations_expr})) AS pair", "n", "r"
    )
    return symmetric_df.selectExpr(
        "pair[0] AS feature_a", "pair[1] AS feature_b", "n", "r"
    )


def high_correlations(
    pairs_df: DataFrame, threshold: float = DEFAULTS.high_correlation
) -> DataFrame:
    """Filter `correlation_pairs` output to off-diagonal pairs whose absolute `r` exceeds `threshold`."""
    return pairs_df.where(
        f"feature_a != feature_b AND abs(r) > {double_literal(threshold)}"
    ).drop("n")


def variance_inflation(
    df: DataFrame, columns: Sequence[str], threshold: float = DEFAULTS.high_vif
) -> DataFrame:
    """Compute each feature's variance inflation factor (VIF) by regressing it on the others over complete rows.

    All regressions are solved from the correlation matrix, so the data is scanned once.
    """
    require_columns(df, columns)
    moments = complete_moments(df, columns)
    raw_r2 = np.ones(len(columns))
    for feature_idx in moments.varying:
        predictors = moments.varying[moments.varying != feature_idx]
        target_corr = moments.correlations[predictors, feature_idx]
        coefs = np.linalg.lstsq(
            moments.correlations[np.ix_(predictors, predictors)],
            target_corr,
            rcond=_NEGLIGIBLE,
        )[0]
        raw_r2[feature_idx] = target_corr @ coefs
    r2 = np.where(raw_r2 > 1 - _NEGLIGIBLE, 1.0, np.maximum(raw_r2, 0.0))
    rows = zip(columns, r2, strict=True) if moments.rows >= 2 else []
    return (
        create_local_dataframe(df.sparkSession, rows, "feature string, r2 double")
        .withColumn("vif", 1 / (1 - F.col("r2") + VIF_FLOOR))
        .withColumn("high_vif", F.col("vif") > threshold)
    )


def label_leak_audit(
    df: DataFrame,
    columns: Sequence[str],
    excluded: Sequence[str] = DEFAULTS.excluded_features,
) -> DataFrame:
    """Compute each feature's univariate AUC. Perfect class separation indicates label leakage."""
    long_df = unpivot_features(df, columns, "purchased")
    levels_df = score_levels(
        long_df.selectExpr("feature", "value AS prob", "purchased AS label"),
        by="feature",
    )
    auc_df = feature_names(df, columns).join(
        roc_auc(levels_df, by="feature"), "feature", "left"
    )
    return auc_df.select(
        "feature",
        F.expr("zeroifnull(positives + negatives) AS n"),
        "auc",
        F.expr("coalesce(auc IN (0D, 1D), false) AS separates"),
        F.col("feature").isin(list(excluded)).alias("excluded"),
    )


def feature_drift(
    train_df: DataFrame, scoring_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure each feature's distribution drift between the training and scoring data.

    `distance` is the exact Kolmogorov-Smirnov statistic: 0 for equal distributions, 1 for disjoint ones.
    """
    long_df = unpivot_features(train_df, columns).withColumn("label", F.lit(0))
    long_df = long_df.union(
        unpivot_features(scoring_df, columns).withColumn("label", F.lit(1))
    )
    # The tables may come from different programs. Cast to float so rounding differences don't count as drift.
    levels_df = score_levels(
        long_df.withColumn("prob", F.expr("double(float(value))")), by="feature"
    )
    cdf_diff = "abs(try_divide(positives_so_far, positives_total) - try_divide(negatives_so_far, negatives_total))"
    return levels_df.groupBy("feature").agg(
        F.expr("sum(negatives) AS fitted_rows"),
        F.expr("sum(positives) AS applied_rows"),
        F.expr(f"max({cdf_diff}) AS distance"),
    )
