"""Feature diagnostics and dimensionality reduction for `visitor_profiles`. Null and NaN count as missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import diagnostics, reduction
from footfall.operators.cleaning import screen_events
from footfall.operators.features import model_columns, user_features
from footfall.plans import feature_checks
from footfall.runtime import new_shared_path
from footfall.sources.tables import read_table


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, dispersion, high correlations and multicollinearity for each model feature."""
    return feature_checks.validate_features(
        *_load_profiles(spark, data_dir), new_shared_path(spark, "validate_features")
    )


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each model feature."""
    return diagnostics.describe_features(*_load_profiles(spark, data_dir))


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each model feature, for when exact quartiles are too expensive."""
    return diagnostics.approx_quartiles(*_load_profiles(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for every pair of model features."""
    return diagnostics.correlation_matrix(
        diagnostics.correlation_pairs(*_load_profiles(spark, data_dir))
    )


def high_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highly correlated pairs of model features."""
    return diagnostics.high_correlations(
        diagnostics.correlation_pairs(*_load_profiles(spark, data_dir))
    )


def vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance inflation factor (VIF) of each model feature."""
    return diagnostics.variance_inflation(*_load_profiles(spark, data_dir))


def label_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features leak the purchase label and whether they are on the exclusion list."""
    profiles, _ = _load_profiles(spark, data_dir)
    return diagnostics.label_leak_audit(profiles, model_columns(profiles, excluded=()))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift from the profiles to this shop's visitors, as a check before reusing a profile-trained model."""
    profiles, columns = _load_profiles(spark, data_dir)
    current_features = user_features(
        screen_events(read_table(spark, data_dir, "shop_events"))
    )
    return diagnostics.feature_drift(profiles, current_features, columns)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the model features to z-scores."""
    profiles, columns = _load_profiles(spark, data_dir)
    return reduction.standardize(profiles.selectExpr("visitorid", *columns), columns)


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project visitors with no missing features onto the principal components that retain 90% of the variance."""
    profiles, columns = _load_profiles(spark, data_dir)
    projection = feature_checks.reduce_features(
        profiles, columns, new_shared_path(spark, "pca_project")
    )
    # With a non-outer explode, Spark would compute the scores a second time to filter out empty arrays.
    scores = projection.transform(profiles).selectExpr(
        "visitorid", "posexplode_outer(components)"
    )
    return scores.where("pos IS NOT NULL").selectExpr(
        "visitorid", "pos + 1 AS component", "col AS score"
    )


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance of each retained principal component."""
    return reduction.fit_projection(*_load_profiles(spark, data_dir)).variance_table(
        spark
    )


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature loadings of each retained principal component."""
    return reduction.fit_projection(*_load_profiles(spark, data_dir)).loadings_table(
        spark
    )


def _load_profiles(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    profiles = read_table(spark, data_dir, "visitor_profiles")
    return profiles, model_columns(profiles)
