"""Queries that score visitors with the tree models stored in `tree_nodes` and explain the scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.models import explain
from footfall.models.trees import FOREST, TreeModel, load_tree_models, score_with_all
from footfall.operators.passes import ensure_parallelism
from footfall.plans.importances import rank_features
from footfall.runtime import new_shared_path
from footfall.schemas import STORED_COMPONENTS
from footfall.sources.tables import read_table, write_table


def score_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every visitor with every stored model, save the predictions and read them back."""
    scored = score_with_all(
        read_table(spark, data_dir, "visitor_vectors"), _models(spark, data_dir)
    )
    predictions = scored.selectExpr(
        "model", "visitorid", "purchased AS label", "prob", "pred"
    )
    return write_table(
        predictions, new_shared_path(spark, "score_users"), "predictions"
    )


def component_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank components by impurity decrease in the stored random forest."""
    forest_nodes = read_table(spark, data_dir, "tree_nodes").where(
        f"model = '{FOREST}'"
    )
    return explain.component_importance(forest_nodes, STORED_COMPONENTS)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the original features by importance in a forest fitted on the profiles' principal components."""
    profiles = read_table(spark, data_dir, "visitor_profiles")
    return rank_features(profiles, new_shared_path(spark, "feature_importance"))


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SHAP values for each visitor and stored model, with one column per component."""
    shap_exprs = (
        f"contributions[{i}] AS shap_{i + 1}" for i in range(STORED_COMPONENTS)
    )
    return _contributions(spark, data_dir).selectExpr(
        "model", "visitorid", "base", *shap_exprs
    )


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank components by mean absolute SHAP value for each stored model."""
    return explain.shapley_importance(_contributions(spark, data_dir))


def _models(spark: SparkSession, data_dir: str) -> dict[str, TreeModel]:
    return load_tree_models(read_table(spark, data_dir, "tree_nodes"))


def _contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = ensure_parallelism(read_table(spark, data_dir, "visitor_vectors"))
    return explain.shapley_values(vectors, _models(spark, data_dir))
