"""Samples, splits, folds and synthetic rows for the purchase models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import neighbours, oversampling, sampling
from footfall.operators.cleaning import screen_events
from footfall.operators.features import purchase_labels
from footfall.plans import training_sets
from footfall.runtime import checkpoint, new_shared_path
from footfall.schemas import STORED_COMPONENTS
from footfall.settings import DEFAULTS
from footfall.sources.tables import read_table, write_table

SAMPLE_SIZES = (2_000, 10_000, 30_000, 50_000)


def prepare_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class balance after downsampling non-buyers, stratified splitting and oversampling the training set."""
    return training_sets.prepare_training_sets(
        _vectors(spark, data_dir)
    ).class_balance()


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw reproducible uniform samples of four exact sizes. Each sample contains all the smaller ones."""
    sampled = sampling.sample_rows(_vectors(spark, data_dir), max(SAMPLE_SIZES))
    by_size = sampled.withColumn(
        "sample_size", F.explode(F.lit(list(SAMPLE_SIZES)))
    ).where("draw <= sample_size")
    return by_size.selectExpr(
        "sample_size", "int(draw) AS draw", "visitorid", "purchased"
    )


def downsample_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the non-bot visitors selected for modelling: all buyers and a fixed-size random sample of non-buyers."""
    visitors = checkpoint(
        purchase_labels(screen_events(read_table(spark, data_dir, "shop_events")))
    )
    sampled = sampling.downsample_negatives(visitors).selectExpr(
        "visitorid", "true AS kept"
    )
    return visitors.join(sampled, "visitorid", "left").fillna({"kept": False})


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an exact 80/20 train/test split, stratified by the purchase label."""
    return sampling.stratified_split(_vectors(spark, data_dir).drop("components"))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign shuffled, stratified folds: five for evaluation and three for tuning."""
    fold_counts = {"eval_fold": DEFAULTS.cv_folds, "tune_fold": DEFAULTS.search_folds}
    return sampling.stratified_folds(
        _vectors(spark, data_dir).drop("components"), fold_counts
    )


def buyer_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each buyer's five exact nearest neighbours among buyers, as used by SMOTE."""
    return neighbours.nearest_neighbours(
        _vectors(spark, data_dir).where("purchased = 1")
    )


def approx_buyer_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each buyer's five nearest buyers with a narrower search that finds most exact neighbours."""
    buyers = _vectors(spark, data_dir).where("purchased = 1")
    return neighbours.nearest_neighbours(buyers, reach=neighbours.APPROXIMATE_REACH)


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SMOTE-balanced vectors and return the synthetic minority rows with their provenance."""
    vectors = _vectors(spark, data_dir)
    synthetic = checkpoint(oversampling.synthetic_rows(vectors))
    write_table(
        oversampling.with_synthetic(vectors, synthetic),
        new_shared_path(spark, "smote"),
        "balanced",
    )
    component_exprs = (f"components[{i}] AS c{i + 1}" for i in range(STORED_COMPONENTS))
    return synthetic.selectExpr("* EXCEPT (components)", *component_exprs)


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "visitor_vectors")
