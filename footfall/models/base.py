"""Base classes and shared helpers for all classifiers.

Training rows have a key (see `row_key`), `components` and `purchased`. A learner holds hyperparameters
and fits a model; a model adds `prob` and `pred` to any DataFrame with a `components` column.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.numeric import predicted_label
from footfall.operators.sampling import class_sizes, row_key
from footfall.runtime import checkpoint, run_concurrently


class Model(ABC):
    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Add `prob`, the purchase probability, and `pred`, the predicted label."""

    @property
    def has_trees(self) -> bool:
        """Whether the model is tree-based, and therefore supports `node_table` and Shapley values."""
        return False

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Export the trees in the format that `load_tree_models` reads. Raises if the model has no trees."""
        raise ValueError(f"this {type(self).__name__} is not made of trees")


@dataclass(frozen=True)
class Trial:
    """A `learner` with the SQL conditions that select its training (`fit_on`) and scoring (`score_on`) rows.

    The conditions may reference `purchased` and low-cardinality columns, such as fold numbers.
    """

    learner: Learner
    fit_on: str
    score_on: str


class Learner(ABC):
    @abstractmethod
    def fit(self, df: DataFrame) -> Model:
        """Fit a model on all rows of `df`. Raises if either class is missing."""

    def with_settings(self, settings: Mapping[str, object]) -> Learner:
        """Return a copy with the given settings overridden."""
        return replace(self, **settings)

    @classmethod
    def score_trials(cls, df: DataFrame, trials: Sequence[Trial]) -> DataFrame:
        """Return the row key, `purchased`, `trial` (its index) and `prob` for the rows that each trial scores.

        A trial whose training set has only one class gets a constant score. This default implementation fits
        the trials separately; learners that can share passes over the data override it.
        """

        def fit_subset(learner: Learner, condition: str) -> Model | None:
            train_df = df.where(condition)
            return learner.fit(train_df) if all(class_sizes(train_df)) else None

        def score_trial(trial_id: int, trial: Trial) -> DataFrame:
            model = models[fits.index((trial.learner, trial.fit_on))]
            eval_df = df.where(trial.score_on)
            scored_df = (
                model.transform(eval_df)
                if model
                else with_probability(eval_df, F.lit(0.5))
            )
            return checkpoint(
                scored_df.selectExpr(
                    *row_key(df), "purchased", f"{trial_id} AS trial", "prob"
                )
            )

        spark = df.sparkSession
        fits = distinct_fits(trials)
        models = run_concurrently(spark, (partial(fit_subset, *args) for args in fits))
        score_dfs = run_concurrently(
            spark, (partial(score_trial, *args) for args in enumerate(trials))
        )
        return reduce(DataFrame.union, score_dfs)


def distinct_fits(trials: Sequence[Trial]) -> list[tuple[Learner, str]]:
    """Return the distinct `(learner, fit_on)` pairs. Trials that differ only in `score_on` share a model."""
    return list(dict.fromkeys((trial.learner, trial.fit_on) for trial in trials))


def training_columns(df: DataFrame) -> DataFrame:
    return df.select(*row_key(df), "components", "purchased")


def with_probability(df: DataFrame, prob: Column) -> DataFrame:
    return df.withColumn("prob", prob).withColumn("pred", predicted_label())


def require_both_classes(class_counts: Sequence[int]) -> None:
    if not all(class_counts):
        raise ValueError(
            f"fitting needs both classes, but got {class_counts[1]} buyers and {class_counts[0]} non-buyers"
        )


def balanced_weights(class_counts: Sequence[int]) -> tuple[float, float]:
    """Return the (non-buyer, buyer) sample weights that give each class half of the total weight."""
    return tuple(sum(class_counts) / (2 * max(count, 1)) for count in class_counts)
