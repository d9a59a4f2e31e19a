"""Purchase forecasting with point-in-time features to prevent label leakage."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from footfall.functions.calendar import DAY_MS
from footfall.functions.funnel import TRANSACTION
from footfall.models.base import Learner, Model
from footfall.models.ensembles import Forest
from footfall.models.mllib import as_learner
from footfall.models.validation import fit_and_score
from footfall.operators.cleaning import ScreenedEvents
from footfall.operators.features import purchase_labels, user_features
from footfall.runtime import checkpoint
from footfall.schemas import FEATURE_COLUMNS
from footfall.settings import DEFAULTS, Settings

HORIZON_DAYS = 28


def snapshot(
    log: ScreenedEvents,
    cutoff_ms: int,
    until_ms: int | None = None,
    gap_seconds: int = DEFAULTS.session_gap_seconds,
) -> DataFrame:
    """Compute features from events before the cutoff, with a `purchased` label for `[cutoff_ms, until_ms)`."""
    features = user_features(
        log.where(f"timestamp_ms < {cutoff_ms}"), gap_seconds
    ).drop("purchased")
    purchases = log.where(f"timestamp_ms >= {cutoff_ms} AND event = '{TRANSACTION}'")
    labels = purchase_labels(
        purchases if until_ms is None else purchases.where(f"timestamp_ms < {until_ms}")
    )
    return features.join(labels, "visitorid", "left").fillna({"purchased": 0})


def build_training_set(
    log: ScreenedEvents,
    horizon_days: int = HORIZON_DAYS,
    gap_seconds: int = DEFAULTS.session_gap_seconds,
) -> DataFrame:
    """Build a training row for each visitor seen before the cutoff, `horizon_days` before the end of the log.

    `components` holds the features from events before the cutoff; `purchased` indicates a purchase at or
    after it. Events with a null timestamp are excluded from both.
    """
    log_end_ms = log.end().first()[0]
    if log_end_ms is None:
        raise ValueError("the log has no event with a time")
    components_expr = f"array({', '.join(f'double({name})' for name in FEATURE_COLUMNS)}) AS components"
    labelled = snapshot(
        log, log_end_ms - horizon_days * DAY_MS, gap_seconds=gap_seconds
    )
    return labelled.selectExpr("visitorid", components_expr, "purchased")


def forecast_purchases(
    log: ScreenedEvents,
    classifier: Learner | Estimator | None = None,
    horizon_days: int = HORIZON_DAYS,
    settings: Settings = DEFAULTS,
) -> tuple[Model, DataFrame]:
    """Fit a class-balanced model on the training split of `build_training_set`, and score both splits."""
    learner = as_learner(classifier or Forest(max_depth=4, seed=settings.seed))
    dataset = checkpoint(
        build_training_set(log, horizon_days, settings.session_gap_seconds)
    )
    model, scored = fit_and_score(learner, dataset, settings.test_share, settings.seed)
    return model, scored.selectExpr("visitorid", "purchased AS label", "split", "prob")
