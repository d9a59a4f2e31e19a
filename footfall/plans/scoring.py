"""Train and save a purchase model, then use it to batch-score new visitors."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from footfall.models.logistic import Logistic
from footfall.models.mllib import MLlibModel
from footfall.operators.cleaning import screen_events
from footfall.operators.features import model_columns, user_features
from footfall.operators.reduction import fit_projection
from footfall.runtime import checkpoint
from footfall.settings import DEFAULTS, Settings
from footfall.sources.tables import write_table

SCORER = "purchase_scorer"


def save_scorer(
    features: DataFrame, model_dir: str, settings: Settings = DEFAULTS
) -> None:
    """Fit scaling, PCA and logistic regression on rows with no missing values, and save them as one pipeline."""
    columns = model_columns(features, settings.excluded_features)
    projection = fit_projection(features, columns, settings.variance_threshold)
    projected = checkpoint(
        projection.transform(features).select("visitorid", "components", "purchased")
    )
    PipelineModel(
        [projection, Logistic().fit_stage(projected)]
    ).write().overwrite().save(f"{model_dir}/{SCORER}")


def score_event_log(
    events: DataFrame, model_dir: str, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score a raw log's visitors with the pipeline in `model_dir`, without refitting, and write `predictions`."""
    projection, classifier = PipelineModel.load(f"{model_dir}/{SCORER}").stages
    features = user_features(
        screen_events(events, settings.bot_threshold), settings.session_gap_seconds
    )
    scored = MLlibModel(classifier).transform(projection.transform(features))
    return write_table(
        scored.select("visitorid", "purchased", "prob", "pred"),
        output_dir,
        "predictions",
    )
