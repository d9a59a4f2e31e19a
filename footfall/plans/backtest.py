"""Walk-forward backtest of a purchase model that is retrained every period and evaluated on the next."""

from __future__ import annotations

from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.calendar import DAY_MS
from footfall.models.logistic import LinearModel, Logistic
from footfall.operators.cleaning import ScreenedEvents
from footfall.operators.curves import score_levels
from footfall.operators.features import model_columns
from footfall.operators.metrics import model_metrics
from footfall.operators.reduction import fit_projection
from footfall.operators.sampling import class_sizes
from footfall.plans.forecast import HORIZON_DAYS, snapshot
from footfall.runtime import checkpoint, run_concurrently, create_local_dataframe
from footfall.settings import DEFAULTS, Settings
from footfall.sources.tables import materialize_table, write_table

_PREDICTION_SCHEMA = "cutoff_ms bigint, visitorid bigint, label int, prob double"
_SPLIT_SIZE_SCHEMA = "cutoff_ms bigint, train_rows bigint, train_buyers bigint, test_rows bigint, test_buyers bigint"


class _Snapshot(NamedTuple):
    cutoff: int
    features: DataFrame
    visitors: int
    buyers: int


def backtest_purchases(
    events: ScreenedEvents,
    output_dir: str,
    period_days: int = HORIZON_DAYS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one row per cutoff with the train and test set sizes and the test `auc_roc` and `brier`.

    Cutoffs step back from the end of the log in whole periods. At each cutoff, scaling, PCA and logistic regression
    are fitted on the previous snapshot, whose labels are known by then, and used to score the current one. Metrics
    are null if the training set is missing a class. All predictions are written to `backtest_predictions`.
    """
    spark = events.thinned.sparkSession
    period_ms = period_days * DAY_MS
    start, end = events.rows.selectExpr(
        "min(if(visitorid IS NULL, NULL, timestamp_ms))", "max(timestamp_ms)"
    ).first()
    cutoffs = [] if start is None else range(end - period_ms, start, -period_ms)[::-1]

    def build_snapshot(cutoff: int) -> _Snapshot:
        label_end = None if cutoff == cutoffs[-1] else cutoff + period_ms
        snapshot_df = materialize_table(
            snapshot(events, cutoff, label_end, settings.session_gap_seconds),
            "snapshot",
        )
        n_non_buyers, n_buyers = class_sizes(snapshot_df)
        return _Snapshot(cutoff, snapshot_df, n_non_buyers + n_buyers, n_buyers)

    splits = list(
        pairwise(
            run_concurrently(
                spark, (partial(build_snapshot, cutoff) for cutoff in cutoffs)
            )
        )
    )
    scored_dfs = run_concurrently(
        spark, (partial(_predict, train, test, settings) for train, test in splits)
    )
    predictions_df = reduce(
        DataFrame.union,
        scored_dfs,
        create_local_dataframe(spark, [], _PREDICTION_SCHEMA),
    )
    predictions_df = write_table(predictions_df, output_dir, "backtest_predictions")

    levels_df = score_levels(
        predictions_df.where("prob IS NOT NULL").withColumnRenamed("cutoff_ms", "model")
    )
    metrics_df = model_metrics(levels_df).selectExpr(
        "model AS cutoff_ms", "auc_roc", "brier"
    )
    split_sizes = (
        (test.cutoff, train.visitors, train.buyers, test.visitors, test.buyers)
        for train, test in splits
    )
    return create_local_dataframe(spark, split_sizes, _SPLIT_SIZE_SCHEMA).join(
        metrics_df, "cutoff_ms", "left"
    )


def _predict(train: _Snapshot, test: _Snapshot, settings: Settings) -> DataFrame:
    if 0 < train.buyers < train.visitors:
        feature_cols = model_columns(train.features, settings.excluded_features)
        projection = fit_projection(
            train.features, feature_cols, settings.variance_threshold
        )
        train_df = projection.transform(train.features).select(
            "visitorid", "components", "purchased"
        )
        # With no informative features, balanced class weights give a probability of 0.5.
        model = (
            Logistic().fit(checkpoint(train_df))
            if projection.size
            else LinearModel(np.zeros(1))
        )
        scored_df = model.transform(projection.transform(test.features))
    else:
        scored_df = test.features.withColumn("prob", F.lit(None).cast("double"))
    return scored_df.selectExpr(
        f"{test.cutoff}L AS cutoff_ms", "visitorid", "purchased AS label", "prob"
    )
