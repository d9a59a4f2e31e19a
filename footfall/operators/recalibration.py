"""Calibration of each model's probabilities to observed purchase rates using isotonic regression.

The pool adjacent violators algorithm (PAVA; Ayer et al. 1955) merges adjacent scores until their purchase rates
are strictly increasing. The result is independent of merge order, so range partitions of the scores are pooled
in parallel, then adjacent partitions are merged hierarchically. Pooling shrinks each partition substantially:
n samples can form only about n^(2/3) pools with distinct rates.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.numeric import with_bisect_position
from footfall.operators.joins import Lookup
from footfall.runtime import checkpoint, ship_package

SLICES_PER_MERGE = 64


def fit_calibration(scores_df: DataFrame) -> DataFrame:
    """Fit each model's calibration curve and return its knots as `model`, `prob` and `calibrated`.

    The curve is the non-decreasing function of `prob` that minimises squared error on the labels.
    """
    ship_package(scores_df.sparkSession)
    levels_df = scores_df.groupBy("model", "prob").agg(
        F.sum("label").alias("buyers"), F.count("*").alias("cases")
    )
    partitioned_df = levels_df.repartitionByRange("model", "prob").sortWithinPartitions(
        "model", "prob"
    )
    pools_df = partitioned_df.selectExpr(
        "model",
        "spark_partition_id() AS slice",
        "prob AS low",
        "prob AS high",
        "buyers",
        "cases",
    )
    schema = pools_df.schema.simpleString()
    pools_df = checkpoint(pools_df.mapInArrow(_pool_adjacent_violators, schema))

    max_partition_id = pools_df.agg(F.max("slice")).first()[0]
    while max_partition_id:
        max_partition_id //= SLICES_PER_MERGE
        merged_df = pools_df.withColumn(
            "slice", F.expr(f"int(slice div {SLICES_PER_MERGE})")
        ).repartition("model", "slice")
        pools_df = merged_df.sortWithinPartitions("model", "low").mapInArrow(
            _pool_adjacent_violators, schema
        )
    endpoints_expr = "explode(array_distinct(array(low, high))) AS prob"
    return pools_df.selectExpr("model", endpoints_expr, "buyers / cases AS calibrated")


def apply_calibration(scores_df: DataFrame, knots_df: DataFrame) -> DataFrame:
    """Add `calibrated` by linear interpolation between each model's knots, clamping outside their range.

    The result is null if `prob` is null or the model has no calibration curve.
    """
    knots_expr = F.expr("sort_array(collect_list(struct(prob, calibrated))) AS corners")
    curves = knots_df.groupBy("model").agg(knots_expr)
    curves = Lookup.of(
        curves.selectExpr("model", "corners.prob AS xs", "corners.calibrated AS ys")
    )
    max_knots = curves.frame.agg(F.max(F.size("xs"))).first()[0] or 0

    lower = "greatest(position - 1, 0)"
    upper = "least(position, size(xs) - 1)"
    fraction = (
        f"coalesce(try_divide(prob - xs[{lower}], xs[{upper}] - xs[{lower}]), 0D)"
    )
    calibrated_expr = f"if(prob IS NULL, NULL, ys[{lower}] + (ys[{upper}] - ys[{lower}]) * {fraction}) AS calibrated"
    indexed_df = with_bisect_position(
        curves.join(scores_df, ["model"], "left"), "xs", "prob", max_knots
    )
    return indexed_df.selectExpr(*scores_df.columns, calibrated_expr)


def _pool_adjacent_violators(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run PAVA per `model` and `slice` on rows in ascending score order. Rates are compared exactly."""
    pools, schema = [], None
    for batch in batches:
        schema = batch.schema
        for model, slice_id, low, high, n_buyers, n_samples in zip(
            *batch.to_pydict().values(), strict=True
        ):
            while (
                pools
                and pools[-1][:2] == (model, slice_id)
                and pools[-1][-2] * n_samples >= n_buyers * pools[-1][-1]
            ):
                _, _, low, _, prev_buyers, prev_samples = pools.pop()
                n_buyers = n_buyers + prev_buyers
                n_samples = n_samples + prev_samples
            pools.append((model, slice_id, low, high, n_buyers, n_samples))
    if pools:
        yield pa.record_batch(list(zip(*pools, strict=True)), schema=schema)
