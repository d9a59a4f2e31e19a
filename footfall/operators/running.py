"""Running totals over groups that are too large for one task.

A window partitioned only by model or class would sort a whole group in one task. Instead, the data is
range-partitioned, and each partition's running total is offset by the totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.runtime import checkpoint


def running_totals(
    df: DataFrame, group_cols: Sequence[str], order_by: Column, sum_cols: Sequence[str]
) -> DataFrame:
    """Add per-group `<col>_so_far` (including the current row) and `<col>_total` for each of `sum_cols`.

    Group keys must not be null, and `order_by` must be unique within a group.
    """
    # Range boundaries are sampled, so checkpoint to keep the partitioning consistent across both reads.
    ranged_df = checkpoint(
        df.repartitionByRange(*group_cols, order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*group_cols, "_slice"]

    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_sums_df = ranged_df.groupBy(*partition_keys).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offsets_df = partition_sums_df.select(
        *partition_keys,
        *(
            F.sum(name).over(preceding_window).alias(f"{name}_so_far")
            for name in sum_cols
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in sum_cols),
    )

    local_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return ranged_df.join(offsets_df.hint("shuffle_hash"), partition_keys).withColumns(
        {
            f"{name}_so_far": F.zeroifnull(f"{name}_so_far")
            + F.sum(name).over(local_window)
            for name in sum_cols
        }
    )
