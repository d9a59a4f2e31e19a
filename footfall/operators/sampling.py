"""Deterministic samples, splits and folds of exact size.

`sample`, `sampleBy` and `randomSplit` give approximate sizes and depend on the partitioning. Instead, rows
are ranked by a seeded hash of their key and selected by rank.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.draws import random_key
from footfall.settings import DEFAULTS

# The hash range is split into 2^12 equal buckets, which are ranked in parallel.
_SLICE_BITS = 12


def row_key(df: DataFrame) -> list[str]:
    """Return the key columns present in `df`: the visitor ID and/or the synthetic row number."""
    return [name for name in ("visitorid", "synthetic_no") if name in df.columns]


def class_sizes(df: DataFrame) -> tuple[int, int]:
    """Return the class counts as (non-buyers, buyers)."""
    return tuple(
        df.selectExpr("count_if(purchased = 0)", "count_if(purchased = 1)").first()
    )


def shuffle(
    df: DataFrame,
    seed: int,
    salt: str,
    strata: Sequence[str] = (),
    first: int | None = None,
) -> DataFrame:
    """Add `draw`, each row's 1-based random rank within its stratum, and `stratum_size`.

    Strata are classes or folds, so the broadcast bucket offsets have a bounded size. If `first` is set,
    only that many rows are kept per stratum, and later buckets are pruned before the shuffle.
    """
    key_cols = row_key(df)
    bucket_cols = [*strata, "_slice"]
    hashed_df = df.withColumn("_key", random_key(seed, salt, *key_cols))
    hashed_df = hashed_df.withColumn("_slice", F.shiftright("_key", 64 - _SLICE_BITS))

    window = Window.partitionBy(*strata)
    offset = F.sum("count").over(window.orderBy("_slice")) - F.col("count")
    sizes_df = hashed_df.groupBy(*bucket_cols).count()
    offsets_df = sizes_df.select(
        *bucket_cols,
        offset.alias("_before"),
        F.sum("count").over(window).alias("stratum_size"),
    )
    if first is not None:
        offsets_df = offsets_df.where(f"_before < {first}")

    local_rank = F.row_number().over(
        Window.partitionBy(*bucket_cols).orderBy("_key", *key_cols)
    )
    ranked_df = hashed_df.join(F.broadcast(offsets_df), bucket_cols).withColumn(
        "draw", F.col("_before") + local_rank
    )
    ranked_df = ranked_df.select(*df.columns, "draw", "stratum_size")
    return ranked_df if first is None else ranked_df.where(f"draw <= {first}")


def sample_rows(df: DataFrame, size: int, seed: int = DEFAULTS.seed) -> DataFrame:
    """Return a uniform sample of exactly `size` rows (or all, if there are fewer), numbered by `draw`."""
    return shuffle(df, seed, "sample", first=size).drop("stratum_size")


def downsample_negatives(
    df: DataFrame, n_negatives: int = DEFAULTS.negatives_kept, seed: int = DEFAULTS.seed
) -> DataFrame:
    """Keep all buyers and a uniform sample of `n_negatives` non-buyers."""
    sampled_df = shuffle(
        df.where("purchased = 0"), seed, "negatives", first=n_negatives
    )
    return df.where("purchased = 1").union(sampled_df.select(*df.columns))


def stratified_split(
    df: DataFrame, test_fraction: float = DEFAULTS.test_share, seed: int = DEFAULTS.seed
) -> DataFrame:
    """Add `split`, stratified by class: `test` for `test_fraction` of the rows (rounded up), otherwise `train`."""
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"the test share must lie strictly between 0 and 1, not {test_fraction}"
        )
    n_non_buyers, n_buyers = class_sizes(df)
    n_test_rows = math.ceil((n_non_buyers + n_buyers) * Fraction(str(test_fraction)))
    n_test_buyers = math.floor(
        Fraction(n_buyers * n_test_rows, max(n_non_buyers + n_buyers, 1))
        + Fraction(1, 2)
    )
    test_size_expr = (
        f"if(purchased = 1, {n_test_buyers}, {n_test_rows - n_test_buyers})"
    )
    ranked_df = shuffle(df, seed, "split", ["purchased"])
    return ranked_df.select(
        *df.columns, F.expr(f"if(draw <= {test_size_expr}, 'test', 'train') AS split")
    )


def fold_number(n_folds: int) -> str:
    """Return a SQL expression for the 0-based fold of a row ranked within its class by `shuffle`.

    Folds are assigned round-robin, ascending for buyers and descending for non-buyers, so fold sizes
    differ by at most one within each class and overall.
    """
    if n_folds < 2:
        raise ValueError(f"at least two folds are needed, not {n_folds}")
    return f"int(pmod(if(purchased = 1, draw - 1, -draw), {n_folds}))"


def stratified_folds(
    df: DataFrame, fold_counts: Mapping[str, int], seed: int = DEFAULTS.seed
) -> DataFrame:
    """Add a stratified fold column for each entry in `fold_counts` (column name to number of folds)."""
    ranked_df = shuffle(df, seed, "+".join(fold_counts), ["purchased"])
    fold_exprs = (
        F.expr(fold_number(n_folds)).alias(name)
        for name, n_folds in fold_counts.items()
    )
    return ranked_df.select(*df.columns, *fold_exprs)


def class_balance(df: DataFrame) -> DataFrame:
    """Return a single row with the class counts, synthetic row count and balanced class weights."""
    synthetic_count = "count(synthetic_no)" if "synthetic_no" in df.columns else "0L"
    counts_df = df.selectExpr(
        "count_if(purchased = 1) AS buyers",
        "count_if(purchased = 0) AS non_buyers",
        f"{synthetic_count} AS synthetic",
    )
    return counts_df.selectExpr(
        "*",
        "try_divide(buyers + non_buyers, 2 * buyers) AS buyer_weight",
        "try_divide(buyers + non_buyers, 2 * non_buyers) AS non_buyer_weight",
        "non_buyers / greatest(buyers, 1) AS boost_weight",
    )
