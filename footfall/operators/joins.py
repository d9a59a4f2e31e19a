"""Joins that avoid shuffling a large table, without broadcasting anything of unknown size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.runtime import checkpoint

BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 32 * 2**20

# The Bloom filter has at most 2^22 64-bit words, which stays selective for up to about 50 million keys.
FILTER_WORD_BITS = 22


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table whose measured size determines the join strategy.

    Small tables are broadcast, so the other side is not shuffled and key skew is harmless. Large tables
    use a sort-merge join, where adaptive query execution (AQE) splits skewed partitions.
    """

    frame: DataFrame
    small: bool

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        lookup_df = checkpoint(df)
        n_rows, n_bytes = lookup_df.selectExpr(
            "count(*)", "zeroifnull(sum(octet_length(to_json(struct(*)))))"
        ).first()
        return cls(
            lookup_df, small=n_rows <= BROADCAST_ROWS and n_bytes <= BROADCAST_BYTES
        )

    def where(self, condition: str) -> Lookup:
        return Lookup(self.frame.where(condition), self.small)

    def join(
        self, left_df: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `left_df` to this table, keeping the left columns first and in their original order."""
        joined_df = left_df.join(
            self.frame.hint("broadcast" if self.small else "merge"), list(on), how
        )
        return joined_df.selectExpr(
            *(
                f"`{name}`"
                for name in dict.fromkeys(left_df.columns + joined_df.columns)
            )
        )


def bloom_filter_rows(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter `df` to rows whose join key may be in `keys_df`. Matching is null-safe.

    The keys are stored in a Bloom filter of bounded size, so `df` is scanned but not shuffled.
    The false positive rate grows with the number of keys; there are no false negatives.
    """
    return split_by_bloom_filter(df, keys_df, on)[0]


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches for `keys_df` (see `bloom_filter_rows`) and definite non-matches."""
    keys_df = keys_df.select(
        *(F.col(name).cast(df.schema[name].dataType) for name in on)
    )
    key_hash = f"xxhash64({', '.join(on)})"
    word_idx = F.expr(f"shiftrightunsigned({key_hash}, {64 - FILTER_WORD_BITS})")
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    mask = F.expr(" | ".join(bit_exprs))
    bloom_df = keys_df.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    join_condition = (F.col("_word") == word_idx) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return tuple(
        df.join(F.broadcast(bloom_df), join_condition, how)
        for how in ("left_semi", "left_anti")
    )
