"""Word pattern, text normalization and key-based deduplication shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def coalesce_empty(col_name: str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return F.coalesce(col_name, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so that the result does not depend on Unicode tables."""
    return F.translate(text, _UPPER, _UPPER.lower())


def dedupe_by_key(
    df: DataFrame, key_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop null keys and deduplicate on `key_col`, keeping the row with the smallest `content_col` (nulls first).

    The keys are checked for duplicates first, which avoids shuffling full rows when they are already unique.
    """
    df = df.where(F.col(key_col).isNotNull())
    if (
        df.groupBy(key_col).agg(F.count("*").alias("uses")).where("uses > 1").count()
        == 0
    ):
        return df
    struct_df = df.select(F.struct("*").alias("row"))
    first_row = F.min_by("row", F.struct(F.col("row")[content_col], F.to_json("row")))
    return (
        struct_df.groupBy(F.col("row")[key_col].alias("id"))
        .agg(first_row.alias("row"))
        .select("row.*")
    )
