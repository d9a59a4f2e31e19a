"""Numeric expression helpers with no built-in Spark equivalent."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DECISION_THRESHOLD = 0.5

# Above this statistic the chi-square tail is negligible in double precision; the series converges up to this cutoff.
_NEGLIGIBLE_TAIL = 70
_SERIES_TERMS = 120


def double_literal(value: float) -> str:
    """Format `value` as an exact SQL double literal. Without the suffix, Spark would parse it as a decimal."""
    return f"({float(value)!r}D)"


def sum_of_squares(terms: Iterable[str]) -> str:
    """Build a SQL expression that sums the squared terms from left to right."""
    return " + ".join(f"({term}) * ({term})" for term in terms)


def ratio_or_zero(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions, returning 0 if either is null or the denominator is zero."""
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def nan_to_null(col_name: str) -> str:
    """Build a SQL expression that casts a column to double and replaces NaN with null."""
    return f"nanvl(double(`{col_name}`), NULL)"


def predicted_label(prob_col: str = "prob") -> Column:
    """Return 1 if the probability is strictly greater than 0.5, otherwise 0."""
    return F.expr(f"int({prob_col} > {double_literal(DECISION_THRESHOLD)})")


def chi_square_tail(statistic: Column) -> Column:
    """Compute the chi-square upper-tail probability for one degree of freedom, accurate to about 1e-15.

    The CDF is sqrt(2x/pi) * exp(-x/2) * (1 + x/3 + x^2/(3*5) + ...), evaluated here with Horner's method.
    """
    series = F.aggregate(
        F.sequence(F.lit(_SERIES_TERMS), F.lit(1)),
        F.lit(1.0),
        lambda acc, k: 1 + acc * statistic / (2 * k + 1),
    )
    cdf = F.sqrt(2 * statistic / F.pi()) * F.exp(-statistic / 2) * series
    return F.when(statistic > _NEGLIGIBLE_TAIL, 0.0).when(
        statistic >= 0, F.greatest(1 - cdf, F.lit(0.0))
    )


def with_bisect_position(
    df: DataFrame, sorted_array: str, value: str, max_length: int
) -> DataFrame:
    """Add a `position` column counting the elements of `sorted_array` (ascending) that are <= `value`.

    The binary search is unrolled for arrays of up to `max_length` elements so that it supports Spark codegen.
    """
    df = df.withColumn("position", F.lit(0))
    for bit in reversed(range(max_length.bit_length())):
        step_expr = (
            f"if(get({sorted_array}, position + {2**bit - 1}) <= {value}, {2**bit}, 0)"
        )
        df = df.withColumn("position", F.expr(f"position + {step_expr}"))
    return df
