"""Heuristic quality filters with statistically calibrated cutoffs, in pure Spark SQL.

Two base rules are fixed: a minimum word count and a maximum share of words in repeated n-grams. The other
rules have cutoffs that tighten together, in steps from lenient to strict. The step for each stratum, such as
a language, is calibrated on labelled documents using Learn then Test (Angelopoulos et al. 2021):

1. For each step, an exact binomial test checks that the false rejection rate on the stratum's good documents
   is at most `max_false_rejection`. This is the Clopper-Pearson bound.
2. The significance level is split equally across strata (Bonferroni correction). Within a stratum, steps are
   tested in order up to the first failure (fixed-sequence testing), which needs no further correction.
3. Of the steps that pass, the one with the fewest misclassified documents is selected.

The guarantee applies to good documents that pass the base rules, and assumes that the labelled ones are a
random sample of them. A stratum with too few labels for any guarantee falls back to the base rules only.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.documents import WORD, coalesce_empty
from footfall.operators.joins import bloom_filter_rows
from footfall.sources.tables import materialize_table

SYMBOL = r"[#*$%&|<>]"

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_exclamations",
)


@dataclass(frozen=True)
class Rule:
    """Rejects a document whose `signal`, an SQL expression over `COUNTS`, is above the cutoff."""

    signal: str
    lenient: float
    strict: float


# Quality signals (higher is worse), each with the search range for its cutoff.
RULES = {
    "symbols": Rule("try_divide(n_symbols, n_words)", 1.0, 0.05),
    "duplicate_lines": Rule("try_divide(n_dup_lines, n_lines)", 0.8, 0.2),
    "capitals": Rule("try_divide(n_capitals, word_chars)", 0.7, 0.15),
    "digits": Rule("try_divide(n_digits, word_chars)", 0.8, 0.25),
    "exclamations": Rule("try_divide(n_exclamations, n_words)", 1.0, 0.1),
    "long_words": Rule("try_divide(word_chars, n_words)", 30.0, 12.0),
}


@dataclass(frozen=True)
class QualityPolicy:
    """Filter settings. With probability `confidence`, no stratum exceeds the `max_false_rejection` rate."""

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    rules: Mapping[str, Rule] = field(default_factory=RULES.copy)
    steps: int = 20
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "max_false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
            )
        if (
            self.steps < 2
            or not self.rules
            or any(rule.strict > rule.lenient for rule in self.rules.values())
        ):
            raise ValueError(
                "a policy needs at least two steps, and rules whose cutoffs do not rise"
            )

    def cutoff(self, rule: Rule, step: Column) -> Column:
        """Interpolate the rule's cutoff at a step from 1 to `steps`. Step 0 disables the rule and returns null."""
        return F.when(
            step > 0,
            rule.lenient
            + (step - 1) * ((rule.strict - rule.lenient) / (self.steps - 1)),
        )

    def failed_rules(self, step: Column) -> Column:
        """Return the names of the rules that a row of `COUNTS` fails at this step."""
        failures = (
            F.when(F.expr(rule.signal) > self.cutoff(rule, step), name)
            for name, rule in self.rules.items()
        )
        return F.array_compact(F.array(*failures))


def choose_cutoffs(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Calibrate the rules and materialize one row per labelled `stratum` with its `step`, `cutoffs` and metrics.

    `labels` has `doc_id` and `quality` (1 = good, 0 = bad), and is used in full. Null and other values are
    ignored, a document with both labels counts as good, and duplicate rows count once. Ties go to the most
    lenient step. The metrics are `n_good`, `n_bad`, `good_rejected`, `bad_rejected` and `allowance`, the maximum
    number of false rejections with which a step still passes its test (-1 if there are too few labels).
    """
    valid_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("good"))
    )
    stats = _compute_text_stats(
        bloom_filter_rows(
            docs.select("doc_id", "text", policy.stratum), valid_labels, ["doc_id"]
        ),
        policy,
    )
    steps = F.sequence(F.lit(0), F.lit(policy.steps))
    n_passed = F.size(
        F.filter(steps, lambda step: F.size(policy.failed_rules(step)) == 0)
    )
    holdout = stats.where("NOT base_failed").select(
        "row.doc_id", "stratum", n_passed.alias("first_rejection")
    )
    holdout = holdout.distinct().join(valid_labels, "doc_id")
    counts = materialize_table(
        holdout.groupBy("stratum", "first_rejection", "good").agg(
            F.count("*").alias("n")
        ),
        "tally",
    )

    alpha = (1 - policy.confidence) / max(
        counts.select("stratum").distinct().count(), 1
    )
    by_step = counts.withColumn("step", F.explode(steps)).groupBy("stratum", "step")
    step_metrics = by_step.agg(
        F.expr("sum(n * good) AS n_good"),
        F.expr("sum(n * (1 - good)) AS n_bad"),
        F.expr("sum(if(step >= first_rejection, n * good, 0)) AS good_rejected"),
        F.expr("sum(if(step >= first_rejection, n * (1 - good), 0)) AS bad_rejected"),
    ).withColumn(
        "allowance",
        binomial_critical_value(F.col("n_good"), policy.max_false_rejection, alpha),
    )

    # Rejection counts never decrease with the step, so this filter keeps exactly the steps before the first failure.
    valid_steps = step_metrics.where("step = 0 OR good_rejected <= allowance")
    rank_window = Window.partitionBy("stratum").orderBy(
        F.expr("good_rejected - bad_rejected"), "step"
    )
    best_steps = (
        valid_steps.withColumn("place", F.row_number().over(rank_window))
        .where("place = 1")
        .drop("place")
    )
    cutoffs = F.struct(
        *(
            policy.cutoff(rule, F.col("step")).alias(name)
            for name, rule in policy.rules.items()
        )
    )
    return materialize_table(best_steps.withColumn("cutoffs", cutoffs), "cutoffs")


def apply_quality_rules(
    docs: DataFrame, cutoffs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return `doc_id`, the full-text `COUNTS`, `base_failed`, `kept` and `failed_rules` for each row.

    `word_chars` counts code points in words, `n_lines` lines containing a word, `n_dup_lines` those that duplicate
    an earlier line, and `n_repeat_words` words covered by a repeated n-gram of `repeat_window` words.

    Null and empty texts have no words and fail the base rules. Null is treated as its own stratum. A signal
    equal to its cutoff passes. Rows are evaluated independently, so duplicate rows and null ids are preserved.
    Empty input returns an empty result, and other columns are ignored.
    """
    return _with_verdicts(docs, cutoffs, policy).select(
        "row.doc_id", *COUNTS, "base_failed", "kept", "failed_rules"
    )


def filter_documents(
    docs: DataFrame, cutoffs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows that pass `apply_quality_rules`, with all their columns unchanged."""
    return _with_verdicts(docs, cutoffs, policy).where("kept").select("row.*")


def binomial_critical_value(trials: Column, rate: float, alpha: float) -> Column:
    """Return the largest k with P(X <= k) <= `alpha` for X ~ Binomial(`trials`, `rate`), or -1 if there is none.

    The exact CDF is accumulated in log space. `alpha` must be below 0.5, so the search can stop at the mean.
    """

    def add_term(acc: Column, k: Column) -> Column:
        high = F.greatest(acc.tail, acc.term)
        low = F.least(acc.tail, acc.term)
        log_cdf = high + F.log1p(F.exp(low - high))
        next_log_pmf = (
            acc.term + F.log((trials - k) / (k + 1)) + math.log(rate / (1 - rate))
        )
        return make_state(
            next_log_pmf,
            log_cdf,
            F.when(log_cdf <= math.log(alpha), k).otherwise(acc.allowed),
        )

    def make_state(log_pmf: Column, log_cdf: Column, critical_value: Column) -> Column:
        return F.struct(log_pmf, log_cdf, critical_value).cast(
            "struct<term: double, tail: double, allowed: bigint>"
        )

    initial = make_state(trials * math.log1p(-rate), F.lit(-math.inf), F.lit(-1))
    return F.aggregate(
        F.sequence(F.lit(0), F.floor(trials * rate)),
        initial,
        add_term,
        lambda acc: acc.allowed,
    )


def _with_verdicts(
    docs: DataFrame, cutoffs: DataFrame, policy: QualityPolicy
) -> DataFrame:
    steps = cutoffs.selectExpr("stratum AS calibrated", "step")
    stats = _compute_text_stats(docs, policy).join(
        steps, F.col("stratum").eqNullSafe(F.col("calibrated")), "left"
    )
    stats = stats.withColumn("failed_rules", policy.failed_rules(F.col("step")))
    return stats.withColumn(
        "kept", F.expr("NOT base_failed AND size(failed_rules) = 0")
    )


def _compute_text_stats(docs: DataFrame, policy: QualityPolicy) -> DataFrame:
    """Return each input row as a `row` struct, with its `stratum`, `COUNTS` and `base_failed`.

    Values are projected through generators so that Catalyst evaluates them once instead of inlining every use.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = F.struct(
        F.regexp_extract_all(text, F.lit(WORD), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_ngram_words(words, policy.repeat_window),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        "n_exclamations": F.regexp_count(text, F.lit("!")),
    }
    stats = F.struct(*(counts[name].cast("bigint").alias(name) for name in COUNTS))
    base_failed = f"n_words < {policy.min_words} OR 100 * n_repeat_words > {policy.max_repeat_percent} * n_words"
    return (
        docs.select(
            F.struct("*").alias("row"),
            F.col(policy.stratum).alias("stratum"),
            coalesce_empty("text").alias("text"),
        )
        .select("*", F.inline(F.array(tokenized)))
        .select("row", "stratum", F.inline(F.array(stats)))
        .withColumn("base_failed", F.expr(base_failed))
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once regardless of how often `body` references it."""
    return F.transform(F.array(value), body)[0]


def _count_repeated_ngram_words(words: Column, n: int) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Most texts take the fast path: all n-gram hashes are distinct, so nothing repeats. Otherwise the n-grams are
    sorted by text to make duplicates adjacent.
    """
    starts = F.sequence(F.lit(1), F.size(words) - (n - 1))
    hashes = F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, n)))

    def make_ngram(start: Column) -> Column:
        return F.struct(
            F.array_join(F.slice(words, start, n), " ").alias("text"),
            start.alias("start"),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.text == F.get(sorted_ngrams, i - 1).text) | (
                ngram.text == F.get(sorted_ngrams, i + 1).text
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(dup_starts: Column) -> Column:
        increments = F.transform(
            dup_starts,
            lambda start, i: F.least(start - F.get(dup_starts, i - 1), F.lit(n)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    exact_count = _let(
        _let(F.sort_array(F.transform(starts, make_ngram)), find_duplicate_starts),
        count_covered_words,
    )
    all_distinct = F.size(F.array_distinct(hashes)) == F.size(words) - (n - 1)
    return F.when(F.size(words) <= n, 0).when(all_distinct, 0).otherwise(exact_count)
