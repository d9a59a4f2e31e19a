"""Test the quality rules against reference counts, and their cutoffs against the exact binomial CDF."""

import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import comb

import pandas as pd
import pytest
from pyspark.sql import functions as F

from footfall.llm import queries
from footfall.llm.quality_rules import (
    QualityPolicy,
    Rule,
    binomial_critical_value,
    choose_cutoffs,
    apply_quality_rules,
    filter_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    label_frame,
    generate_text,
    collect_sorted_rows,
    load_texts,
    make_dirty_input,
    split_words,
)
from tests.support import to_pandas, physical_plan

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * num_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    )


def exact_binomial_threshold(trials, rate, alpha):
    rate = Fraction(str(rate))
    pmf = (
        comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(int(trials * rate) + 1)
    )
    return sum(tail <= alpha for tail in accumulate(pmf)) - 1


def text_with_symbols(seed, num_symbols):
    return f"{generate_text(seed, 100)}{'#' * num_symbols}"


@pytest.mark.parametrize(("rate", "level"), [(0.05, 0.01), (0.5, 0.2)])
def test_critical_value_matches_exact_binomial_test(spark, rate, level):
    sizes = [0, 1, 3, 89, 90, 130, 500, 2_000]
    critical_values_df = spark.createDataFrame(sizes, "bigint").select(
        "value", binomial_critical_value(F.col("value"), rate, level)
    )
    assert collect_sorted_rows(critical_values_df) == [
        (size, exact_binomial_threshold(size, rate, level)) for size in sizes
    ]


def test_edge_case_counts_match_reference(spark):
    eight_words = "a b c d e f g h"
    filler = [f"w{i}" for i in range(42)]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(junk, range(4)),
        *(
            eight_words,
            "x " * 8,
            "x " * 9,
            f"{eight_words}\n \n \n{eight_words}\n{eight_words}\r\n",
        ),
        # 18 of 60 words is exactly at the repetition threshold, and 18 of 59 exceeds it.
        *(
            f"{eight_words} i {' '.join(filler[:size])} {eight_words} i"
            for size in (42, 41)
        ),
        *(" ".join(filler[:size]) for size in (19, 20)),
        f"{generate_text(0, 40_000)} {generate_text(0, 500)}",
    ]
    docs_df = make_dirty_input(documents(spark, texts))
    cutoffs_df = choose_cutoffs(docs_df, label_frame(spark, []))
    results_df = apply_quality_rules(docs_df, cutoffs_df)
    input_rows = docs_df.select("doc_id", "text").collect()
    assert Counter(collect_sorted_rows(results_df.select(BASE_COLUMNS))) == Counter(
        (doc_id, *reference_quality_counts(text)) for doc_id, text in input_rows
    )
    assert results_df.where("kept = base_failed").count() == 0

    filtered_df = filter_documents(docs_df, cutoffs_df)
    assert Counter(filtered_df.collect()) == Counter(
        row for row in docs_df.collect() if not reference_quality_counts(row.text)[-1]
    )
    assert not re.search("Python|Pandas|Arrow", physical_plan(filtered_df))


def test_selects_best_statistically_supported_cutoff_per_stratum(spark):
    policy = QualityPolicy(rules={"symbols": Rule("n_symbols", 50, 10)}, steps=5)
    critical_value = exact_binomial_threshold(200, 0.05, 0.05 / 4)
    # Symbol counts of each stratum's good documents. Every stratum also has bad documents with 25 and 45 symbols.
    good_symbol_counts = {
        "clean": [0] * 200,
        "at the limit": [0] * (200 - critical_value) + [30] * critical_value,
        None: [0] * (199 - critical_value) + [30] * (critical_value + 1),
        "few labels": [0] * 60,
    }
    cases = [
        (lang, count, 1)
        for lang, counts in good_symbol_counts.items()
        for count in counts
    ]
    cases += [
        (lang, count, 0) for lang in good_symbol_counts for count in [25, 45] * 10
    ]
    cases += [("clean", 20, None), ("clean", 21, None), ("unlabelled", 99, None)]
    langs, counts, labels = zip(*cases, strict=True)
    docs_df = documents(
        spark,
        [text_with_symbols(*seed_and_count) for seed_and_count in enumerate(counts)],
        lang=langs,
    )
    cutoffs_df = choose_cutoffs(
        make_dirty_input(docs_df), make_dirty_input(label_frame(spark, labels)), policy
    )

    cutoffs_by_stratum = {
        row.stratum: (row.cutoffs.symbols, row.good_rejected, row.n_good)
        for row in cutoffs_df.collect()
    }
    assert cutoffs_by_stratum == {
        "clean": (20, 0, 200),
        "at the limit": (20, critical_value, 200),
        None: (40, 0, 200),
        "few labels": (None, 0, 60),
    }
    results = collect_sorted_rows(
        apply_quality_rules(docs_df, cutoffs_df, policy).select(
            "doc_id", "kept", "failed_rules"
        )
    )
    assert [row[1:] for row in results[-3:]] == [
        (True, []),
        (False, ["symbols"]),
        (True, []),
    ]


def test_empty_input_returns_no_results(spark):
    docs_df = documents(spark, [])
    assert (
        apply_quality_rules(
            docs_df, choose_cutoffs(docs_df, label_frame(spark, [1, 0]))
        ).count()
        == 0
    )


def test_quality_query_matches_reference_counts_and_retains_good_documents(
    spark, small_dir
):
    results_df = queries.quality_verdicts(spark, small_dir)
    expected = [
        (doc_id, *reference_quality_counts(text))
        for doc_id, text in load_texts(small_dir).items()
    ]
    assert collect_sorted_rows(results_df.select(BASE_COLUMNS)) == expected
    labelled_pdf = to_pandas(results_df).merge(
        pd.read_parquet(f"{small_dir}/labels.parquet")
    )
    assert not labelled_pdf[labelled_pdf.base_failed].kept.any()
    assert labelled_pdf.query("quality == 1 and not base_failed").kept.mean() > 0.98
    assert labelled_pdf.query("quality == 0").kept.mean() < 0.4
