"""Test source mixing against a reference budget allocation and weighted fair queuing properties."""

from itertools import cycle

import numpy as np
import pandas as pd
import pytest

from footfall.llm import queries
from footfall.llm.mixing import mix_sources
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_dirty_input,
    split_words,
)
from tests.support import to_pandas


def reference_mix_targets(sizes, weights, budget, max_epochs):
    targets, remaining = {}, dict(weights)
    while remaining:
        scale = (budget - sum(targets.values())) / sum(remaining.values())
        capped = {
            source: max_epochs * sizes[source]
            for source in remaining
            if scale * remaining[source] > max_epochs * sizes[source]
        }
        if not capped:
            return targets | {
                source: scale * weight for source, weight in remaining.items()
            }
        targets |= capped
        remaining = {
            source: weight
            for source, weight in remaining.items()
            if source not in capped
        }
    return targets


def assert_standard_mix(usage_pdf, texts, sources):
    assert usage_pdf["size"].to_list() == [len(split_words(text)) for text in texts]
    source_names = sorted(set(sources), key=lambda name: (name is None, name))
    rows_by_source = {
        name: usage_pdf[[source == name for source in sources]] for name in source_names
    }
    sizes = {name: rows["size"].sum() for name, rows in rows_by_source.items()}
    budget = 1.5 * sum(sizes.values())
    targets = reference_mix_targets(
        sizes, dict(zip(source_names, cycle((3, 1, 2)))), budget, 2
    )
    for name, rows in rows_by_source.items():
        assert rows.source_size.eq(sizes[name]).all()
        np.testing.assert_allclose(rows.target, targets[name])
        assert abs(rows.taken.sum() - targets[name]) <= rows["size"].max()
    assert (
        usage_pdf.taken <= 2 * usage_pdf["size"]
    ).all() and 0 <= budget - usage_pdf.taken.sum() < usage_pdf["size"].max()


def test_mix_meets_targets_with_edge_cases_and_skewed_sources(spark, many_partitions):
    source_names = ["hot", "hot", "hot", None, "", "Z", "é", "￿", "😀"]
    texts = [
        generate_text(0, 20_000),
        None,
        *EDGE_CASE_TEXTS,
        *(generate_text(seed % 50, 100) for seed in range(900)),
    ]
    sources = [
        "long",
        "wordless",
        *(source_names[i % len(source_names)] for i in range(len(texts) - 2)),
    ]
    docs_df = documents(spark, texts, source=sources)
    usage_pdf = to_pandas(queries.standard_mix(docs_df).usage(), "doc_id")
    assert_standard_mix(usage_pdf, texts, sources)

    mix = queries.standard_mix(make_dirty_input(docs_df))
    assert to_pandas(mix.usage(), "doc_id").equals(usage_pdf)
    mixed_pdf = to_pandas(mix.mixed(), "doc_id")
    assert (
        list(mixed_pdf) == make_dirty_input(docs_df).columns
        and mixed_pdf.position.eq("extra").all()
    )
    assert (
        mixed_pdf.doc_id.to_list()
        == usage_pdf.doc_id.repeat(usage_pdf.copies).to_list()
    )


def test_every_mix_prefix_matches_target_weights(spark, many_partitions):
    docs_df = documents(
        spark, [generate_text(0, 10)] * 600, source=["a", None, "unwanted"] * 200
    )
    mix = mix_sources(docs_df, {"a": 3, None: 1}, budget_share=0.6, max_epochs=2)
    mixed_pdf = to_pandas(mix.mixed(position="place"), "place")
    assert mixed_pdf.place.to_list() == list(
        range(0, 3_600, 10)
    ) and "unwanted" not in set(mixed_pdf.source)
    assert (
        np.abs(mixed_pdf.source.eq("a").cumsum() - 0.75 * np.arange(1, 361)).max() <= 1
    )
    first_epoch_ids = mixed_pdf[mixed_pdf.source == "a"].doc_id[:200]
    assert first_epoch_ids.is_unique and not first_epoch_ids.is_monotonic_increasing


def test_oversized_budget_is_capped_at_max_epochs(spark):
    usage_df = mix_sources(
        documents(spark, ["a b", "c"], source=["x", "y"]),
        [1, 5],
        budget_share=9,
        max_epochs=3,
    ).usage()
    assert to_pandas(usage_df, "doc_id")[["target", "taken"]].to_numpy().tolist() == [
        [6, 6],
        [3, 3],
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_samples_nothing_from_corpus_without_words(spark, texts):
    assert to_pandas(
        mix_sources(documents(spark, texts), [1]).usage()
    ).taken.to_list() == [0] * len(texts)


def test_source_mix_query_meets_targets(spark, small_dir):
    docs_pdf = pd.read_parquet(f"{small_dir}/documents.parquet").sort_values("doc_id")
    assert_standard_mix(
        to_pandas(queries.source_mix(spark, small_dir), "doc_id"),
        docs_pdf.text,
        docs_pdf.source.to_list(),
    )
