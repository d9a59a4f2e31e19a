"""Tests for suffix arrays and substring deduplication against brute-force sorting and window counts."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import queries, repeats
from footfall.llm.repeats import find_repeated_spans, strip_repeated_spans
from footfall.llm.suffix_array import repeated_starts, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    find_repeated_bytes,
    collect_sorted_rows,
    load_texts,
    make_dirty_input,
)

RUNS = st.lists(
    st.tuples(st.lists(st.integers(0, 2), max_size=5), st.integers(1, 5)), max_size=12
)


def expected_rows(texts, min_bytes):
    for doc_id, (data, mask) in zip(
        texts, find_repeated_bytes(texts.values(), min_bytes), strict=True
    ):
        spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        yield doc_id, len(data), [
            {"first": first, "last": last} for first, last in spans
        ], data[~mask].tobytes()


@settings(max_examples=500, database=None)
@given(RUNS, st.integers(1, 6))
def test_suffix_array_sorts_suffixes_and_finds_repeats(runs, length):
    text = [symbol for motif, count in runs for symbol in motif * count]
    assert suffix_array(text) == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    windows = [text[start : start + length] for start in range(len(text) - length + 1)]
    assert repeated_starts(text, length) == [
        start for start, window in enumerate(windows) if windows.count(window) > 1
    ]


@pytest.mark.parametrize("segments_per_array", [500, 2])
def test_repeated_spans_match_brute_force_on_injected_repeats_and_edge_cases(
    spark, monkeypatch, segments_per_array
):
    monkeypatch.setattr(repeats, "SEGMENTS_PER_ARRAY", segments_per_array)
    passage = generate_text(1, 40)
    base_text = generate_text(2, 300)
    long_text = generate_text(3, 45_000)
    digits = "".join(map(str, range(100, 200)))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, seed % 30)} {passage} {generate_text(-seed - 99, seed % 7)}"
            for seed in range(100, 160)
        ),
        *(replace_random_words(base_text, seed, seed % 4) for seed in range(12)),
        *(long_text, long_text[120_000:130_000]),
        # Repeats of exactly min_bytes, one byte shorter, and one that spans two adjacent documents.
        *(
            f"<{digits[:100]}>",
            f"[{digits[:100]}]",
            f"<{digits[100:199]}>",
            f"[{digits[100:199]}]",
        ),
        *(digits[200:], digits[200:250], digits[250:]),
        *(
            "a" * 100,
            "b" * 101,
            "cd" * 51,
            "efg " * 3_000,
            f"{generate_text(4, 50)} and {generate_text(4, 50)}",
        ),
    ]
    result = find_repeated_spans(
        make_dirty_input(documents(spark, texts)), min_bytes=100
    )
    assert collect_sorted_rows(result) == list(
        expected_rows(dict(enumerate(texts)), 100)
    )


@pytest.mark.parametrize("width", [1, 15])
def test_repeated_spans_match_brute_force_on_binary_alphabet(spark, width):
    rng = random.Random(width)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(80)] + [
        "c"
    ]
    assert collect_sorted_rows(
        find_repeated_spans(documents(spark, texts), width)
    ) == list(expected_rows(dict(enumerate(texts)), width))


def test_strip_repeated_spans_respects_utf8_boundaries(spark):
    # In UTF-8, é and © share their last byte, and 漢 and 漣 share their first two bytes.
    texts = ["aé0123456789漢b", "c©0123456789漣d", None, "unrepeated", ""]
    docs = make_dirty_input(documents(spark, texts))
    stripped_df = strip_repeated_spans(docs, min_bytes=10)
    assert stripped_df.columns == docs.columns
    assert [row[1] for row in collect_sorted_rows(stripped_df)] == [
        "ab",
        "cd",
        None,
        "unrepeated",
        "",
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_spans(documents(spark, [])).count() == 0


def test_repeated_passages_query_matches_brute_force(spark, tiny_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(stripped),
            len(spans),
            hashlib.sha256(stripped).hexdigest(),
        )
        for doc_id, size, spans, stripped in expected_rows(load_texts(tiny_dir), 400)
    ]
    assert collect_sorted_rows(queries.repeated_passages(spark, tiny_dir)) == expected


def test_repeated_passages_query_counts_bytes_not_words(spark, tmp_path):
    # Synthetic data: 100 words in 399 bytes, and one 200-character word in 400 bytes.
    many_words = " ".join(map(str, range(100, 200)))
    multibyte_word = "".join(map(chr, range(0x100, 0x100 + 200)))
    texts = [
        f"<{many_words}>",
        f"[{many_words}]",
        f"<{multibyte_word}>",
        f"[{multibyte_word}]",
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    digests = [
        hashlib.sha256(stripped.encode()).hexdigest()
        for stripped in (*texts[:2], "<>", "[]")
    ]
    assert collect_sorted_rows(queries.repeated_passages(spark, str(tmp_path))) == [
        (0, 401, 0, 0, digests[0]),
        (1, 401, 0, 0, digests[1]),
        (2, 402, 400, 1, digests[2]),
        (3, 402, 400, 1, digests[3]),
    ]
