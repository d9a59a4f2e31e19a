"""Exact round-trip tests for tokenization, grammar compression and the token store."""

import cProfile
import threading
import weakref
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, normalizers

from footfall.llm import queries, tokens
from footfall.llm.grammar import Grammar
from footfall.llm.token_store import (
    read_token_store,
    with_corpus_start,
    write_token_store,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    id_bytes,
    reference_token_ids,
    generate_text,
    collect_sorted_rows,
    load_texts,
    make_dirty_input,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *"ab A1,.' \n\t\ré×Σ \u0085 ́漢🙂",
    "'s",
    "  ",
    "<|endoftext|>",
    *"Äßÿ!-#",
]


def assert_matches_reference_tokenizer(encoder, name, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(name, text, 7) for text in texts
    ]


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(deadline=None, max_examples=150, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    with tokens.borrowed_encoder(tokens.tokenizer_path(name)) as encoder:
        assert encoder.cuts_texts
        assert_matches_reference_tokenizer(encoder, name, texts)


def test_encoder_is_reused_across_tasks_and_freed_when_idle(monkeypatch):
    with tokens.borrowed_encoder(tokens.tokenizer_path(WORDS)) as encoder:
        encoder_ref = weakref.ref(encoder)
    monkeypatch.setattr(tokens, "IDLE_SECONDS", 0.01)
    with tokens.borrowed_encoder(tokens.tokenizer_path(WORDS)) as encoder:
        assert encoder is encoder_ref()
        weakref.finalize(encoder, (freed := threading.Event()).set)
    del encoder
    assert freed.wait(10)


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 30_000)
    encoder = tokens.Encoder(tokens.tokenizer_path(BYTES))
    for seed in range(5):
        assert_matches_reference_tokenizer(
            encoder, BYTES, [generate_text(seed, 300), *EDGE_CASE_TEXTS]
        )


def test_uncached_words_are_encoded_in_batches():
    # Synthetic vocabulary.
    words = ["".join(letters) for letters in product("abcdeéßü", repeat=4)]
    texts = [" ".join(words), "\n".join(words).title()]
    encoder = tokens.Encoder(tokens.tokenizer_path(WORDS))
    with cProfile.Profile(builtins=False) as profile:
        assert_matches_reference_tokenizer(encoder, WORDS, texts)
    assert (
        sum(
            entry.callcount
            for entry in profile.getstats()
            if entry.code.co_filename == tokens.__file__
        )
        < 100
    )


def test_prepend_normalizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path(BYTES))
    tokenizer.normalizer = normalizers.Prepend("_")
    tokenizer.save(str(tmp_path / "marking.json"))
    ids, _ = tokens.Encoder(str(tmp_path / "marking.json")).encode(
        pa.array(["one two, three"]), 0
    )
    assert ids.tolist() == [*tokenizer.encode("one two, three").ids, 0]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 4), max_size=6), st.integers(1, 200)),
        max_size=12,
    ),
    st.data(),
)
def test_serialized_grammar_round_trips_any_range(runs, data):
    ids = np.array(
        [value for motif, count in runs for value in motif * count], np.uint32
    )
    grammar = Grammar.from_columns(Grammar.compress(ids).to_columns())
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.extract(0, len(ids)).tolist() == ids.tolist()
    assert grammar.extract(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("vocabulary", [50, 200_000])
def test_nested_rules_track_expansion_lengths(vocabulary):
    rng = np.random.default_rng(0)
    noise = rng.integers(vocabulary, size=100_000)
    passage = rng.integers(vocabulary, size=500)
    ids = np.concatenate([noise, np.tile(passage, 400)]).astype(np.uint32)
    grammar = Grammar.from_columns(Grammar.compress(ids).to_columns())
    assert len(grammar.sequence) < 102_000 and grammar.lengths.max() >= 500
    np.testing.assert_array_equal(
        grammar.lengths[len(grammar.alphabet) :],
        grammar.lengths[grammar.rules].sum(axis=1),
    )
    for start in rng.integers(len(ids) - 700, size=50):
        np.testing.assert_array_equal(
            grammar.extract(start, start + 700), ids[start : start + 700]
        )
    with pytest.raises(IndexError):
        grammar.extract(0, len(ids) + 1)


def test_sharded_store_round_trips_edge_case_rows(spark, tmp_path, many_partitions):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 60_000),
        "x" * 5_000,
        *(generate_text(seed % 20, 80) for seed in range(60)),
    ]
    doc_ids = [7 * i - 30 for i in range(len(texts))]
    docs = make_dirty_input(
        documents(
            spark, [*texts, "the larger text of its id"], doc_id=[*doc_ids, doc_ids[3]]
        )
    )
    write_token_store(
        docs, str(tmp_path), tokens.tokenizer_path(WORDS), end_id=2, shard_bytes=2_000
    )

    token_ids = [reference_token_ids(WORDS, text, 2) for text in texts]
    expected = list(
        zip(
            doc_ids,
            accumulate(map(len, token_ids), initial=0),
            map(id_bytes, token_ids),
            strict=False,
        )
    )
    stored_df = with_corpus_start(read_token_store(spark, str(tmp_path)), str(tmp_path))
    assert collect_sorted_rows(stored_df.select("doc_id", "start", "ids")) == expected
    assert stored_df.select("shard").distinct().count() > 10
    subset_df = read_token_store(
        spark, str(tmp_path), doc_ids=(doc_ids[21] - 1, doc_ids[30])
    )
    assert (
        collect_sorted_rows(
            with_corpus_start(subset_df, str(tmp_path)).select("doc_id", "start", "ids")
        )
        == expected[21:31]
    )


def test_empty_store_is_readable_and_rejects_overwrite(spark, tmp_path):
    args = documents(spark, []), str(tmp_path), tokens.tokenizer_path(WORDS), 2
    write_token_store(*args)
    assert (
        with_corpus_start(read_token_store(spark, str(tmp_path)), str(tmp_path)).count()
        == 0
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(*args)


def test_round_trip_query_matches_reference_tokenizer(spark, tiny_dir):
    ids_by_doc = {
        doc_id: reference_token_ids(WORDS, text, 2)
        for doc_id, text in load_texts(tiny_dir).items()
    }
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, next(offsets), len(ids), zlib.crc32(id_bytes(ids)))
        for doc_id, ids in ids_by_doc.items()
    ]
    assert (
        collect_sorted_rows(queries.token_store_round_trip(spark, tiny_dir)) == expected
    )
