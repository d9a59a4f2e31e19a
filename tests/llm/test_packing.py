"""Test sequence packing against a brute-force best-fit search and by reconstructing the documents."""

import zlib
from itertools import count

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import queries
from footfall.llm.packing import assemble_sequences, best_fit_decreasing, pack_documents
from footfall.llm.tokens import tokenizer_path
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
from tests.support import to_pandas

TOKENIZER = "byte_bpe_50k.json"


def pack(docs_df, **options):
    return pack_documents(docs_df, tokenizer_path(TOKENIZER), end_id=0, **options)


def assert_contiguous(chunks_pdf, capacity):
    for _, sequence in chunks_pdf.sort_values("offset").groupby("sequence_id"):
        assert (
            sequence.offset.to_list()
            == (sequence.length.cumsum() - sequence.length).to_list()
        )
        assert sequence.length.sum() <= capacity


@settings(database=None)
@given(
    st.integers(1, 33).flatmap(
        lambda max_len: st.tuples(
            st.just(max_len), st.lists(st.integers(1, max_len), max_size=60)
        )
    )
)
def test_best_fit_selects_tightest_open_sequence(case):
    capacity, lengths = case
    placements = best_fit_decreasing(lengths, capacity, count())
    free_space = {}
    for length, (sequence_id, offset) in sorted(
        zip(lengths, placements, strict=True), key=lambda item: -item[0]
    ):
        best_fit_space = min(
            (space for space in free_space.values() if space >= length),
            default=capacity,
        )
        assert (
            free_space.get(sequence_id, capacity) == capacity - offset == best_fit_space
        )
        free_space[sequence_id] = best_fit_space - length


def test_packs_each_token_once_with_edge_cases_and_duplicates(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *(generate_text(seed % 9, seed) for seed in range(50)),
    ]
    docs_df = make_dirty_input(documents(spark, texts))
    chunks_pdf = to_pandas(
        pack(docs_df, capacity=48, pool_size=16), "doc_id", "copy", "start"
    )
    assert_contiguous(chunks_pdf, 48)
    expected = {
        (doc_id, copy_index): id_bytes(reference_token_ids(TOKENIZER, text, 0))
        for doc_id, text in enumerate(texts)
        for copy_index in range(2 if doc_id % 3 == 0 else 1)
    }
    assert (
        chunks_pdf.groupby(["doc_id", "copy"]).ids.agg(b"".join).to_dict() == expected
    )
    assert (chunks_pdf.start % 48 == 0).all()
    assert chunks_pdf.equals(
        to_pandas(
            pack(docs_df.repartition(2), capacity=48, pool_size=16),
            "doc_id",
            "copy",
            "start",
        )
    )


def test_packs_all_copies_when_duplicates_exceed_pool_size(spark):
    chunks_pdf = to_pandas(
        pack(
            documents(spark, ["a b c"] * 40, doc_id=[1] * 40), capacity=16, pool_size=4
        )
    )
    assert_contiguous(chunks_pdf, 16)
    assert (
        sorted(chunks_pdf["copy"]) == list(range(40))
        and chunks_pdf.sequence_id.nunique() == 10
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    texts = ["a b c d e", "f g h i", "j k l"]
    sequences_df = assemble_sequences(
        pack(documents(spark, [*texts, ""]), capacity=8), pad_id=9, capacity=8
    )
    six_tokens, five_tokens, four_tokens = (
        reference_token_ids(TOKENIZER, text, 0) for text in texts
    )
    expected = [
        (4, [0], id_bytes(four_tokens)),
        (5, [0], id_bytes([*five_tokens, 9, 9, 9])),
        (7, [0, 6], id_bytes([*six_tokens, 0, 9])),
    ]
    assert collect_sorted_rows(sequences_df.drop("sequence_id")) == expected


def test_empty_input_returns_no_chunks(spark):
    assert pack(documents(spark, [])).count() == 0


def test_packing_query_covers_corpus_with_low_padding_overhead(spark, small_dir):
    tokens_by_doc = {
        doc_id: reference_token_ids(TOKENIZER, text, 0)
        for doc_id, text in load_texts(small_dir).items()
    }
    chunks_pdf = to_pandas(queries.packed_pieces(spark, small_dir))
    assert_contiguous(chunks_pdf, 1024)
    assert chunks_pdf.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    for chunk in chunks_pdf.itertuples():
        assert chunk.ids_crc32 == zlib.crc32(
            id_bytes(
                tokens_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
            )
        )
        assert chunk.doc_tokens == len(tokens_by_doc[chunk.doc_id])
    assert chunks_pdf.sequence_id.nunique() <= np.ceil(
        1.01 * chunks_pdf.length.sum() / 1024
    )
