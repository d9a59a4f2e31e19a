"""Line-level features for the quality model: shape statistics of a line, its neighbours and its document.

The features are vocabulary-independent, so one model works for all languages with space-delimited words.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from footfall.llm.arrays import lengths_to_offsets

# Each class yields one feature, based on the fraction of a line's bytes that belong to it.
BYTE_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "symbols": b"#*$%&<>@^~=+_\\{}[]",
    "bars": b"|",
    "exclamations": b"!?",
    "pauses": b".,;:",
}
SENTENCE_ENDS = b".!?\"'"

SHAPE = (
    *BYTE_CLASSES,
    "log_words",
    "word_length",
    "repeated_words",
    "ends_sentence",
    "is_repeated",
    "log_repeats",
)

# Shape features of the current, previous and next line, plus their length-weighted mean over the document.
FEATURES = 4 * len(SHAPE)

_CLASS_OF_BYTE = np.zeros(256, np.uint8)
for _number, _members in enumerate(BYTE_CLASSES.values(), 1):
    _CLASS_OF_BYTE[list(_members)] = _number


@dataclass(frozen=True)
class Lines:
    """Per-line `features` and byte `lengths` for a batch of documents, with line `counts` per document."""

    features: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


def extract_line_features(texts: pa.Array) -> Lines:
    """Extract features for every non-blank line of each text. Nulls are treated as empty strings."""
    lines, counts, frequencies = [], [], []
    for text in texts.cast(pa.large_binary()).to_pylist():
        doc_lines = [
            line for line in map(bytes.strip, (text or b"").split(b"\n")) if line
        ]
        frequency_by_line = Counter(doc_lines)
        lines += doc_lines
        frequencies += map(frequency_by_line.get, doc_lines)
        counts.append(len(doc_lines))
    lengths = np.fromiter(map(len, lines), np.int64)
    counts = np.array(counts, np.int64)
    if not lines:
        return Lines(np.zeros((0, FEATURES), np.float32), lengths, counts)
    return Lines(
        _add_context_features(
            _shape_features(lines, lengths, np.array(frequencies)),
            lengths,
            counts[counts > 0],
        ),
        lengths,
        counts,
    )


def _shape_features(
    lines: list[bytes], lengths: np.ndarray, frequencies: np.ndarray
) -> np.ndarray:
    data = np.frombuffer(b"".join(lines), np.uint8)
    offsets = lengths_to_offsets(lengths)
    classes = _CLASS_OF_BYTE[data]
    # The square root spreads out the small ratios that distinguish typical lines.
    class_ratios = (
        np.sqrt(
            np.diff(np.searchsorted(np.flatnonzero(classes == class_id), offsets))
            / lengths
        )
        for class_id in range(1, len(BYTE_CLASSES) + 1)
    )
    word_counts, distinct_counts = np.array(
        [(len(words), len(set(words))) for words in map(bytes.split, lines)]
    ).T
    columns = (
        *class_ratios,
        np.log(word_counts) / 4,
        np.log(lengths / word_counts) / 2,
        1 - distinct_counts / word_counts,
        np.isin(data[offsets[1:] - 1], list(SENTENCE_ENDS)),
        frequencies > 1,
        np.log(frequencies) / 2,
    )
    return np.column_stack(columns).astype(np.float32)


def _add_context_features(
    features: np.ndarray, lengths: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    offsets = lengths_to_offsets(counts)
    starts = offsets[:-1]
    prev_features = np.roll(features, 1, axis=0)
    next_features = np.roll(features, -1, axis=0)
    prev_features[starts] = next_features[offsets[1:] - 1] = 0
    doc_means = (
        np.add.reduceat(features * lengths[:, None], starts)
        / np.add.reduceat(lengths, starts)[:, None]
    )
    return np.hstack(
        [
            features,
            prev_features,
            next_features,
            doc_means.astype(np.float32).repeat(counts, axis=0),
        ]
    )
