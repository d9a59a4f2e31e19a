"""Minimizer-based text segmentation, which puts identical byte windows in segments with the same anchor.

A window's anchor is its minimizer: the leftmost fixed-length substring with the smallest hash (Roberts et al.
2004). It depends only on the window. Consecutive windows usually share an anchor, and each such run is a segment.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from footfall.llm.arrays import batches_by_group, bounded_batches, run_starts
from footfall.llm.suffix_array import repeated_starts

# `lead` is the anchor's byte offset in the segment. `copies` counts consecutive identical segments in periodic text.
SEGMENT_COLUMNS = ("anchor", "digest", "start", "windows", "lead", "copies")

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOW_BATCH_SIZE = 2**17
_TEXT_BATCH_BYTES = 4 * 2**20
_MATCH_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Anchoring:
    """A minimizer scheme with windows of `window` bytes and anchors of `anchor` bytes."""

    window: int
    anchor: int

    def segments(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Segment rows of `key` and `bytes`, yielding `key` and `SEGMENT_COLUMNS` per run of identical segments."""
        for batch in bounded_batches(batches, "bytes", _TEXT_BATCH_BYTES):
            row_indices, parts = [], []
            for row_idx, data in enumerate(batch["bytes"].to_pylist()):
                for offset in range(0, len(data) - self.window + 1, _WINDOW_BATCH_SIZE):
                    row_indices.append(row_idx)
                    parts.append(
                        self._cut(
                            data[
                                offset : offset + _WINDOW_BATCH_SIZE + self.window - 1
                            ],
                            offset,
                        )
                    )
            if parts:
                keys = batch["key"].take(
                    np.repeat(row_indices, [part.shape[1] for part in parts])
                )
                yield pa.record_batch(
                    [keys, *np.hstack(parts)], names=["key", *SEGMENT_COLUMNS]
                )

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the byte ranges [`first`, `last`) covered by repeated windows. Segments must be sorted by anchor."""

        def to_record_batch(rows: list[list[int]]) -> pa.RecordBatch:
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            return pa.record_batch(
                list(columns), names=["anchor", "digest", "first", "last"]
            )

        matches = []
        for anchor, parts in batches_by_group(batches, "anchor"):
            matches += (
                [anchor, *span]
                for span in self._repeats(
                    [row for part in parts for row in part.to_pylist()]
                )
            )
            if len(matches) > _MATCH_BATCH_SIZE:
                yield to_record_batch(matches)
                matches = []
        yield to_record_batch(matches)

    def _cut(self, data: bytes, offset: int) -> np.ndarray:
        hashes = _rolling_hashes(data, self.anchor)
        # Pack the position into the low bits so that each minimum carries its index and ties go to the leftmost.
        position_bits = (_WINDOW_BATCH_SIZE + self.window).bit_length()
        packed = hashes >> position_bits << position_bits | np.arange(
            len(hashes), dtype=np.uint64
        )
        minima = _sliding_minima(packed, self.window - self.anchor + 1)
        starts = run_starts(minima)
        anchor_pos = (minima[starts] & (2**position_bits - 1)).astype(np.int64)
        n_windows = np.diff(starts, append=len(minima))

        bounds = zip(
            starts.tolist(),
            (starts + n_windows + (self.window - 1)).tolist(),
            strict=True,
        )
        digests = np.array(
            [xxh3_64_intdigest(data[start:end]) for start, end in bounds], np.uint64
        )
        columns = [
            hashes[anchor_pos].view(np.int64),
            digests.view(np.int64),
            starts + offset,
            n_windows,
            anchor_pos - starts,
        ]
        runs = run_starts(digests)
        return np.vstack(
            [np.array(columns)[:, runs], np.diff(runs, append=len(digests))]
        )

    def _repeats(self, segments: list[dict]) -> list[list[int]]:
        """Find repeated spans by building one suffix array over the distinct segments of an anchor.

        Every window contains the whole anchor, so the anchor is collapsed to a single symbol. Each segment ends
        with a unique sentinel, so matches cannot cross segment boundaries.
        """
        text, starts, anchor_symbols = [], [], {}
        for i, segment in enumerate(segments, 1):
            data = segment["bytes"]
            anchor_pos = segment["lead"]
            symbol = anchor_symbols.setdefault(
                data[anchor_pos : anchor_pos + self.anchor], 256 + len(anchor_symbols)
            )
            starts.append(len(text))
            text += [*data[:anchor_pos], symbol, *data[anchor_pos + self.anchor :], -i]

        spans, prev_position = [], None
        for position in repeated_starts(text, self.window - self.anchor + 1):
            if position - 1 == prev_position:
                spans[-1][-1] += 1
            else:
                i = bisect_right(starts, position) - 1
                span_start = position - starts[i]
                spans.append(
                    [segments[i]["digest"], span_start, span_start + self.window]
                )
            prev_position = position
        return spans


@lru_cache
def _powers(size: int) -> tuple[np.ndarray, ...]:
    """Return powers 1 to `size` of the hash base and of its inverse, modulo 2^64."""
    return tuple(
        np.full(size, base, np.uint64).cumprod()
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )


def _rolling_hashes(data: bytes, length: int) -> np.ndarray:
    """Compute a polynomial rolling hash of every substring of `length` bytes."""
    powers, inverses = _powers(1 << len(data).bit_length())
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        np.frombuffer(data, np.uint8) * powers[1 : len(data) + 1], out=prefix_sums[1:]
    )
    return (prefix_sums[length:] - prefix_sums[:-length]) * inverses[
        : len(data) - length + 1
    ]


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
