"""Word shingle sets, and blocks of similar sets delta-encoded against a common pivot."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from footfall.llm.arrays import lengths_to_offsets, run_starts

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SHINGLE_BATCH_SIZE = 2_048


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles, after ASCII lowercasing.

    A text with fewer words yields a single shingle of all its words. A null text, or one without words, yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = tokens.flatten().cast(pa.large_binary()).dictionary_encode()
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    word_hashes = vocab_hashes[encoded.indices.to_numpy()[is_word]]

    # ngram_hashes[n] holds the hash of the (n + 1)-gram starting at each word.
    ngram_hashes = [word_hashes]
    for n in range(1, width):
        mixed = ngram_hashes[-1][:-1] * _HASH_MULTIPLIER
        ngram_hashes.append((mixed ^ (mixed >> 32)) + word_hashes[n:])

    sets = []
    for start, end in pairwise(
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()].tolist()
    ):
        n = max(min(width, end - start) - 1, 0)
        shingles = np.sort(ngram_hashes[n][start : end - n].view(np.int64))
        sets.append(shingles[run_starts(shingles)])
    return sets


def majority_shingles(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the shingles found in more than half of the sets. This minimizes the total symmetric difference."""
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    return shingles[2 * counts > len(sets)]


def meets_jaccard_threshold(
    overlap: np.ndarray | int, size_sum: np.ndarray | int, threshold: Fraction
) -> np.ndarray | bool:
    """Check whether two sets with this overlap and sum of sizes meet the Jaccard threshold, in exact arithmetic."""
    return threshold.denominator * overlap >= threshold.numerator * (size_sum - overlap)


def contains(shingles: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of which `values` are in the sorted array `shingles`."""
    return np.searchsorted(shingles, values, side="right") > np.searchsorted(
        shingles, values
    )


@dataclass(frozen=True, eq=False)
class Block:
    """Delta-encoded shingle sets with their `ids`, document counts (`copies`) and `sizes`.

    The set at index `owners[i]` differs from the pivot by the shingle `changes[i]`, which is added if `signs[i]`
    is 1 and removed if it is -1. `changes` is sorted.
    """

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    pivot: np.ndarray
    changes: np.ndarray
    owners: np.ndarray
    signs: np.ndarray

    @classmethod
    def around(
        cls,
        pivot: np.ndarray,
        sets: Sequence[np.ndarray],
        ids: np.ndarray,
        copies: np.ndarray,
    ) -> Block:
        deltas = [np.setxor1d(pivot, shingles, assume_unique=True) for shingles in sets]
        changes = np.concatenate(deltas)
        order = np.argsort(changes)
        set_indices = np.arange(len(sets), dtype=np.int32).repeat([*map(len, deltas)])[
            order
        ]
        signs = np.where(contains(pivot, changes[order]), -1, 1).astype(np.int8)
        return cls(
            ids,
            copies,
            np.array([*map(len, sets)]),
            pivot,
            changes[order],
            set_indices,
            signs,
        )

    def overlaps(self, other: Block) -> np.ndarray:
        """Return pairwise intersection sizes with the sets in `other`. The diagonal is invalid if `other` is `self`.

        Only the pivots are intersected directly. Applying the deltas of `other` gives this pivot's overlap with
        each of its sets, and applying this block's deltas then gives the overlap for every pair.
        """
        pivot_overlaps = np.count_nonzero(
            contains(self.pivot, other.pivot)
        ) + other._gains_on(self.pivot)
        overlaps = pivot_overlaps + self._gains_on(other.pivot)[:, None]
        if other is self:
            shared_changes = np.unique(
                self.changes[1:][self.changes[1:] == self.changes[:-1]]
            )
        else:
            shared_changes = np.unique(
                self.changes[contains(other.changes, self.changes)]
            )
        for start in range(0, len(shared_changes), _SHINGLE_BATCH_SIZE):
            shingles = shared_changes[start : start + _SHINGLE_BATCH_SIZE]
            overlaps += (
                self._signs_for(shingles) @ other._signs_for(shingles).T
            ).astype(np.int64)
        return overlaps

    def links(self, other: Block, threshold: Fraction) -> np.ndarray:
        """Summarize the similarity graph between two blocks, or within one, without building an edge list.

        Returns three rows with one column per matched set: its id, the number of documents it matches in this
        block pair, and the minimum id in its local connected component.
        """
        adjacency = meets_jaccard_threshold(
            self.overlaps(other), self.sizes[:, None] + other.sizes, threshold
        )
        if other is self:
            np.fill_diagonal(adjacency, True)
        labels, other_labels = _propagate_min_labels(adjacency, self.ids, other.ids)
        if other is self:
            summary = np.array(
                [self.ids, adjacency @ self.copies - self.copies, labels]
            )
        else:
            summary = np.hstack(
                [
                    [self.ids, adjacency @ other.copies, labels],
                    [other.ids, self.copies @ adjacency, other_labels],
                ]
            )
        return summary[:, summary[1] > 0]

    def _gains_on(self, shingles: np.ndarray) -> np.ndarray:
        """Return each set's overlap with `shingles` minus the pivot's overlap."""
        return np.bincount(
            self.owners, self.signs * contains(shingles, self.changes), len(self.ids)
        ).astype(np.int64)

    def _signs_for(self, shingles: np.ndarray) -> np.ndarray:
        mask = contains(shingles, self.changes)
        signs = np.zeros((len(self.ids), len(shingles)), np.float32)
        signs[self.owners[mask], np.searchsorted(shingles, self.changes[mask])] = (
            self.signs[mask]
        )
        return signs


def _propagate_min_labels(
    adjacency: np.ndarray, row_labels: np.ndarray, col_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sentinel = np.iinfo(np.int64).max
    while True:
        col_labels = np.minimum(
            col_labels, np.where(adjacency, row_labels[:, None], sentinel).min(axis=0)
        )
        new_row_labels = np.minimum(
            row_labels, np.where(adjacency, col_labels, sentinel).min(axis=1)
        )
        if np.array_equal(new_row_labels, row_labels):
            return row_labels, col_labels
        row_labels = new_row_labels
