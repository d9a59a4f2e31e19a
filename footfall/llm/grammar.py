"""Re-Pair compression of one shard of token ids (Larsson and Moffat 2000), with random access.

The most frequent pairs of adjacent symbols are repeatedly replaced with new symbols. Each pass replaces many
pairs at once, resolving overlaps in favour of the more frequent pair. A pair below the frequency threshold
never becomes frequent again, so later passes count only the remaining candidate positions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from footfall.functions.vectors import take_unchecked
from footfall.llm.arrays import binary_slices, flatten_to_bytes, lengths_to_offsets
from footfall.llm.tokens import ID_TYPE

GRAMMAR_COLUMNS = (
    "alphabet binary, rules binary, lengths binary, sequence binary, marks binary"
)

# A rule uses as much storage as four symbols, so replacing a less frequent pair saves no space.
MIN_PAIR_FREQUENCY = 5

# Number of compressed symbols between seek index entries. Each entry stores an uncompressed token offset.
SEEK_INDEX_INTERVAL = 256

# Maximum number of rules created in the first pass. The limit quadruples with each later pass.
_INITIAL_RULE_LIMIT = 256

_SEEK_INDEX_DTYPE = np.dtype("<i8")
_KEY_BATCH_SIZE = 2**15
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


@dataclass(frozen=True, eq=False)
class Grammar:
    """Re-Pair grammar where symbol s is the token id `alphabet[s]` or the pair `rules[s - len(alphabet)]`.

    `lengths` holds each symbol's expanded length in tokens, and `sequence` is the compressed symbol sequence.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray
    marks: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> Grammar:
        """Compress token ids by replacing pairs until none is frequent enough or the symbol space is exhausted."""
        ids = ids.astype(np.intp)
        present = np.zeros(int(ids.max(initial=0)) + 1, bool)
        present[ids] = True
        alphabet = np.flatnonzero(present).astype(ID_TYPE)
        dtype = _symbol_type(len(alphabet))
        sequence = take_unchecked((present.cumsum() - 1).astype(dtype), ids)
        lengths = np.ones(len(alphabet), ID_TYPE)

        rules = [np.zeros((0, 2), dtype)]
        limit = _INITIAL_RULE_LIMIT
        candidates = None
        while capacity := np.iinfo(dtype).max + 1 - len(lengths):
            sequence, candidates, new_rules = _replace_frequent_pairs(
                sequence, candidates, min(limit, capacity), len(lengths)
            )
            if not len(new_rules):
                break
            rules.append(new_rules)
            lengths = np.concatenate(
                [lengths, lengths[new_rules].sum(axis=1, dtype=ID_TYPE)]
            )
            limit *= 4
        blocks = sequence[
            : len(sequence) // SEEK_INDEX_INTERVAL * SEEK_INDEX_INTERVAL
        ].reshape(-1, SEEK_INDEX_INTERVAL)
        seek_index = lengths_to_offsets(
            take_unchecked(lengths, blocks).sum(axis=1)
        ).astype(_SEEK_INDEX_DTYPE)
        return cls(alphabet, np.concatenate(rules), lengths, sequence, seek_index)

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decompress the token ids at positions `[start, stop)`, expanding only symbols that overlap the range."""
        first, last = np.searchsorted(self.marks, [start, stop], side="right")
        symbols = self.sequence[
            (first - 1) * SEEK_INDEX_INTERVAL : last * SEEK_INDEX_INTERVAL
        ].astype(np.intp)
        offsets = lengths_to_offsets(self.lengths[symbols]) + (
            self.marks[first - 1] - start
        )
        if not 0 <= start <= stop <= start + offsets[-1]:
            raise IndexError(f"ids {start} to {stop} are not all in this shard")
        symbol_slice = slice(
            np.searchsorted(offsets, 0, side="right") - 1,
            np.searchsorted(offsets, stop - start),
        )
        start_offset = -offsets[symbol_slice.start]
        symbols = symbols[symbol_slice]
        present = np.zeros(len(self.lengths), bool)
        present[symbols] = True
        expansions = binary_slices(*self._expand(np.flatnonzero(present)))
        id_bytes, _ = flatten_to_bytes(
            expansions.take((present.cumsum(dtype=np.int32) - 1)[symbols])
        )
        return id_bytes.view(ID_TYPE)[start_offset : start_offset + stop - start]

    def _expand(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand the symbols and return the concatenated token ids with each symbol's offset."""
        offsets = lengths_to_offsets(self.lengths[symbols])
        # Write each symbol at its offset, then overwrite nonterminals with their left child, level by level.
        expanded = np.zeros(offsets[-1], self.sequence.dtype)
        positions = offsets[:-1]
        left_children, right_children = np.ascontiguousarray(self.rules.T, np.intp)
        while len(symbols):
            expanded[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= len(self.alphabet))
            rule_ids = symbols[nonterminals] - len(self.alphabet)
            positions = positions[nonterminals]
            left = left_children[rule_ids]
            symbols = np.concatenate([left, right_children[rule_ids]])
            positions = np.concatenate([positions, positions + self.lengths[left]])
        return self.alphabet[expanded], offsets

    def to_columns(self) -> dict[str, bytes]:
        """Serialize to `GRAMMAR_COLUMNS` as little-endian integers, using 16 bits per symbol where sufficient."""
        return {name: array.tobytes() for name, array in vars(self).items()}

    @classmethod
    def from_columns(cls, row: Mapping[str, bytes]) -> Grammar:
        alphabet, lengths = (
            np.frombuffer(row[name], ID_TYPE) for name in ("alphabet", "lengths")
        )
        rules, sequence = (
            np.frombuffer(row[name], _symbol_type(len(alphabet)))
            for name in ("rules", "sequence")
        )
        return cls(
            alphabet,
            rules.reshape(-1, 2),
            lengths,
            sequence,
            np.frombuffer(row["marks"], _SEEK_INDEX_DTYPE),
        )


def _symbol_type(alphabet_size: int) -> np.dtype:
    """Return the narrowest symbol dtype that fits the alphabet with enough headroom for rules."""
    return np.dtype("<u2" if alphabet_size <= 2**16 - 2**13 else "<u4")


def _replace_frequent_pairs(
    sequence: np.ndarray, candidates: np.ndarray | None, limit: int, next_symbol: int
) -> tuple[np.ndarray, np.ndarray | None, np.ndarray]:
    """Create up to `limit` rules. Return the new sequence, its candidate positions (None for all), and the rules."""
    width = sequence.itemsize
    # View each pair of adjacent symbols as a single integer key of twice the width.
    keys = np.ndarray(
        max(len(sequence) - 1, 0), f"<u{2 * width}", sequence, strides=width
    )
    keys = keys.copy() if candidates is None else keys[candidates]
    frequent = _frequent_pairs(keys)
    pairs = frequent[:limit]
    hash_hits, ranks = _probe(keys, pairs)
    matches = np.flatnonzero(
        take_unchecked(pairs, ranks) == take_unchecked(keys, hash_hits)
    )
    hash_hits = (
        hash_hits if candidates is None else take_unchecked(candidates, hash_hits)
    )
    positions, ranks = _drop_overlaps(
        take_unchecked(hash_hits, matches), take_unchecked(ranks, matches)
    )

    is_frequent = np.bincount(ranks, minlength=len(pairs)) >= MIN_PAIR_FREQUENCY
    selected = np.flatnonzero(take_unchecked(is_frequent, ranks))
    positions = take_unchecked(positions, selected)
    sequence[positions] = take_unchecked(
        next_symbol - 1 + is_frequent.cumsum(), take_unchecked(ranks, selected)
    )
    next_candidates = (
        None
        if len(frequent) > limit
        else _next_candidate_positions(hash_hits, positions, len(sequence))
    )
    return (
        np.delete(sequence, positions + 1),
        next_candidates,
        pairs[is_frequent].view(sequence.dtype).reshape(-1, 2),
    )


def _next_candidate_positions(
    hash_hits: np.ndarray, replaced: np.ndarray, length: int
) -> np.ndarray:
    """Return positions in the compacted sequence that may hold a remaining frequent pair or a newly formed pair."""
    is_candidate = np.zeros(length, bool)
    is_deleted = np.zeros(length, bool)
    is_candidate[hash_hits] = is_candidate[replaced - 1] = is_candidate[
        replaced + 1
    ] = is_deleted[replaced + 1] = True
    positions = np.flatnonzero(is_candidate)
    deleted_mask = is_deleted[positions]
    positions = (positions - deleted_mask.cumsum())[~deleted_mask]
    return positions[: np.searchsorted(positions, length - len(replaced) - 1)]


def _frequent_pairs(keys: np.ndarray) -> np.ndarray:
    """Return the pair keys that occur at least `MIN_PAIR_FREQUENCY` times, most frequent first."""
    # After sorting, a key with n occurrences gives n - lag consecutive matches of keys[i] == keys[i + lag].
    keys, lag = np.sort(keys), MIN_PAIR_FREQUENCY - 1
    starts, ends = (
        np.flatnonzero(np.diff(keys[lag:] == keys[:-lag], prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    return keys[starts[np.argsort(starts - ends, kind="stable")]]


def _probe(keys: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probe a hash table of `pairs`, returning the key index and pair rank for each hash match.

    If two pairs collide, the less frequent one is deferred to a later pass.
    """
    key_bits = 8 * pairs.itemsize
    slot_bits = max(len(pairs).bit_length() + 4, 16)

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return (values * (_GOLDEN_RATIO >> (64 - key_bits))) >> (key_bits - slot_bits)

    is_occupied = np.zeros(2**slot_bits, bool)
    rank_by_slot = np.zeros(2**slot_bits, np.int32)
    occupied_slots, first_ranks = np.unique(hash_to_slots(pairs), return_index=True)
    is_occupied[occupied_slots], rank_by_slot[occupied_slots] = True, first_ranks
    batches = np.array_split(keys, 1 + len(keys) // _KEY_BATCH_SIZE)
    hash_hits = np.flatnonzero(
        np.concatenate(
            [take_unchecked(is_occupied, hash_to_slots(batch)) for batch in batches]
        )
    )
    return hash_hits, take_unchecked(
        rank_by_slot, hash_to_slots(take_unchecked(keys, hash_hits))
    ).astype(np.intp)


def _drop_overlaps(
    positions: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    # Break ties by position parity, keeping every other pair in a run of identical symbols.
    precedence = 2 * ranks + (positions & 1)
    overlap = np.diff(positions) == 1
    prefer_left = precedence[:-1] < precedence[1:]
    keep_mask = np.ones(len(positions), bool)
    keep_mask[1:] &= ~(overlap & prefer_left)
    keep_mask[:-1] &= ~(overlap & ~prefer_left)
    keep_indices = np.flatnonzero(keep_mask)
    return take_unchecked(positions, keep_indices), take_unchecked(ranks, keep_indices)
