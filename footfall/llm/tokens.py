"""Turning texts into token ids inside tasks, with the `tokenizers` library.

A corpus repeats its words endlessly, so texts are cut where no token can span the cut and each different
piece goes through the tokenizer only once. The ids are those of encoding each text as a whole.
"""

from __future__ import annotations

import os
import re
import string
import struct
import sys
import threading
from array import array
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import compress, repeat
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from footfall.llm.arrays import binary_slices, flatten_to_bytes

# Ids are stored and handed on as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

REMEMBERED_BYTES = 112 * 2**20

# A Python worker keeps its encoder this long for the next task of the stage, and then frees the memory.
IDLE_SECONDS = 2.0

# What Python needs for a remembered piece beyond its bytes and its ids: two objects and their place in a dict.
_ENTRY_BYTES = 2 * sys.getsizeof(b"") + 56

_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")

# A tokenizer that gives other ids for these texts once they are cut is given whole texts instead.
_PROBES = [
    "One two,  three.\n\nFour's\nSix  é ü,\tfive... 12 345 \n x.y, (z) 漢字 of the  end. ",
    f"{_LATIN_LETTERS} {_LATIN_LETTERS[::-1]}\n",
    ' a b A!! b"c#d$e%f&g(h)i*j+k-l',
]


def tokenizer_path(name: str) -> str:
    """The path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {name} on every machine"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A tokenizer with a bounded memory of the pieces that it has encoded."""

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model, self._spelling = self._tokenizer.model, _spelling(self._tokenizer)
        # The ids, as bytes, of the pieces that have occurred in several batches and of those seen in just one.
        self._common: dict[bytes, bytes] = {}
        self._rare: dict[bytes, bytes] = {}
        self._remembered = 0

        self.cuts_texts = True
        whole = [
            [*self._tokenizer.encode(probe, add_special_tokens=False).ids, 0]
            for probe in _PROBES
        ]
        if not np.array_equal(
            self.encode(pa.array(_PROBES), 0)[0], np.concatenate(whole)
        ):
            self.cuts_texts = False
            self._spelling = None
            self._rare = {}

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by `end_id`, and the texts' offsets in them. Null reads as empty."""
        data, bounds = flatten_to_bytes(texts)
        is_cut = (
            _word_boundaries(data) if self.cuts_texts else np.zeros(len(data) + 1, bool)
        )
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        pieces = binary_slices(data, cuts).dictionary_encode()
        ends = np.searchsorted(cuts, bounds)

        different = _as_list(pieces.dictionary)
        table = self._recall(different)
        table.append(struct.pack("<I", end_id))
        numbers = np.insert(pieces.indices.to_numpy(), ends[1:], len(different))
        ids, offsets = flatten_to_bytes(
            pa.array(table, pa.large_binary()).take(numbers)
        )
        return (
            ids.view(ID_TYPE),
            offsets[ends + np.arange(len(ends))] // ID_TYPE.itemsize,
        )

    def _recall(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of different pieces. The new ones are tokenized together, and remembered."""
        common = list(map(self._common.get, pieces))
        uncommon = _cache_misses(pieces, common)
        rare = list(map(self._rare.pop, uncommon, repeat(None)))
        self._common.update(compress(zip(uncommon, rare, strict=True), rare))
        new = _cache_misses(uncommon, rare)
        learned = self._tokenize(new)

        size = sum(map(len, new)) + sum(map(len, learned)) + len(new) * _ENTRY_BYTES
        if self._remembered + size > REMEMBERED_BYTES:
            self._forget()
        if size <= REMEMBERED_BYTES:
            self._rare.update(zip(new, learned, strict=True))
            self._remembered += size
        return _fill_cache_misses(common, _fill_cache_misses(rare, learned))

    def _tokenize(self, pieces: list[bytes]) -> list[bytes]:
        """Two thirds of the tokenizer's time goes into preparing text for its model, which a plain word can skip."""
        table = np.empty(len(pieces), object)
        is_plain = np.zeros(len(pieces), bool)
        if self._spelling is not None and pieces:
            texts = pa.array(pieces, pa.large_binary()).cast(pa.large_string())
            is_plain = np.array(
                pc.match_substring_regex(texts, f"^{_PLAIN_WORD.pattern}$")
            )
            table[is_plain] = self._tokenize_words(texts.filter(is_plain))
        for place in np.flatnonzero(~is_plain).tolist():
            ids = self._tokenizer.encode(
                pieces[place].decode(), add_special_tokens=False
            ).ids
            table[place] = struct.pack(f"<{len(ids)}I", *ids)
        return table.tolist()

    def _tokenize_words(self, texts: pa.Array) -> np.ndarray:
        """A word that the model sees just as its usual form, in lower case after a space, shares that form's ids."""
        usual = pc.utf8_replace_slice(
            pc.utf8_lower(pc.ascii_ltrim(texts, " ")), 0, 0, " "
        )
        words = self._spelled(texts)
        is_variant = np.array(
            pc.and_(pc.not_equal(texts, usual), pc.equal(words, self._spelled(usual)))
        )
        forms = usual.filter(is_variant).cast(pa.large_binary()).dictionary_encode()
        table = np.empty(len(texts), object)
        table[is_variant] = np.array(self._recall(_as_list(forms.dictionary)), object)[
            forms.indices.to_numpy()
        ]

        ids = array("I")
        ends = [0]
        id_of = attrgetter("id")
        for tokens in map(self._model.tokenize, _as_list(words.filter(~is_variant))):
            ids.extend(map(id_of, tokens))
            ends.append(len(ids))
        table[~is_variant] = binary_slices(
            np.array(ids, ID_TYPE), np.array(ends)
        ).to_numpy(zero_copy_only=False)
        return table

    def _spelled(self, words: pa.Array) -> pa.Array:
        data, bounds = flatten_to_bytes(words)
        letters, offsets = flatten_to_bytes(self._spelling.take(data))
        return binary_slices(letters, offsets[bounds]).cast(pa.large_string())

    def _forget(self) -> None:
        """Drop the rare pieces, and the common ones too if they fill most of the memory."""
        common = self._common
        self._rare = {}
        self._remembered = (
            sum(map(len, common))
            + sum(map(len, common.values()))
            + len(common) * _ENTRY_BYTES
        )
        if self._remembered > REMEMBERED_BYTES * 7 // 8:
            self._common, self._remembered = {}, 0


_idle_encoders: dict[str, tuple[Encoder, threading.Timer]] = {}


@contextmanager
def borrowed_encoder(path: str) -> Iterator[Encoder]:
    """An encoder for one task. Tasks that follow each other in a Python worker share what it has learned."""
    if kept := _idle_encoders.pop(path, None):
        encoder, expiry = kept
        expiry.cancel()
    else:
        encoder = Encoder(path)
    yield encoder
    expiry = threading.Timer(IDLE_SECONDS, _idle_encoders.pop, (path, None))
    expiry.daemon = True
    _idle_encoders[path] = encoder, expiry
    expiry.start()


def _as_list(values: pa.Array) -> list:
    return values.to_numpy(zero_copy_only=False).tolist()


def _cache_misses(pieces: list[bytes], table: list[bytes | None]) -> list[bytes]:
    return [piece for piece, ids in zip(pieces, table, strict=True) if ids is None]


def _fill_cache_misses(
    table: list[bytes | None], missing: Iterable[bytes]
) -> list[bytes]:
    missing = iter(missing)
    return [next(missing) if ids is None else ids for ids in table]


def _spelling(tokenizer: Tokenizer) -> pa.Array | None:
    """How the tokenizer spells each Latin letter, and a leading space, for its model, by its last byte in UTF-8."""
    added = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        _PLAIN_WORD.fullmatch(token.content) for token in added
    ):
        return None

    def prepared(text: str) -> str:
        normal = (
            text
            if tokenizer.normalizer is None
            else tokenizer.normalizer.normalize_str(text)
        )
        return "".join(
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normal)
        )

    space = prepared(" a").removesuffix(prepared("a"))
    by_byte = {letter.encode()[-1]: prepared(letter) for letter in _LATIN_LETTERS} | {
        ord(" "): space
    }
    return pa.array([by_byte.get(byte, "") for byte in range(256)], pa.large_string())


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """For each position in UTF-8 text, whether a word ends there: before white space or common punctuation."""
    is_cut = np.zeros(len(data) + 1, bool)
    lead = data[:-2]
    last = data[1:-1]
    following = data[2:]
    # No two-byte character from U+00C0 on is white space, and those from ß to ö are letters.
    after_visible = ((last > 0x20) & (last < 0x7F)) | ((lead > 0xC2) & (lead < 0xE0))
    lower = last | 0x20
    after_letter = ((lower >= ord("a")) & (lower <= ord("z"))) | (
        (lead == 0xC3) & (last >= 0x9F) & (last <= 0xB6)
    )
    is_cut[2:-1] = after_visible & ((following == ord(" ")) | (following == ord("\n")))
    # The word after a single line break stands alone.
    is_cut[3:-1] |= (
        is_cut[2:-2]
        & (data[2:-1] == ord("\n"))
        & (data[3:] >= ord("A"))
        & (data[3:] <= ord("Z"))
    )
    is_cut[2:-1] |= (
        after_letter
        & (following >= ord("!"))
        & (following <= ord("."))
        & (following != ord("'"))
    )
    return is_cut
