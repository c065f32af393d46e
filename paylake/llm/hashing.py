"""Splitting and hashing a batch of texts with numpy, without a Python loop over words.

A batch is the UTF-8 bytes of all its texts, one after the other.  Words are the
runs of bytes other than space and 0x09-0x0D; they never cross a text's end.
Hashes are 64 bits wide and depend only on the content, so they agree between
tasks, batches and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=8)
def random_table(size: int, seed: int) -> np.ndarray:
    """Fixed pseudo-random 64-bit values, the same in every process."""
    step = np.uint64(0x9E3779B97F4A7C15)
    return mixed((np.arange(1, size + 1, dtype=np.uint64) + np.uint64(seed << 32)) * step)


@lru_cache(maxsize=4)
def _byte_codes(lower: bool, white: bool) -> np.ndarray:
    codes = random_table(256, 1).copy()
    if lower:
        codes = codes[_LOWER]
    if not white:
        codes[_WHITE] = 0
    return codes


def hash_runs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, codes: np.ndarray | None = None) -> np.ndarray:
    """A hash of data[start : start + length] for runs in ascending order; a gap before the next run must have code 0."""
    codes = _byte_codes(False, True) if codes is None else codes
    if not len(starts):
        return np.zeros(0, np.uint64)
    weights = random_table(1 << 16, 2)
    first = int(starts[0])
    span = np.diff(np.append(starts, len(data)))
    at = np.arange(first, len(data)) - np.repeat(starts, span)
    x = codes[data[first:]]
    x *= weights[at & 0xFFFF]
    return mixed(np.add.reduceat(x, starts - first) + lengths.astype(np.uint64))


@dataclass
class Texts:
    """Some whole texts of a batch: their bytes and the offset at which each begins."""

    data: np.ndarray
    offsets: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def _words(self) -> tuple[np.ndarray, np.ndarray]:
        solid = ~_WHITE[self.data]
        inner = self.offsets[1:-1]
        inner = inner[inner < len(self.data)]
        before = np.empty(len(solid), bool)
        before[:1] = True
        before[1:] = ~solid[:-1]
        before[inner] = True
        after = np.empty(len(solid), bool)
        after[-1:] = True
        after[:-1] = ~solid[1:]
        after[inner[inner > 0] - 1] = True
        return np.flatnonzero(solid & before), np.flatnonzero(solid & after) + 1

    @property
    def starts(self) -> np.ndarray:
        """Where each word begins."""
        return self._words[0]

    @property
    def ends(self) -> np.ndarray:
        """Where each word ends (exclusive)."""
        return self._words[1]

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """The number of words before each text, and at last of all."""
        return np.searchsorted(self.starts, self.offsets)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.word_offsets))

    def words(self, lower: bool = False) -> np.ndarray:
        """A hash of each word, of its form with A-Z in lower case if asked."""
        return hash_runs(self.data, self.starts, self.ends - self.starts, _byte_codes(lower, False))

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the newline-separated lines that hold a word: text number, first byte and hash."""
        cut = np.flatnonzero(self.data == 10) + 1
        starts = distinct(np.concatenate([self.offsets[:-1], cut]))
        starts = starts[starts < len(self.data)]
        ends = np.append(starts[1:], len(self.data))
        lengths = ends - starts - (self.data[ends - 1] == 10)
        codes = _byte_codes(False, True).copy()
        codes[10] = 0
        hashes = hash_runs(self.data, starts, lengths, codes)
        held = np.diff(np.searchsorted(self.starts, np.append(starts, len(self.data)))) > 0
        return np.searchsorted(self.offsets, starts, "right")[held] - 1, starts[held], hashes[held]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sums by text of one value for each byte."""
        return sums_between(values, self.offsets)

    def total_words(self, values: np.ndarray) -> np.ndarray:
        """Sums by text of one value for each word."""
        return sums_between(values, self.word_offsets)


def sums_between(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    return np.diff(np.concatenate([np.zeros(1, kind), np.cumsum(values, dtype=kind)])[offsets])


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order, by sorting: several times faster here than np.unique's hash table."""
    ordered = np.sort(values, kind="stable")
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each n consecutive values; the last n - 1 have none."""
    m = max(0, len(hashes) - n + 1)
    out = np.zeros(m, np.uint64)
    for k, weight in enumerate(random_table(n, 3)):
        out += hashes[k : k + m] * (weight | np.uint64(1))
    return mixed(out)


def grams_of_texts(hashes: np.ndarray, word_offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams inside each text, and the number of them before each text."""
    inside = np.maximum(np.diff(word_offsets) - n + 1, 0)
    offsets = np.concatenate([[0], np.cumsum(inside)])
    at = np.arange(offsets[-1]) + np.repeat(word_offsets[:-1] - offsets[:-1], inside)
    return grams(hashes, n)[at] if offsets[-1] else np.zeros(0, np.uint64), offsets


def slices(texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow column in runs of about ``size`` bytes; a longer text stands alone, null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    column = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, ends, raw = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(raw, np.uint8) if raw else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield Texts(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], at)
        at = to
    pa.default_memory_pool().release_unused()  # a worker lives on between tasks and should not keep what it freed
