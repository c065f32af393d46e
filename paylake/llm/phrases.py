"""Finding where known phrases may stand in texts, by the word pairs they share.

With at most k edits, a phrase of n words keeps n - 1 - 2k of its word pairs in k + 1
unbroken stretches at most, so one stretch keeps the average number or more.  A place
is returned only if it has such a stretch; no place within the edit limit is missed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from paylake.llm.hashing import Texts, grams

_TABLE = 1 << 22


class PhraseIndex:
    """The word pairs of some phrases, each phrase given as the hashes of its words."""

    def __init__(self, phrases: Sequence[np.ndarray], edits: Sequence[int]):
        self.phrases, self.edits = list(phrases), np.array(edits, np.int64)
        pairs = [grams(p, 2) for p in self.phrases]
        size = np.array([len(p) for p in pairs], np.int64)
        #: pairs that one unbroken stretch of each phrase keeps at least
        self.least = np.maximum(-(-(size - 2 * self.edits) // (self.edits + 1)), 1)
        phrase = np.repeat(np.arange(len(pairs)), size)
        hashes = np.concatenate(pairs) if pairs else np.zeros(0, np.uint64)
        at = np.arange(len(hashes)) - np.repeat(np.cumsum(size) - size, size)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.phrase, self.at = hashes[order], phrase[order], at[order]
        self.seen = np.zeros(_TABLE, bool)
        self.seen[(hashes % np.uint64(_TABLE)).astype(np.int64)] = True

    def places(self, texts: Texts, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, word at which it would begin): the begin may lie before its text's first word."""
        none = np.zeros(0, np.int64)
        if len(words) < 2 or not len(self.hashes):
            return none, none
        pairs = grams(words, 2)
        hit = self.seen[(pairs % np.uint64(_TABLE)).astype(np.int64)]
        last = texts.word_offsets[1:-1] - 1
        hit[last[(last >= 0) & (last < len(hit))]] = False
        run = int(self.least.min())
        edge = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
        begin, end = edge[::2], edge[1::2]
        long = end - begin >= run
        begin, length = begin[long], (end - begin)[long]
        found = np.arange(length.sum()) + np.repeat(begin - np.cumsum(length) + length, length)
        left = np.searchsorted(self.hashes, pairs[found], "left")
        many = np.searchsorted(self.hashes, pairs[found], "right") - left
        entry = np.arange(many.sum()) + np.repeat(left - np.cumsum(many) + many, many)
        start = np.repeat(found, many) - self.at[entry]
        keys, votes = np.unique(np.stack([self.phrase[entry], start]), axis=1, return_counts=True)
        enough = votes >= self.least[keys[0]]
        return keys[0][enough], keys[1][enough]
