"""Finding benchmark items inside texts, also after small edits.

Edit distance is hard to look up, Hamming distance is easy.  A random walk turns one
into the other: it copies the current word of a sequence to the output and moves on or
stays, as a random bit drawn for that step and word says.  Two sequences a few edits
apart fall into step again after each edit, so their outputs agree in most places.

Item-sized windows of every text and the items take the same walks.  For each of
several walks, a few sampled output places form a key, and equal keys make a
candidate.  The number of walks follows from the recall wanted.  An exact edit distance
then decides each candidate.

Words are compared in lower case.  Null and empty texts hold no item; items of fewer
than ``MIN_WORDS`` words are too short to tell and match nothing.  Repeated rows of
texts or items give repeated results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.hashing import Texts, mixed, slices
from paylake.llm.phrases import PhraseIndex

MIN_WORDS = 5
MAX_EDIT_SHARE = 0.2
#: How often two outputs agree at a random place when the sequences are at the edit limit, measured low.
AGREEMENT = 0.35
SAMPLED = 2
RECALL = 0.99
BLOCK_ITEMS = 20_000
SCHEMA = "doc_id long, item_id long, edits int, at_word long"


def walks_for(recall: float = RECALL, agreement: float = AGREEMENT, sampled: int = SAMPLED) -> int:
    """Walks needed to give a pair at the edit limit a common key with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - agreement**sampled))


def walk_keys(words: np.ndarray, begin: np.ndarray, length: np.ndarray, walk: int, sampled: int = SAMPLED) -> np.ndarray:
    """A key for each window words[begin : begin + length]: the output of one random walk at sampled steps.

    The steps lie in the first two thirds of the walk over the shorter windows, and depend on the walk alone
    for windows of one length class, so that windows and items of about one size meet.
    """
    at = np.zeros(len(begin), np.int64)
    keys = np.full(len(begin), walk, np.uint64)
    draw = np.random.default_rng(walk)
    places = np.sort(draw.random((sampled,)))
    steps = np.floor(places[None, :] * length[:, None] * 1.6).astype(np.int64)
    for step in range(int(steps.max(initial=-1)) + 1):
        inside = at < length
        here = np.where(inside, words[np.minimum(begin + at, len(words) - 1)], np.uint64(0))
        for k in range(sampled):
            chosen = steps[:, k] == step
            keys[chosen] = mixed(keys[chosen] * np.uint64(31) + here[chosen])
        bit = mixed(here + np.uint64((walk * 4099 + step) * 2 + 1)) & np.uint64(1)
        at += bit.astype(np.int64)
    return keys


def fewest_edits(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The least edit distance of ``item`` to any run of ``text``, and the place after that run's last word.

    The rows of the distance table are held as bits of two integers, one step for each word of the text.
    """
    size = len(item)
    match: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        match[word] = match.get(word, 0) | 1 << i
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, edits = full, 0, size
    best = (size, 0)
    for place, word in enumerate(text.tolist(), 1):
        same = match.get(word, 0)
        across = (((same & up) + up) ^ up) | same
        rise = (down | ~(across | up)) & full
        fall = up & across
        edits += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        vertical = same | down
        up = (fall | ~(vertical | rise)) & full
        down = rise & vertical
        if edits < best[0]:
            best = (edits, place)
    return best


class Items:
    """A block of benchmark items with their keys under every walk."""

    def __init__(self, ids: list[int], texts: list[str | None], max_edit_share: float, recall: float):
        self.ids, self.phrases = [], []
        for part in slices(pa.array(texts, pa.string())):
            words = part.words(lower=True)
            for i in range(len(part)):
                own = words[part.word_offsets[i] : part.word_offsets[i + 1]]
                if len(own) >= MIN_WORDS:
                    self.ids.append(ids[part.first + i])
                    self.phrases.append(own)
        self.index = PhraseIndex(self.phrases, [int(max_edit_share * len(p)) for p in self.phrases])
        self.length = np.array([len(p) for p in self.phrases], np.int64)
        words = np.concatenate(self.phrases) if self.phrases else np.zeros(0, np.uint64)
        self.keys = []
        for walk in range(walks_for(recall)):
            table: dict[int, list[int]] = {}
            keys = walk_keys(words, np.cumsum(self.length) - self.length, self.length, walk)
            for item, key in enumerate(keys.tolist()):
                table.setdefault(key, []).append(item)
            self.keys.append(table)

    def candidates(self, words: np.ndarray, begin: np.ndarray, length: np.ndarray) -> set[tuple[int, int]]:
        """(window number, item) that share a key under some walk."""
        found = set()
        for walk, table in enumerate(self.keys):
            for window, key in enumerate(walk_keys(words, begin, length, walk).tolist()):
                for item in table.get(key, ()):
                    found.add((window, item))
        return found


    def held(self, texts: Texts, decided: dict[tuple[int, bytes], tuple[int, int]]) -> dict[tuple[int, int], tuple[int, int]]:
        """(text, item): the least edits and the word at which the item begins.  ``decided`` remembers comparisons."""
        words = texts.words(lower=True)
        phrase, begin = self.index.places(texts, words)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        if not len(phrase):
            return best
        windows = np.unique(np.stack([np.maximum(begin, 0), self.length[phrase]]), axis=1)
        for window, item in self.candidates(words, windows[0], windows[1]):
            own, size, most = self.phrases[item], int(self.length[item]), int(self.index.edits[item])
            start, half = int(windows[0][window]), int(windows[1][window]) // 2
            # a window that begins before its text still belongs to the text of its middle
            for at in {int(texts.text_of_word[min(start + k, len(words) - 1)]) for k in (0, half)}:
                first = max(start - 2 * most, int(texts.word_offsets[at]))
                region = words[first : min(start + size + 2 * most, int(texts.word_offsets[at + 1]))]
                key = (item, region.tobytes())
                if key not in decided:
                    if len(decided) > 100_000:
                        decided.clear()
                    decided[key] = fewest_edits(own, region)
                edits, end = decided[key]
                if edits <= most:
                    place = max(first + end - size, first) - int(texts.word_offsets[at])
                    best[at, item] = min(best.get((at, item), (edits, place)), (edits, place))
        return best


def _blocks(benchmark: DataFrame, max_edit_share: float, recall: float, size: int) -> Iterator[Items]:
    """The benchmark in blocks of ``size`` items; an empty benchmark is one empty block."""
    rows = benchmark.select("item_id", "text").toLocalIterator()
    block = list(islice(rows, size))
    while True:
        yield Items([r["item_id"] for r in block], [r["text"] for r in block], max_edit_share, recall)
        block = list(islice(rows, size))
        if not block:
            return


def contaminated(docs: DataFrame, benchmark: DataFrame, max_edit_share: float = MAX_EDIT_SHARE,
                 recall: float = RECALL, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """(doc_id, item_id, edits, at_word): each text with each benchmark item (item_id, text) that it holds.

    ``edits`` is the least number of word edits and at most ``max_edit_share`` of the item's words.
    The tasks get ``block_items`` items at a time; a larger benchmark takes several passes over the texts.
    """

    def scan(items: Items) -> DataFrame:
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            decided: dict = {}
            for batch in batches:
                for texts in slices(batch["text"]):
                    best = items.held(texts, decided)
                    if best:
                        yield pa.RecordBatch.from_arrays([
                            batch["doc_id"].take(pa.array([texts.first + at for at, _ in best])),
                            pa.array([items.ids[item] for _, item in best], pa.int64()),
                            pa.array([edits for edits, _ in best.values()], pa.int32()),
                            pa.array([place for _, place in best.values()], pa.int64())],
                            ["doc_id", "item_id", "edits", "at_word"])

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, SCHEMA)

    return reduce(DataFrame.unionByName, map(scan, _blocks(benchmark, max_edit_share, recall, block_items)))


def without_items(docs: DataFrame, benchmark: DataFrame, max_edit_share: float = MAX_EDIT_SHARE,
                  recall: float = RECALL, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text holds no item of ``benchmark``."""

    def clean(docs: DataFrame, items: Items) -> DataFrame:
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            decided: dict = {}
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for texts in slices(batch["text"]):
                    for at, _ in items.held(texts, decided):
                        keep[texts.first + at] = False
                yield batch.filter(pa.array(keep))

        return docs.mapInArrow(rows, docs.schema)

    return reduce(clean, _blocks(benchmark, max_edit_share, recall, block_items), docs)
