"""Packing tokenised texts into training sequences of a fixed window with little padding.

Texts longer than the window are first cut into full windows.  The rests are
packed best-fit decreasing: the longest first, each into the open sequence with
the least room that still holds it.  A segment tree over the room left finds
that sequence in a logarithmic number of steps.  What still has much room is
then cut up to fill the other gaps, and the last sequence is cut at powers of
two, which need no padding.

Each task packs blocks of whole texts as it reads them, so no text is moved
between machines and memory does not grow with the corpus.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.hashing import Texts, distinct, hash_runs, slices

WINDOW = 2048
END_ID = 1
BLOCK_TOKENS = 3_000_000
#: The split pattern of the byte-level vocabulary.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


#: White space beyond ASCII, which the split pattern knows too, and the end marker written out.
ODD = (r"[\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
       r"|<\|endoftext\|>")


class Encoder:
    """Token ids of a batch of whole texts; each distinct word is encoded once and remembered.

    Tokens never reach from a word into the white space after it, so a text's ids are those of
    its words, each with the white space before it.  Texts that match ``ODD`` go to the tokenizer
    whole.
    """

    def __init__(self, folder: str, remembered: int = 400_000):
        import tiktoken
        from tokenizers.pre_tokenizers import ByteLevel

        self.path = os.path.join(folder, "byte_bpe_50k.json")
        with open(self.path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        # the vocabulary writes each byte as a printable character; its ids are also the merge ranks
        printable = set(ByteLevel.alphabet())
        plain = [b for b in range(256) if chr(b) in printable]
        as_byte = {chr(b): b for b in plain} | {
            chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
        ranks = {bytes(as_byte[c] for c in token): i for token, i in vocabulary.items() if token != "<|endoftext|>"}
        self.words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})._core_bpe
        self.remembered = remembered
        self._forget()

    @cached_property
    def whole(self):
        """The tokenizer itself, loaded only for texts that need it."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    def _forget(self) -> None:
        self.hashes, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.flat, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _numbers(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each run of bytes, its number among those remembered; new ones are encoded first."""
        hashes, first, inverse = np.unique(hash_runs(texts.data, starts, ends - starts), return_index=True,
                                           return_inverse=True)
        if len(self.hashes) > self.remembered:
            self._forget()
        place = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = place < len(self.hashes)
        known[inside] = self.hashes[place[inside]] == hashes[inside]
        data, encode = texts.data.tobytes(), self.words.encode_ordinary
        new = [encode(data[a:b].decode()) for a, b in zip(starts[first[~known]], ends[first[~known]], strict=True)]
        if new:
            numbers = len(self.ends) - 1 + np.arange(len(new))
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(x) for x in new]))
            self.flat = np.append(self.flat, np.fromiter(chain.from_iterable(new), np.uint32))
            merged = np.append(self.hashes, hashes[~known])
            order = np.argsort(merged, kind="stable")
            self.hashes, self.at = merged[order], np.append(self.at, numbers)[order]
        return self.at[np.searchsorted(self.hashes, hashes)][inverse]

    def ids(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text as unsigned 32-bit numbers, without an end id; null is empty."""
        odd = pc.match_substring_regex(column.fill_null(""), ODD).to_numpy(zero_copy_only=False)
        for texts in slices(column):
            cuts = distinct(np.concatenate([texts.offsets, texts.ends]))
            if len(cuts) < 2:
                yield from (np.zeros(0, np.uint32) for _ in range(len(texts)))
                continue
            numbers = self._numbers(texts, cuts[:-1], cuts[1:])
            begin, length = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
            before = np.concatenate([[0], np.cumsum(length)])
            flat = self.flat[np.arange(before[-1]) + np.repeat(begin - before[:-1], length)]
            bounds = before[np.searchsorted(cuts, texts.offsets)]
            for i in range(len(texts)):
                if odd[texts.first + i]:
                    text = column[texts.first + i].as_py()
                    yield np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)
                else:
                    yield flat[bounds[i] : bounds[i + 1]]


#: One encoder for each worker process and folder, kept from task to task.
_ENCODERS: dict[str, Encoder] = {}


class RoomTree:
    """Open sequences by the room they have left; finds the tightest that holds a given length.

    Leaf r holds the sequences with exactly r tokens of room; an inner node counts those below it.
    """

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.count = [0] * (2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) of the least room of ``length`` or more."""
        at = length + self.size
        if not self.count[at]:
            while at > 1 and (at & 1 or not self.count[at + 1]):
                at >>= 1
            if at == 1:
                return None
            at += 1
            while at < self.size:
                at = 2 * at if self.count[2 * at] else 2 * at + 1
        room = at - self.size
        self._change(room, -1)
        return room, self.open[room].pop()

    def _change(self, room: int, by: int) -> None:
        at = room + self.size
        while at:
            self.count[at] += by
            at >>= 1


def best_fit_decreasing(lengths: list[int], window: int) -> list[list[int]]:
    """Sequences as lists of item numbers; no sequence is longer than ``window``."""
    tree, sequences = RoomTree(window), []
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[item])
        if found is None:
            room, at = window, len(sequences)
            sequences.append([])
        else:
            room, at = found
        sequences[at].append(item)
        if room > lengths[item]:
            tree.add(room - lengths[item], at)
    return sequences


def fill_gaps(sequences: list[list[tuple[int, int, int]]], window: int, least: int) -> list[list[tuple[int, int, int]]]:
    """Cut the emptiest sequences up to fill gaps of ``least`` tokens or more in the fullest.

    Pieces are (item, start, length).  The last sequence left is cut where its binary digits say,
    so that each part's length is a power of two.
    """
    room = lambda s: window - sum(n for _, _, n in s)
    done = [s for s in sequences if room(s) < least]
    rest = sorted((s for s in sequences if room(s) >= least), key=room)
    loose: list[tuple[int, int, int]] = []
    at = 0
    while at < len(rest):
        gap = room(rest[at])
        while gap:
            if not loose:
                if len(rest) - 1 == at:
                    break
                loose = rest.pop()
            item, start, length = loose.pop()
            rest[at].append((item, start, min(length, gap)))
            if length > gap:
                loose.append((item, start + gap, length - gap))
            gap -= min(length, gap)
        done.append(rest[at])
        at += 1
    last = loose or (done.pop() if done and room(done[-1]) else [])
    while last:
        total = sum(n for _, _, n in last)
        part, left = [], total if total >= window else 1 << (total.bit_length() - 1)
        while left:
            item, start, length = last.pop()
            part.append((item, start, min(length, left)))
            if length > left:
                last.append((item, start + left, length - left))
            left -= min(length, left)
        done.append(part)
    return done


def pack(docs: DataFrame, tokenizer_dir: str, window: int = WINDOW, end_id: int = END_ID,
         least_gap: int = 32, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row for each piece of a text of ``docs`` (doc_id, text), with its place in a sequence.

    A null or empty text is its end id alone.  Repeated rows are packed once each; every id of a
    text lies in exactly one piece.  Sequence ids are unique; offsets in a sequence have no gaps.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.get(tokenizer_dir) or _ENCODERS.setdefault(tokenizer_dir, Encoder(tokenizer_dir))
        number = TaskContext.get().partitionId() << 36
        names: list[int | None] = []
        ids: list[np.ndarray] = []
        held = 0

        def packed() -> pa.RecordBatch:
            nonlocal number
            pieces = [[(i, at, window)] for i, x in enumerate(ids) for at in range(0, len(x) - window + 1, window)]
            rest = [i for i, x in enumerate(ids) if len(x) % window]
            bins = best_fit_decreasing([len(ids[i]) % window for i in rest], window)
            pieces += fill_gaps([[(rest[k], len(ids[rest[k]]) // window * window, len(ids[rest[k]]) % window)
                                  for k in s] for s in bins], window, least_gap)
            out = []
            for sequence in pieces:
                offset = 0
                for i, start, length in sequence:
                    out.append((names[i], start, length, zlib.crc32(ids[i][start : start + length].tobytes()),
                                len(ids[i]), number, offset))
                    offset += length
                number += 1
            columns = zip(*out, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                              [f.split()[0] for f in SCHEMA.split(", ")])

        for batch in batches:
            for doc, found in zip(batch["doc_id"], encoder.ids(batch["text"]), strict=True):
                own = np.append(found, np.uint32(end_id)).astype("<u4")
                names.append(doc.as_py())
                ids.append(own)
                held += len(own)
                if held >= block_tokens:
                    yield packed()
                    names, ids, held = [], [], 0
        if ids:
            yield packed()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, SCHEMA)
