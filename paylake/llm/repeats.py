"""Removing every byte of a passage that occurs more than once in a corpus, exactly.

A passage is a string of ``LENGTH`` bytes inside one text.  Asking for each passage
whether it occurs again would send one hash for each byte.  Instead, a passage is known by
its anchor, the piece of ``PIECE`` bytes in it that hashes lowest: equal passages have
equal anchors at equal places.  Neighbouring passages with one anchor form a stretch.

- A stretch whose anchor occurs nowhere else holds no repeated passage.
- A stretch that occurs whole elsewhere holds repeated passages only.
- The rest, where copies begin, end or differ, go to one task for each range of anchors.  There the
  suffixes of the stretches are sorted, and passages that occur again stand side by side.
- An anchor with more than ``CROWD`` different stretches, such as a very common line, would be too much
  for one task.  Each slice sends hashes of its distinct passages instead, which spread over all tasks.

Texts are bytes of UTF-8.  Null and empty texts have no bytes.  Texts shorter than a
passage are never touched.  Repeated rows are copies of each other, and all of their
passages go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm import packed
from paylake.llm.hashing import mixed, slices
from paylake.llm.suffixes import Bytes, repeated_passages
from paylake.session import work_folder

LENGTH = 400
PIECE = 144
CROWD = 500
SORTED_BYTES = 2_000_000
#: What a slice learns about a stretch: unique, repeated, repeated but its passages are wanted elsewhere, or open.
UNIQUE, REPEATED, SPOKEN, OPEN = range(4)
#: Added to the last two where the anchor has a crowd of stretches.
CROWDED = 4
SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


@dataclass
class Stretches:
    """Runs of passages with one anchor: first and last passage, and the hashes of the anchor and of all bytes."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    whole: np.ndarray


def stretches(data: np.ndarray, offsets: np.ndarray, known: Bytes, length: int, piece: int) -> Stretches:
    """The stretches of the passages that begin in ``data``; none reaches over the end of a text."""
    none = np.zeros(0, np.int64)
    starts = len(data) - length + 1
    long = np.diff(offsets) >= length
    if not long.any():
        return Stretches(none, none, none.astype(np.uint64), none.astype(np.uint64))
    edge = np.zeros(len(data) + 1, np.int32)
    edge[offsets[:-1][long]] += 1
    edge[offsets[1:][long] - length + 1] -= 1
    valid = np.cumsum(edge)[:starts] > 0

    pieces = known.runs(np.arange(len(data) - piece + 1), piece)
    # the high half of the hash decides, then the earlier place
    least = (pieces >> np.uint64(32) << np.uint64(32)) | np.arange(len(pieces), dtype=np.uint64)
    width, have = length - piece + 1, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[: len(least) - step], least[step:])
        have += step
    changed = np.concatenate([[True], least[1:] != least[:-1]])
    before = np.concatenate([[False], valid[:-1]])
    first = np.flatnonzero(valid & (changed | ~before))
    last = np.flatnonzero(valid & np.concatenate([changed[1:] | ~valid[1:], [True]]))
    # anchors are the lowest hashes around, so they are mixed again to fill all hash ranges alike
    anchor = mixed(pieces[(least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)])
    return Stretches(first, last, anchor, known.runs(first, last - first + length))


def _spread(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from each first to its last."""
    size = last - first + 1
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


def _pairs(found: Stretches) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct (anchor, whole) in ascending order: a first stretch with it, its count, and each stretch's number."""
    order = np.lexsort([found.whole, found.anchor])
    anchor, whole = found.anchor[order], found.whole[order]
    new = np.ones(len(order), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1])
    begin = np.flatnonzero(new)
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    return order[begin], np.diff(np.append(begin, len(order))), number


def _texts(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row["data"], np.uint8), np.concatenate([[0], np.cumsum(row["sizes"], dtype=np.int64)])


def _rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch[name][i].as_py() for name in batch.schema.names}


def _messages(row: dict, parts: int, hashes: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each hash range with the slice's columns in it; ``hashes`` ascend."""
    bounds = packed.cuts(hashes, parts)
    pieces = [slice(a, b) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return pa.RecordBatch.from_arrays(
        [pa.array([row["slice"]] * parts), pa.array(np.arange(parts, dtype=np.int32)),
         *(pa.array([c[p].tobytes() for p in pieces], pa.binary()) for c in (hashes, *columns.values()))],
        ["slice", "part", "hashes", *columns])


def _shares(values: np.ndarray, sizes: list[int]) -> pa.Array:
    """Each row's share of one byte for each thing that it asked for."""
    edge = np.cumsum([0, *sizes])
    return pa.array([values[a:b].astype(np.uint8).tobytes() for a, b in zip(edge[:-1], edge[1:], strict=True)],
                    pa.binary())


def _replies(rows: pa.Table, values: np.ndarray) -> pa.Table:
    """Each slice's share of one byte for each hash that it sent."""
    return pa.table({"slice": rows["slice"], "part": rows["part"],
                     "reply": _shares(values, [len(h) // 8 for h in rows["hashes"].to_pylist()])})


def _judge_stretches(rows: pa.Table, crowd: int) -> pa.Table:
    anchor, whole = (packed.unpack(rows[c].to_pylist(), "<u8") for c in ("hashes", "whole"))
    times = packed.unpack(rows["times"].to_pylist(), "<i8")
    order = np.lexsort([whole, anchor])  # of equal pairs the first sent stays first
    anchor, whole = anchor[order], whole[order]
    new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])[: len(order)]
    new_pair = new_anchor | np.concatenate([[True], whole[1:] != whole[:-1]])[: len(order)]
    group, pair = np.cumsum(new_anchor) - 1, np.cumsum(new_pair) - 1
    of_anchor = np.bincount(group, times[order])[group] if len(order) else times
    of_pair = np.bincount(pair, times[order])[pair] if len(order) else times
    told = np.where(of_anchor == 1, UNIQUE, np.where(of_pair == 1, OPEN, REPEATED))
    told[(told == REPEATED) & (of_anchor > of_pair) & new_pair] = SPOKEN
    crowded = np.bincount(group, new_pair)[group] > crowd if len(order) else new_pair
    told[crowded & (told >= SPOKEN)] += CROWDED
    values = np.empty(len(order), np.uint8)
    values[order] = told
    return _replies(rows, values)


def _judge_passages(rows: pa.Table) -> pa.Table:
    hashes = packed.unpack(rows["hashes"].to_pylist(), "<u8")
    times = packed.unpack(rows["times"].to_pylist(), "<i8")
    _, at = np.unique(hashes, return_inverse=True)
    return _replies(rows, np.bincount(at, times)[at] > 1 if len(at) else at)


def _sort_stretches(rows: pa.Table, length: int) -> pa.Array:
    """For each passage of the stretches that each row sent: does it occur again in a stretch with its anchor?"""
    data = packed.unpack(rows["strings"].to_pylist(), np.uint8)
    anchor, size = packed.unpack(rows["anchors"].to_pylist(), "<u8"), packed.unpack(rows["lengths"].to_pylist(), "<i8")
    begin = np.cumsum(size) - size
    repeated = np.zeros(len(data), bool)
    order = np.argsort(anchor, kind="stable")
    # stretches with one anchor stay together
    _, first, group = np.unique(anchor[order], return_index=True, return_inverse=True)
    batch = (np.cumsum(size[order])[first] // SORTED_BYTES)[group] if len(order) else order
    for together in np.split(order, np.flatnonzero(np.diff(batch)) + 1):
        at = _spread(begin[together], begin[together] + size[together] - 1)
        repeated[at] = repeated_passages(data[at], np.concatenate([[0], np.cumsum(size[together])]), length)
    passages = size - length + 1
    edge = np.concatenate([[0], np.cumsum(passages)])
    sent = np.cumsum([0, *(len(a) // 8 for a in rows["anchors"].to_pylist())])
    return _shares(repeated[_spread(begin, begin + passages - 1)], np.diff(edge[sent]).tolist())


def _reply(row: dict, name: str, column: str = "reply") -> np.ndarray:
    return packed.unpack([a[column] for a in sorted(row[name] or [], key=lambda a: a["part"])], np.uint8)


def _by_slice(replies: DataFrame, name: str) -> DataFrame:
    columns = [c for c in replies.columns if c != "slice"]
    return replies.groupBy("slice").agg(F.collect_list(F.struct(*columns)).alias(name))


def remove_repeats(docs: DataFrame, length: int = LENGTH, piece: int = PIECE, with_text: bool = False,
                   crowd: int = CROWD) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): bytes, bytes removed, removed runs and a digest of the rest.

    ``with_text`` adds the rest itself as column kept (binary, since a cut may fall inside a character).
    ``crowd`` is the number of different stretches with one anchor up to which they are sorted; it never changes the result.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for texts in slices(batch["text"]):
                yield pa.RecordBatch.from_arrays([
                    pa.array([number]), pa.array([batch["doc_id"][texts.first : texts.first + len(texts)].to_pylist()],
                                                 pa.list_(pa.int64())),
                    pa.array([np.diff(texts.offsets)]), pa.array([texts.data.tobytes()], pa.binary())],
                    ["slice", "doc_ids", "sizes", "data"])
                number += 1

    def send_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows_of(batches):
            data, offsets = _texts(row)
            found = stretches(data, offsets, Bytes(data), length, piece)
            one, times, _ = _pairs(found)
            yield packed.filled(_messages(row, parts, found.anchor[one], whole=found.whole[one], times=times))

    def judge_stretches(rows: pa.Table) -> pa.Table:
        return _judge_stretches(rows, crowd)

    def passages(row: dict, known: Bytes, data: np.ndarray, offsets: np.ndarray):
        """Passages surely repeated, those to look up, one copy of those that others may look for, and stretches to sort."""
        found = stretches(data, offsets, known, length, piece)
        one, _, number = _pairs(found)
        told = _reply(row, "stretches")
        sure = np.isin(told, (REPEATED, SPOKEN, SPOKEN + CROWDED))
        spread = lambda chosen: _spread(found.first[chosen], found.last[chosen])
        sort = one[(told == OPEN) | (told == SPOKEN)]
        return (spread(sure[number]), spread(told[number] == OPEN + CROWDED), spread(one[told == SPOKEN + CROWDED]),
                Stretches(*(getattr(found, f.name)[sort] for f in fields(found))))

    def send_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows_of(batches):
            data, offsets = _texts(row)
            known = Bytes(data)
            _, unsettled, spoken, sort = passages(row, known, data, offsets)
            hashes, times = np.unique(known.runs(np.append(unsettled, spoken), length), return_counts=True)
            sent = _messages(row, parts, hashes, times=times)
            bounds = packed.cuts(sort.anchor, parts)
            stop = sort.last + length
            strings = [slice(a, b) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            for name, values in {
                "anchors": [sort.anchor[p].tobytes() for p in strings],
                "lengths": [(stop[p] - sort.first[p]).tobytes() for p in strings],
                "strings": [data[_spread(sort.first[p], stop[p] - 1)].tobytes() for p in strings],
            }.items():
                sent = sent.append_column(name, pa.array(values, pa.binary()))
            yield packed.filled(sent)

    def judge_passages(rows: pa.Table) -> pa.Table:
        return _judge_passages(rows).append_column("sorted", _sort_stretches(rows, length))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows_of(batches):
            data, offsets = _texts(row)
            known = Bytes(data)
            sure, unsettled, spoken, sort = passages(row, known, data, offsets)
            _, at = np.unique(known.runs(np.append(unsettled, spoken), length), return_inverse=True)
            repeated = _reply(row, "passages")[at[: len(unsettled)]] > 0
            ordered = _spread(sort.first, sort.last)[_reply(row, "passages", "sorted") > 0]
            change = np.zeros(len(data) + 1, np.int32)
            for start in (sure, unsettled[repeated], ordered):
                change[start] += 1
                change[start + length] -= 1
            gone = np.cumsum(change[:-1]) > 0
            begins = gone & np.concatenate([[True], ~gone[:-1]])[: len(gone)]
            inner = offsets[:-1][offsets[:-1] < len(data)]
            begins[inner] = gone[inner]
            rest = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            total = lambda x: pa.array(np.diff(np.concatenate([[0], np.cumsum(x, dtype=np.int64)])[offsets]))
            columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(np.diff(offsets)), total(gone), total(begins),
                       pa.array([hashlib.sha256(r).hexdigest() for r in rest])]
            names = [f.split(" ")[0] for f in SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(rest, pa.binary())] if with_text else columns,
                                             [*names, "kept"] if with_text else names)

    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "slice long, doc_ids array<long>, sizes array<long>, data binary"
    ).write.option("compression", "zstd").parquet(f"{folder}/slices")
    work = spark.read.parquet(f"{folder}/slices")
    parts = packed.parts_for(work.count())

    reply = "slice long, part int, reply binary"
    sent = "slice long, part int, hashes binary, times binary"
    (work.select("slice", "sizes", "data").mapInArrow(send_stretches, sent.replace("times", "whole binary, times"))
     .groupBy("part").applyInArrow(judge_stretches, reply).write.parquet(f"{folder}/stretches"))
    told = work.join(_by_slice(spark.read.parquet(f"{folder}/stretches"), "stretches"), "slice", "left")
    (told.select("slice", "sizes", "data", "stretches")
     .mapInArrow(send_passages, sent + ", anchors binary, lengths binary, strings binary")
     .groupBy("part").applyInArrow(judge_passages, reply + ", sorted binary").write.parquet(f"{folder}/passages"))
    told = told.join(_by_slice(spark.read.parquet(f"{folder}/passages"), "passages"), "slice", "left")
    return told.mapInArrow(remove, SCHEMA + ", kept binary" if with_text else SCHEMA)
