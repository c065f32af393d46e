"""Compresses vectors to a few bytes each: the nearest entry of a small codebook for every part.

Vectors are cut into equal parts, and each part position has a codebook of its own, improved by
Lloyd's rounds: every part goes to its nearest entry, and each entry moves to the mean of its parts.
All numbers are integers, so the result does not depend on how the rows are spread.

Each task sorts its vectors into cover trees once.  A node of such a tree covers the parts within
its radius of one of them, and running sums give the total of any node at once.  If the nearest
entry of a node's centre is nearer than the second by more than twice the radius, it is the
nearest for all parts below, and the whole node is assigned together.  Only where that is
uncertain are the nodes below looked at, and at last single parts.  A vector that repeats
many times is one node of radius 0.

Only the codebooks and, from each task, one sum for each entry leave the tasks; neither grows with the table.

Rows whose vector is null or holds a null, NaN or infinite component are left out, as are vectors
of another length than that of the smallest id.  Widths that do not divide into the parts are filled
with zeros.  Repeated rows count each time; ties go to the lower entry.  Scaled components beyond
2 ** 26 are held at that value.  An error sum that is too large for a long is null.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.session import work_folder

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Vectors in one tree.
TREE = 4096
#: Parts that a node holds without further nodes below.
LEAF = 16
_LARGEST = 1 << 26
_TREES = pa.list_(pa.struct([("order", pa.binary()), ("nodes", pa.binary())]))


def squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The exact squared distance of each of ``points`` to each of ``entries``."""
    largest = max(abs(points).max(initial=0), abs(entries).max(initial=0))
    # doubles are exact up to 2 ** 53, and several times faster
    kind = np.float64 if 4 * points.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64
    points, entries = points.astype(kind), entries.astype(kind)
    return (points**2).sum(axis=1)[:, None] - 2 * (points @ entries.T) + (entries**2).sum(axis=1)


@dataclass
class CoverTree:
    """Points in an order in which every node is a run of them, its centre first."""

    #: The place of each point in the input.
    order: np.ndarray
    #: For each node: first and last point (exclusive), first and last node below, and the radius squared.
    nodes: np.ndarray


def cover_tree(points: np.ndarray, leaf: int = LEAF) -> CoverTree:
    """A tree over ``points``; nodes below a node have at most half its radius and their centres lie further apart."""
    order = np.arange(len(points))
    reach = ((points - points[0]) ** 2).sum(axis=1)
    nodes = [[0, len(points), 0, 0, int(reach.max())]]
    at = 0
    while at < len(nodes):
        first, last, _, _, radius = nodes[at]
        if last - first > leaf and radius:
            nodes[at][2] = len(nodes)
            rest, placed = order[first:last], []
            while len(rest):
                far = ((points[rest] - points[rest[0]]) ** 2).sum(axis=1)
                near = 4 * far <= radius
                start = first + sum(map(len, placed))
                placed.append(rest[near])
                nodes.append([start, start + len(placed[-1]), 0, 0, int(far[near].max())])
                rest = rest[~near]
            order[first:last] = np.concatenate(placed)
            nodes[at][3] = len(nodes)
        at += 1
    return CoverTree(order, np.array(nodes, np.int64))


def assign(tree: CoverTree, points: np.ndarray, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs (first, last, entry) of the tree's order that go to one entry; together they cover every point once."""
    front = tree.nodes[:1]
    single = [np.zeros(0, np.int64)]
    while len(front):
        first, last, below, end, radius = front.T
        exact = squares(points[tree.order[first]], entries)
        best = exact.argmin(axis=1)
        away = np.sqrt(exact.astype(np.float64))
        nearest = away[np.arange(len(best)), best]
        away[np.arange(len(best)), best] = np.inf
        # a margin for rounding; centres at radius 0 are exact and take the lower of two equal entries
        sure = (away.min(axis=1) - nearest > 2 * np.sqrt(radius) * (1 + 1e-9) + 1e-6) | (radius == 0)
        yield first[sure], last[sure], best[sure]
        open_ = ~sure
        leaves = open_ & (below == end)
        single.append(_ranges(first[leaves], last[leaves]))
        front = tree.nodes[_ranges(below[open_], end[open_])]
    alone = np.concatenate(single)
    yield alone, alone + 1, squares(points[tree.order[alone]], entries).argmin(axis=1)


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` up to its ``last`` (exclusive)."""
    sizes = last - first
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def _scaled(vectors: pa.Array, width: int, parts: int) -> np.ndarray:
    """Integer components of vectors without nulls, filled up with zeros to a multiple of ``parts``."""
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width) * SCALE)
    return np.pad(np.clip(flat, -_LARGEST, _LARGEST).astype(np.int64), ((0, 0), (0, -width % parts)))


def plant(vectors: DataFrame, width: int, parts: int, kept: str) -> DataFrame:
    """The ``vectors`` (row, embedding) by trees: (rows, points, trees), where trees has the order and nodes for each part."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TREE):
                some = batch.slice(at, TREE)
                points = _scaled(some["embedding"], width, parts)
                trees = [cover_tree(part) for part in np.split(points, parts, axis=1)]
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(pa.array([0, len(some)], pa.int32()), some["row"]),
                    pa.array([points.astype("<i4").tobytes()]),
                    pa.array([[(t.order.astype("<i4").tobytes(), t.nodes.astype("<i8").tobytes()) for t in trees]], _TREES)],
                    ["rows", "points", "trees"])

    return vectors.mapInArrow(rows, f"rows array<{kept}>, points binary, trees array<struct<order binary, nodes binary>>")


def _planted(batch: pa.RecordBatch, parts: int) -> Iterator[tuple[pa.Array, list[tuple[CoverTree, np.ndarray]]]]:
    """The rows of each tree row, and for each part its tree and points."""
    for i in range(len(batch)):
        rows = batch["rows"].slice(i, 1).flatten()
        points = np.frombuffer(batch["points"][i].as_py(), "<i4").reshape(len(rows), -1).astype(np.int64)
        trees = [CoverTree(np.frombuffer(t["order"], "<i4"), np.frombuffer(t["nodes"], "<i8").reshape(-1, 5))
                 for t in batch["trees"][i].as_py()]
        yield rows, list(zip(trees, np.split(points, parts, axis=1), strict=True))


def improved(planted: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks (part, entry, component) after one more round."""
    parts, entries, width = books.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for _, sides in _planted(batch, parts):
                for part, (tree, points) in enumerate(sides):
                    running = np.zeros((len(points) + 1, width + 1), np.int64)
                    np.cumsum(points[tree.order], axis=0, out=running[1:, :width])
                    running[:, width] = np.arange(len(running))
                    for first, last, entry in assign(tree, points, books[part]):
                        np.add.at(sums[part], entry, running[last] - running[first])
        part, entry = np.nonzero(sums[:, :, width])
        held = sums[part, entry]
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.ListArray.from_arrays(
            pa.array(np.arange(len(held) + 1, dtype=np.int32) * (width + 1)), pa.array(held.ravel()))], ["part", "entry", "sums"])

    added = planted.mapInArrow(totals, "part long, entry long, sums array<long>").groupBy("part", "entry").agg(
        F.array(*[F.sum(F.get("sums", F.lit(k))) for k in range(width + 1)]).alias("sums"))
    after = books.copy()
    for row in added.collect():  # one row for each entry
        after[row.part, row.entry] = np.array(row.sums[:width]) // row.sums[width]
    return after


def encoded(planted: DataFrame, books: np.ndarray, kept: str) -> DataFrame:
    """(row, code, error): the nearest entry of each part in two hexadecimal digits, and the squared distance to them."""
    parts = len(books)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for held, sides in _planted(batch, parts):
                codes, error = np.empty((len(held), parts), np.uint8), np.zeros(len(held), np.int64)
                for part, (tree, points) in enumerate(sides):
                    for first, last, entry in assign(tree, points, books[part]):
                        codes[tree.order[_ranges(first, last)], part] = np.repeat(entry, last - first)
                    error += ((points - books[part][codes[:, part]]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([held, pa.array([code.tobytes().hex() for code in codes]), pa.array(error)],
                                                 ["row", "code", "error"])

    return planted.mapInArrow(rows, f"row {kept}, code string, error long")


def digest(books: np.ndarray) -> str:
    """The SHA-256 of all components in decimal digits, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) of each vector kept of ``vectors`` (vec_id, embedding, label).

    ``entries`` is 256 at most.  The codebooks start as the vectors with the smallest ids.  ``label_error`` adds up
    ``error`` over the vectors of one label; null is a label too.
    """
    folder = work_folder(vectors.sparkSession, "vector-codes")
    value = F.col("embedding").cast("array<double>")
    odd = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = vectors.where(F.col("embedding").isNotNull() & ~odd & (F.size("embedding") > 0)).select(
        F.struct("vec_id", "label").alias("row"), value.alias("embedding"))
    kept = whole.schema["row"].dataType.simpleString()
    first = whole.orderBy(F.col("row.vec_id").asc_nulls_last(), "embedding").limit(entries).toArrow()["embedding"].combine_chunks()
    width = len(first[0]) if len(first) else parts
    first = first.filter(pc.equal(pc.list_value_length(first), width))
    books = np.stack(np.split(_scaled(first, width, parts), parts, axis=1))
    plant(whole.where(F.size("embedding") == width).select("row", "embedding"), width, parts, kept).write.parquet(f"{folder}/trees")
    planted = vectors.sparkSession.read.parquet(f"{folder}/trees")
    for _ in range(rounds):
        books = improved(planted, books)
    encoded(planted, books, kept).write.parquet(f"{folder}/codes")
    codes = vectors.sparkSession.read.parquet(f"{folder}/codes").select("row.*", "code", "error")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))
