"""A text classifier: naive Bayes ratios as feature weights under a linear hinge-loss model.

A text's features are the indicators of its hashed grams: single words in lower
case, and runs of one to three word shapes.  A shape says how a word begins and
ends and whether it repeats the word before it, so that habits of writing carry
over to words never seen in training.  Each indicator is scaled by the log ratio
of its class frequencies; dual coordinate descent then fits the separating plane,
and a logistic curve turns the distance from it into a score from 0 to 1.

The model is fitted on at most ``max_rows`` labelled texts, taken in the order of
a hash of their ids.  Every text is scored whole.

Null and empty texts have no grams and get the score of the plane's offset alone.
Rows with a null label or id are never used for fitting.  With labels of one
class only, or none, each score is that class's share (one half for none).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.hashing import Texts, distinct, grams_of_texts, mixed, slices, sums_between

BUCKETS = 1 << 18
MAX_ROWS = 8000
_KIND = np.array([
    0 if b in b"abcdefghijklmnopqrstuvwxyz" or b >= 128 else 1 if b in b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    else 2 if b in b"0123456789" else b for b in range(256)], np.uint64)


def features(texts: Texts, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct feature numbers of each text in ascending order, and where each text's begin."""
    words = texts.words(lower=True)
    data, last = texts.data, texts.ends - 1
    repeats = np.zeros(len(words), np.uint64)
    repeats[1:] = (words[1:] == words[:-1]) & (texts.text_of_word[1:] == texts.text_of_word[:-1])
    before_last = np.maximum(last - 1, texts.starts)
    shapes = mixed(_KIND[data[texts.starts]] | _KIND[data[before_last]] << np.uint64(8)
                   | _KIND[data[last]] << np.uint64(16) | repeats << np.uint64(24))
    found = []
    for hashes, n in ((words, 1), (shapes, 1), (shapes, 2), (shapes, 3)):
        own, offsets = grams_of_texts(hashes, texts.word_offsets, n)
        found.append((np.repeat(np.arange(len(texts)), np.diff(offsets)) * buckets
                      + (own % np.uint64(buckets)).astype(np.int64)))
    keys = distinct(np.concatenate(found))
    return keys % buckets, np.searchsorted(keys, np.arange(len(texts) + 1) * buckets)


@dataclass
class Model:
    """Weights by feature number, and the logistic curve over the plane's distance."""

    weights: np.ndarray
    offset: float
    slope: float
    shift: float

    def scores(self, found: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        length = np.sqrt(np.maximum(np.diff(offsets), 1))
        distance = sums_between(self.weights[found].astype(np.float64), offsets) / length + self.offset
        return 1 / (1 + np.exp(-np.clip(self.slope * distance + self.shift, -30, 30)))


def class_ratios(rows: list[np.ndarray], labels: np.ndarray, buckets: int) -> np.ndarray:
    """log of how much more often each feature occurs in class 1 than in class 0, with add-one counts."""
    counts = np.ones((2, buckets))
    for row, label in zip(rows, labels, strict=True):
        counts[int(label), row] += 1
    share = counts / counts.sum(axis=1, keepdims=True)
    return np.log(share[1] / share[0])


def descend(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float, passes: int,
            seed: int = 1) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the squared hinge loss: one dual variable for each text, one text at a time.

    A text's values are its scaled indicators over the root of their number; a constant 1 carries the offset.
    """
    sign = np.where(labels > 0, 1.0, -1.0)
    # each class weighs the same in total, so that a rare class is not given up
    share = np.where(labels > 0, (labels > 0).mean(), (labels <= 0).mean())
    softness = share / cost
    values = [(ratios[r] / np.sqrt(max(len(r), 1))).astype(np.float32) for r in rows]
    norm = np.array([v @ v for v in values]) + 1 + softness
    plane, offset, dual = np.zeros(len(ratios)), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            slope = sign[i] * (plane[rows[i]] @ values[i] + offset) - 1 + softness[i] * dual[i]
            new = max(dual[i] - slope / norm[i], 0.0)
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                plane[rows[i]] += step * values[i]
                offset += step
                dual[i] = new
    return plane, offset


def logistic(distance: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that best predicts the labels, by Newton's method."""
    x = np.stack([distance, np.ones(len(distance))])
    ones = max((labels > 0).sum(), 1)
    target = np.where(labels > 0, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2), x @ (p - target) + 1e-3 * at)
        at = at - step
        if np.abs(step).max() < 1e-8:
            break
    return float(at[0]), float(at[1])


def fit(rows: list[np.ndarray], labels: np.ndarray, buckets: int = BUCKETS, cost: float = 1.0,
        passes: int = 12) -> Model:
    """Fit the plane on all rows; the curve comes from planes that did not see the texts they are measured on."""
    if len(set((labels > 0).tolist())) < 2:
        share = float((labels > 0).mean()) if len(labels) else 0.5
        return Model(np.zeros(buckets, np.float32), 0.0, 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    fold = np.arange(len(rows)) % 3
    distance = np.zeros(len(rows))
    for k in range(3):
        seen = np.flatnonzero(fold != k)
        own = [rows[i] for i in seen]
        ratios = class_ratios(own, labels[seen], buckets)
        plane, offset = descend(own, labels[seen], ratios, cost, passes)
        plane *= ratios
        for i in np.flatnonzero(fold == k):
            distance[i] = plane[rows[i]].sum() / np.sqrt(max(len(rows[i]), 1)) + offset
    ratios = class_ratios(rows, labels, buckets)
    plane, offset = descend(rows, labels, ratios, cost, passes)
    return Model((plane * ratios).astype(np.float32), offset, *logistic(distance, labels))


def train(docs: DataFrame, labels: DataFrame, buckets: int = BUCKETS, max_rows: int = MAX_ROWS) -> Model:
    """Fit on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, label) marks 1 or 0.

    Of repeated ids the smallest label counts.  One task fits the model from ``max_rows`` rows of
    feature numbers at most, and the driver receives the weights alone.
    """
    chosen = (labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                found, offsets = features(texts, buckets)
                own = slice(texts.first, texts.first + len(texts))
                blobs = [found[a:b].astype(np.int32).tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][own.start : own.stop], batch["label"][own.start : own.stop].cast(pa.int32()),
                     pa.array(blobs, pa.binary())], ["doc_id", "label", "found"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [(i.as_py(), y.as_py(), np.frombuffer(f.as_buffer(), np.int32)) for b in batches
                 for i, y, f in zip(b["doc_id"], b["label"], b["found"], strict=True)]
        table.sort(key=lambda row: row[0] * 0x9E3779B97F4A7C15 % (1 << 64))
        model = fit([f for _, _, f in table], np.array([y for _, y, _ in table]), buckets)
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.weights.tobytes()], pa.binary()), *(pa.array([float(x)]) for x in
             (model.offset, model.slope, model.shift))], ["weights", "offset", "slope", "shift"])

    # the chosen ids are max_rows at most, so they may be sent to every task
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    found = rows.mapInArrow(extract, "doc_id long, label int, found binary").repartition(1)
    row = found.mapInArrow(learn, "weights binary, offset double, slope double, shift double").collect()[0]
    return Model(np.frombuffer(row["weights"], np.float32), row["offset"], row["slope"], row["shift"])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of every row of ``docs``, from its text alone."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                scores = model.scores(*features(texts, len(model.weights)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][texts.first : texts.first + len(texts)], pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, score double")


def accepted(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``least`` or more."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.scores(*features(texts, len(model.weights))) for texts in slices(batch["text"])]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0), *scores]) >= least))

    return docs.mapInArrow(rows, docs.schema)
