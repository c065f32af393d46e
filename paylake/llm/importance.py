"""Text rules and an importance ratio that say how close a text is to a trusted corpus.

Two multinomials over hashed one- and two-word grams are counted from whole
texts: one from trusted texts, one from all texts.  A text's score is the mean
log ratio of their probabilities over its grams, so long and short texts
compare.  Every text is judged by the same fixed threshold; nothing is sampled.

Null and empty texts have no words: all counts are 0, the score is 0 and the
text fails the length rule.  Repeated rows are judged alike, once each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.hashing import Texts, grams_of_texts, slices, sums_between

BUCKETS = 1 << 16
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
MIN_SCORE = -0.1
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
#: Bytes that begin a character of a word: neither white space nor the rest of a character.
_LETTERS = np.array([b not in b" \t\n\v\f\r" and b & 0xC0 != 0x80 for b in range(256)])

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, score double, kept boolean")


def _buckets(texts: Texts, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The gram buckets of all texts, and where each text's begin: first single words, then pairs."""
    words = texts.words(lower=True)
    for n in (1, 2):
        hashes, offsets = grams_of_texts(words, texts.word_offsets, n)
        yield (hashes % np.uint64(buckets)).astype(np.int64), offsets


def gram_counts(docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """(bucket, trusted, raw): how often the grams of each bucket occur in trusted and in all texts.

    ``docs`` has the columns text and trusted (null: not trusted).
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, buckets), np.int64)
        for batch in batches:
            trusted = batch["trusted"].fill_null(False).to_numpy(zero_copy_only=False)
            for texts in slices(batch["text"]):
                own = trusted[texts.first : texts.first + len(texts)]
                for at, offsets in _buckets(texts, buckets):
                    total[1] += np.bincount(at, minlength=buckets)
                    total[0] += np.bincount(at[np.repeat(own, np.diff(offsets))], minlength=buckets)
        seen = np.flatnonzero(total[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), pa.array(total[0][seen]), pa.array(total[1][seen])], ["bucket", "trusted", "raw"])

    partial = docs.select("text", "trusted").mapInArrow(count, "bucket long, trusted long, raw long")
    return partial.groupBy("bucket").agg(F.sum("trusted").alias("trusted"), F.sum("raw").alias("raw"))


def log_ratios(counts: DataFrame, buckets: int = BUCKETS, smoothing: float = 10.0) -> np.ndarray:
    """The log ratio of each bucket's trusted count to the count expected of texts like all others.

    ``smoothing`` is added to both, so that grams too rare to tell stay near 0.  The driver receives
    ``buckets`` rows at most, whatever the corpus size.  Without trusted texts each ratio is 0.
    """
    total = np.zeros((2, buckets))
    for row in counts.collect():
        total[:, row["bucket"]] = row["trusted"], row["raw"]
    trusted, raw = total
    if not trusted.any():
        return np.zeros(buckets, np.float32)
    expected = raw * (trusted.sum() / raw.sum())
    return np.log((trusted + smoothing) / (expected + smoothing)).astype(np.float32)


def repeated_words(texts: Texts, words: np.ndarray, width: int = 3) -> np.ndarray:
    """Words inside a window of ``width`` words that its text holds twice or more, by text."""
    windows, offsets = grams_of_texts(words, texts.word_offsets, width)
    inside = np.diff(offsets)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), inside)
    _, at, seen = np.unique(windows + text * np.uint64(0x9E3779B97F4A7C15), return_inverse=True, return_counts=True)
    first = (np.arange(offsets[-1]) + np.repeat(texts.word_offsets[:-1] - offsets[:-1], inside))[seen[at] > 1]
    covered = np.zeros(len(words), bool)
    for k in range(width):
        covered[first + k] = True
    return texts.total_words(covered)


def duplicate_lines(texts: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text, by text."""
    text, _, hashes = texts.lines()
    distinct = np.unique(np.stack([text.astype(np.uint64), hashes]), axis=1)[0].astype(np.int64)
    return np.bincount(text, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def judge(docs: DataFrame, ratios: np.ndarray, min_score: float = MIN_SCORE, min_words: int = MIN_WORDS,
          max_repeated_share: float = MAX_REPEATED_SHARE) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text) with its counts, score and verdict."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                words = texts.words()
                n_words = np.diff(texts.word_offsets)
                repeats = repeated_words(texts, words)
                score, n_grams = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
                for at, offsets in _buckets(texts, len(ratios)):
                    score += sums_between(ratios[at], offsets)
                    n_grams += np.diff(offsets)
                score /= np.maximum(n_grams, 1)
                failed = (n_words < min_words) | (repeats > max_repeated_share * n_words)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"][texts.first : texts.first + len(texts)], pa.array(n_words),
                    pa.array(texts.total(_LETTERS[texts.data])),
                    pa.array(texts.total(_SYMBOLS[texts.data])), pa.array(duplicate_lines(texts)), pa.array(repeats),
                    pa.array(failed), pa.array(score), pa.array(~failed & (score >= min_score)),
                ], [field.split()[0] for field in SCHEMA.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, SCHEMA)


def select_by_importance(docs: DataFrame, trusted_ids: DataFrame, **limits) -> DataFrame:
    """Count both multinomials over ``docs``, then judge every text.

    ``trusted_ids`` holds the doc_id of the trusted texts; repeated and null ids do no harm.
    """
    trusted = trusted_ids.select("doc_id").where("doc_id is not null").distinct().withColumn("trusted", F.lit(True))
    # the trusted ids grow with the corpus, so they are never broadcast
    counts = gram_counts(docs.select("doc_id", "text").join(trusted.hint("merge"), "doc_id", "left"))
    return judge(docs, log_ratios(counts), **limits)
