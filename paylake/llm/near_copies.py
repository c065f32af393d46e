"""A similarity join of texts on the Jaccard index of their five-word shingles, by chosen paths.

All texts start in one node.  Each run splits a node on a shingle that its members
sample with a common hash, so that texts sharing it stay together; likely partners
share it with a probability equal to their similarity.  Nodes of few texts are compared
pair by pair.  Larger ones are split again, on further shingles that belong to the run.
The number of runs follows from the recall wanted of a whole path.

Texts that a large node still holds together at the end form a crowd, as do crowds with
a text in common.  In a crowd each text is compared with all others, block by block, and
only the number of links and the classes leave a block.  Every comparison is decided on the
whole shingle sets, and links join texts into classes, so that copies of copies meet in one class.

Texts with the same words in lower case are copies and are joined as one.  Texts of one
to four words have one shingle, all their words.  Null and empty texts have none: each
is a class of its own.  Rows with a null id get no row.  Repeated ids count as one
document, with the text that hashes lowest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.hashing import Texts, distinct, grams_of_texts, mixed, random_table, slices
from paylake.session import work_folder

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.999
SMALL = 8
DEPTH = 3
#: Texts of a crowd that are compared with as many others in one task.
BLOCK = 1024
_COLUMNS = 2048


def runs_for(similarity: float = SIMILARITY, recall: float = RECALL, depth: int = DEPTH) -> int:
    """Runs after which a pair at the least similarity shared a path of ``depth`` splits with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**depth))


def shingles(texts: Texts, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The shingle hashes of each text and where each text's begin; a shorter text has one of all its words."""
    words = texts.words(lower=True)
    found, offsets = grams_of_texts(words, texts.word_offsets, width)
    n_words = np.diff(texts.word_offsets)
    short = np.flatnonzero((n_words > 0) & (n_words < width))
    if not len(short):
        return found, offsets
    weights = random_table(width, 5) | np.uint64(1)
    whole = [(words[texts.word_offsets[i] : texts.word_offsets[i + 1]] * weights[: n_words[i]]).sum() for i in short]
    return (np.insert(found, offsets[short], mixed(np.array(whole, np.uint64))),
            offsets + np.concatenate([[0], np.cumsum((n_words > 0) & (n_words < width))]))


def samples(found: np.ndarray, offsets: np.ndarray, count: int) -> np.ndarray:
    """For each text with shingles, the least of its shingles under each of ``count`` hashes."""
    begin = offsets[:-1][np.diff(offsets) > 0]
    out = np.empty((len(begin), count), np.int64)
    for k, (odd, add) in enumerate(zip(random_table(count, 6) | np.uint64(1), random_table(count, 7), strict=True)):
        value = found * odd + add
        value ^= value >> np.uint64(32)
        out[:, k] = np.minimum.reduceat(value * odd, begin).view(np.int64)
    return out


def sketch(docs: DataFrame, count: int) -> DataFrame:
    """(doc_id, copy, sampled): a hash of the text's words in order, and its sampled shingles."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                found, offsets = shingles(texts)
                held = np.flatnonzero(np.diff(offsets) > 0)
                if not len(held):
                    continue
                place = np.arange(len(found)) - np.repeat(offsets[:-1], np.diff(offsets))
                ordered = np.add.reduceat(mixed(found + place.astype(np.uint64)), offsets[:-1][held])
                sampled = samples(found, offsets, count)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].take(pa.array(texts.first + held)), pa.array(ordered.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(held) + 1, dtype=np.int32) * count),
                                             pa.array(sampled.ravel()))], ["doc_id", "copy", "sampled"])

    return docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(
        rows, "doc_id long, copy long, sampled array<long>")


def _jaccard(left: Column, right: Column) -> Column:
    """The exact Jaccard index of two texts' shingle sets."""

    def sets(texts: pd.Series) -> Iterator[np.ndarray]:
        for part in slices(pa.array(texts, pa.string())):
            found, offsets = shingles(part)
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                yield distinct(found[a:b])

    @F.pandas_udf("double")
    def index(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(sets(a), sets(b), strict=True):
            total = len(x) + len(y)
            shared = total - len(distinct(np.concatenate([x, y])))
            out.append(shared / (total - shared) if total else 0.0)
        return pd.Series(out, dtype="float64")

    return index(left, right)


def least_agreement(count: int, similarity: float, missed: float) -> int:
    """Sampled shingles of ``count`` that all but a share ``missed`` of the pairs at the least similarity agree in."""
    below, agree = 0.0, 0
    while True:
        below += math.comb(count, agree) * similarity**agree * (1 - similarity) ** (count - agree)
        if below > missed:
            return agree
        agree += 1


def split(texts: DataFrame, runs: int, folder: str, small: int = SMALL, depth: int = DEPTH) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) with a < b from the small nodes of ``texts`` (doc_id, sampled), and (doc_id, crowd) of the large ones.

    The nodes of each split are written to ``folder``.
    """
    spark = texts.sparkSession
    node = texts.select("doc_id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(runs - 1)), lambda run: F.xxhash64(run, F.get("sampled", run * depth)))).alias("run", "path"))
    links = None
    for level in range(1, depth + 1):
        sizes = node.groupBy("path").agg(F.count("*").alias("size"), F.min("doc_id").alias("first")).where("size > 1")
        node.join(sizes, "path").write.parquet(f"{folder}/nodes-{level}")
        node = spark.read.parquet(f"{folder}/nodes-{level}")
        few = node.where(F.col("size") <= small).select("path", "doc_id")
        pairs = few.select("path", F.col("doc_id").alias("a")).join(
            few.select("path", F.col("doc_id").alias("b")), "path").where("a < b").select("a", "b")
        links = pairs if links is None else links.union(pairs)
        node = node.where(F.col("size") > small)
        if level < depth:
            node = node.select("doc_id", "run", "path").join(texts.select("doc_id", "sampled"), "doc_id").select(
                "doc_id", "run", F.xxhash64("path", F.get("sampled", F.col("run") * depth + level)).alias("path"))
    crowds = components(node.select(F.col("doc_id").alias("a"), F.col("first").alias("b")), f"{folder}/crowds")
    return links.distinct(), crowds.withColumnRenamed("class_id", "crowd")


def likely_links(pairs: DataFrame, texts: DataFrame, least: int) -> DataFrame:
    """The ``pairs`` that agree in ``least`` sampled shingles or more and are not of one crowd; ``texts`` has both."""
    agree = F.aggregate(F.zip_with("left", "right", lambda x, y: (x == y).cast("int")), F.lit(0), lambda x, y: x + y)
    return (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("sampled").alias("left"), F.col("crowd").alias("own")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("sampled").alias("right"), F.col("crowd").alias("other")), "b")
            .where((agree >= least) & F.coalesce(F.col("own") != F.col("other"), F.lit(True))).select("a", "b"))


def _incidence(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(text, shingle) of the different shingles of each text."""
    rows, values = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for part in slices(texts):
        found, offsets = shingles(part)
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            values.append(distinct(found[a:b]))
            rows.append(np.full(len(values[-1]), part.first + i))
    return np.concatenate(rows), np.concatenate(values)


def similar(left: pa.ChunkedArray, right: pa.ChunkedArray, similarity: float) -> np.ndarray:
    """Whether each text of ``left`` and each of ``right`` have a Jaccard index of ``similarity`` or more."""
    sides = [_incidence(left), _incidence(right)]
    size = [np.bincount(rows, minlength=len(texts)) for (rows, _), texts in zip(sides, (left, right), strict=True)]
    known = np.intersect1d(distinct(sides[0][1]), distinct(sides[1][1]), assume_unique=True)
    entries = []
    for rows, values in sides:
        order = np.argsort(values, kind="stable")
        rows, values = rows[order], values[order]
        column = np.searchsorted(known, values)
        held = column < len(known)
        held[held] = known[column[held]] == values[held]
        entries.append((rows[held], column[held]))
    shared = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, len(known), _COLUMNS):
        tables = []
        for (rows, column), texts in zip(entries, (left, right), strict=True):
            a, b = np.searchsorted(column, [first, first + _COLUMNS])
            table = np.zeros((len(texts), min(_COLUMNS, len(known) - first)), np.float32)
            table[rows[a:b], column[a:b] - first] = 1
            tables.append(table)
        shared += tables[0] @ tables[1].T
    both = size[0][:, None] + size[1][None, :] - shared.astype(np.float64)
    return shared / np.maximum(both, 1) >= similarity


def crowd_links(crowds: DataFrame, text: DataFrame, similarity: float) -> DataFrame:
    """(doc_id, n_links, top): links of each text to a block of its crowd, and the least id they lead to there."""

    def compare(block: pa.Table) -> pa.Table:
        late = block["late"].to_numpy()
        sides = [block.filter(pa.array(~late)), block.filter(pa.array(late))]
        alone = block["i"][0] == block["j"][0]
        if alone:
            sides[1] = sides[0]
        linked = similar(sides[0]["text"], sides[1]["text"], similarity)
        if alone:
            np.fill_diagonal(linked, False)
        ids = [side["doc_id"].to_numpy() for side in sides]
        top, before = [x.copy() for x in ids], None
        none = np.iinfo(np.int64).max
        while before is None or any((x != y).any() for x, y in zip(top, before, strict=True)):
            before = [x.copy() for x in top]
            top[0] = np.minimum(top[0], np.where(linked, top[1][None, :], none).min(axis=1, initial=none))
            top[1] = top[0] if alone else np.minimum(top[1], np.where(linked, top[0][:, None], none).min(axis=0, initial=none))
        count = [linked.sum(axis=1), linked.sum(axis=0)]
        ids, top, count = (x[0] if alone else np.concatenate(x) for x in (ids, top, count))
        held = count > 0
        return pa.table({"doc_id": ids[held], "n_links": count[held].astype(np.int64), "top": top[held]})

    blocks = crowds.groupBy("crowd").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    return (crowds.join(blocks, "crowd").withColumn("own", own)
            .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("doc_id", "crowd", F.least("own", "with").alias("i"), F.greatest("own", "with").alias("j"),
                    (F.col("own") > F.col("with")).alias("late"))
            .join(text, "doc_id").groupBy("crowd", "i", "j")
            .applyInArrow(compare, "doc_id long, n_links long, top long"))


def components(links: DataFrame, folder: str) -> DataFrame:
    """(doc_id, class_id): the smallest id that links (a, b) lead to, for every linked id.

    Each round ties the neighbours of an id to the smallest of them, first the larger neighbours,
    then the smaller ones; a few rounds leave stars only.  Rounds are written to ``folder``.
    """
    spark: SparkSession = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).where("u < v").distinct()
    state, round_ = None, 0
    while True:
        path = f"{folder}/round-{round_}"
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("v").alias("doc_id"), F.col("u").alias("class_id")).union(
                edges.select("u", "u").distinct())
        state, round_ = now, round_ + 1
        both = edges.select("u", "v").union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select("v", F.col("m").alias("u")).where("u < v").distinct()
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(least, "v")
        edges = small.select(F.col("u").alias("v"), F.col("m").alias("u")).union(
            small.select("v", F.col("m").alias("u"))).where("u < v").distinct()


def near_copies(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row for each doc_id of ``docs`` (doc_id, text): class_id, n_copies and n_links.

    Documents of one class are tied by links of ``similarity`` or more; the smallest doc_id names
    the class.  ``n_copies`` counts other documents with the same words, ``n_links`` the different
    texts found similar to this one.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "near-copies")
    # half of the pairs that may be missed are left to the paths, half to the comparison of samples
    missed = (1 - recall) / 2
    runs = runs_for(similarity, 1 - missed)
    sketch(docs, runs * DEPTH).write.parquet(f"{folder}/sketch")
    sketches = spark.read.parquet(f"{folder}/sketch")
    sketches.groupBy("copy").agg(F.min("doc_id").alias("doc_id"), F.min("sampled").alias("sampled")).groupBy(
        "doc_id").agg(F.min("sampled").alias("sampled")).write.parquet(f"{folder}/distinct")
    texts = spark.read.parquet(f"{folder}/distinct")
    pairs, crowds = split(texts, runs, folder)
    likely_links(pairs, texts.join(crowds, "doc_id", "left"), least_agreement(runs * DEPTH, similarity, missed)).write.parquet(
        f"{folder}/candidates")
    pairs = spark.read.parquet(f"{folder}/candidates")

    # the texts of candidates are set aside first, so that the joins below do not move all others
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).union(crowds.select("doc_id")).distinct()
    # (their number grows with the corpus, so they are never broadcast)
    (docs.select(F.col("doc_id").cast("long"), "text").join(wanted.hint("merge"), "doc_id")
     .groupBy("doc_id").agg(F.min_by("text", F.xxhash64("text")).alias("text"))
     .write.parquet(f"{folder}/texts"))
    text = spark.read.parquet(f"{folder}/texts")
    compared = (pairs.join(text.select(F.col("doc_id").alias("a"), F.col("text").alias("left")), "a")
                .join(text.select(F.col("doc_id").alias("b"), F.col("text").alias("right")), "b"))
    (compared.select("a", "b", _jaccard(F.col("left"), F.col("right")).alias("similarity"))
     .where(F.col("similarity") >= similarity).write.parquet(f"{folder}/links"))
    links = spark.read.parquet(f"{folder}/links")
    crowd_links(crowds, text, similarity).write.parquet(f"{folder}/crowd-links")
    inside = spark.read.parquet(f"{folder}/crowd-links")

    classes = components(links.select("a", "b").union(inside.select("doc_id", "top")), folder)
    linked = (links.select(F.explode(F.array("a", "b")).alias("doc_id"), F.lit(1).cast("long").alias("n_links"))
              .union(inside.select("doc_id", "n_links")).groupBy("doc_id")
              .agg(F.sum("n_links").alias("n_links")).join(classes, "doc_id"))
    by_copy = (sketches.groupBy("copy").agg(F.min("doc_id").alias("first"), F.count_distinct("doc_id").alias("n"))
               .join(linked.withColumnRenamed("doc_id", "first"), "first", "left"))
    known = sketches.select("doc_id", "copy").join(by_copy, "copy").groupBy("doc_id").agg(
        F.min(F.coalesce("class_id", "first")).alias("class_id"), F.max(F.col("n") - 1).alias("n_copies"),
        F.max(F.coalesce("n_links", F.lit(0))).alias("n_links"))
    return (docs.select(F.col("doc_id").cast("long")).where("doc_id is not null").distinct().join(known, "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_copies", F.lit(0)).cast("long").alias("n_copies"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def first_of_each(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """The rows of ``docs``, with all their columns, that have the smallest doc_id of their class.

    Rows with equal id and text are one document and stay once.  Rows with a null id are in no class.
    """
    classes = near_copies(docs, similarity, recall)
    later = classes.where("doc_id <> class_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
