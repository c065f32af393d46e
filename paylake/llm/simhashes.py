"""Classes of near-duplicate texts by SimHash, found with covering locality-sensitive hashing.

A text's fingerprint has 64 bits, each set if it is set in over half of the hashes of the text's
four-word shingles.  Texts whose fingerprints differ in at most ``radius`` bits are linked, and
links join texts into components.

Candidates come from ``2 ** (radius + 1) - 1`` masks of about half the bits.  Each bit is given a
binary vector, and a mask takes the bits whose vectors have an odd product with the mask's own one.  Any ``radius`` vectors leave one mask that avoids them all, so two fingerprints within
the radius agree under some mask: no link is missed.  Fingerprints that agree under a mask are
compared with each other, and only the links that hold them together are passed on.

Where more than ``CROWD`` different fingerprints agree under a mask, comparing all would grow with
their square.  These are linked through the points up to half the radius away instead: two fingerprints within
the radius have such a point in common.  That work grows with their number only.

Equal fingerprints, of copies or of texts without a word (all bits 0), are joined first and cost no
comparison.  Every row of the input has one row in the result, repeated rows too.  Rows with a null
id link other texts, but name no component; one of only such rows is null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.near_copies import components
from paylake.session import work_folder

SHINGLE = 4
RADIUS = 4
#: Fingerprints under one mask that are compared with each other; the pairs of so many fit into a task many times over.
CROWD = 4096
_PAIRS = 4_000_000
_SEED = 42


def shingle_hashes(text: str | None, width: int = SHINGLE) -> np.ndarray:
    """XXH64 of each run of ``width`` words, in lower case (A-Z) and joined by spaces; a shorter text is one run."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    ends = ends[min(width, len(words)) - 1 :]
    return np.fromiter((xxhash.xxh64_intdigest(joined[a:b], _SEED) for a, b in zip(
        starts[: len(ends)].tolist(), ends.tolist(), strict=True)), np.uint64, len(ends))


def majority(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the ``hashes``."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int((np.uint64(1) << np.flatnonzero(2 * counts > len(hashes)).astype(np.uint64)).sum(dtype=np.uint64))


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, bits): the fingerprint of every text, as a signed number."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([majority(shingle_hashes(text.as_py())) for text in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, bits long")


def covering_masks(radius: int = RADIUS) -> list[int]:
    """Masks of 64 bits such that any ``radius`` bits are outside at least one of them."""
    vectors = range(1, 1 << (radius + 1))
    return [sum(1 << bit for bit in range(64) if (vectors[bit % len(vectors)] & own).bit_count() % 2) for own in vectors]


def signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def holding_links(bits: np.ndarray, offsets: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """For groups of fingerprints (group g from offsets[g]): (place, place) of links that keep all linked ones together."""
    sizes = np.diff(offsets)
    # each fingerprint meets the later ones of its group
    later = np.repeat(offsets[1:], sizes) - np.arange(len(bits)) - 1
    top = np.arange(len(bits))
    total = np.concatenate([[0], np.cumsum(later)])
    found = []
    at = 0
    while at < len(bits):
        to = max(at + 1, int(np.searchsorted(total, total[at] + _PAIRS, "right")) - 1)
        a = np.repeat(np.arange(at, to), later[at:to])
        b = a + 1 + np.arange(len(a)) - np.repeat(total[at:to] - total[at], later[at:to])
        near = np.bitwise_count((bits[a] ^ bits[b]).view(np.uint64)) <= radius
        found.append((a[near], b[near]))
        at = to
    a, b = (np.concatenate(side) for side in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2
    while len(a):
        before = top.copy()
        low = np.minimum(top[a], top[b])
        np.minimum.at(top, top[a], low)
        np.minimum.at(top, top[b], low)
        top = top[top]
        if (top == before).all():
            break
    held = np.flatnonzero(top != np.arange(len(top)))
    return held, top[held]


def _compared(groups: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) inside each group of ``groups`` (ids, bits), both arrays."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["bits"]
            offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            ids = batch["ids"].flatten().to_numpy()
            a, b = holding_links(lists.flatten().to_numpy(), offsets, radius)
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    return groups.select("ids", "bits").mapInArrow(rows, "a long, b long")


def near_links(prints: DataFrame, folder: str, radius: int = RADIUS, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that join all of ``prints`` (id, bits), each different, that differ in ``radius`` bits or fewer."""
    spark = prints.sparkSession
    masks = F.array(*[F.lit(signed(m)) for m in covering_masks(radius)])
    (prints.select("id", "bits", F.posexplode(masks).alias("mask", "taken"))
     .select("id", "bits", "mask", F.col("bits").bitwiseAND(F.col("taken")).alias("part")).write.parquet(f"{folder}/masked"))
    masked = spark.read.parquet(f"{folder}/masked")
    sizes = masked.groupBy("mask", "part").agg(F.count("*").alias("size")).where("size > 1")
    masked.join(sizes, ["mask", "part"]).write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    groups = shared.where(F.col("size") <= crowd).groupBy("mask", "part").agg(F.collect_list(F.struct("id", "bits")).alias("all"))
    links = _compared(groups.select(F.col("all.id").alias("ids"), F.col("all.bits").alias("bits")), radius)

    # two ends of a link have a point in common that is no further than half its bits from either (rounded up for one)
    steps = ",".join(str(signed(sum(1 << i for i in flipped)))
                     for n in range((radius + 1) // 2 + 1) for flipped in combinations(range(64), n))
    crowded = shared.where(F.col("size") > crowd).select("id", "bits").distinct()
    points = crowded.select("id", "bits", F.explode(F.split(F.lit(steps), ",").cast("array<long>")).alias("step")).select(
        F.col("bits").bitwiseXOR(F.col("step")).alias("point"), F.struct(F.bit_count("step").alias("far"), "id").alias("end"))
    around = points.groupBy("point").agg(F.min("end").alias("nearest"), F.collect_list("end").alias("all")).where(
        F.size("all") > 1).select("nearest", F.explode("all").alias("end"))
    joined = around.where((F.col("end.far") + F.col("nearest.far") <= radius) & (F.col("end.id") != F.col("nearest.id"))).select(
        F.col("end.id").alias("a"), F.col("nearest.id").alias("b"))
    return links.union(joined).distinct()


def near_duplicates(docs: DataFrame, radius: int = RADIUS, crowd: int = CROWD) -> DataFrame:
    """(doc_id, fingerprint, component_id) of each row of ``docs`` (doc_id, text).

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest doc_id that links lead to.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "simhashes")
    fingerprints(docs).write.parquet(f"{folder}/fingerprints")
    prints = spark.read.parquet(f"{folder}/fingerprints")
    prints.groupBy("bits").agg(F.min("doc_id").alias("id")).write.parquet(f"{folder}/distinct")
    different = spark.read.parquet(f"{folder}/distinct")
    links = near_links(different.where("id is not null"), folder, radius, crowd)
    classes = components(links, folder).select(F.col("doc_id").alias("id"), "class_id")
    known = different.join(classes, "id", "left").select("bits", F.coalesce("class_id", "id").alias("component_id"))
    return prints.join(known, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
