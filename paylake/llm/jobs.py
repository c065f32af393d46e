"""The operators applied to the tables of a folder: one function of (spark, tables folder) for each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm import (
    class_model,
    classifier,
    decontaminate,
    hosts,
    importance,
    licenses,
    merkle,
    near_copies,
    packing,
    repeats,
    secrets,
    simhashes,
    vector_codes,
)

URL_RULES = (
    hosts.Rule("allow", "org", "/"),
    hosts.Rule("block", "example.org", "/es/"),
    hosts.Rule("block", "example.org", "/en/1"),
    hosts.Rule("allow", "com", "/fr/"),
    hosts.Rule("block", "com", "/de/"),
)
#: Names under which many parties register hosts of their own.
SHARED_SUFFIXES = ("example.com", "example.net", "example.org")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's url with the rule or reputation that allows or blocks it.

    A page's outcome is the quality label of the document that its url names (``.../en/853.html``).
    """
    pages = table(spark, folder, "pages")
    named = pages.select(
        hosts.host_of(F.col("url")).alias("host"),
        F.regexp_extract(hosts.path_of(F.col("url")), r"/(\d{1,18})(?:\.html|/)?$", 1).try_cast("long").alias("doc_id"))
    labels = (table(spark, folder, "labels").where("doc_id is not null").groupBy("doc_id")
              .agg(F.min("quality").alias("good")))
    return hosts.judge_urls(pages, named.join(labels, "doc_id").select("host", "good"), URL_RULES, SHARED_SUFFIXES)


def importance_selected(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text counts and whether it resembles the documents labelled good."""
    trusted = table(spark, folder, "labels").where("quality = 1 and toxic = 0")
    return importance.select_by_importance(table(spark, folder, "documents"), trusted)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, laid out in sequences of 2048."""
    return packing.pack(table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])


def held_out(buckets: int, bucket: int):
    """Whether a row's doc_id falls in the part kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % buckets == bucket, F.lit(False))


def quality_scored(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, from a model that never saw the held-out third of the labels."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~held_out(3, 1)).select("doc_id", F.col("quality").alias("label"))
    scores = classifier.score(docs, classifier.train(docs, labels))
    return scores.select("doc_id", held_out(3, 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The credentials in every document, by place."""
    return secrets.find_secrets(table(spark, folder, "documents"))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with each benchmark item that it holds."""
    return decontaminate.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with each license notice in it."""
    return licenses.find_licenses(table(spark, folder, "documents"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near copies."""
    return near_copies.near_copies(table(spark, folder, "documents"))


def language_scored(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a class-based model learnt from nine tenths of the documents."""
    docs = table(spark, folder, "documents").withColumn("trained", ~held_out(10, 0))
    scored = class_model.score_texts(docs)
    return scored.select("doc_id", held_out(10, 0).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the passages of 400 bytes removed that occur more than once."""
    return repeats.remove_repeats(table(spark, folder, "documents"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as four codebook entries, with the distance that this loses."""
    return vector_codes.compress(table(spark, folder, "embeddings"))


def fingerprint_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the component of documents with fingerprints like it."""
    return simhashes.near_duplicates(table(spark, folder, "documents"))


def proven_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a manifest of the table, and whether its proof still holds for the row at hand.

    To show that a proof finds a changed row, one row in seven is checked with its ``n_chars`` raised by one.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = table(spark, folder, "documents")
    changed = merkle.leaf_of(*[F.col(f) + 1 if f == "n_chars" else F.col(f) for f in fields])
    picked = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    proven = merkle.manifest(docs, fields, "doc_id", "lang", {"changed": F.when(picked, changed)})
    root = merkle.folded(F.coalesce("changed", "leaf"), F.col("proof"))
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256"),
                         root.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
