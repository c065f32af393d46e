"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns those that it keeps,
with the same columns; the last returns the packed pieces.  Between stages the documents are
written to the session's shared work folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm import classifier, decontaminate, near_copies, packing, secrets
from paylake.session import work_folder


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents whose text the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return classifier.accepted(docs, classifier.train(docs, labels))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return near_copies.first_of_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    return decontaminate.without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the credentials in each text and set its length anew."""
    text = secrets.redacted(F.col("text"))
    length = F.when(text == F.col("text"), F.col("n_chars")).otherwise(F.length(text))
    return docs.withColumns({"text": text, "n_chars": F.coalesce(length.cast("long"), "n_chars")})


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and lay them out in training sequences."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality", keep_good_texts),
    ("near copies", keep_one_of_each),
    ("benchmark", drop_benchmark_texts),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
