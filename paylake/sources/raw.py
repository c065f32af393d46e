"""Raw payment events: nested JSON lines in one folder per delivery date.

Layout: ``<root>/batch_date=YYYY-MM-DD/*.json*``.  Any file name is read, so
files named ``*.jsonl`` by an upstream system and Spark's own ``part-*.json``
files both work.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paylake.schemas import RAW, RAW_EVENT
from paylake.sources.tables import PARTITION, only_listed, replace_partitions


def read_raw(
    spark: SparkSession,
    root: str,
    dates: Iterable | None = None,
    schema=RAW,
) -> DataFrame:
    """Reads the raw events of the given dates (all dates when ``None``).

    The fixed nested schema avoids an inference pass over the input; pass
    ``schema=None`` to infer it instead.  The folder tree is listed once and
    the date filter prunes folders; a requested date without a folder fails
    the read before any work is done.  A line that is no valid event fails the
    read as well, instead of becoming a row of NULLs; :func:`read_lines` keeps such
    lines apart instead.
    """
    reader = spark.read.option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(root)
    return df if dates is None else only_listed(df, root, dates)


def read_lines(spark: SparkSession, root: str, dates: Iterable | None = None) -> DataFrame:
    """Every line of the given dates as ``line``, with its ``event`` or, if it holds none, a NULL.

    A line that breaks off, is no JSON object or has a value of the wrong type holds no event, nor
    does an empty one.  No part of it is taken for one.
    """
    text = spark.read.text(root)
    text = text if dates is None else only_listed(text, root, dates)
    parsed = F.from_json("value", StructType([*RAW_EVENT.fields, StructField("_broken", StringType())]),
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_broken"})
    return text.select("value", PARTITION, parsed.alias("event")).select(
        F.col("value").alias("line"), F.when(F.col("event._broken").isNull(), F.col("event").dropFields("_broken")).alias("event"),
        F.col(PARTITION).cast("date").alias(PARTITION))


def write_raw(df: DataFrame, root: str, dates: Iterable | None = None, gathered: bool = False) -> None:
    """Writes events as compressed JSON lines, replacing only the folders of their dates.

    NULL fields are written explicitly, so a NULL object stays distinct from an
    object whose fields are all NULL.  Text is written as UTF-8.
    """
    replace_partitions(
        df,
        root,
        dates=dates,
        fmt="json",
        options={"ignoreNullFields": "false", "encoding": "UTF-8"},
        gathered=gathered,
    )
