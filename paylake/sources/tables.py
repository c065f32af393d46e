"""Batch tables partitioned by delivery date.

Writes go through Spark's dynamic partition overwrite: a load replaces exactly
the dates present in its rows and leaves every other date alone, so rerunning
a date never duplicates it.  A named date whose new batch is empty is cleared
with a static ``INSERT OVERWRITE`` of that one partition.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

PARTITION = "batch_date"

# Text such as ids takes a third less room than in the format's usual compression.
COMPRESSION = {"parquet": "zstd", "json": "gzip", "text": "gzip"}

# Files of different dates that one task may have open.
OPEN_FILES = 32


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Inside, a task writes the dates it holds side by side instead of sorting its rows by date first.

    Sorting a large task's rows fills its memory and then its disk.  Only a task with more than ``OPEN_FILES``
    dates still sorts, and only the rows that are left by then.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(OPEN_FILES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def _compressed(fmt: str) -> dict[str, str]:
    return {"compression": COMPRESSION[fmt]} if fmt in COMPRESSION else {}


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly below ``path``, in any store Spark reads; none if it is missing."""
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(context._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in store.listStatus(folder)] if store.exists(folder) else []


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the folders that match ``pattern`` and whose last write was finished."""
    context = spark.sparkContext
    marks = context._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marks.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(marks)
    return [f.getPath().getParent().toString() for f in found or []]


def listed_dates(spark: SparkSession, path: str) -> set[dt.date]:
    """Batch dates that have a folder under a partitioned table, also an empty one.

    Only the date folders are listed, not the files in them.
    """
    prefix = PARTITION + "="
    return {as_date(name.removeprefix(prefix)) for name in folder_names(spark, path) if name.startswith(prefix)}


def only_listed(df: DataFrame, path: str, dates: Iterable) -> DataFrame:
    """Keeps the given dates of the partitioned table at ``path``; fails if any has no folder.

    The filter on the partition column prunes whole folders at planning time.
    """
    dates = {as_date(d) for d in dates}
    missing = [d.isoformat() for d in sorted(dates - listed_dates(df.sparkSession, path))]
    if missing:
        raise FileNotFoundError(f"no data for batch dates {missing}")
    return df.where(F.col(PARTITION).isin([F.lit(d) for d in sorted(dates)]))


def read_batches(spark: SparkSession, path: str, dates: Iterable | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Reads the given dates of a partitioned table (all when ``None``).

    The table root is listed once and the date filter prunes partitions; a
    requested date without data fails before any work is done.
    """
    df = spark.read.format(fmt).load(path)
    return df if dates is None else only_listed(df, path, dates)


def read_table(spark: SparkSession, path: str, name: str | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Reads a whole table and, given a name, registers it as a temporary view."""
    df = spark.read.format(fmt).load(path)
    if name:
        df.createOrReplaceTempView(name)
    return df


def read_evolved(spark: SparkSession, path: str) -> DataFrame:
    """Reads every batch with the union of their columns.

    Batches written before a column existed show it as NULL.
    """
    return spark.read.option("mergeSchema", "true").parquet(path)


def only_dates(df: DataFrame, dates: Iterable, column: str = PARTITION) -> DataFrame:
    """Fails the job on a row whose date is not among ``dates``.

    The check runs inside the write itself, so it costs no extra pass; a
    failed job commits nothing.
    """
    wanted = [F.lit(as_date(d)) for d in dates]
    c = F.col(column)
    guarded = F.when(
        c.isNull() | ~c.isin(*wanted),
        F.raise_error(F.concat(F.lit("row outside the named batch dates: "),
                               F.coalesce(c.cast("string"), F.lit("NULL")))),
    ).otherwise(c)
    return df.withColumn(column, guarded.cast("date"))


def _clear_dates(spark: SparkSession, df: DataFrame, path: str, dates: Iterable,
                 fmt: str) -> None:
    """Empties the partitions of ``dates`` through a transient catalog table."""
    dates = sorted({as_date(d) for d in dates})
    if not dates:
        return
    name = f"paylake_clear_{uuid.uuid4().hex[:12]}"
    data_cols = [f for f in df.schema.fields if f.name != PARTITION]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)
    spark.sql(
        f"CREATE TABLE {name} ({ddl}, {PARTITION} DATE) USING {fmt} "
        f"PARTITIONED BY ({PARTITION}) LOCATION '{path}'"
    )
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        empty = name + "_empty"
        spark.createDataFrame([], df.drop(PARTITION).schema).createOrReplaceTempView(empty)
        cols = ", ".join(f"`{f.name}`" for f in data_cols)
        for d in dates:
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION ({PARTITION} = DATE'{d.isoformat()}') "
                f"SELECT {cols} FROM {empty}"
            )
        spark.catalog.dropTempView(empty)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def replace_partitions(
    df: DataFrame,
    path: str,
    dates: Iterable | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    gathered: bool = False,
) -> list[dt.date]:
    """Replaces the named dates of a partitioned table with the rows of ``df``.

    With ``dates`` given, a row outside them fails the write, and a named date
    with no rows is emptied.  The dates that had rows are observed during the
    write itself, with no extra pass; they are returned.  Rows are brought
    together by date first, so that a date gets few files; a large date is
    still split over several tasks.  Rows read from date folders, or just
    refined, are ``gathered`` already and are written where they are.
    """
    spark = df.sparkSession
    out = df
    if dates is not None:
        dates = sorted({as_date(d) for d in dates})
        out = only_dates(df, dates)
    seen = Observation(f"dates_{uuid.uuid4().hex[:8]}")
    out = (out if gathered else out.hint("rebalance", F.col(PARTITION))).observe(seen, F.collect_set(F.col(PARTITION)).alias("dates"))
    writer = (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .format(fmt)
    )
    for k, v in (_compressed(fmt) | dict(options or {})).items():
        writer = writer.option(k, v)
    with unsorted_writes(spark):
        writer.save(path)
    present = sorted(as_date(d) for d in (seen.get.get("dates") or []) if d is not None)
    if dates is not None:
        _clear_dates(spark, df, path, set(dates) - set(present), fmt)
    return present


def append_batches(df: DataFrame, path: str, fmt: str = "parquet", gathered: bool = False) -> None:
    """Appends rows by date and removes nothing: a rerun stores rows again.

    Rows are brought together by date first, unless they are ``gathered`` already, so that an append adds few files to a date.
    """
    with unsorted_writes(df.sparkSession):
        (df if gathered else df.hint("rebalance", F.col(PARTITION))).write.mode("append").partitionBy(PARTITION).options(
            **_compressed(fmt)).format(fmt).save(path)


def materialize(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Rebuilds a whole table from its query."""
    df.write.mode("overwrite").options(**_compressed(fmt)).format(fmt).save(path)

