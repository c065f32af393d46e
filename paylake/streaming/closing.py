"""Closing the books day by day while deliveries arrive.

Tables below one folder, with a folder for each micro-batch in each::

    closed/       figures of the days that it closed, never written again
    adjustments/  its late transactions, as they came
    open/         figures so far of the days still open, and the first day not closed

A micro-batch reads only the open days that its predecessor left, so its cost follows
the delivery and not the history.  It writes ``open`` last.  Readers go by the newest complete
folder there, so they see all of a micro-batch or nothing, and one that runs again
replaces its own folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.operators.flatten import flatten
from paylake.plans.silver import typed
from paylake.schemas import BRONZE_COLUMNS
from paylake.sources.tables import PARTITION
from paylake.streaming.versions import VERSION, last_version, put_version, stored_versions

LATE_DAYS = 2


def _added(count: str, amount: str) -> list[Column]:
    return [F.sum(count).alias(count), F.sum(amount).cast("decimal(25,2)").alias(amount)]


def close_days(batch: DataFrame, books: str, batch_id: int, late_days: int = LATE_DAYS) -> None:
    """Adds raw rows to the books, and closes each day that a delivery is more than ``late_days`` ahead of.

    A row without a time is late, and so is one delivered more than ``late_days`` after its day or after the
    day was closed.  Only delivery dates close days; a wrong time in the future does not.
    """
    spark = batch.sparkSession
    before = last_version(spark, f"{books}/open", batch_id)
    state = None if before is None else spark.read.parquet(f"{books}/open/{VERSION}={before}")
    open_from = None if state is None else state.agg(F.max("open_from")).first()[0]

    rows = typed(flatten(batch).select(*BRONZE_COLUMNS)).withColumn("event_date", F.to_date("event_ts"))
    late = (F.col("event_date").isNull() | (F.datediff(PARTITION, "event_date") > late_days)
            | F.coalesce(F.col("event_date") < F.lit(open_from), F.lit(False)))
    days = rows.groupBy("event_date", PARTITION, late.alias("late")).agg(
        F.count("*").alias("transactions"), F.sum("amount").alias("volume")).persist()
    newest = days.agg(F.max(PARTITION)).first()[0]
    if newest is not None:
        limit = newest - dt.timedelta(days=late_days)
        open_from = max(open_from or limit, limit)
        figures = days.where("not late").select("event_date", "transactions", "volume")
        if state is not None:
            figures = figures.union(state.where("event_date is not null").select("event_date", "transactions", "volume"))
        figures = figures.groupBy("event_date").agg(*_added("transactions", "volume"))
        put_version(rows.where(late), f"{books}/adjustments", batch_id)
        put_version(figures.where(F.col("event_date") < F.lit(open_from)), f"{books}/closed", batch_id)
        # a row without a day holds the limit also when no day is open
        no_day = spark.range(1).select(F.lit(None).cast("date"), F.lit(0).cast("long"), F.lit(None).cast("decimal(25,2)"))
        left = figures.where(F.col("event_date") >= F.lit(open_from)).union(no_day)
        put_version(left.withColumn("open_from", F.lit(open_from)).coalesce(1), f"{books}/open", batch_id)
    days.unpersist()


def read_days(spark: SparkSession, books: str) -> DataFrame:
    """Each day's figures, with its late transactions apart; days still open show their figures so far."""
    last = last_version(spark, f"{books}/open")
    state = spark.read.parquet(f"{books}/open/{VERSION}={last}")
    open_from = state.agg(F.max("open_from")).first()[0]
    closed, late = (stored_versions(spark, f"{books}/{name}", last + 1) for name in ("closed", "adjustments"))
    figures = closed.drop(VERSION).unionByName(state.where("event_date is not null").drop("open_from"))
    asides = late.groupBy("event_date").agg(F.count("*").alias("late_transactions"), F.sum("amount").alias("late_volume"))
    total = figures.unionByName(asides, allowMissingColumns=True).groupBy("event_date").agg(
        *_added("transactions", "volume"), *_added("late_transactions", "late_volume"))
    return total.select(
        "event_date", F.coalesce("transactions", F.lit(0)).alias("transactions"), "volume",
        F.coalesce("late_transactions", F.lit(0)).alias("late_transactions"), "late_volume",
        F.coalesce(F.col("event_date") < F.lit(open_from), F.lit(False)).alias("is_closed"))
