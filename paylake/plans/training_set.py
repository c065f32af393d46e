"""Training rows for fraud models: investigated payments, and what was known when each was delivered.

What was known has two limits: the customer's events before the payment's own time, and
only those delivered by its date.  No single sort answers both, and joining payments with
events would grow with the square of a busy customer.  So the delivery dates are cut into
ranges of 1, 2, 4, ... days.  An event counts in each range that holds its date.  All dates up
to a given one are a few of those ranges, one for each bit of their number, so a payment adds
up a few running totals by event time.

A running total is split into whole hours and the payment's own hour, so that no task
holds more than an hour of a customer's events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions import epoch_seconds
from paylake.operators.quality import first_delivery

_TOTALS = {"events": F.sum, "amounts": F.sum, "amount": F.sum, "disputes": F.sum, "latest": F.max}
_RANGE = ["customer_id", "days", "number"]


def disputed_events(silver: DataFrame, cases: DataFrame) -> DataFrame:
    """Each event once, as first delivered, with when it was first disputed and how its cases ended.

    ``is_fraud`` is NULL for events without a closed case.  Events without a customer or a time are left out.
    """
    outcome = F.lower("outcome")
    ended = cases.where("event_id is not null").groupBy("event_id").agg(
        F.min("opened_date").alias("disputed_on"),
        F.bool_or(F.when(outcome.isin("fraud", "legitimate"), outcome == "fraud")).alias("is_fraud"))
    rows = silver.select("event_id", "batch_date", "customer_id", "event_ts", "amount", "device_ip_address")
    return first_delivery(rows).where("customer_id is not null and event_ts is not null").join(ended, "event_id", "left")


def _ranges(day: Column, sizes: int, up_to: bool) -> Column:
    """The ranges that hold a day's number or, with ``up_to``, those that together make up all days to it.

    Only ranges with an even number are ever needed for the latter.
    """
    def at(size: int) -> Column:
        number = F.shiftright(day + 1, size) - 1 if up_to else F.shiftright(day, size)
        return F.struct(F.lit(size).alias("days"), number.cast("long").alias("number"))

    return F.filter(F.array(*map(at, range(sizes))), lambda r: r["number"] % 2 == 0)


def training_set(events: DataFrame) -> DataFrame:
    """One row for each event of ``disputed_events`` with a closed case, with its customer's history at delivery."""
    first, last = events.agg(F.min("batch_date"), F.max("batch_date")).first()
    first, last = first or dt.date(1970, 1, 1), last or dt.date(1970, 1, 1)
    sizes = ((last - first).days + 1).bit_length()
    events = events.withColumn("sec", epoch_seconds("event_ts"))
    asked = events.where("is_fraud is not null")
    history = events.join(asked.select("customer_id").distinct(), "customer_id", "left_semi")

    def spread(rows: DataFrame, known_on: Column, up_to: bool, **values: Column) -> DataFrame:
        none = {"event_id": F.lit(None).cast("string"), "events": F.lit(0), "amounts": F.lit(0), "amount": F.lit(0).cast("decimal(15,2)"),
                "disputes": F.lit(0), "latest": F.lit(None).cast("long")}
        return rows.select("customer_id", "sec", F.floor(F.col("sec") / 3600).alias("hour"),
                           F.explode(_ranges(F.datediff(known_on, F.lit(first)), sizes, up_to)).alias("range"),
                           *[values.get(name, value).alias(name) for name, value in none.items()]).select("*", "range.*").drop("range")

    disputed = F.greatest(F.col("batch_date"), F.date_add("disputed_on", 1))
    rows = (
        spread(history, F.col("batch_date"), False, events=F.lit(1), amounts=F.col("amount").isNotNull().cast("int"),
               amount=F.coalesce("amount", F.lit(0).cast("decimal(15,2)")), latest=F.col("sec"))
        .union(spread(history.where(F.col("disputed_on").isNotNull() & (disputed <= F.lit(last))), disputed, False, disputes=F.lit(1)))
        .union(spread(asked, F.col("batch_date"), True, event_id=F.col("event_id"))))

    hour = Window.partitionBy(*_RANGE, "hour").orderBy("sec").rangeBetween(Window.unboundedPreceding, -1)
    hours = Window.partitionBy(*_RANGE).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.select("event_id", *_RANGE, "hour", *[add(c).over(hour).alias(c) for c, add in _TOTALS.items()]).where("event_id is not null")
    earlier = rows.groupBy(*_RANGE, "hour").agg(*[add(c).alias(c) for c, add in _TOTALS.items()]).select(
        *_RANGE, "hour", *[add(c).over(hours).alias(c) for c, add in _TOTALS.items()])
    parts = inside.select("event_id", *_TOTALS).union(
        inside.select("event_id", *_RANGE, "hour").join(earlier, [*_RANGE, "hour"]).select("event_id", *_TOTALS))
    known = parts.groupBy("event_id").agg(*[add(c).alias(f"known_{c}") for c, add in _TOTALS.items()])

    place = ["customer_id", "device_ip_address", "batch_date"]
    so_far = Window.partitionBy("customer_id", "device_ip_address").orderBy("batch_date")
    addresses = history.groupBy(*place).agg(F.min("sec").alias("seen")).withColumn("seen", F.min("seen").over(so_far))
    return asked.join(known, "event_id").join(addresses, place, "left").select(
        "event_id", "batch_date", "customer_id", "event_ts", "amount",
        F.coalesce("known_events", F.lit(0)).cast("long").alias("prior_events"),
        F.when(F.col("known_amounts") > 0, F.col("known_amount").cast("double") / F.col("known_amounts")).alias("prior_avg_amount"),
        (F.col("sec") - F.col("known_latest")).alias("seconds_since_last"),
        (F.col("seen") == F.col("sec")).alias("new_ip"),
        F.coalesce("known_disputes", F.lit(0)).cast("long").alias("prior_disputes"),
        "is_fraud")
