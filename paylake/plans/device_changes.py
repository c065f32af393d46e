"""Transactions from another operating system than the customer's usual one.

The usual system is the most frequent one in the days before a transaction.  One
customer can hold a large share of all rows, so its timeline is cut into hours, as
the risk windows are.  A count over a long window has three parts then:

* whole hours inside the window, from a table with one row per customer, hour and system;
* the transaction's own hour, up to the transaction;
* the hour at the window's far end, from there on: its counts are copied into the own hour.

No task holds more than one customer's hour, or its hourly counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions import epoch_seconds

_HOUR = 3600


def device_changes(silver: DataFrame, days: int = 30) -> DataFrame:
    """Rows whose ``device_os`` the customer used less than another one in the ``days`` before, with that ``usual_os``.

    Rows of the same second are no history of each other; repeated rows count each time.  Of several
    systems used equally often the first in code-point order is the usual one, and none of them raises an alert.
    """
    span = days * 24
    rows = silver.where("customer_id is not null and event_ts is not null and device_os is not null")
    points = rows.groupBy("customer_id", epoch_seconds("event_ts").alias("sec"), F.col("device_os").alias("os")).agg(
        F.count("*").alias("n"))
    # a customer who never changed has no usual system to leave
    systems = points.groupBy("customer_id").agg(F.collect_set("os").alias("systems")).where(F.size("systems") > 1)
    points = points.withColumn("hour", F.floor(F.col("sec") / _HOUR))
    # told to each of the customer's hours first, so that all the moments of a customer never meet in one task
    hours = points.select("customer_id", "hour").distinct().join(systems, "customer_id")
    points = points.join(hours, ["customer_id", "hour"])

    # every moment with every system of the customer, also those not used then
    moments = points.groupBy("customer_id", "hour", "sec").agg(
        F.map_from_entries(F.collect_list(F.struct("os", "n"))).alias("used"), F.any_value("systems").alias("systems"))
    own = moments.select("customer_id", "hour", "sec", "used", F.explode("systems").alias("os")).select(
        "customer_id", "hour", "sec", "os", F.coalesce(F.try_element_at("used", "os"), F.lit(0)).alias("n"), F.lit(0).alias("leaving"))
    leaving = points.select("customer_id", (F.col("hour") + span).alias("hour"), (F.col("sec") + span * _HOUR).alias("sec"), "os",
                            F.lit(None).cast("long").alias("n"), F.col("n").alias("leaving"))

    inside = Window.partitionBy("customer_id", "hour", "os").orderBy("sec")
    counted = (own.union(leaving).repartition("customer_id", "hour")
               .withColumn("before", F.sum("n").over(inside.rangeBetween(Window.unboundedPreceding, -1)))
               .withColumn("still", F.sum("leaving").over(inside.rangeBetween(0, Window.unboundedFollowing)))
               .where("n is not null"))
    hourly = own.groupBy("customer_id", "hour", "os").agg(F.sum("n").alias("n"))
    whole = hourly.select("customer_id", "hour", "os", F.sum("n").over(
        Window.partitionBy("customer_id", "os").orderBy("hour").rangeBetween(1 - span, -1)).alias("between"))
    none = F.lit(0)
    history = counted.join(whole, ["customer_id", "hour", "os"]).select(
        "customer_id", "hour", "sec", "os", "n",
        (F.coalesce("before", none) + F.coalesce("still", none) + F.coalesce("between", none)).alias("times"))
    usual = F.min(F.struct((-F.col("times")).alias("rank"), "os")).over(Window.partitionBy("customer_id", "hour", "sec"))
    changed = history.withColumn("usual", usual).where((F.col("n") > 0) & (F.col("times") < -F.col("usual.rank"))).select(
        "customer_id", "sec", F.col("os").alias("device_os"), F.col("usual.os").alias("usual_os"))
    return rows.withColumn("sec", epoch_seconds("event_ts")).join(changed, ["customer_id", "sec", "device_os"]).select(
        "event_id", "batch_date", "customer_id", "event_ts", "device_os", "usual_os")
