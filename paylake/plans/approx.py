"""Approximate and sampled reports for very large inputs.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles use
Greenwald-Khanna summaries (``percentile_approx``) and heavy customers use a
frequent-items sketch (``approx_top_k``): each group keeps a sketch of fixed
size, merged across partitions, however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions import event_date, parse_timestamp
from paylake.plans.reports import customer_cohorts

VOLUME_TYPE = "decimal(25,2)"


def approx_active_by_cohort(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Cohort report with an estimated count of distinct active customers.

    The volume is exact, so each customer's cohort has to be known exactly as well; the same grouped
    pass as in the exact report gives both.
    """
    return customer_cohorts(silver).groupBy("cohort_month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers_est"),
        F.sum("volume").cast(VOLUME_TYPE).alias("volume"),
    )


def approx_quartiles_by_type(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated quartiles of the amount per payment type.

    The rank error is at most n / ``accuracy`` per group.
    """
    rows = silver.where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(
        "transaction_type",
        "n",
        F.col("_q")[0].cast("decimal(15,2)").alias("p25"),
        F.col("_q")[1].cast("decimal(15,2)").alias("p50"),
        F.col("_q")[2].cast("decimal(15,2)").alias("p75"),
    )


def heavy_customers(raw: DataFrame, share: float = 0.0075, tracked: int = 10_000) -> DataFrame:
    """Customers holding more than about ``share`` of the rows with a customer id.

    Each task counts in a frequent-items sketch of at most ``tracked`` customers, however many
    there are, and the sketches are merged.  An estimate is off by no more than about
    2.7 / ``tracked`` of all rows; with up to ``tracked`` customers it is exact.
    """
    rows = raw.select(F.col("customer.customer_id").alias("customer_id")).where(
        F.col("customer_id").isNotNull()
    )
    reported = min(tracked, int(2 / share) + 1)
    found = rows.agg(
        F.count(F.lit(1)).alias("_total"),
        F.expr(f"approx_top_k(customer_id, {reported}, {tracked})").alias("_top"),
    )
    return found.select("_total", F.inline("_top")).where(
        F.col("count") > F.col("_total") * F.lit(share)
    ).select(F.col("item").alias("customer_id"), F.col("count").alias("transactions_est"))


def approx_distinct_ips_daily(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct device addresses per event day."""
    rows = raw.select(
        event_date(parse_timestamp("timestamp_brt")).alias("event_date"),
        F.col("device_info.ip_address").alias("ip"),
    ).where(F.col("event_date").isNotNull() & F.col("ip").isNotNull())
    return rows.groupBy("event_date").agg(
        F.approx_count_distinct("ip", rsd).cast("double").alias("distinct_ips_est")
    )


def sample_by_day(raw: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keeps each row of a file table independently with probability ``fraction``.

    The draw is a hash of the seed and the row's place in its file, so repeated
    rows are drawn separately and the same files give the same sample, however
    Spark splits them.  Files of one name in several partition folders are told apart.
    """
    steps = 1 << 40
    file = F.regexp_extract("_metadata.file_path", "((?:[^/]*=[^/]*/)*[^/]+)$", 1)
    place = F.xxhash64(F.lit(seed), file, F.col("_metadata.row_index"))
    return raw.where(F.pmod(place, F.lit(steps)) < int(fraction * steps)).select(
        "event_id", "batch_date",
        F.col("customer.customer_id").alias("customer_id"), "transaction_amount",
    )
