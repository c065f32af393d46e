"""Gold: a star schema over silver.

The fact keeps one row per silver row.  Its date and status keys are computed
from values (the date as ``yyyymmdd``, the status as an MD5 hash), so building
the fact needs no join with the dimensions, and each table can be rebuilt on
its own from silver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.functions import (
    date_key,
    date_parts,
    label_codes,
    month_name,
    parse_signup,
    quarter_label,
    surrogate_key,
    year_month,
)
from paylake.schemas import FACT_COLUMNS

VALID_FROM = "2020-01-01 00:00:00"


def validity(start: str = VALID_FROM) -> list[Column]:
    """Constant validity columns of a dimension that keeps no history."""
    return [
        F.lit(start).cast("timestamp_ntz").alias("start_date"),
        F.lit(None).cast("timestamp_ntz").alias("end_date"),
        F.lit(True).alias("is_current"),
    ]


def fact_transactions(silver: DataFrame) -> DataFrame:
    """One row per silver row with date and status keys and its measures.

    Rows are never merged on ``transaction_id``, which repeats across unrelated
    events; ``event_id`` is kept so that each row stays traceable.
    """
    return silver.select(
        F.col("transaction_id"),
        F.col("customer_id"),
        date_key("event_ts").alias("date_key"),
        surrogate_key("status").alias("status_key"),
        *[F.col(c) for c in FACT_COLUMNS[4:]],
    )


def dim_date(silver: DataFrame) -> DataFrame:
    """Calendar of the days that have a transaction, in ascending order.

    Late rows count on their event day; a NULL time gives one all-NULL row.
    """
    days = silver.select(F.to_date("event_ts").alias("calendar_date")).distinct()
    day, month, year = date_parts("calendar_date")
    return days.select(
        date_key("calendar_date").alias("date_key"),
        F.col("calendar_date"),
        day.alias("day"),
        month.alias("month"),
        month_name("calendar_date").alias("month_name"),
        year.alias("year"),
        quarter_label("calendar_date").alias("quarter"),
    ).orderBy(F.col("calendar_date").asc_nulls_last())


def dim_status(silver: DataFrame) -> DataFrame:
    """Each observed status code, NULL included, with key, label and validity."""
    codes = silver.select("status").distinct()
    return codes.select(
        surrogate_key("status").alias("status_key"),
        F.col("status"),
        label_codes("status").alias("status_label"),
        *validity(),
    )


def collapse_customers(silver: DataFrame) -> DataFrame:
    """One row per customer id (NULL ids form one row).

    Name, masked tax id and signup text are each the greatest non-null value
    of the customer's rows, taken separately.
    """
    # few different texts are left, so the maximum, for which Spark has to sort, sees few rows
    texts = silver.select("customer_id", "customer_name", "document_masked", "signup_text").distinct()
    return texts.groupBy("customer_id").agg(
        F.max("customer_name").alias("customer_name"),
        F.max("document_masked").alias("document_masked"),
        F.max("signup_text").alias("signup_text"),
    )


def dim_users(silver: DataFrame) -> DataFrame:
    """Customers who transacted, with signup date, monthly cohort and validity."""
    signup = parse_signup("signup_text")
    return collapse_customers(silver).select(
        F.col("customer_id"),
        F.col("customer_name"),
        F.col("document_masked"),
        signup.alias("signup_date"),
        year_month(signup).alias("cohort_month"),
        F.year(signup).cast("long").alias("cohort_year"),
        *validity(),
    )


def device_key(os: Column | str, ip: Column | str) -> Column:
    """A text key of an OS and address pair, equal for equal pairs.

    Each side is tagged as NULL or as a value with its length, so no two pairs
    (NULLs included) share the hashed text.
    """
    def part(c):
        c = F.col(c) if isinstance(c, str) else c
        return F.when(c.isNull(), F.lit("N")).otherwise(
            F.concat(F.lit("V"), F.length(c).cast("string"), F.lit(":"), c)
        )

    return F.sha2(F.concat(part(os), F.lit("|"), part(ip)), 256)


def dim_devices(silver: DataFrame) -> DataFrame:
    """One row per observed OS and IP address pair, NULL counting as a value."""
    return silver.groupBy("device_os", "device_ip_address").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
    ).select(
        device_key("device_os", "device_ip_address").alias("device_key"),
        "device_os",
        "device_ip_address",
        "transactions",
        "customers",
    )


GOLD_VIEWS = ("dim_date", "dim_status", "dim_users", "fact_transactions")


def current_version_path(gold_root: str) -> str:
    return f"{gold_root.rstrip('/')}/_current"


def gold_paths(spark, gold_root: str) -> dict[str, str]:
    """Paths of the four tables of the newest complete build; fails if there is none."""
    version = spark.read.parquet(current_version_path(gold_root)).agg(F.max_by("version", "built_at")).first()[0]
    return {name: f"{gold_root.rstrip('/')}/{version}/{name}" for name in GOLD_VIEWS}


def query_gold(spark, gold_root: str, sql: str):
    """Runs read-only Spark SQL over the four gold tables of the newest complete build.

    Each table is registered as a temporary view of its own name; a missing
    build fails the query at once instead of returning an empty result.
    """
    for name, path in gold_paths(spark, gold_root).items():
        spark.read.parquet(path).createOrReplaceTempView(name)
    return spark.sql(sql)
