"""Data-quality operators: repeated deliveries, validation and reconciliation.

All checks are grouped aggregates or anti-joins over pre-aggregated keys, so
their cost grows with the number of distinct keys, not with how many rows
share one key.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType

from paylake.functions import parse_money, parse_signup, parse_timestamp

CPF_TEXT = r"^\d{3}\.\d{3}\.\d{3}-\d{2}\z|^\d{11}\z"


def latest_delivery(rows: DataFrame, key: str = "event_id",
                    version: str = "batch_date") -> DataFrame:
    """One row per key: the copy with the latest ``version``.

    Rows equal in key and version are identical, so the copy kept among them
    does not matter.  A grouped ``max_by`` keeps the work a partial aggregate.
    """
    others = [c for c in rows.columns if c != key]
    picked = rows.groupBy(key).agg(
        F.max_by(F.struct(*others), F.col(version)).alias("_row")
    )
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(
        *rows.columns
    )


def first_delivery(rows: DataFrame, key: str = "event_id",
                   version: str = "batch_date") -> DataFrame:
    """One row per key: the copy with the earliest ``version``."""
    others = [c for c in rows.columns if c != key]
    picked = rows.groupBy(key).agg(
        F.min_by(F.struct(*others), F.col(version)).alias("_row")
    )
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(
        *rows.columns
    )


def transaction_id_collisions(raw: DataFrame) -> DataFrame:
    """Transaction ids carried by more than one distinct event."""
    rows = raw.select(
        "transaction_id", "event_id",
        F.col("customer.customer_id").alias("customer_id"), "batch_date",
    ).where(F.col("transaction_id").isNotNull())
    return rows.groupBy("transaction_id").agg(
        F.count_distinct("event_id").alias("events"),
        F.count_distinct("customer_id").alias("customers"),
        F.min("batch_date").alias("first_batch"),
        F.max("batch_date").alias("last_batch"),
    ).where(F.col("events") > 1)


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Events delivered more than once, and whether a resend changed status.

    NULL counts as a status value and case matters.
    """
    per_event = raw.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("batch_date").alias("batches"),
        F.min("batch_date").alias("first_batch"),
        F.max("batch_date").alias("last_batch"),
        F.count_distinct("status").alias("_statuses"),
        F.max(F.col("status").isNull().cast("int")).alias("_has_null"),
    )
    return per_event.where(F.col("deliveries") > 1).select(
        "event_id", "deliveries", "batches", "first_batch", "last_batch",
        ((F.col("_statuses") + F.col("_has_null")) > 1).alias("status_changed"),
    )


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Per delivery batch: rows, late rows and how late, rows dated after the
    batch, and rows whose time could not be read."""
    day = F.to_date(parse_timestamp("timestamp_brt"))
    rows = raw.select("batch_date", day.alias("_day"))
    late = F.col("_day") < F.col("batch_date")
    return rows.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, F.datediff("batch_date", "_day"))).cast("int").alias("max_days_late"),
        F.count_if(F.col("_day") > F.col("batch_date")).alias("after_batch_rows"),
        F.count_if(F.col("_day").isNull()).alias("unreadable_time_rows"),
    )


@pandas_udf(BooleanType())
def _not_nfc(text: pd.Series) -> pd.Series:
    return text.map(
        lambda t: None if t is None else unicodedata.normalize("NFC", t) != t
    ).astype("boolean")


def validate_register(customers: DataFrame) -> DataFrame:
    """One row per register row and failed check, with the check's name.

    Checks: name_missing, name_untrimmed, name_not_nfc, document_missing,
    document_bad, signup_missing, signup_bad.  Unicode normal form is the one
    check without a built-in function; it runs as an Arrow-batched pandas UDF.
    """
    name, doc, signup = F.col("full_name"), F.col("document_cpf"), F.col("signup_date")
    stripped = F.regexp_replace(name, r"^\s+|\s+$", "")
    doc_missing = doc.isNull() | (doc == "")
    signup_missing = signup.isNull() | (signup == "")
    checks = {
        "name_missing": name.isNull() | (stripped == ""),
        "name_untrimmed": name.rlike(r"^\s|\s$"),
        "name_not_nfc": _not_nfc(name),
        "document_missing": doc_missing,
        "document_bad": ~doc_missing & ~doc.rlike(CPF_TEXT),
        "signup_missing": signup_missing,
        "signup_bad": ~signup_missing & parse_signup(signup).isNull(),
    }
    issues = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks.items()])
    return customers.select(
        "customer_id", F.explode(F.array_compact(issues)).alias("issue")
    )


def split_invalid(bronze_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits bronze rows into (valid, quarantine).

    A row is invalid when its time or amount cannot be read.  The quarantine
    keeps the raw texts and a reason: bad_time, bad_amount or
    bad_time_and_amount.
    """
    bad_time = parse_timestamp("timestamp_brt").isNull()
    bad_amount = parse_money("transaction_amount").isNull()
    reason = (
        F.when(bad_time & bad_amount, "bad_time_and_amount")
        .when(bad_time, "bad_time")
        .when(bad_amount, "bad_amount")
    )
    tagged = bronze_rows.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull()).select(
        "event_id", "batch_date", "timestamp_brt", "transaction_amount", "reason"
    )
    return valid, quarantine


def star_integrity(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Nine referential checks of the star schema, one row each.

    NULL and orphan foreign keys in the fact (each row counting), and
    dimension rows whose key occurs more than once.  The fact is read once:
    its rows are counted per key value, and the counts meet the dimensions'.
    """
    keys = {"date": ("dim_date", "date_key"), "status": ("dim_status", "status_key"),
            "customer": ("dim_users", "customer_id")}

    def named(prefix: str, key: str):
        return F.struct(F.lit(prefix).alias("key"), F.col(key).cast("string").alias("value"))

    used = (
        fact.select(F.explode(F.array(*[named(p, key) for p, (_, key) in keys.items()])).alias("k"))
        .groupBy("k.key", "k.value").agg(F.count(F.lit(1)).alias("fact_rows"))
    )
    defined = reduce(DataFrame.unionByName, [
        dims[dim].select(named(p, key).alias("k")) for p, (dim, key) in keys.items()])
    defined = defined.where("k.value is not null").groupBy("k.key", "k.value").agg(
        F.count(F.lit(1)).alias("dim_rows"))
    checks = {
        "null": ("fact_rows", F.col("value").isNull()),
        "orphan": ("fact_rows", F.col("value").isNotNull() & F.col("dim_rows").isNull()),
        "dup": ("dim_rows", F.col("dim_rows") > 1),
    }
    totals = used.join(defined, ["key", "value"], "full").agg(*[
        F.coalesce(F.sum(F.when((F.col("key") == p) & bad, F.col(rows))), F.lit(0)).alias(f"{p}_{check}")
        for p in keys for check, (rows, bad) in checks.items()])
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(name).cast("long").alias("bad_rows"))
        for name in totals.columns])).alias("c")).select("c.check_name", "c.bad_rows")


def layer_counts(raw: DataFrame, bronze: DataFrame, silver: DataFrame,
                 fact: DataFrame) -> DataFrame:
    """Rows per batch date in raw, bronze and silver, plus a total row that
    also holds the fact's row count; ``balanced`` when the counts agree.

    Each layer is counted per date in one aggregate; the counts are stacked
    and pivoted, so no layer is joined to another row by row.
    """
    layers = ["raw", "bronze", "silver"]
    stacked = None
    for name, df in zip(layers + ["fact"], [raw, bronze, silver, fact]):
        date = F.col("batch_date") if name != "fact" else F.lit(None).cast("date")
        counted = df.groupBy(date.alias("batch_date")).agg(F.count(F.lit(1)).alias("n"))
        counted = counted.withColumn("layer", F.lit(name))
        stacked = counted if stacked is None else stacked.unionByName(counted)
    dated = (
        stacked.where(F.col("layer") != "fact")
        .groupBy("batch_date").pivot("layer", layers).agg(F.sum("n"))
        .select(
            "batch_date",
            *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(f"{n}_rows") for n in layers],
            F.lit(None).cast("long").alias("fact_rows"),
        )
    )
    total = stacked.groupBy().pivot("layer", layers + ["fact"]).agg(F.sum("n")).select(
        F.lit(None).cast("date").alias("batch_date"),
        *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(f"{n}_rows")
          for n in layers + ["fact"]],
    )
    both = dated.unionByName(total)
    present = F.array_compact(F.array("raw_rows", "bronze_rows", "silver_rows", "fact_rows"))
    balanced = F.coalesce(F.array_max(present) == F.array_min(present), F.lit(True))
    return both.withColumn("balanced", balanced)


def assert_balanced(counts: DataFrame) -> None:
    """Fails when any row of :func:`layer_counts` is unbalanced."""
    bad = counts.where(~F.col("balanced")).limit(20).collect()
    if bad:
        raise RuntimeError(f"layer row counts disagree: {[r.asDict() for r in bad]}")
