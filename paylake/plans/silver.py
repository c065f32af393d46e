"""Silver: typed, cleaned, masked and risk-scored transactions.

:func:`refine` is a pure transformation from bronze rows to silver rows.  It
keeps every input row, repeats included, and never drops a row whose values
could not be read: those values become NULL.  The clear tax id is not part of
the output; only its masked form is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions import (
    clean_name,
    mask_document,
    money_or_zero,
    parse_money,
    parse_timestamp,
)
from paylake.operators.risk import DEFAULT_RULES, RiskRules, rule_hits, score_history
from paylake.schemas import SILVER_COLUMNS


def typed(bronze: DataFrame) -> DataFrame:
    """Bronze text values to silver types and names, before risk scoring."""
    return bronze.select(
        F.col("event_id"),
        F.col("transaction_id"),
        parse_timestamp("timestamp_brt").alias("event_ts"),
        F.col("customer_id"),
        clean_name("customer_full_name").alias("customer_name"),
        mask_document("customer_document_cpf").alias("document_masked"),
        F.col("customer_signup_date").alias("signup_text"),
        F.col("transaction_type"),
        F.col("transaction_category"),
        F.col("status"),
        parse_money("transaction_amount").alias("amount"),
        money_or_zero("fee_charged").alias("fee"),
        F.col("device_os"),
        F.col("device_ip_address"),
        F.col("batch_date"),
    )


def refine(
    bronze: DataFrame,
    rules: RiskRules = DEFAULT_RULES,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Types, cleans, masks and scores bronze rows into silver rows.

    History windows are scoped to the customer and the delivery batch, so a
    batch's scores depend on that batch alone and loading dates one at a time
    or together gives the same rows.  Each batch comes out in a few tasks, ready to be
    written by date as ``gathered`` rows.
    """
    scored = score_history(
        typed(bronze),
        scope=("customer_id", "batch_date"),
        order=("event_id",),
        rules=rules,
        bucket_seconds=bucket_seconds,
        together="batch_date",
    )
    return rule_hits(scored, rules).select(*SILVER_COLUMNS)


def stamp_batch(rows: DataFrame, batch_date) -> DataFrame:
    """The published silver columns with ``batch_date`` set to the run date.

    For loads where the run date, not the data, names the batch.  The clear
    tax id and helper columns are not among the published columns.
    """
    cols = [c for c in SILVER_COLUMNS if c != "batch_date"]
    return rows.select(*cols, F.lit(batch_date).cast("date").alias("batch_date"))
