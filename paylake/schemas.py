"""Schemas of the raw inputs and the names of every layer's columns.

Raw payment events arrive as nested JSON lines, one folder per delivery date
(``batch_date=YYYY-MM-DD``).  Reading them under a fixed schema avoids an extra
inference pass over the input and keeps column types stable across batches.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

CUSTOMER_STRUCT = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("full_name", StringType()),
        StructField("document_cpf", StringType()),
        StructField("signup_date", StringType()),
    ]
)

DEVICE_STRUCT = StructType(
    [
        StructField("os", StringType()),
        StructField("ip_address", StringType()),
    ]
)

# One delivered payment event, as the source system writes it.  batch_date is
# not inside the JSON: it comes from the folder the file sits in.
RAW_EVENT = StructType(
    [
        StructField("event_id", StringType()),
        StructField("transaction_id", StringType()),
        StructField("timestamp_brt", StringType()),
        StructField("transaction_amount", StringType()),
        StructField("fee_charged", DoubleType()),
        StructField("status", StringType()),
        StructField("transaction_type", StringType()),
        StructField("transaction_category", StringType()),
        StructField("customer", CUSTOMER_STRUCT),
        StructField("device_info", DEVICE_STRUCT),
        StructField("channel", StringType()),
    ]
)

RAW = StructType(RAW_EVENT.fields + [StructField("batch_date", DateType())])

# The customer register is a CSV file: every column is text.
CUSTOMER_MASTER = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("full_name", StringType()),
        StructField("document_cpf", StringType()),
        StructField("signup_date", StringType()),
    ]
)

# Bronze keeps raw text values; nested fields are lifted to these names.
FLATTEN_FIELDS: dict[str, str] = {
    "event_id": "event_id",
    "transaction_id": "transaction_id",
    "timestamp_brt": "timestamp_brt",
    "transaction_amount": "transaction_amount",
    "fee_charged": "fee_charged",
    "status": "status",
    "transaction_type": "transaction_type",
    "transaction_category": "transaction_category",
    "customer.customer_id": "customer_id",
    "customer.full_name": "customer_full_name",
    "customer.document_cpf": "customer_document_cpf",
    "customer.signup_date": "customer_signup_date",
    "device_info.os": "device_os",
    "device_info.ip_address": "device_ip_address",
}

BRONZE_COLUMNS = list(FLATTEN_FIELDS.values()) + ["batch_date"]

SILVER_COLUMNS = [
    "event_id",
    "transaction_id",
    "event_ts",
    "customer_id",
    "customer_name",
    "document_masked",
    "signup_text",
    "transaction_type",
    "transaction_category",
    "status",
    "amount",
    "fee",
    "device_os",
    "device_ip_address",
    "prior_avg_amount",
    "velocity_count",
    "is_suspicious",
    "batch_date",
]

FACT_COLUMNS = [
    "transaction_id",
    "customer_id",
    "date_key",
    "status_key",
    "transaction_type",
    "transaction_category",
    "event_ts",
    "amount",
    "fee",
    "is_suspicious",
    "prior_avg_amount",
    "event_id",
]
